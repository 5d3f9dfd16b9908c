"""Parse HTML, which may be malformed or truncated, into a tree of block elements and their text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
# Block elements that structure text, as opposed to layout containers.
TEXT_BLOCK_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary table tbody tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article center details div fieldset form header main section td".split()
)
# Elements that never contain article text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
# Class or id keywords that indicate boilerplate. After "has", "no" or "with" they describe the layout instead.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has[-_])(?<!no[-_])(?<!with[-_])"
    r"(ad|advert|advertisement|advertising|banner|breadcrumb|comment|consent|cookie|disqus|footer|gdpr|masthead|menu"
    r"|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo|related|replies|reply|share|sharing"
    r"|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|topbar)s?(?![a-z])"
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TRUNCATED_MARKUP = re.compile(r"<(?:[A-Za-z/!][^<>]*)?")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = TEXT_BLOCK_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")


@dataclass(eq=False)
class Node:
    """A block element, or a text node if ``tag`` is empty. Counts cover the node's whole subtree."""

    tag: str
    parent: Node | None = field(default=None, repr=False)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    is_furniture: bool = False
    # Possible boilerplate, based on its name alone. Some pages wrap all their content in such an element.
    is_suspect: bool = False
    holds_title: bool = False
    holds_content: bool = False
    children: list[Node] = field(default_factory=list, repr=False)


def parse_page(html: str) -> list[Node]:
    """Parse ``html`` and return all nodes in document order, starting with the body."""
    last_tag_start = html.rfind("<")
    if last_tag_start >= 0 and _TRUNCATED_MARKUP.fullmatch(html, last_tag_start):
        html = html[:last_tag_start]
    if (
        unclosed_comment_start := html.find("<!--", html.rfind("-->") + 1)
    ) > html.rfind("</script"):
        html = html[:unclosed_comment_start]
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.end_run()
    for node in reversed(builder.nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.tags += node.tags + bool(node.tag)
        node.parent.link_tags += node.link_tags
        node.holds_content |= (
            node.tag == "main" or node.tag == "article" and node.holds_title
        )
        node.parent.holds_title |= node.holds_title or node.tag == "h1"
        node.parent.holds_content |= node.holds_content
    body = builder.nodes[0]
    for node in builder.nodes:
        wraps_page = (
            node.holds_title or node.tag == "form"
        ) and 2 * node.chars > body.chars
        node.is_furniture |= node.is_suspect and not (
            node.holds_content or wraps_page and not body.holds_content
        )
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body")]
        self._current = self.nodes[0]
        self._open: Counter[str] = Counter()
        self._run: list[str] = []
        self._in_link = False
        self._link_chars = 0
        self._link_tags = 0
        # The tag being skipped, its nesting depth among tags of the same name, and the number of open blocks inside it.
        self._skipped = ""
        self._skip_depth = 0
        self._skipped_blocks = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if self._skip_depth:
            self._skip_depth += tag == self._skipped
            self._skipped_blocks += tag in _BLOCK_TAGS
            if tag == "body":
                self._skip_depth = 0
        elif tag in _BLOCK_TAGS:
            self._open_block(tag, attributes)
        elif (
            tag in _NON_TEXT_TAGS
            or tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and _is_hidden(attributes)
        ):
            self._skipped, self._skip_depth, self._skipped_blocks = tag, 1, 0
        elif tag == "a" and "href" in attributes:
            self._in_link, self._link_tags = True, self._link_tags + 1
        elif tag == "br":
            self._run.append(" ")
        elif tag == "hr":
            self.end_run()

    def handle_endtag(self, tag: str) -> None:
        if self._skip_depth:
            self._skip_depth -= tag == self._skipped
            self._skipped_blocks -= tag in _BLOCK_TAGS
            if self._skipped_blocks >= 0:
                return
            # An unclosed element is implicitly closed by the end of its enclosing block.
            self._skip_depth = 0
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self.end_run()
            while self._close_block() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._skip_depth:
            self._run.append(data)
            self._link_chars += self._in_link and len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on unknown marked sections."""
        return self.parse_bogus_comment(i, report)

    def end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            n_links = self._link_tags
            self._add(
                Node(
                    "",
                    self._current,
                    text,
                    len(text),
                    min(len(text), self._link_chars),
                    n_links,
                    n_links,
                )
            )
            self._link_tags = 0
        self._run, self._link_chars = [], 0

    def _add(self, node: Node) -> Node:
        self.nodes.append(node)
        node.parent.children.append(node)
        return node

    def _open_block(self, tag: str, attributes: dict[str, str]) -> None:
        self.end_run()
        while self._current.tag == "p" or self._current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close_block()
        node = self._current = self._add(Node(tag, self._current))
        self._open[tag] += 1
        names = _CAMEL_CASE_BOUNDARY.sub(
            "-", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        ).lower()
        node.is_furniture = (
            tag in _BOILERPLATE_TAGS
            or attributes.get("role") in _BOILERPLATE_ROLES
            or _is_hidden(attributes)
        )
        is_page_header = (tag == "header" or "header" in names) and not (
            self._open["article"] or self._open["main"]
        )
        node.is_suspect = (
            tag == "form" or is_page_header or bool(_BOILERPLATE_NAME.search(names))
        )

    def _close_block(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        self._in_link = False
        return closed.tag


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
