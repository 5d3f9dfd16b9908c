"""Extract the main text of web pages using composite text density (Sun, Song and Liao 2011).

Articles have many characters per tag and few links, while boilerplate has the opposite. Each node is scored with a
density that captures this, and with the sum of its children's densities. The subtree with the largest sum is the
article. The minimum density on its path to the body is the threshold that additional parts of the article must meet.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from nearbite.llm.corpus import apply_text_kernel
from nearbite.llm.html_tree import HEADINGS, TEXT_BLOCK_TAGS, Node, parse_page

# Minimum density sum for an additional part of the article, as a fraction of the largest density sum.
_EXTRA_PART_MIN_RATIO = 0.25
# A low-density block inside the article is treated as a menu if more than this fraction of its text is link text.
_MENU_LINK_DENSITY = 0.6


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article extracted from the ``html`` column. It is empty if the page is null or has no article.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and user comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document order
    with a blank line. Malformed or truncated markup yields whatever text it contains.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html_batch.to_pylist()), pa.string())

    return pages.withColumn("text", apply_text_kernel(extract_batch, "string", "html"))


def main_text(html: str) -> str:
    body, *_ = nodes = parse_page(html)
    density = {node: composite_density(node, body) for node in nodes}
    for node in nodes:
        node.children = [child for child in node.children if not child.is_furniture]
    density_sum = {
        node: sum(map(density.get, node.children)) for node in _descend(body)
    }

    containers = _candidate_containers(_find_titled_article(body) or body)
    best = max(containers, key=density_sum.get)
    threshold = min(map(density.get, _path_to_body(best)))
    best_ancestors = set(_path_to_body(best.parent))
    # An article does not extend beyond its enclosing <main> element or continue into a list of separate articles.
    nodes_in_scope = set(
        _descend(
            next((node for node in _path_to_body(best) if node.tag == "main"), body)
        )
    )
    subtrees = {
        subtree
        for node, subtree in containers.items()
        if node is best
        or node not in best_ancestors
        and node in nodes_in_scope
        and sum(child.tag != "article" for child in node.children) > 1
        and density[node] >= threshold
        and density_sum[node] >= _EXTRA_PART_MIN_RATIO * density_sum[best]
    }
    # Keep a <main> element with a title even if a node outside it, such as a long comment, has a larger density sum.
    main_elements = {
        node for node in containers if node.tag == "main" and node.holds_title
    } - best_ancestors
    main_path_nodes = {
        node for element in main_elements for node in _path_to_body(element)
    }

    def should_visit(node: Node) -> bool:
        if (
            not node.tag
            or node.tag == "p"
            or node.tag in HEADINGS
            or density[node] >= threshold
        ):
            return True
        is_outside_article = (
            best is body and node.parent is body and node.tag not in TEXT_BLOCK_TAGS
        )
        return (
            node in main_path_nodes
            or not is_outside_article
            and node.link_chars <= _MENU_LINK_DENSITY * node.chars
        )

    content_nodes = _with_headings(subtrees | main_elements)
    blocks = []
    for node in _descend(body, should_visit):
        if node.parent in content_nodes:
            content_nodes.add(node)
            blocks.append(node.text)
    return "\n\n".join(filter(None, blocks))


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, weighted up if the node's link density is below the page's and down otherwise."""
    if not node.chars:
        return 0.0
    n_tags = max(1, node.tags)
    if not body.link_chars:
        # Without links the log base would be 1, and near that base a few words score as high as a long paragraph.
        return node.chars / n_tags
    inverse_link_ratio = (
        node.chars / max(1, node.link_chars) * n_tags / max(1, node.link_tags)
    )
    link_weight = node.chars * node.link_chars / max(1, node.chars - node.link_chars)
    log_base = math.log(
        link_weight + node.chars * body.link_chars / body.chars + math.e
    )
    return node.chars / n_tags * math.log(inverse_link_ratio) / math.log(log_base)


def _find_titled_article(body: Node) -> Node | None:
    """Return the ``<article>`` that contains every ``<h1>``, if any, unless those headings are all teaser links."""
    article_by_node = _outermost_articles(body)
    titles = [node for node in _descend(body) if node.tag == "h1"]
    enclosing_articles = {article_by_node.get(title) for title in titles}
    is_teaser = all(
        title.link_chars > _MENU_LINK_DENSITY * title.chars for title in titles
    )
    return (
        enclosing_articles.pop()
        if len(enclosing_articles) == 1 and not is_teaser
        else None
    )


def _candidate_containers(root: Node) -> dict[Node, Node]:
    """Map each candidate container to the subtree to extract if it is selected. An ``<article>`` is extracted whole."""
    article_by_node = _outermost_articles(root)
    containers = (
        node for node in _descend(root) if node.tag and node.tag not in TEXT_BLOCK_TAGS
    )
    return {
        node: article_by_node.get(node) or _expand_to_container(node)
        for node in containers
    }


def _outermost_articles(root: Node) -> dict[Node, Node]:
    """Map each ``<article>`` and its descendants to the outermost enclosing ``<article>``."""
    article_by_node: dict[Node, Node] = {}
    for node in _descend(root):
        if node.parent in article_by_node or node.tag == "article":
            article_by_node[node] = article_by_node.get(node.parent, node)
    return article_by_node


def _expand_to_container(node: Node) -> Node:
    """Return the parent if the node only wraps a text node and the parent is not the body, otherwise the node."""
    is_paragraph = len(node.children) == 1 and not node.children[0].tag
    return node.parent if is_paragraph and node.parent and node.parent.parent else node


def _with_headings(nodes: set[Node]) -> set[Node]:
    """Return ``nodes`` plus the headings that immediately precede them."""
    selected = set(nodes)
    for parent in {node.parent for node in nodes} - {None}:
        for child, previous_sibling in zip(
            parent.children[::-1], parent.children[-2::-1]
        ):
            if child in selected and previous_sibling.tag in HEADINGS:
                selected.add(previous_sibling)
    return selected


def _path_to_body(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _descend(
    root: Node, should_visit: Callable[[Node], bool] | None = None
) -> Iterator[Node]:
    """Yield nodes in document order, pruning rejected subtrees. Iterative, as pages can exceed the recursion limit."""
    stack = [root]
    while stack:
        yield (node := stack.pop())
        stack.extend(filter(should_visit, reversed(node.children)))
