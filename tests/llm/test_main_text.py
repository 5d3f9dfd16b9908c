"""Tests for main text extraction. All HTML pages, well-formed or malformed, are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearbite.llm.html_tree import parse_page
from nearbite.llm.main_text import composite_density, main_text, with_main_text
from tests.llm.texts import prose, table, add_extra_columns

BLOCKS = ["The title", prose(1, 36), "Yes.", prose(2, 30), prose(3, 27)]
TITLE, *PARAGRAPHS = f"<h1>{BLOCKS[0]}</h1>", *(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
BODY = "".join(PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f'<div><a href="/u">Reader</a><p>{prose(n, 12)}</p><a href="#">Answer</a></div>'
    for n in range(3)
)
LONG_PARAGRAPH_HTML = f"<p>{prose(9, 400)}</p>"
LONG_TEXT = " ".join(prose(9, 400).split())
FRAGMENTS = "<p> </p> <div> </div> <a> <td> <li> <article> <svg> <![ <!-- --> < > & &# x é".split()

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS}</nav><article>{TITLE}{BODY}</article><footer>{LONG_PARAGRAPH_HTML}</footer>",
    "named": f'<div id="mainMenu">{LINKS}</div><div>{TITLE}{BODY}</div><div class="comments">{LONG_PARAGRAPH_HTML}{LONG_PARAGRAPH_HTML}</div>',
    "unnamed": f"<div>{LINKS}</div><div>Buy now, it is cheap.</div><div>{TITLE}{BODY}</div><div>{COMMENTS_HTML}</div>",
    "title outside": f"<div>{LINKS}</div><div>{TITLE}<div>{BODY}</div></div><div>© Someone</div>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<tr><td>© Someone</table>",
    "bare": f"<div>{LINKS}</div>{TITLE}{BODY}",
    "split": f"<div><div>{TITLE}{''.join(PARAGRAPHS[:2])}</div>{LINKS}</div><div>{LINKS}<div>{''.join(PARAGRAPHS[2:])}",
    "interrupted": f'<article>{TITLE}<div class="ad">Buy</div>{LINKS}{BODY}<form><p>Join</p></form><aside>See</aside>',
    "wrapped": f'<form><div class="sidebar-left"><main><header>{TITLE}</header>{BODY}</main><div>{LINKS}</div></form>',
    "misnamed": f'<div class="sidebar-wrap"><div>{TITLE}{BODY}</div><div class="sidebar">{prose(8, 30)}</div></div>',
    "discussed": f"<main><article>{TITLE}{BODY}</article><section><article>{LONG_PARAGRAPH_HTML}{LONG_PARAGRAPH_HTML}</article></section></main>",
    "commented": f"<nav>{LINKS}</nav><div>{TITLE}{BODY}</div><div>{f'<article><p>{prose(7, 12)}</p></article>' * 4}",
    "followed": f"<main>{TITLE}{BODY}</main><div><p>{prose(7, 25)}</p><p>{prose(8, 25)}</p></div>",
    "scripts": f'<title>T</title><div>{TITLE}<script>s = "</p><p>x"</script><!-- <p>y --><p hidden>z</p>{BODY}</div>',
    "divisions": f"<div>{LINKS}</div><div>{''.join(f'<div>{block}</div>' for block in BLOCKS)}</div>",
    "unclosed": f"<nav>{LINKS}</nav><article>{TITLE}{''.join(f'<p><b>{block}<br>' for block in BLOCKS[1:])}<div cla",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == "\n\n".join(
        BLOCKS
    )


def test_handles_entities_whitespace_and_inline_markup():
    page = '<article><p> A&nbsp;&amp;\n b<i>old</i> <a href="/">link</a>&#33; 1 < 2</p><ul><li>one<li>two</ul>tail'
    assert main_text(page) == "A & bold link! 1 < 2\n\none\n\ntwo\n\ntail"


def test_prefers_short_or_empty_article_with_title_over_surrounding_text():
    for text in ("Hi.", ""):
        assert (
            main_text(
                f"<div>{LONG_PARAGRAPH_HTML}</div><article>{TITLE}<p>{text}</p></article>"
            )
            == f"The title\n\n{text}".strip()
        )
        assert (
            main_text(
                f"<div>{LONG_PARAGRAPH_HTML}</div><article><h1>{text}</h1></article>"
            )
            == text
        )


def test_ignores_short_or_empty_article_without_title():
    for text in ("Hi.", ""):
        assert (
            main_text(
                f"<div>{LONG_PARAGRAPH_HTML}</div><article><p>{text}</p></article>"
            )
            == LONG_TEXT
        )


@pytest.mark.parametrize("tag", ["main", "div"])
@pytest.mark.parametrize(
    "heading",
    ["", '<h2><a href="/next">Read this next</a></h2>', "<h1>Read this next</h1>"],
)
@pytest.mark.parametrize("count", [1, 30])
def test_ignores_teasers_in_article_tags(tag, heading, count):
    content = f"<{tag}>{TITLE}{LONG_PARAGRAPH_HTML}</{tag}>"
    teasers = (
        "<section>"
        + f"<article>{heading}<p>Nice post</p></article>" * count
        + "</section>"
    )
    assert (
        main_text(content + teasers)
        == main_text(teasers + content)
        == f"The title\n\n{LONG_TEXT}"
    )


def test_heading_linking_to_another_page_is_not_treated_as_title():
    assert (
        main_text(
            f'<div>{LONG_PARAGRAPH_HTML}</div><article><h1><a href="/next">Next</a></h1><p>Hi.</p></article>'
        )
        == LONG_TEXT
    )


def test_keeps_main_element_with_title_despite_longer_comment():
    page = f"<main>{TITLE}{BODY}</main><section><article>{LONG_PARAGRAPH_HTML}{LONG_PARAGRAPH_HTML}</article></section>"
    assert main_text(page).startswith("\n\n".join(BLOCKS))


def test_links_lower_composite_density():
    body, *_ = parse_page(
        '<div><p>Some words here</p></div><div><p><a href="/">Some words</a> here</p></div>'
    )
    plain_density, linked_density = (
        composite_density(node, body) for node in body.children
    )
    assert plain_density > 5 * linked_density > 0


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_returns_stripped_text(fragments):
    assert main_text("".join(fragments)) == main_text("".join(fragments)).strip()


def test_handles_edge_case_rows(spark):
    pages = [
        (1, None),
        (2, ""),
        (2, "plain"),
        (None, "<div>" * 20_000 + "deep"),
        (4, "<p>A line.</p>" * 50_000),
    ]
    actual = with_main_text(
        add_extra_columns(table(spark, pages, "page_id", "html"), "text")
    ).collect()
    assert [row.text for row in actual] == [
        "",
        "",
        "plain",
        "deep",
        "\n\n".join(["A line."] * 50_000),
    ]
    assert with_main_text(table(spark, [], "page_id", "html")).isEmpty()
