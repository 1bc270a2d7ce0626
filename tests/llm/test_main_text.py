"""Test main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import queries
from orderlake.llm.corpus import read_table
from orderlake.llm.main_text import extract_main_text, main_text
from orderlake.sources.literals import create_local_dataframe
from tests.llm.support import generate_text, collect_records
from tests.support.frames import collect_sorted_rows

ONE = generate_text(1, 60)
TWO = generate_text(2, 40)
OTHER = generate_text(3, 150)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
ARTICLE = f"Title\n{ONE}\nYes.\n{TWO}"
LINKS = "".join(f'<li><a href="/{n}">Another page, number {n}</a>' for n in range(30))


@pytest.mark.parametrize(
    "page",
    [
        BODY,
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><footer><p>{OTHER}</footer>",
        f"<div><ul>{LINKS}</ul></div><div class=x>{BODY}</div><div>Small print, made up.</div>",
        f"<main>{BODY}<section id=userComments><article><p>{OTHER}</p><p>{OTHER}</p></article></section></main>",
        f'<div class="cookie-notice"><p>{OTHER}</div><div>{BODY}<div class="ad">Buy</div><form>Mail</form></div>',
        f'<body class="has-sidebar"><form><div>{BODY}</div><aside>{TWO}</aside></form>',
        f'<div class="sidebar-layout"><main>{BODY}</main><div role="complementary"><p>{OTHER}</div></div>',
        f"<article><header><h1>Title</h1></header><section><p>{ONE}</section><section><p>Yes.<p>{TWO}</article>",
        f"<div><h1>Title</h1><div class=part><p>{ONE}<p>Yes.</div><div class=part><p>{TWO}</div><ul>{LINKS}</ul></div>",
        f"<table><tr><td><ul>{LINKS}</ul><td>Title<br>{ONE}<br><br>Yes.<br>{TWO}</table>",
        f'<title>T</title><script>a="</p><p>"</script><style>p{{}}</style><div>{BODY}<p hidden>No<!-- <p>No --></div>',
    ],
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == ARTICLE


@pytest.mark.parametrize(
    "page",
    [
        f"<div><p>{TWO}</div><article><h1>Title</h1><p>Yes.</article>",
        "<div class=ad>Never closed<article><h1>Title</h1><p>Yes.</article>",
        "<div class=post><div class=post-header><h1>Title</h1></div><div class=post-body><p>Yes.</div></div>",
    ],
)
def test_extracts_very_short_article(page):
    assert main_text(page) == "Title\nYes."


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = "<article><p> a&amp;b\n\t<b>c</b>d&nbsp;&#233; &amp;lt;<p><a href=/>link</a><ul><li>x<li>y</ul><pre> z  z"
    assert main_text(page) == "a&b cd é &lt;\nlink\nx\ny\nz z"


def test_boilerplate_only_page_returns_empty_text():
    assert (
        main_text(
            f"<nav>{LINKS}</nav><div class=ad>{ONE}</div><article></article><footer>{TWO}</footer>"
        )
        == ""
    )


def test_handles_deeply_nested_and_very_long_input():
    assert main_text("<div><b>" * 20_000 + BODY) == ARTICLE
    assert main_text(f"<p>{ONE}" * 5000) == "\n".join([ONE] * 5000)
    assert main_text(f"<p>&#{'9' * 5000};") == "\ufffd"


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;!x \"='",
                "<p>",
                "</p>",
                "<td>",
                "<a href>",
                "<![",
                "<!--",
                "<nav>",
                "<h1>",
            ]
        )
    )
)
def test_malformed_html_produces_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_nulls_duplicates_and_empty_input(spark):
    pages_df = create_local_dataframe(
        spark,
        [(None, None, 0), *[(1, "<p>🙂é", 0)] * 2],
        "page_id long, html string, text int",
    )
    assert collect_sorted_rows(extract_main_text(pages_df).drop("html")) == [
        (None, "", 0),
        (1, "🙂é", 2),
        (1, "🙂é", 2),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    pages_df = queries.page_texts(spark, sample_dir).join(
        read_table(spark, sample_dir, "pages"), ["page_id", "url"]
    )
    for row in collect_records(pages_df, "page_id"):
        article_html = row["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split(r"<[^>]*>", article_html)
        ]
        assert row["text"] == "\n".join(filter(None, blocks))
