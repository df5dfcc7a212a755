"""Tests for main-text extraction on synthetic HTML pages with different layouts."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventferry.llm.html_text import cluster_threshold, extract_text, main_text, smooth
from tests.llm.corpus import generate_prose
from tests.support import assert_same_rows, get_final_plan, read_table_rows

rng = random.Random(1)
BLOCKS = [
    "A title",
    generate_prose(rng, 70),
    "No.",
    generate_prose(rng, 400),
    generate_prose(rng, 30),
    "Yes.",
]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
PARAGRAPHS = BODY.partition("</h1>")[2]
OTHER_TEXT = generate_prose(rng, 90)
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)

PAGES = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<section><h2>Reactions</h2><p>{OTHER_TEXT}</p></section></main><aside>{OTHER_TEXT}</aside><footer>{OTHER_TEXT}</footer>",
    "named": f'<body class="has-sidebar"><div id="cookieBanner">{OTHER_TEXT}</div><div class="wrap with-sidebar">'
    f'<div class="post-content">{BODY}</div><div class="sidebar"><p>{OTHER_TEXT}</div></div>'
    f'<div id="comments"><p>{OTHER_TEXT}</div>',
    "unnamed": f"<div><div>Acme</div><div>{LINKS}</div></div><div><div>{BODY}</div><div><b>More</b>{LINKS}</div></div>"
    "<div><span>©</span> <span>Acme</span></div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td><a href=/>Home</a> | <a href=/a>About us</a></table>",
    "bare": f"<title>Tab</title>{LINKS}{BODY}{LINKS}",
    "title apart": f'<div>{LINKS}</div><div><h1>{BLOCKS[0]}</h1><div class="entry">{PARAGRAPHS}</div></div>',
    "furniture inside": f"<article><header><h1><a href=/>{BLOCKS[0]}</a></h1></header><div class=ad-slot>{OTHER_TEXT}</div>"
    f"{PARAGRAPHS}{LINKS}<form><p>{OTHER_TEXT}</form><p hidden>{OTHER_TEXT}<div class=comments><article>{OTHER_TEXT}</article></div>",
    "line breaks": f"<div>{LINKS}</div><div>{'<br><br>'.join(BLOCKS)}</div>",
    "a division per paragraph": f"<div>{LINKS}</div><div>{''.join(f'<div>{block}</div>' for block in BLOCKS)}</div>",
    "all in one form": f"<form><div>{LINKS}</div><div>{BODY}</div><footer>{OTHER_TEXT}</footer></form>",
    "misnamed wrapper": f'<div class="layout-sidebar"><main>{BODY}</main><div class="sidebar">{OTHER_TEXT}</div></div>',
    "teasers": f"<div>{BODY}</div><div>{LINKS}<article><h3>Next</h3><p>A teaser.</article></div>",
}


@pytest.mark.parametrize("build", PAGES)
def test_extracts_only_article_text(build):
    assert main_text(PAGES[build]).split("\n") == BLOCKS


@pytest.mark.parametrize("unclosed", ["<div>", "<font>"])
@pytest.mark.parametrize("build", ["semantic", "named", "furniture inside"])
def test_removes_deeply_nested_boilerplate(build, unclosed):
    assert main_text(unclosed * 1_000 + PAGES[build]).split("\n") == BLOCKS


def test_deeply_nested_end_tags_do_not_truncate_article():
    nested_html = "<div>" * 30_000 + "<li>deep</li>" * 30_000 + "</div>" * 30_000
    page = f'<div class="entry">{nested_html}{BODY}</div><div>{OTHER_TEXT}</div>'
    assert main_text(page).split("\n") == ["deep"] * 30_000 + BLOCKS


def test_handles_entities_whitespace_inline_markup_and_scripts():
    page = "<p> a&amp;b&#33;\n &lt;i&gt;\tun<b>bro</b>ken <a href=x>link</a>"
    page += '<script>"</p>"</script> on<!-- <p> --><p>two'
    assert main_text(page) == "a&b! <i> unbroken link on\ntwo"


def test_keeps_linked_paragraph_and_drops_navigation_links():
    nav_links = " | ".join(
        f"<a href=/>{word}</a>" for word in ("Previous", "Contents", "Following")
    )
    assert main_text(f"<article>{BODY}<p><a href=/>Source</a><p>{nav_links}").split(
        "\n"
    ) == [*BLOCKS, "Source"]


def test_extracts_articles_from_sample_pages(sample_dir):
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert main_text(page["html"]) == "\n".join(filter(None, blocks))


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <div> <li> <![ <!-- <a href ' = & &# x \x00 <script> <svg/>".split()
        )
    )
)
def test_malformed_markup_never_raises(fragments):
    assert "\n\n" not in main_text(" ".join(fragments) + "".join(fragments))


def test_smoothing_preserves_mean_and_clustering_splits_at_gap():
    assert np.allclose(smooth(np.full(2, 3.0), 2.0), 3.0)
    assert smooth(np.array([0, 0, 0, 0, 9.0, 0, 0, 0, 0]), 1.0).sum() == pytest.approx(
        9.0
    )
    assert cluster_threshold(np.array([0.1, 5.0, 0.4, 4.0, 0.0, 6.0])) == 4.0


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_prose(rng, 40) for _ in range(5_000)]
    cases = [
        (None, ""),
        ("", ""),
        (LINKS, ""),
        ("just text 😀", "just text 😀"),
        ("<div>" * 50_000 + "deep", "deep"),
    ]
    cases += [("<p>".join(paragraphs), "\n".join(paragraphs)), cases[3]]
    pages_df = spark.createDataFrame(
        [(None, page, "old") for page, _ in cases],
        "page_id long, html string, text string",
    )
    extracted_df = extract_text(pages_df)
    assert_same_rows(
        extracted_df.select("text", "n_chars"), [(text, len(text)) for _, text in cases]
    )
    assert "Exchange" not in get_final_plan(extracted_df)
    assert extract_text(pages_df.limit(0)).collect() == []
