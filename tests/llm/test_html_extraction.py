"""Tests for the minimum cut (checked against brute force) and main-text extraction across page layouts."""

import random
from itertools import product

import pytest

from tests.llm.support import create_documents_df, random_text
from tests.support import rows
from wardlog.llm.html_blocks import Page
from wardlog.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from wardlog.llm.min_cut import min_cut_source_side

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

FIRST, SECOND, THIRD, OTHER = (
    random_text(random.Random(seed), 45) + "." for seed in range(4)
)
ARTICLE_HTML = f"<h1>A made-up story</h1><p>{FIRST}</p><p>No.</p><h2>More</h2><p>{SECOND}<ul><li>one<li>two</ul><p>{THIRD}</p>"
ARTICLE_TEXT = f"A made-up story {FIRST} No. More {SECOND} one two {THIRD}"
LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{n}">{random_text(random.Random(n), 4)}</a></li>'
        for n in range(5)
    )
    + "</ul>"
)
COMMENTS_HTML = f"<div><b>reader</b><p>{OTHER} {OTHER}</p></div>" * 4


def test_min_cut_finds_lowest_cost_labelling():
    rng = random.Random(1)
    for _ in range(400):
        n_nodes = rng.randint(2, 8)
        margins = [rng.randint(-6, 6) for _ in range(n_nodes)]
        edges = [
            (*rng.sample(range(n_nodes), 2), rng.randint(0, 5))
            for _ in range(rng.randint(0, 14))
        ]

        def cost(labels):
            cut_capacity = sum(
                capacity for a, b, capacity in edges if labels[a] != labels[b]
            )
            return cut_capacity - sum(
                margin for margin, label in zip(margins, labels) if label
            ), sum(labels)

        assert tuple(min_cut_source_side(margins, edges)) == min(
            product([False, True], repeat=n_nodes), key=cost
        )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b> &amp;&lt;p&gt;&#x41;&nbsp;\n c<br>d<p>e", ["ab &<p>A c d", "e"]),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><P title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<div>a<div hidden><p>no</div>b<span style='display: none'>no</span><button>no</button></div>",
            ["a", "b"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></p></div>d<svg/>e<p",
            ["a", "b", "c", "de"],
        ),
        ("&#" + "9" * 5000 + ";<!-- never closed <p>no", ["\ufffd"]),
    ],
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


@pytest.mark.parametrize(
    "body",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
        f"<section id='comments'>{COMMENTS_HTML}</section></main><aside><p>{OTHER}</aside><footer>{OTHER}</footer>",
        f"<div class='page has-sidebar'><div class='cookie-notice'>{OTHER}</div><div class='postBody'>{ARTICLE_HTML}</div>"
        f"<div class='sidebar'><p>{OTHER}</p></div><form><p>{OTHER}</p></form></div>",
        f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>Elsewhere</h3><p>{OTHER}</p>{LINKS_HTML}</div></div>"
        f"<div>{COMMENTS_HTML}</div><div>© A made-up firm. All rights reserved.</div>",
        f"<table><tr><td>{LINKS_HTML}</td><td>{ARTICLE_HTML}</td></tr><tr><td>Privacy policy</td></tr></table>",
        f"{LINKS_HTML}{ARTICLE_HTML}<h3>4 Comments</h3>{COMMENTS_HTML}",
        f"<form id='whole-page'><div class='menu'>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
        f"<article>{ARTICLE_HTML.replace('<h2>', f'<div class=ad>{OTHER}</div><h2>')}{LINKS_HTML}</article>"
        f"<article><h2>Next</h2><p>{OTHER}</p></article>",
        "<article><header>"
        + ARTICLE_HTML.replace("</h1>", "</h1></header><section>").replace(
            "<h2>", "</section><section><h2>"
        ),
        f"<div>{ARTICLE_HTML.replace('</h1>', '</h1><div>').replace('<h2>', '</div><div><h2>')}</div></div><div>{LINKS_HTML}</div>",
    ],
    ids=[
        "landmarks",
        "classes",
        "bare",
        "table",
        "flat",
        "form",
        "advert and teaser",
        "sections",
        "bare sections",
    ],
)
def test_extracts_only_article_text(body):
    assert (
        extract_page_text(
            f"<html><head><title>A made-up story | Site</title></head><body>{body}"
        )
        == ARTICLE_TEXT
    )


def test_keeps_link_heavy_block_between_content_blocks_but_drops_it_in_isolation():
    link_block = '<p><a href="/x">See the report</a>, page 4</p>'
    assert (
        extract_page_text(f"<div><p>{FIRST}</p>{link_block}<p>{SECOND}</p></div>")
        == f"{FIRST} See the report, page 4 {SECOND}"
    )
    assert extract_page_text(f"<div>{link_block}</div>") == ""


def test_handles_edge_case_pages(spark):
    nested_html = "<div>" * 50_000 + f"<p>{FIRST}"
    long_html = "<article>" + f"<p>{FIRST}" * 20_000
    pages = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{LINKS_HTML}"),
        (4, "u", nested_html),
        (5, "u", long_html),
    ]
    pages += [(None, "u", "<article>é😀</article>")] * 2

    extracted_df = extract_main_text(create_documents_df(spark, pages, PAGES_SCHEMA))

    texts = ["", "", "", FIRST, " ".join([FIRST] * 20_000)]
    expected = [
        (page_id, url, text, len(text)) for (page_id, url, _), text in zip(pages, texts)
    ]
    assert rows(extracted_df) == [(None, "u", "é😀", 2)] * 2 + expected


def test_classifier_learns_from_pages_with_semantic_markup(spark):
    """Link lists are part of the articles in this crawl, so the link share weight should increase."""
    html = f"<div>{OTHER}</div><article>{ARTICLE_HTML}{LINKS_HTML * 3}</article>"
    weights = fit_block_classifier(
        create_documents_df(spark, [(n, "u", html) for n in range(30)], PAGES_SCHEMA),
        max_pages=20,
    )
    assert weights.link_share > PRIOR_WEIGHTS.link_share + 1


def test_handles_empty_input(spark):
    pages = create_documents_df(spark, [], PAGES_SCHEMA)
    assert fit_block_classifier(pages) == PRIOR_WEIGHTS
    assert rows(extract_main_text(pages), "page_id", "url", "text", "n_chars") == []
