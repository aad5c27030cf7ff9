"""Test HTML parsing, tree decoding against brute-force search, and main text extraction on held-out pages."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import documents, prose
from tests.support import sample
from wakeline.llm.dom import DomForest
from wakeline.llm.main_text import (
    decode,
    extract_main_text,
    extract_pages,
    train_extractor,
)
from wakeline.llm.practice_pages import SyntheticPage, generate_synthetic_pages

TITLE = "Harbour reopens after the storm"
FIRST, SECOND, THIRD = (f"{prose(n, 25)}, {prose(-n, 20)}." for n in (1, 2, 3))
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>{{}}<p>{THIRD}</p>"
NAV_LINKS_HTML = "<ul><li><a href='/a'>Home</a><li><a href='/b'>World news</a><li><a href='/c'>Contact</a></ul>"
COMMENTS_HTML = "".join(
    f"<div><b>reader{n}</b><p>{prose(n, 70)}.</p><a href='#'>Reply</a></div>"
    for n in range(10, 15)
)
LAYOUTS = {
    "semantic": f"""<header><h1>The Gazette</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>
        {ARTICLE_HTML.format(f"<aside><p>{prose(7, 30)}.</p></aside>")}</article>
        <section id="comments"><h2>Comments</h2>{COMMENTS_HTML}</section></main><footer><p>{prose(8, 40)}.</p></footer>""",
    "named": f"""<div id="cookieBanner"><p>{prose(7, 40)}.</p><button>Accept</button></div>
        <div class="site with-sidebar"><div class="top-menu">{NAV_LINKS_HTML}</div><div class="entry-content">
        {ARTICLE_HTML.format(f"<div class='ad-slot'>{prose(8, 15)}.</div>")}</div><div class="comment-list">{COMMENTS_HTML}</div>
        <div class="sidebar"><h3>About</h3><p>{prose(9, 60)}.</p></div></div>""",
    "unnamed": f"""<div class="a1">{NAV_LINKS_HTML}</div><div class="b2"><div class="c3">{ARTICLE_HTML.format("")}</div>
        <div class="d4">{NAV_LINKS_HTML}</div></div><div class="e5">© 2024 The Gazette. <a href="/">Imprint</a></div>""",
    "table": f"""<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML.format("")}<tr><td>All rights reserved.</table>""",
    "form": f"""<article>{ARTICLE_HTML.format("<form><p>Get our letter.</p><label>Mail</label><input></form>")}
        <div style="display: none"><p>{prose(7, 40)}.</p></div></article>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_synthetic_pages(spark))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <B>b</B>c\n\t d<p> e&nbsp;&amp;lt; &#x41;<br>f",
            ["a bc d", "e &lt; A", "f"],
        ),
        (
            "<title>t</title><script>x='</p>'</script>a<!-- <p>b --><STYLE>p{}</style> < c",
            ["a < c"],
        ),
        ("<div title='a > b' class=it's>a</span></li></div>b<p", ["a", "b"]),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<img hidden>f</p><script>never closed",
            ["aef"],
        ),
        (f"&#{'9' * 5000}; &#{'0' * 20}65;<!-- never closed", ["� A"]),
    ],
    ids=["references", "raw text", "stray tags", "hidden", "long numbers"],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert [text for text in DomForest([page]).texts if text] == blocks


def test_decode_finds_optimal_consistent_labeling():
    forest = DomForest(["<div><p>a</p><ul><li>b<li>c</ul>d</div>"])
    nodes = range(len(forest.parents))
    children = [
        [child for child in nodes[1:] if forest.parents[child] == node]
        for node in nodes
    ]
    valid_labelings = [
        labels
        for labels in product([False, True], repeat=len(nodes))
        if all(
            labels[node] == any(labels[child] for child in children[node])
            for node in nodes
            if children[node]
        )
    ]
    for log_odds in np.random.default_rng(0).normal(size=(200, len(nodes))):
        assert tuple(decode(forest, log_odds)) == max(valid_labelings, key=log_odds.dot)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert extract_pages(model, [LAYOUTS[layout]])[0].split("\n") == [
        TITLE,
        FIRST,
        SECOND,
        THIRD,
    ]


def test_extracts_main_text_from_held_out_synthetic_pages(model):
    pages = [SyntheticPage(seed) for seed in range(10**6, 10**6 + 200)]
    actual = {
        block
        for text in extract_pages(model, [page.html for page in pages])
        for block in text.split("\n")
    }
    expected = {block for page in pages for block in page.blocks}
    assert len(actual & expected) / len(actual | expected) > 0.93


def test_extracts_articles_from_sample_pages(model, small_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</h1>|</?p>|<br>", page.split("<article>")[1].split("</article>")[0]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", text)).split())
                    for text in blocks
                ),
            )
        )

    pages = sample(small_dir, "pages")["html"].to_pylist()
    assert extract_pages(model, pages) == [extract_article_text(page) for page in pages]


def test_edge_case_rows_and_empty_tables(spark, model):
    article = ARTICLE_HTML.format("")
    pages = [
        None,
        "",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        "<div>" * 20_000 + f"<article>{article}",
        "<" * 50_000 + "<a b='" * 9000,
    ]
    rows = [
        *enumerate(pages),
        (None, f"<article>{article}" + f"<p>{FIRST}" * 5000),
        (2, pages[2]),
    ]
    pages_df = documents(spark, rows, "page_id bigint, html string").withColumnRenamed(
        "score", "text"
    )
    result_df = extract_main_text(pages_df, model)
    actual = result_df.select("page_id", "text").collect()
    texts = dict(actual)
    assert len(actual) == len(rows)
    assert set(result_df.columns) == set(pages_df.columns) - {"html"}
    assert [texts[page_id] for page_id in range(4)] == [
        "",
        "",
        "",
        "\n".join([TITLE, FIRST, SECOND, THIRD]),
    ]
    assert texts[None].count("\n") == 5003
    assert extract_main_text(pages_df.limit(0), model).collect() == []
    assert extract_pages(
        train_extractor(generate_synthetic_pages(spark, 0)), [article]
    ) == [""]
