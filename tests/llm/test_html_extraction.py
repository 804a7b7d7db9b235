"""Test that the block labeller extracts article text from unseen pages. All pages are synthetic."""

import html
import random
import re

import numpy as np
import pytest

from holdfast.llm import queries
from holdfast.llm.html_blocks import Page
from holdfast.llm.html_extraction import (
    extract_main_text,
    fit_block_labeller,
    extract_main_text_batch,
)
from holdfast.llm.lstm import BiLstm
from tests.llm.support import collect_by_key, prose, table

# KEEP<n> and DROP<n> expand to n words of article text and boilerplate, LINKS to a few links.
LAYOUTS = {
    "semantic": """<header><h1><a href="/">DROP2</a></h1><nav>LINKS</nav></header><main><article>
        <header><h1>KEEP6</h1></header><p>KEEP60<p>KEEP3<aside>DROP40</aside><h2>KEEP4</h2>
        <ul><li>KEEP5<li>KEEP9</ul><p>KEEP20 <a href="x">KEEP3</a> KEEP9</article>
        <section id="comments"><article><p>DROP90</p></article><article><p>DROP70</article>
        </section></main><footer><p>DROP30</footer>""",
    "named": """<body class="has-sidebar"><div id="cookieBar">DROP25<button>DROP1</button></div>
        <div class="top-menu">LINKS</div><div id="wrapper"><div class="entry tag-ads">
        <h2>KEEP5</h2><div>KEEP40</div><div class="ad-slot"><p>DROP30</p></div><div>KEEP70</div>
        <form><label>DROP6</label></form></div><div class="comment"><p>DROP80</p></div>
        <div class="sidebar"><p>DROP60</p></div></div><div class="site-footer">DROP12</div>""",
    "meaningless names": """<div class="x1">LINKS</div><div id="k9">DROP12</div><div class="e3ad">
        <h1>KEEP7</h1><p>KEEP80</p><p>KEEP2</p><p>KEEP50</p></div><div class="z3"><h3>DROP2</h3>
        <div><div>DROP2</div><p>DROP40</p></div><div><div>DROP2</div><p>DROP55</p></div></div>
        <div class="w7">DROP14 LINKS</div>""",
    "table": """<table><tr><td colspan=2>LINKS<tr><td>LINKS<td><h1>KEEP5</h1><p>KEEP70<p>KEEP45
        <tr><td colspan=2>DROP8</table>""",
    "no container": "<nav>LINKS</nav><h1>KEEP4</h1><p>KEEP30<p>KEEP45<footer>DROP20</footer>",
    "short article": "<nav>LINKS</nav><article><p>KEEP3</p></article><aside><p>DROP120</p></aside>",
    "plain text": "KEEP25",
    "no article": "<nav>LINKS</nav><footer>DROP15</footer>",
}


def render_layout(layout, rng):
    article_parts = []

    def expand(match):
        text = prose(rng, int(match[2])) + "." * (int(match[2]) > 10)
        article_parts.extend([text] * (match[1] == "KEEP"))
        return text

    page = re.sub(
        r"(KEEP|DROP)(\d+)",
        expand,
        layout.replace("LINKS", '<a href="/">DROP1</a> ' * 5),
    )
    return page, " ".join(article_parts)


@pytest.fixture(scope="module")
def labeller(spark, tiny_source):
    return fit_block_labeller(queries.read_table(spark, tiny_source, "pages"))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<P>a<B>b</b>\n c<br>d<p>&lt;e&gt;&nbsp;&amp;amp;&#x1F600;",
            ["ab c d", "<e> &amp;😀"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</SCRIPT>a<!-- <p>y -->b<style>p{}",
            ["ab"],
        ),
        (
            "<div title='a > b' id=x>1 < 2</div></span></div>3<svg/>4<svg>5",
            ["1 < 2", "345"],
        ),
        (
            "a<span hidden>x<span>y</span>z</span>b<p style='display: none'>x</p>c",
            ["ab", "c"],
        ),
        (
            "<!DOCTYPE html><?xml?>a&#" + "9" * 5000 + ";<div class='never closed",
            ["a�"],
        ),
    ],
    ids=range(5),
)
def test_parses_blocks_from_malformed_html(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(16)
    model = BiLstm(5, rng, width=4, memory=3)
    lengths = np.array([3, 0, 1, 5])
    model.weights = {
        name: rng.standard_normal(w.shape) for name, w in model.weights.items()
    }
    inputs = rng.standard_normal((9, 5))
    labels = rng.integers(2, size=9)

    def perturbed_loss(name, delta):
        model.weights[name] += delta
        logits = model.logits(inputs, lengths)
        model.weights[name] -= delta
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in model.gradients(inputs, labels, lengths).items():
        delta = 1e-6 * rng.standard_normal(gradient.shape)
        central_difference = (
            perturbed_loss(name, delta) - perturbed_loss(name, -delta)
        ) / 2
        assert np.sum(gradient * delta) == pytest.approx(central_difference, rel=1e-4)


def test_lstm_context_is_bidirectional_and_isolated_per_sequence():
    rng = np.random.default_rng(17)
    model = BiLstm(5, rng)
    lengths = np.array([3, 4])
    inputs = rng.standard_normal((7, 5))
    for row in (3, 6):
        perturbed = model.logits(inputs + 2 * (np.arange(7) == row)[:, None], lengths)
        assert (perturbed != model.logits(inputs, lengths)).tolist() == [False] * 3 + [
            True
        ] * 4


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_articles_from_handwritten_layouts(labeller, name):
    rng = random.Random(18)
    pages, articles = zip(*(render_layout(LAYOUTS[name], rng) for _ in range(20)))
    assert extract_main_text_batch(pages, labeller) == list(articles)


def test_extract_main_text_handles_edge_case_rows(frame, labeller):
    layout = f"<nav>LINKS</nav><article>{'<p>KEEP12' * 8000}</article>"
    long_page, article = render_layout(layout, random.Random(19))
    expected = {
        None: "",
        "": "",
        "<html><body> </body>": "",
        "<div>" * 50_000: "",
        long_page: article,
    }
    rows = [(page_id, page, 1) for page_id, page in enumerate([*expected, *expected])]
    pages = frame(rows, "page_id long, html string, text int")
    actual = extract_main_text(pages, labeller).collect()
    assert len(actual) == len(rows) and all(
        row.text == expected[row.html] for row in actual
    )


def test_extracts_articles_from_sample_pages(spark, large_source):
    actual = collect_by_key(queries.page_texts(spark, large_source), "page_id")
    for page in table(large_source, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert list(actual[page["page_id"]].values())[1:] == [
            page["url"],
            text,
            len(text),
        ]
