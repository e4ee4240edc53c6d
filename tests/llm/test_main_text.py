import pytest

from slipway.llm.layouts import labelled_pages
from slipway.llm.main_text import MAIN, default_model, main_texts, node_states, read_tree

# Made up for the test: pages whose layouts differ from each other and from the training layouts.
BLOG = """<!doctype html><html><head><title>Tides</title><style>.a>b{x:"</p>"}</style></head><body class="home blog">
<div id="cookie-banner"><p>We use cookies to make this site better. Please read our policy.</p><button>Accept</button></div>
<div class="topMenu"><a href="/">Home</a> <a href="/boats">Boats</a> <a href="/about">About us</a></div>
<div id="content"><h1>Tides &amp; moorings</h1><p>Spring tides are   higher than
neap&nbsp;tides, as every <a href="/s">sailor</a> knows.</p><p>Yes.<p>Lines need slack; fenders need height.<br>Both need care.
<div class="advertisement"><p>Buy the best ropes in town, today only at half the price!</p></div>
<ul><li>Check the lines</li><li>Check the fenders</li></ul></div>
<div id="comments"><h3>2 comments</h3><div class="comment"><p>What a helpful piece, I had never thought of the moon before. Thank you so much.</p></div>
<div class="comment"><p>I disagree with all of it, and I have been sailing for forty years.</p></div></div>
<aside><h3>Related</h3><ul><li><a href=1>Ten knots</a></li><li><a href=2>Old harbours</a></li></ul></aside>
<script>if (a < b) document.write("<p>no</p>")</script>
<footer><p>&copy; 2020 The Tide Blog. All rights reserved.</p></footer></body></html>"""
BLOG_TEXT = "Tides & moorings|Spring tides are higher than neap tides, as every sailor knows.|Yes.|Lines need slack; fenders need height. Both need care.|Check the lines|Check the fenders"

NEWS = """<body><header class="masthead"><a href=/>The Harbour News</a></header><main><section class="story"><h2>Pier reopens</h2>
<p>The old pier opened again on Sunday after two years of repairs.</p><p>Crowds came.</p></section>
<form action=/s><label>Your email</label><input name=e><button>Subscribe</button></form></main>
<div class="sidebar"><p>Weather today: sunny with light wind from the west, and no rain at all.</p></div><div class="footer">Contact us | Imprint"""
NEWS_TEXT = "Pier reopens|The old pier opened again on Sunday after two years of repairs.|Crowds came."

CASES = [(BLOG, BLOG_TEXT), (NEWS, NEWS_TEXT), (None, ""), ("", ""), ("<", None), ("<p", ""), ("<!-- <p>a</p>", ""), (BLOG, BLOG_TEXT)]


def test_the_article_alone_is_extracted(spark):
    rows = [(i, f"u{i}", html, 5, "clash") for i, (html, _) in enumerate(CASES)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int, text string")).collect()
    for r in found:
        want = CASES[r.page_id][1]
        assert r.url == f"u{r.page_id}" and r.n_chars == len(r.text)
        assert want is None or r.text == want.replace("|", "\n\n")
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_texts_of_new_layouts_are_told_apart():
    model, right, total = default_model(), 0, 0
    for page in labelled_pages(200, seed=2):
        tree = read_tree(page)
        for text, state, chance in zip(tree.texts, node_states(tree), model.chances(tree)):
            if text:
                right, total = right + ((chance >= 0.5) == (state == MAIN)), total + 1
    assert right / total > 0.98


def test_messages_give_the_exact_chances():
    """Against the sum over all ways to give each node a state."""
    from itertools import product

    model = default_model()
    tree = read_tree("<div class=menu>Home</div><article><p>One two.</p>three</article>")
    n, sums, total = len(tree.parents), [0.0] * len(tree.parents), 0.0
    for states in product(range(3), repeat=n - 1):
        states, weight = (1, *states), 1.0
        for i in range(n):
            for f in tree.features[i]:
                weight *= model.looks.get(f, (1, 1, 1))[states[i]]
            if i:
                weight *= model.follows[states[tree.parents[i]]][states[i]]
        total += weight
        sums = [s + weight * (state == MAIN) for s, state in zip(sums, states)]
    assert model.chances(tree) == pytest.approx([s / total for s in sums], abs=1e-9)


@pytest.mark.parametrize("html", ["<div>" * 20_000 + "deep", "<p>" * 20_000 + "x", "<a b='" * 5_000, "<li>a" * 20_000, "a " * 500_000, "</div>" * 50_000, "<!--" * 20_000])
def test_odd_pages_end(html):
    assert isinstance(default_model().extract(html), str)
