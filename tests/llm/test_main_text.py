"""Main text extraction on pages made up for the tests."""

import math
from itertools import product

import pytest

from lendscore.llm import main_text
from lendscore.llm.layouts import made_up_page
from lendscore.llm.page_tree import PageTree, main_blocks

SCHEMA = "page_id long, url string, html string, text string, features int"
P1 = "The county opened its new bridge on Monday, after four years of work and two delays."
P2 = "Traffic had used the old crossing since 1931; it will be taken down next spring."
PAGES = {
    "semantic": (
        f"<nav><a href=/>Home</a> <a href=/n>News</a></nav><article><h1>Bridge &amp; road</h1><p>{P1}<p>{P2}</article><footer>&copy; Us</footer>",
        f"Bridge & road {P1} {P2}",
    ),
    "plain elements": (
        '<div id="header"><a href="/">Daily</a></div><div class="sidebar"><ul><li><a href=x>Weather</a><li><a href=y>Sport</a></ul></div>'
        f'<div class="post-content"><h2>Bridge</h2><p>{P1}</p><p>{P2}</p><div class="ads">Buy <b>now</b>!</div></div>'
        '<div class="comments"><p>Great news, I have waited for this for years.</p><p>Too dear.</p></div><div class="footer">Imprint</div>',
        f"Bridge {P1} {P2}",
    ),
    "notices, scripts and forms": (
        '<div class="cookie-notice">We use cookies to make this site work.</div><main><script>if (a < b) document.write("</p>")</script>'
        f"<p>{P1[:20]}<i>{P1[20:]}</i></p><style>p {{}}</style><form><label>Mail</label><input></form><p>\n {P2}\t </p></main>",
        f"{P1} {P2}",
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(k, name, html, "clash", 1) for k, (name, (html, _)) in enumerate(PAGES.items())]
    rows += [(10, None, None, None, None), (11, "empty", "", None, None), (12, "no text", "<p> </p><!-- x", None, None), rows[0]]
    rows += [(13, "long", f"<article>{f'<p>{P1}</p>' * 9000}</article>", None, None)]
    rows += [(100 + k, "unseen", made_up_page(10_000 + k), None, None) for k in range(200)]
    return sorted(map(tuple, main_text.main_texts(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)


def test_known_pages(extracted):
    texts = {url: text for _, url, text, _ in extracted}
    for name, (_, text) in PAGES.items():
        assert texts[name] == text
    assert texts["empty"] == texts["no text"] == texts[None] == ""
    assert texts["long"] == " ".join([P1] * 9000)
    assert all(n == len(text) for *_, text, n in extracted)
    assert len(extracted) == len(PAGES) + 205


def test_unseen_layouts(extracted):
    """Most layouts that the model hasn't seen come out exactly; they hold over 85 % of all main text."""
    right = wrong = 0
    for page_id, url, text, _ in extracted:
        if url == "unseen":
            tree = PageTree(made_up_page(10_000 + page_id - 100))
            truth = " ".join(t for t, y in zip(tree.texts, main_text.node_labels(tree)) if t and y)
            right, wrong = right + len(truth) * (truth == text), wrong + len(truth) * (truth != text)
    assert right > 0.85 * (right + wrong)


def test_choice_is_the_likeliest_without_contradictions():
    parents, scores = [-1, 0, 1, 1, 0, 4, 4], [0.2, -1.0, 0.7, 0.6, 0.5, -0.3, -2.0]
    options = [k for k in product([False, True], repeat=7) if k[0] and all(k[parents[i]] or not k[i] for i in range(1, 7))]
    best = max(options, key=lambda k: math.fsum(s for s, on in zip(scores, k) if on))
    assert main_blocks(parents, scores) == list(best)


def test_no_pages(spark):
    assert main_text.main_texts(spark.createDataFrame([], SCHEMA)).count() == 0
