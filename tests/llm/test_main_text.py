"""Main text of made-up pages in several layouts."""

import pytest

from socialtext.llm.example_pages import EXAMPLE_PAGES
from socialtext.llm.main_text import default_weights, main_text, page_texts

LAYOUTS = {
    "article in a page with everything around it": (
        """<html><head><title>T</title><style>p{}</style></head><body class="home has-sidebar">
<div id="cookie-notice">We use cookies</div><header class="site-header"><h1>Site</h1></header><nav><a href=/>x</a></nav>
<div class="page sidebar"><article><header><h1>Title</h1></header><p>First   part
of text.</p><div class="ad-slot">Buy now</div><p>Second &amp; last, 3 &lt; 4 &amp;amp; so on.<br>New line</p>
<form><label>Mail</label><input></form><script>var a = "</p>";</script></article><aside>Popular</aside></div>
<section id="comments"><article class="comment"><p>Nice text, I liked it a lot.</p></article></section>
<footer>(c)</footer></body></html>""",
        "Title\nFirst part of text.\nSecond & last, 3 < 4 &amp; so on.\nNew line"),
    "plain blocks between menus": (
        """<div><a href=1>One</a><a href=2>Two</a><a href=3>Three</a></div><h1>Head line</h1>
<p>Some words that tell a story to whoever reads them.</p><p>And an end.</p><div><a href=4>Four</a></div>""",
        "Head line\nSome words that tell a story to whoever reads them.\nAnd an end."),
    "a form around the whole page": ("<form id=f><div class=menu><a href=/>m</a></div><article><p>Von.</p></form>", "Von."),
    "an article whose classes speak of comments": (
        """<article class="post has-comments comments-open"><h1>Title</h1><p>All of the text.</p>
<div class="post-comments"><p>Nice text.</p></div><article class="comment"><p>I agree.</p></article></article>""",
        "Title\nAll of the text."),
    "parts of an article named after their subject": (
        """<article><h2 id="how-to-search">How to search</h2><p id="market-share">Half of the market.</p>
<div class="ad-slot no-print">Buy now</div><h2 id="cookies">Cookies</h2><div id="related-work">Others tried it too.</div>
<section id="discussion"><p>What the numbers mean.</p></section><section id="comments"><p>Nice.</p></section></article>""",
        "How to search\nHalf of the market.\nCookies\nOthers tried it too.\nWhat the numbers mean."),
    "only comments": ("<article class=comment><p>One of us.</p></article><article class=comment><p>And me.</p></article>",
                      "One of us.\nAnd me."),
    "no tags": ("just text", "just text"),
    "broken": ("<p>a<b>b</i><p>c</div>&bogus; &#0;d", "ab\nc&bogus; �d"),
    "no text": ("<html><body><script>x</script></body></html>", ""),
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_layouts(name):
    html, text = LAYOUTS[name]
    assert main_text(html, default_weights()) == text


@pytest.mark.parametrize("html,text", EXAMPLE_PAGES)
def test_labelled_pages_are_recovered(html, text):
    assert main_text(html, default_weights()) == text


def test_words_score_above_tags():
    assert all(v >= 0 if "word" in k[1] else v <= 0 for k, v in default_weights().items())


def test_page_texts(spark, tmp_path):
    """Null, empty, repeated, deeply nested and very long pages."""
    long = "<article>" + "<p>word word</p>" * 50_000 + "</article>"
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p>é 𝄞</p>"), (3, "u", "<p>é 𝄞</p>"), (None, "u", long),
            (5, "u", "<div>" * 5_000 + "deep" + "</div>" * 5_000)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = sorted(((r.page_id or 0, r.n_chars) for r in page_texts(spark, str(tmp_path)).collect()))
    assert got == [(0, 50_000 * 10 - 1), (1, 0), (2, 0), (3, 3), (3, 3), (5, 4)]
