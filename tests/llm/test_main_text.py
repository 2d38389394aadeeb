"""Main text of web pages, made up for these tests."""

from __future__ import annotations

import random

from factorlens.llm import main_text
from factorlens.llm.main_text import extract_main_text, read_blocks

PAGES = "page_id long, url string, html string"


def words(seed: int, n: int = 30) -> str:
    return " ".join(random.Random(seed).choices("alder birch cedar elm fir hazel larch maple oak pine rowan yew".split(), k=n))


def site_page(i: int, article: int | None = None) -> str:
    """A page of a site that declares nothing: only repetition tells its template from its articles."""
    seed = i if article is None else article
    return (
        "<html><head><title>t</title></head><body><div class='x1'>Home <a href='/a'>News</a></div>"
        f"<div class='x2'><h2>{words(seed, 5)}</h2><p>{words(seed + 1000)}</p><p>{words(seed + 2000)}</p></div>"
        "<div class='x3'>All rights kept by the made-up site.</div></body></html>"
    )


def article_of(seed: int) -> str:
    return f"{words(seed, 5)} {words(seed + 1000)} {words(seed + 2000)}"


def test_parts_that_a_site_repeats_are_cut_and_copied_articles_stay(spark, monkeypatch):
    rows = [(i, f"http://www.site.example/{i}", site_page(i, article=0 if i % 3 == 0 else None)) for i in range(40)]
    rows += [(100, "https://other.example/", site_page(100)), (101, None, site_page(101))]
    pages = spark.createDataFrame(rows, PAGES)
    for limit in (main_text.BROADCAST_NODES, 0):  # with the template nodes sent to all tasks, and joined
        monkeypatch.setattr(main_text, "BROADCAST_NODES", limit)
        got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
        assert all(got[i] == article_of(0 if i % 3 == 0 else i) for i in range(40))
        # A single page can't show what its site repeats.
        whole = "Home News {} All rights kept by the made-up site."
        assert got[100] == whole.format(article_of(100)) and got[101] == whole.format(article_of(101))


def test_importance_equals_the_entropies(spark):
    from math import isclose, log

    html = "<div><p>same</p><p>{}</p></div>"
    rows = [("a.example", html.format(i) + "<div><p>x</p></div>" * (i % 2)) for i in range(20)]
    (node,) = main_text.node_importance(spark.createDataFrame(rows, "host string, html string")).collect()
    # 21 texts besides "x": "same" on 20 pages, "x" on 10, each other one on one; two layouts, 10 pages each.
    content = 1 - (log(20) + log(10)) / 22 / log(20)
    assert node.pages == 20
    assert isclose(node.importance, 0.1 * log(2) / log(20) + 0.9 * content)


def test_declared_furniture_and_markup_are_left_out():
    html = """<!DOCTYPE html><body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li>Menu<li>More</ul></nav>
    <div id="cookie-banner">Cookies?</div><main><article class="post"><header><h1>Title &amp; more</h1></header>
    <script>var t = "</p>";</script><style>p{}</style><p>One <b>bo</b>ld&nbsp;&#233;<br>line<p>Two
       <span class="adSlot">Buy</span> &lt;x&gt;<!-- no --><ul><li>first<li>second</ul>
    <form><input value="v">Send</form><section class="comments-list"><p>Great!</p></section></article></main>
    <aside>Side</aside><div role="contentinfo">Imprint</div><footer>&copy; me</footer>"""
    assert [t for _, t in read_blocks(html)] == ["Title & more", "One bold é line", "Two <x>", "first", "second"]


def test_odd_pages(spark):
    long = "<p>" + "word " * 400_000 + "</p>"
    rows = [(1, "http://a.example", None), (2, "", ""), (3, "nonsense", "plain text"), (3, "nonsense", "plain text"),
            (4, "http://a.example", "<div><p>open <i>never</i> closed"), (5, "http://b.example", long), (None, None, "</p></div><p")]
    pages = spark.createDataFrame(rows, PAGES).selectExpr("*", "'clash' AS text", "'kept' AS host", "1 AS cut", "2 AS row")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "url", "host", "cut", "row", "text", "n_chars"]
    texts = sorted((r.page_id or 0, r.text, r.n_chars, r.host) for r in got.collect())
    assert [t[:2] for t in texts if t[0] not in (0, 5)] == [
        (1, ""), (2, ""), (3, "plain text"), (3, "plain text"), (4, "open never closed")
    ]
    assert texts[-1][2] == 5 * 400_000 - 1 and {t[3] for t in texts} == {"kept"} and len(texts) == 7
    assert extract_main_text(spark.createDataFrame([], PAGES)).count() == 0
