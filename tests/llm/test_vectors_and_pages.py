"""Vector search against brute force, and page rules on small built pages."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltaic.llm import vector_search
from voltaic.llm.html_text import extract_main_text, main_text
from voltaic.llm.vector_search import nearest_vectors


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.standard_normal((300, 24)), 1)
    vectors[50:80] = vectors[0]  # ties
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    odd = [(900, None), (1000, [float("nan")] * 24), (1100, [None] * 24), (1200, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 100 == 0, k=7).collect()
    whole = np.floor(1024 * vectors).astype(int)
    wanted = []
    for q in (0, 100, 200):
        score = whole @ whole[q]
        order = [n for n in np.lexsort((np.arange(300), -score)) if n != q][:7]
        wanted += [(q, rank + 1, n, score[n]) for rank, n in enumerate(order)]
    assert sorted(tuple(r) for r in found) == sorted(wanted)
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_queries_are_not_broadcast(spark, monkeypatch):
    # Few queries and many blocks: their copies together are large, however small they look.
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 20)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 3)
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1000, 8))
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 100 == 0, k=3)
    rows = found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    whole = np.floor(1024 * vectors).astype(int)
    best = {q: [n for n in np.lexsort((np.arange(1000), -(whole @ whole[q]))) if n != q][:3] for q in range(0, 1000, 100)}
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in rows} == {
        (q, rank + 1): n for q, ids in best.items() for rank, n in enumerate(ids)}


LONG = "This is the text of the story, and it is long enough to be judged by itself with all of the words that are in it " * 2


def test_article_alone_is_kept():
    page = f"""<html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
      <nav><a href=/>Home</a></nav><div class="ad">Buy</div><article><h1>A &amp; B</h1><p><b>One <i>two</i><br><p>Three
      <aside>no</aside><form>no</form><p>Short.<section id=comments><p>no</section></article><footer>&copy; x</footer>"""
    assert main_text(page) == "A & B\nOne two\nThree\nShort."


def test_short_blocks_follow_their_neighbours():
    page = (f"<div><a href=/>one</a> <a href=/>two</a></div><p>Menu of the day</p><div><a href=/>three</a></div>"
            f"<h2>Title</h2><p>{LONG}</p><p>Short.</p><p>{LONG}</p>")
    text = main_text(page).split("\n")
    assert "Short." in text and len(text) >= 3 and "Menu of the day" not in text


@pytest.mark.parametrize("page, text", [
    (f'<div class="site has-sidebar"><article><p>{LONG}</p></article><div class="sidebar">Top ten</div></div>', LONG),
    (f'<div class="page sidebar-right"><p>{LONG}</p><div class="comments"><p>{LONG * 3}</p></div></div>', LONG),
    (f'<form action="/"><div><p>{LONG}</p></div></form>', LONG),
    (f'<article><p>{LONG}</p><p><a href="/">The whole report</a></p><p>{LONG}</p></article>', f"{LONG}\nThe whole report\n{LONG}"),
    (f'<article><p>{LONG}</p><p class="share-price">Up 3 %</p></article>', f"{LONG}\nUp 3 %"),
    (f'<p>Take the <span class="menu-item">soup</span> and <button>press</button> on. {LONG}</p>',
     f"Take the soup and press on. {LONG}"),
    (f'<p>Before<script>x</script> and after. {LONG}</p>', f"Before and after. {LONG}"),
    (f'<article><p>Read on</p></article><div><h1>Title</h1><p>{LONG}</p></div>', f"Title\n{LONG}"),
    ("<div>Closed today.</div>", "Closed today."),
    (f'<main><h1>Title</h1><article><p>{LONG}</p></article><section id="comments"><article><p>{LONG}</p></article></section>'
     f'</main><div>Made with care</div>', f"Title\n{LONG}"),
    ('<div class="ad">Buy this now</div><article><p>Gone.</p></article>', "Gone."),
    (f'<nav><p>{LONG}</p></nav><ul><li><a href="/">one</a></li></ul>', ""),
])
def test_common_page_forms(page, text):
    assert main_text(f"<html><head><title>T</title></head><body>{page}</body></html>") == text.replace("  ", " ").replace(" \n", "\n").strip()


def test_odd_pages(spark, no_docs):
    rows = [(1, None, "u"), (2, "", None), (3, "<p", "u"), (4, "<article><p>" + "a &lt; b " * 9000, "u")]
    found = {r.page_id: r for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, html string, url string")).collect()}
    assert found[1].text == found[2].text == "" and found[4].n_chars == 9000 * 6 - 1
    assert extract_main_text(no_docs.withColumn("html", F.lit("x"))).count() == 0
