"""Page extraction and vector search, on small rows made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from logtable.llm import page_templates, vector_search


def test_articles_come_without_what_surrounds_them(spark):
    page = ('<html><head><title>T{0}</title><script>x("</p>")</script></head><body><div class="top-menu"><a href="/">Home</a></div>'
            '<div id="content"><h1>Head {0}</h1><p>One &amp; <b>two</b>{0}<br>next\n line<p>last</div><ul><li><a>more {0}</a></ul>'
            '<div class="comments"><p>first!</p></div><footer>&copy; us</footer>')
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(4)]
    rows += [(4, None, None), (5, "http://b.example/", "<main>only<nav>no</nav> this</main> not this"), (6, "x", "plain < text")]
    found = {r["page_id"]: r for r in page_templates.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(4):
        assert found[i]["text"] == f"Head {i} One & two{i} next line last"
    assert [found[i]["text"] for i in (4, 5, 6)] == ["", "only this", "plain < text"]
    assert all(r["n_chars"] == len(r["text"]) for r in found.values()) and len(found) == 7


def test_names_of_the_page_and_the_article_exclude_nothing(spark):
    shapes = ['<html class="has-header"><body class="no-sidebar"><article class="post type-post tag-politics"><p>{0}</p></article>{1}',
              '<body class="no-sidebar"><div class="post tag-politics"><p>{0}</p></div>{1}',
              '<body><div id="page" class="has-sidebar"><div class="text"><p>{0}</p></div>{1}</div>',
              '<body class="search"><main class="widget"><p>{0}</p>{1}</main>']
    side = '<div class="sidebar"><p>Seen {0}</p></div><div id="comments"><p>Nice {0}</p></div>'
    rows = [(10 * host + i, f"http://h{host}.example/{i}", shape.format(f"The council of town {i} met again", side.format(i)))
            for host, shape in enumerate(shapes) for i in range(1 if host == 3 else 4)]
    found = page_templates.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"The council of town {i % 10} met again" for i, _, _ in rows}


def test_text_that_a_host_repeats_is_left_out(spark):
    shape = '<body><div class="x7"><p>We keep small files on your device to count visits.</p></div><div class="x8"><p>{0}</p><p>Back to {0}</p></div>'
    rows = [(i, f"http://a.example/{i}", shape.format(f"Town {i}")) for i in range(5)]
    rows += [(10 + i, f"http://b.example/?from={i}", shape.format("One article")) for i in range(4)]  # copies are no template
    found = {r["page_id"]: r["text"] for r in page_templates.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(5)] == [f"Town {i} Back to Town {i}" for i in range(5)]
    assert all("One article Back to One article" in found[10 + i] for i in range(4))


def test_text_after_the_last_tag_is_kept():
    pages = {"if a < b then c > d": "if a < b then c > d", "<p>one</p><p>1 < 2, the end": "one 1 < 2, the end",
             "<p>x < y and <a href='/cut": "x < y and", "<p>last</": "last", "a <": "a <"}
    assert {page: " ".join(text for _, text, *_ in page_templates.blocks(page)) for page in pages} == pages


def test_recall_against_all_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 16))
    vectors[50:90] = vectors[40]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (620, [0.0] * 16), (640, [float("nan")] * 16), (660, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest(df, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
        assert np.isclose(r["score"], vectors[r["query_id"]] @ vectors[r["vec_id"]])
    hits = 0
    for q in range(0, 600, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(found[q]) & set(np.argsort(-scores, kind="stable")[:10].tolist()))
    assert set(found) == set(range(0, 600, 20)) and hits >= 0.9 * 300
    assert vector_search.nearest(df.filter("vec_id >= 600"), F.lit(True)).count() == 0


def test_every_query_finds_enough_vectors(spark, monkeypatch):
    rng = np.random.default_rng(5)
    for n, longest, block in ((15, 1, 20_000), (200, 1000, 30)):
        monkeypatch.setattr(vector_search, "BLOCK", block)
        monkeypatch.setattr(vector_search, "EXACT_BLOCK", block)
        vectors = rng.normal(size=(n, 16))
        vectors[0] *= longest
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        found = vector_search.nearest(df, F.lit(True), k=20).groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).collect()
        assert [r["n"] for r in found] == [min(20, n - 1)] * n


def test_recall_where_queries_are_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 50)
    vectors = np.random.default_rng(6).normal(size=(400, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest(df, F.lit(True), k=5).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert sum(len(found[i] & set(np.argsort(-scores[i])[:5].tolist())) for i in range(400)) >= 0.9 * 2000


def test_a_growing_table_is_compared_in_ever_smaller_part(spark):
    rng, shares = np.random.default_rng(8), []
    for topics in (40, 640):  # 25 vectors each
        vectors = np.repeat(rng.normal(size=(topics, 32)), 25, axis=0) + 0.25 * rng.normal(size=(25 * topics, 32))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        cells = vector_search.fitted(df.withColumnRenamed("embedding", "v"), 10, 0.97)
        queries = np.arange(0, len(vectors), 20)
        met = sum((table.visited(vectors[queries], cells.visits)[:, :, None] == table.of(vectors)).sum() for table in cells.tables)
        shares.append(met / len(queries) / len(vectors))
        found = {}
        for r in vector_search.nearest(df, F.col("vec_id") % 20 == 0, k=10).collect():
            found.setdefault(r["query_id"], set()).add(r["vec_id"])
        scores = vectors[queries] @ vectors.T
        scores[np.arange(len(queries)), queries] = -np.inf
        first = np.argsort(-scores, axis=1)[:, :10]
        assert sum(len(found[q] & set(row)) for q, row in zip(queries.tolist(), first.tolist())) >= 0.9 * first.size
    assert shares[1] < 0.5 * shares[0] and shares[1] < 0.2
