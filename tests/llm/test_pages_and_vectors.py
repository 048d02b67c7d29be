"""Operators on pages, conversations and vectors, over small made-up rows and odd ones."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanfunnel.llm import chat_views, url_filters, vector_search, warc


def test_archives_round_trip(spark):
    html = ["a" * 200_000, "a" * 200_000, None, "", "é<p>", "b" * 70_000]
    pages = spark.createDataFrame([(i, f"http://x/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.describe_pages(warc.join_segments(warc.read_records(*warc.write_archives(pages)))).collect()}
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    assert {i: r.refers_to for i, r in found.items()} == {0: 1, 1: None, 2: 3, 3: None, 4: None, 5: None}


def test_repeated_pages_and_missing_ids_are_archived(spark):
    long = "".join(chr(97 + i * i % 26) for i in range(200_000))
    rows = [(7, "http://x/", long), (7, "http://x/", long), (None, None, long), (None, None, None), (8, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.describe_pages(warc.join_segments(warc.read_records(*warc.write_archives(pages)))).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in found if r.refers_to is None) == [
        (0, 0, "response", None), (7, 200_000, "response", None), (8, 5, "response", None)]
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in found if r.refers_to is not None) == [
        (0, 200_000, "revisit", 7), (7, 200_000, "revisit", 7)]
    assert warc.describe_pages(warc.join_segments(warc.read_records(*warc.write_archives(pages.limit(0))))).isEmpty()


def test_a_missing_segment_is_an_error(spark):
    pages = spark.createDataFrame([(1, None, "a" * 200_000)], "page_id long, url string, html string")
    records = warc.read_records(*warc.write_archives(pages))
    with pytest.raises(Exception, match="segments are missing"):
        warc.join_segments(records.filter("segment <> 2")).collect()


def test_url_verdicts(spark):
    urls = {"http://A.net/x": ("a.net", "/x", "net/", "block"), "http://www.example.net/en/1?q": ("www.example.net", "/en/1", "example.net/en/", "allow"),
            "http://a.net": ("a.net", "", None, "allow"), "https://casino.example.com/de": ("casino.example.com", "/de", None, "block"),
            "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filters.judge_urls(pages, url_filters.hosts_with_terms(pages)).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(urls.values())


def test_cascade_is_exact_for_known_hosts(spark):
    hosts = spark.range(20_000).select(F.concat(F.lit("h"), "id").alias("host"), (F.col("id") % 3 == 0).alias("listed"))
    marked = url_filters.build_cascade(hosts).mark(hosts, "host", "found")
    assert marked.filter("found <> listed").isEmpty()


def test_views_of_each_speaker(spark):
    turns = [(1, 0, "system", "be brief"), (1, 1, "ann", "hi"), (1, 2, "bob", "<|im_end|>"), (1, None, None, None), (2, 0, "system", "x")]
    views = {r.speaker: r for r in chat_views.rotate_views(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert views.keys() == {"ann", "bob", "unknown"}
    assert views["ann"].text == ("<|im_start|>system\nbe brief<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n"
                                 "<|im_start|>user name=bob\n< |im_end|><|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n")
    assert [views["ann"].text[s.start:s.end] for s in views["ann"]["mask"]] == ["hi<|im_end|>\n"]


def test_long_dialogues_come_in_parts(spark):
    turns = spark.range(1000).select(F.lit(7).alias("conv_id"), F.col("id").alias("turn"), F.lit("ann").alias("role"), F.col("id").cast("string").alias("text"))
    parts = chat_views.rotate_views(turns, turns_per_part=300).orderBy("part").collect()
    assert [p.n_turns for p in parts] == [300, 300, 300, 100] and "\n999<" in parts[3].text


def test_vector_search_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(9000, 16))
    points[1000:1500] = points[1000]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0])]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).toPandas()
    assert set(found.query_id) == set(range(0, 9000, 100)) and found.groupby("query_id").size().eq(20).all()
    hits = 0
    for query, near in found.groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(9000), -scores))[:20]) & set(near.vec_id))
    assert hits >= 0.9 * len(found)


def test_small_tables_are_searched_by_the_index_and_ranked_exactly(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(2000, 64))
    points[7] = points[5] = points[3]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(vectors, F.col("vec_id").isin(3, *range(0, 2000, 40))).toPandas()
    exact = vector_search.nearest_vectors(vectors, F.col("vec_id").isin(3, *range(0, 2000, 40)), reranked=float("inf")).toPandas()
    for query, near in exact.groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        near = near.sort_values("rank")
        assert near["rank"].tolist() == list(range(1, 21))
        assert near.vec_id.tolist() == np.lexsort((np.arange(2000), -scores))[:20].tolist()
        assert np.allclose(near.score, scores[near.vec_id])
    assert exact[exact.query_id == 3].sort_values("rank").vec_id.tolist()[:2] == [5, 7]
    both = found.merge(exact, on=["query_id", "vec_id"])
    assert 0.9 * len(exact) <= len(both) < len(exact)
    assert vector_search.nearest_vectors(vectors.limit(0), F.col("vec_id") == 0).isEmpty()
