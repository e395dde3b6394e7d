"""Neighbour search against exhaustive search, and dated URL lists, on small made-up tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from loomstat.llm.neighbours import nearest_neighbours
from loomstat.llm.url_lists import listed_captures


def test_neighbours_reach_nine_tenths_of_exhaustive_search(spark):
    vectors = np.random.default_rng(4).standard_normal((3000, 32)) * np.random.default_rng(5).uniform(0.5, 2, (3000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, [1.0] * 32), (5000, None), (5020, [0.0] * 32), (5040, [float("nan")] * 32), (5060, [None] * 32), (5080, [1.0]), rows[1]]
    found = nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, block_rows=1000, query_rows=64).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for q in range(0, 3000, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:20].tolist()) & {i for i, _ in got[q]})
        assert len(got[q]) == 20 and all(abs(scores[i] - s) < 1e-9 for i, s in got[q])
        assert [s for _, s in got[q]] == sorted((s for _, s in got[q]), reverse=True)
    assert set(got) == set(range(0, 3000, 20)) and hits >= 0.9 * 20 * 150


def test_few_or_no_vectors(spark):
    three = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<float>")
    assert [(r["rank"], r["vec_id"]) for r in nearest_neighbours(three, F.col("vec_id") == 0).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert nearest_neighbours(three.limit(0), F.lit(True)).count() == 0


def test_lists_count_at_fetch_time(spark):
    day = lambda n: dt.datetime(2025, 6, n)
    entries = [("Bad.example", day(3), True), ("bad.example", day(6), False), ("bad.example", day(9), True), ("ok.example/ads/", day(1), True), (None, day(1), True), ("x.example", None, True)]
    urls = [(1, "http://www.bad.example/a?q", day(2)), (2, "http://WWW.bad.example:80/a?q", day(3)), (3, "https://bad.example", day(6)), (4, "bad.example/#x", day(12)),
            (5, "http://ok.example/ads/1.html", day(2)), (6, "http://ok.example/adsense", day(2)), (7, "http://notbad.example/", day(4)), (8, None, day(4)), (9, "http://bad.example", None), (2, "http://WWW.bad.example:80/a?q", day(3))]
    found = listed_captures(spark.createDataFrame(urls, "page_id long, url string, fetched_at timestamp"), spark.createDataFrame(entries, "pattern string, at timestamp, listed boolean"))
    rows = found.collect()
    assert len(rows) == 9 and {r["page_id"]: r["pattern"] for r in rows if r["blocked"]} == {2: "bad.example", 4: "bad.example", 5: "ok.example/ads"}
