"""Connected components of small made-up graphs."""

from __future__ import annotations

from loomstat.operators.components import components


def test_components_of_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(20, 60)] + [(3, 3), (60, 59), (1, 2), (2, 1)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 100 for k in range(100, 141)}, **{k: 7 for k in (7, *range(20, 61))}, 1: 1, 2: 1}
