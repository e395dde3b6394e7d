"""CSV export parsing and the classifier report."""

from __future__ import annotations


def _lines(spark, texts):
    return spark.createDataFrame([(i, "f.csv", i + 1, t) for i, t in enumerate(texts)],
                                 "line_id bigint, file_name string, line_no int, text string")


def test_drift_runs_from_same_to_no_common_values(spark):
    from loomstat.operators.features import value_drift
    base = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "v string")
    new = spark.createDataFrame([("same", v) for v in ("a", "a", "b", None)] + [("other", "A"), ("half", "a"), ("half", None)], "f string, v string")
    got = {r.f: (r.n_rows, r.n_unseen, r.drift) for r in value_drift(new, "f", base, ["v"]).collect()}
    assert got == {"same": (4, 0, 0.0), "other": (1, 1, 1.0), "half": (2, 0, 0.25)}
