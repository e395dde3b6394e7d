"""Small cases of categorical coding, one-hot blocks, slot indexing and class codes."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from loomstat.operators import features as feat


def _values(spark, values, name="c"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"k bigint, {name} string")


def test_codes_by_count_then_text(spark):
    df = _values(spark, ["z", "z", "z", "b", "b", "a", "a", "c"])
    table, codes = feat.fit_string_index(df, ["c"])
    assert codes.labels == [["z", "a", "b", "c"]]
    assert {r.value: r.code for r in table.collect()} == {"z": 0.0, "a": 1.0, "b": 2.0, "c": 3.0}


def test_numbers_are_coded_by_their_text(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 10.0)], "k bigint, c double")
    _, codes = feat.fit_string_index(df, ["c"])
    assert codes.labels == [["10.0", "2.0"]]


def test_one_hot_drops_the_last_code(spark):
    df = _values(spark, ["z", "z", "z", "b", "b", "a", "a", "c"])
    coded, codes = feat.string_index(df, ["c"])
    hot, _ = feat.one_hot(coded, codes)
    rows = {r.c: r.v for r in hot.select("c", vector_to_array("c_vec").alias("v")).distinct().collect()}
    assert rows == {"z": [1.0, 0.0, 0.0], "a": [0.0, 1.0, 0.0], "b": [0.0, 0.0, 1.0], "c": [0.0, 0.0, 0.0]}


def test_single_valued_column_is_an_error_naming_it(spark):
    df = _values(spark, ["only", "only"], name="lonely")
    coded, codes = feat.string_index(df, ["lonely"])
    with pytest.raises(ValueError, match="lonely"):
        feat.one_hot(coded, codes)


def test_slot_indexing_recodes_small_slots(spark):
    df = spark.createDataFrame([(Vectors.dense([-1.0, 0.5]),), (Vectors.dense([0.0, 1.5]),),
                                (Vectors.dense([5.0, 2.5]),), (Vectors.dense([0.0, 3.5]),),
                                (Vectors.dense([5.0, 4.5]),)], ["features"])
    out, _ = feat.vector_index(df, "features", "indexed", max_categories=4)
    got = {tuple(r.f): tuple(r.i) for r in out.select(vector_to_array("features").alias("f"),
                                                      vector_to_array("indexed").alias("i")).collect()}
    # first slot has 3 values and is recoded (0 keeps 0, then ascending); the second has 5 and passes
    assert got[(-1.0, 0.5)] == (1.0, 0.5) and got[(0.0, 1.5)] == (0.0, 1.5) and got[(5.0, 2.5)] == (2.0, 2.5)


def test_class_codes_follow_frequency(spark):
    df = spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "k bigint, clase int")
    coded, model = feat.label_index(df, "clase", "code")
    assert model.labels == ["1", "0"]
    back = feat.index_to_label(coded, "code", model.labels, "text")
    assert all(r.text == str(r.clase) for r in back.collect())
    assert {r.clase: r.code for r in coded.collect()} == {1: 0.0, 0: 1.0}


def test_unseen_values_anti_join(spark):
    train = spark.createDataFrame([(1, "a", "x")], "row_id bigint, c1 string, c2 string")
    test = spark.createDataFrame([(2, "a", "y"), (3, "b", "x")], "row_id bigint, c1 string, c2 string")
    got = sorted(tuple(r) for r in feat.unseen_values(test, train, ["c1", "c2"]).collect())
    assert got == [(2, "c2", "y"), (3, "c1", "b")]
