"""Slots coded by joins against MLlib's encoders."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from loomstat.operators import features, slots
from loomstat.plans import labelled


def test_assembled_vectors_equal_mllib(spark, sf001):
    rows = labelled.complete(spark, sf001)
    want, _ = features.encode_features(rows)
    want = want.select("row_id", F.col("clase").alias("label"), vector_to_array("features").alias("features"))
    got = labelled.assembled_features(spark, sf001)
    key = lambda df: sorted(map(repr, df.collect()))
    assert key(got) == key(want) and got.count() > 100


def test_slot_categories_equal_mllib(spark):
    rng = random.Random(3)
    rows = [(k, [rng.choice([0.0, 1.0]), rng.choice([3.0, -1.0, 2.0]), rng.choice([0.0, -2.0, 7.0, 5.0]), rng.random(),
                 float(rng.randrange(5)), 6.0]) for k in range(400)]
    df = spark.createDataFrame(rows, "id int, v array<double>").repartition(5)
    model = VectorIndexer(inputCol="f", outputCol="i", maxCategories=4).fit(df.select(array_to_vector("v").alias("f")))
    want = model.transform(df.select("id", array_to_vector("v").alias("f"))).select("id", vector_to_array("i"))
    assert sorted(slots.index_slots(df, "v", "i").select("id", "i").collect()) == sorted(want.collect())


def test_a_million_values(spark):
    df = spark.range(1_200_000).select(F.when(F.col("id") < 200_000, "hot").otherwise(F.col("id").cast("string")).alias("c"))
    coded = slots.one_hot_slots(df, features.category_codes(df, ["c"]), ["c"])
    row = coded.agg(F.count("*"), F.count_distinct("code"), F.count_if(F.col("code") == 0), F.count_if(F.col("active_slot").isNull()), F.max("width")).first()
    assert tuple(row) == (1_200_000, 1_000_001, 200_000, 1, 1_000_000)


def test_a_single_value_is_named(spark):
    df = spark.createDataFrame([("x", "1"), ("y", "1")], "a string, b string")
    with pytest.raises(ValueError, match="'b'"):
        slots.one_hot_slots(df, features.category_codes(df, ["a", "b"]), ["a", "b"])
