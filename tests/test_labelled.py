"""Labelled-table jobs against their SQL statements, plus invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from loomstat.operators import sampling, tables
from loomstat.plans import labelled as L

CASES = [
    (L.drop_missing_rows, L.DROP_MISSING_SQL),
    (L.label_renamed, L.RENAME_LABEL_SQL),
    (L.class_one_rows, L.FILTER_CLASS_SQL),
    (L.complete_class_counts, L.CLASS_COUNTS_SQL),
    (L.keyed_sample, L.SAMPLE_ROWS_SQL),
    (L.first_rows, L.LIMIT_ROWS_SQL),
    (L.class_union, L.UNION_ALL_SQL),
    (L.distinct_rows, L.RECORD_DEDUP_SQL),
    (L.balanced, L.UNDERSAMPLE_SQL),
    (L.split_rows, L.TRAIN_TEST_SPLIT_SQL),
    (L.split_summary, L.BALANCED_SPLIT_SUMMARY_SQL),
    (L.feature_codes, L.STRING_INDEX_SQL),
    (L.one_hot_blocks, L.ONE_HOT_SQL),
    (L.class_codes, L.LABEL_INDEX_SQL),
    (L.decoded_classes, L.INDEX_TO_LABEL_SQL),
    (L.feature_profile, L.CATEGORY_PROFILE_SQL),
    (L.feature_crosstab, L.FEATURE_CLASS_CROSSTAB_SQL),
    (L.unseen_test_values, L.UNSEEN_CATEGORIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, duck01, job, sql):
    assert_same(job(spark, sf01), duck01, sql)


@pytest.mark.parametrize("job,sql", CASES[:12], ids=[c[0].__name__ for c in CASES[:12]])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)


def test_balanced_classes_are_equal_and_keep_minority(spark, sf01):
    rows = L.balanced(spark, sf01)
    counts = {r["clase"]: r["count"] for r in rows.groupBy("clase").count().collect()}
    assert counts[0] == counts[1]
    full = L.complete(spark, sf01).where("clase IN (0, 1)")
    n = {r["clase"]: r["count"] for r in full.groupBy("clase").count().collect()}
    minor = min(n, key=n.get)
    assert counts[minor] == n[minor]


def test_split_is_disjoint_complete_and_partition_free(spark, sf01):
    rows = L.balanced(spark, sf01)
    a = L.with_side(rows).select("row_id", "side").distinct()
    b = L.with_side(rows.repartition(13)).select("row_id", "side").distinct()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.groupBy("row_id").count().where("count > 1").count() == 0
    train, test = sampling.train_test_split(rows, "row_id")
    assert train.count() + test.count() == rows.count()


def test_hash_prefix_narrows_exactly(spark):
    df = spark.range(0, 50_000).withColumnRenamed("id", "k")
    keys = {r["k"] for r in sampling.hash_prefix(df, "k", "balance", 0, 777).collect()}
    from loomstat.functions.hashing import key_hash
    want = (df.withColumn("h", key_hash("balance", 0, F.col("k"))).orderBy("h", "k").limit(777))
    assert keys == {r["k"] for r in want.collect()}


def test_undersample_rules(spark):
    schema = "row_id bigint, clase int"
    equal = spark.createDataFrame([(1, 0), (2, 1), (3, 2)], schema)
    assert sorted(r.row_id for r in sampling.undersample(equal, "clase", "row_id").collect()) == [1, 2]
    one = spark.createDataFrame([(1, 0), (2, 0)], schema)
    with pytest.raises(ValueError):
        sampling.undersample(one, "clase", "row_id")


def test_rename_missing_column_raises(spark):
    with pytest.raises(ValueError):
        tables.rename_label(spark.range(1), "clase")


def test_class_counts_tie_goes_to_class_zero(spark):
    df = spark.createDataFrame([(1, 0), (2, 1)], "row_id bigint, clase int")
    got = {r.label: (r.n, r.is_majority) for r in tables.class_counts(df, "clase").collect()}
    assert got == {0: (1, True), 1: (1, False)}


def test_drop_missing_keeps_empty_and_question_mark(spark):
    df = spark.createDataFrame([(1, "", 1.0), (2, "?", 2.0), (3, None, 1.0), (4, "a", float("nan"))],
                               "k bigint, s string, d double")
    assert sorted(r.k for r in tables.drop_missing(df).collect()) == [1, 2]


def test_assembled_width_and_vector_index_identity(spark, sf01):
    vec = L.assembled_features(spark, sf01)
    codes = L.feature_codes(spark, sf01)
    width = sum(r["count"] - 1 for r in codes.groupBy("column_name").count().collect())
    lengths = {r[0] for r in vec.select(F.size("features")).distinct().collect()}
    assert lengths == {width}
    assert vec.where(F.aggregate("features", F.lit(0.0), lambda a, x: a + x) > 7.0).count() == 0
    idx = L.indexed_features(spark, sf01)
    joined = vec.join(idx, "row_id")
    assert joined.where(F.col("features") != F.col("indexed_features")).count() == 0


def test_decoded_class_equals_class_text(spark, sf01):
    out = L.decoded_classes(spark, sf01).join(L.complete(spark, sf01).select("row_id", "clase").distinct(), "row_id")
    assert out.where(F.col("label_text") != F.col("clase").cast("string")).count() == 0


def test_category_cardinality_within_five_percent(spark, sf01):
    got = {r.column_name: r.approx_distinct for r in L.category_cardinality(spark, sf01).collect()}
    df = L.labelled(spark, sf01)
    for c, est in got.items():
        exact = df.select(c).where(F.col(c).isNotNull()).distinct().count()
        assert abs(est - exact) <= 0.05 * exact


def test_hash_prefix_cuts_inside_a_group_of_copies(spark):
    from loomstat.functions.hashing import key_hash
    # one record copied 3000 times, spread over partitions, plus 300 single records
    copies = spark.range(0, 3000, numPartitions=6).select(F.lit(7).cast("bigint").alias("k"), F.lit("x").alias("v"))
    singles = spark.range(100, 400).select(F.col("id").alias("k"), F.lit("y").alias("v"))
    df = copies.unionByName(singles).repartition(5)
    keys = [r.k for r in df.select("k").distinct().withColumn("h", key_hash("balance", 0, F.col("k")))
            .orderBy("h", "k").collect()]
    at = keys.index(7)
    for n in (at + 1, at + 1500, at + 2999, at + 3010):
        got = sampling.hash_prefix(df, "k", "balance", 0, n)
        kept = {r.k: r["count"] for r in got.groupBy("k").count().collect()}
        n_copies = min(3000, n - at)
        after = max(0, n - at - 3000)
        assert kept.pop(7) == n_copies
        assert set(kept) == set(keys[:at] + keys[at + 1:at + 1 + after])
        assert all(c == 1 for c in kept.values())


def test_prefix_plan_has_no_single_partition_exchange(spark, sf01):
    plan = L.balanced(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_split_without_key_uses_random_split(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    train, test = sampling.train_test_split(df, None, (0.8, 0.2), seed=3)
    a, b = train.count(), test.count()
    assert a + b == 2000 and 1400 < a < 1800
    assert train.join(test, "k").count() == 0
