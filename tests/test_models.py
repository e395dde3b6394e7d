"""The fitted models: every test row once, right often enough, nothing left cached."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from loomstat.operators import features, models
from loomstat.plans import labelled as L
from loomstat.plans import modeling


def _cached(spark) -> int:
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def _test_rows(spark, tables_dir):
    return L.with_side(L.balanced(spark, tables_dir)).where("side = 'test'").select("row_id", F.col("clase").alias("label"))


@pytest.mark.parametrize("predictions, floor", [
    (modeling.decision_tree_predictions, 0.8), (modeling.linear_svc_predictions, 0.7), (modeling.random_forest_predictions, 0.8)])
def test_predictions_cover_the_test_side(spark, sf1, predictions, floor):
    before = _cached(spark)
    out = predictions(spark, sf1)
    assert _cached(spark) == before
    want = _test_rows(spark, sf1)
    rows = out.select("row_id", "label")
    assert rows.exceptAll(want).isEmpty() and want.exceptAll(rows).isEmpty()
    assert out.where("predicted_label NOT IN ('0', '1') OR predicted_label IS NULL").isEmpty()
    n, right = out.agg(F.count("*"), F.count_if(F.col("label").cast("string") == F.col("predicted_label"))).first()
    assert n >= 500 and right >= floor * n


def test_prepared_split_keeps_the_kinds_of_its_slots(spark, sf01):
    training = modeling._prepared(spark, sf01).side("train")
    assert "nominal" in str(training.schema["indexed_features"].metadata) or "binary" in str(training.schema["indexed_features"].metadata)


def test_trees_learn_the_two_balanced_classes_only(spark, monkeypatch):
    """Made-up rows whose most frequent class is neither of the two; trees and forests are fitted one at a time."""
    monkeypatch.setattr(models, "TREE_ROWS_AT_ONCE", 1)
    rows = spark.range(900).selectExpr("id AS k", "CAST(id % 3 AS string) AS a", "CAST(id % 2 AS string) AS b",
                                       "CASE WHEN id % 3 < 2 AND id < 600 THEN CAST(id % 3 AS int) ELSE 2 END AS c")
    prep = models.prepare(rows, "k", ["a", "b"], "c")
    assert prep.labels == ["0", "1"] and prep.data.schema["indexed_label"].metadata["ml_attr"]["vals"] == ["0", "1"]
    fitted = models.fit_presets(prep, models.PRESETS)
    assert fitted["tree_1"].numClasses == fitted["forest_2"].numClasses == 2
    assert set(models.accuracies(prep, fitted, prep.side("test")).values()) == {1.0}


def test_large_training_sides_get_larger_partitions():
    assert [models._partitions(n) for n in (0, 20_001, 480_000, 3_600_000, 7_200_000)] == [1, 2, 24, 24, 48]


def test_confusion_counts_sum_to_the_test_rows(spark, sf01):
    before = _cached(spark)
    counts = modeling.preset_confusion(spark, sf01).collect()
    assert _cached(spark) == before
    n = _test_rows(spark, sf01).count()
    models = {r.model for r in counts}
    assert len(models) == 6 and len(counts) == 24
    for model in models:
        own = [r for r in counts if r.model == model]
        assert sum(r.n for r in own) == n
        assert sum(r.n for r in own if r.actual == r.predicted) >= (0.7 if model.startswith("svm") else 0.8) * n


def test_chained_model_matches_the_label_on_every_row(spark, sf01):
    fitted = modeling.staged_fit_predictions(spark, sf01)
    assert fitted.count() == _test_rows(spark, sf01).count()
    scored = modeling.batch_scores(spark, sf01)
    assert scored.count() == L.complete(spark, sf01).count()
    for out in (fitted, scored):
        assert out.where(~F.col("predicted_label").eqNullSafe(F.col("label").cast("string"))).isEmpty()
        assert out.select("label").distinct().count() == 2


def test_fixed_rule_accuracy_matches_sql(spark, sf01, duck01, odd, duck_odd):
    assert_same(modeling.fixed_rule_accuracy(spark, sf01), duck01, modeling.ACCURACY_ERROR_SQL)
    assert_same(modeling.fixed_rule_accuracy(spark, odd), duck_odd, modeling.ACCURACY_ERROR_SQL)


def test_codes_of_a_million_values(spark):
    rows = spark.range(1_000_000).select(F.format_string("%07d", "id").alias("a"), F.lit("x").alias("b"))
    twice = rows.unionAll(rows.where("a = '0999999'"))
    codes = features.category_codes(twice, ["a", "b"])
    wide = codes.where("column_name = 'a'")
    assert wide.where("value = '0999999'").first().code == 0
    assert wide.where("value <> '0999999' AND code <> CAST(value AS DOUBLE) + 1").isEmpty()
    assert wide.count() == 1_000_000
    assert [r.code for r in codes.where("column_name = 'b'").collect()] == [0]


def test_unknown_and_null_values_are_flagged(spark):
    fitted = spark.createDataFrame([("a", 1), ("b", 2)], "s string, n int")
    _, codes = features.fit_string_index(fitted, ["s", "n"])
    rows = spark.createDataFrame([("a", 2), ("A", 2), (None, 1), ("b", 3), ("b", None)], "s string, n int")
    flagged = codes.flag_known(rows, "known")
    assert flagged.columns == ["s", "n", "known"]
    assert [r.known for r in flagged.collect()] == [True, False, False, False, False]


def test_chosen_preset_is_reported_and_loads_again(spark, sf01):
    from pyspark.ml import PipelineModel
    report = modeling.chosen_preset(spark, sf01)
    rows = report.collect()
    best = [r for r in rows if r.chosen]
    assert len(rows) == 6 and len(best) == 1 and best[0].cv_error == min(r.cv_error for r in rows)
    assert all((r.test_error is None) != r.chosen for r in rows)
    assert all(r.cv_error <= (0.30 if r.model.startswith("svm") else 0.20) for r in rows)
    folder = report.inputFiles()[0].rsplit("/", 2)[0]
    scored = PipelineModel.load(f"{folder}/model").transform(L.complete(spark, sf01))
    assert scored.where("prediction IN (0, 1)").count() == L.complete(spark, sf01).count()


def test_importance_sums_to_one_per_preset(spark, sf01):
    rows = modeling.feature_importance(spark, sf01).collect()
    for name in ("tree_1", "tree_2", "forest_1", "forest_2"):
        own = [r for r in rows if r.model == name]
        assert [r.slot for r in sorted(own, key=lambda r: r.slot)] == list(range(len(own)))
        assert abs(sum(r.importance for r in own) - 1) < 1e-9 and min(r.importance for r in own) >= 0
        assert max(own, key=lambda r: r.importance).column_name.startswith("columna")
