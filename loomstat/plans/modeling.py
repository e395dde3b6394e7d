"""Classifier jobs over the labelled table.

The complete rows are coded, balanced, split 80/20 by key hash and
written once (``loomstat.operators.models.prepare``); each job then fits
the presets it needs on the training side and scores the test side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.operators import features as feat
from loomstat.operators import models as M
from loomstat.plans.labelled import KEY, UNDERSAMPLE_SQL, balanced, complete, hash_sql, with_side
from loomstat.session import run_dir


def _prepared(spark: SparkSession, tables_dir: str) -> M.Prepared:
    return M.prepare(complete(spark, tables_dir), KEY, feat.FEATURES, "clase", seed=0)


def _test_predictions(spark: SparkSession, tables_dir: str, preset_name: str) -> DataFrame:
    prep = _prepared(spark, tables_dir)
    preset = M.PRESET_BY_NAME[preset_name]
    model = M.fit_preset(prep, preset)
    return (M.score(prep, preset, model, prep.side("test"))
            .select(KEY, F.col("clase").alias("label"), "predicted_label"))


def decision_tree_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preset tree_1 trained on the training side; the decoded class of every test row."""
    return _test_predictions(spark, tables_dir, "tree_1")


def linear_svc_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preset svm_1 trained on the training side; the predicted class of every test row."""
    return _test_predictions(spark, tables_dir, "svm_1")


def random_forest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preset forest_1 trained on the training side; the decoded class of every test row."""
    return _test_predictions(spark, tables_dir, "forest_1")


def preset_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows by true and predicted class for all six presets, on one shared split."""
    prep = _prepared(spark, tables_dir)
    test = prep.side("test")
    models = M.fit_presets(prep, M.PRESETS)
    parts = []
    for preset in M.PRESETS:
        model = models[preset.name]
        scored = M.score(prep, preset, model, test)
        counts = M.confusion(scored, "clase", "predicted_label", (0, 1))
        parts.append(counts.select(F.lit(preset.name).alias("model"), "actual", "predicted", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chosen_preset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose a preset by five-fold cross-validation on the training side and
    report its error on the test side, which has no part in the choice.

    Writes the six-row report and, beside it in ``model``, the chosen model
    fitted on the whole training side with its feature coding (a
    ``PipelineModel``).  ``test_error`` is null for the other presets.
    """
    prep = _prepared(spark, tables_dir)
    n_train = prep.side("train").count()
    errors = M.cross_validated_errors(prep, M.PRESETS)
    best = min((p for p in M.PRESETS if p.name in errors), key=lambda p: errors[p.name])
    model = M.fit_preset(prep, best)
    accuracy = M.accuracies(prep, {best.name: model}, prep.side("test")).get(best.name)
    root = run_dir(spark, "preset_selection")
    prep.with_features(model).write().save(f"{root}/model")
    report = [(p.name, n_train, errors.get(p.name), p is best, 1.0 - accuracy if p is best and accuracy is not None else None)
              for p in M.PRESETS]
    spark.createDataFrame(report, "model string, n_train bigint, cv_error double, chosen boolean, test_error double") \
        .coalesce(1).write.parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each tree and forest preset relies on each feature value: its
    share of the gini decrease, one row per preset and vector slot."""
    prep = _prepared(spark, tables_dir)
    models = M.fit_presets(prep, [p for p in M.PRESETS if p.family != "svm"])
    rows = [(name, slot, column, value, float(share)) for name, model in models.items()
            for slot, ((column, value), share) in enumerate(zip(prep.slots(), model.featureImportances.toArray()))]
    return spark.createDataFrame(rows, "model string, slot int, column_name string, value string, importance double")


def _high_label(df: DataFrame) -> DataFrame:
    """Label 1 when columna33 is exactly 'high', else 0: a label the
    one-hot features determine completely."""
    return df.withColumn("label", (F.col("columna33") == F.lit("high")).cast("int"))


def _staged(spark: SparkSession, tables_dir: str):
    rows = complete(spark, tables_dir)
    _, codes = feat.fit_string_index(rows, feat.FEATURES)

    def vectors_of(df: DataFrame) -> DataFrame:
        return feat.assembler(codes).transform(feat.one_hot(codes.transform(df), codes)[0])

    sided = with_side(balanced(spark, tables_dir))
    data = _high_label(vectors_of(sided))
    train = data.where(F.col("side") == "train").select(KEY, "label", "features")
    model = M.staged_tree(train.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), KEY)
                          .sortWithinPartitions(KEY), "label")
    return model, data, vectors_of, rows


def staged_fit_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chained label coder, slot indexer, tree_1 and decoder fitted as one model
    on the training side; the decoded prediction of every test row."""
    model, data, _, _ = _staged(spark, tables_dir)
    test = data.where(F.col("side") == "test")
    return model.transform(test).select(KEY, "label", "predicted_label")


def batch_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged model applied to every complete labelled row."""
    model, _, vectors_of, rows = _staged(spark, tables_dir)
    return model.transform(_high_label(vectors_of(rows))).select(KEY, "label", "predicted_label")


def fixed_rule_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and error on the test side of a fixed rule: class 1 when
    columna10 is exactly 'k01' or 'k02'."""
    test = with_side(balanced(spark, tables_dir)).where(F.col("side") == "test")
    rule = F.when(F.col("columna10").isin("k01", "k02"), 1).otherwise(0)
    return M.accuracy_error(test, "clase", rule)


split_hash_sql = hash_sql("split")

ACCURACY_ERROR_SQL = f"""
WITH s AS (SELECT b.*, CASE WHEN {split_hash_sql} < CAST(0.8 * 4294967296 AS BIGINT) THEN 'train' ELSE 'test' END
                       AS side
           FROM ({UNDERSAMPLE_SQL}) b),
     t AS (SELECT clase, CASE WHEN columna10 IN ('k01', 'k02') THEN 1 ELSE 0 END AS predicted FROM s
           WHERE side = 'test')
SELECT count(*) AS n, avg(CASE WHEN clase = predicted THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - avg(CASE WHEN clase = predicted THEN 1.0 ELSE 0.0 END) AS error
FROM t
"""
