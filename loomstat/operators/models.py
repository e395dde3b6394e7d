"""Classifier presets, training data preparation, scoring and evaluation.

The six presets compare three MLlib families on one balanced, split table:
trees and forests learn the frequency-coded class from slot-indexed
one-hot vectors, linear SVMs learn the raw 0/1 class from the plain
vectors.  Every prediction is reported as the class text.

Preparation fits codes on all given rows, balances and splits by key hash,
and writes the featurised split once, so the six fits and their scoring
share a single computation of the features and leave nothing cached.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass, field
from threading import BoundedSemaphore

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, RandomForestClassifier
from pyspark.ml.feature import IndexToString, OneHotEncoderModel, StringIndexer, StringIndexerModel, VectorIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.functions.hashing import key_hash
from loomstat.operators import features as feat
from loomstat.operators import sampling
from loomstat.session import saved

ROWS_PER_PARTITION = 20_000
#: Every partition sends the statistics of all tree nodes at each level, so large tables get larger partitions, not ever more.
FULL_PARTITIONS, MOST_ROWS_PER_PARTITION = 24, 150_000
#: A tree or forest keeps about a kilobyte a row in memory while it is fitted; beyond so many rows, further ones wait.
TREE_ROWS_AT_ONCE = 8_000_000


@dataclass(frozen=True)
class Preset:
    name: str
    family: str  # "tree", "svm" or "forest"
    params: dict = field(default_factory=dict)


# The six classifier presets compared by the report, with their settings.
PRESETS = (
    Preset("tree_1", "tree", {"maxDepth": 10, "maxBins": 32}),
    Preset("tree_2", "tree", {"maxDepth": 15, "maxBins": 64}),
    Preset("svm_1", "svm", {"maxIter": 10, "regParam": 0.1}),
    Preset("svm_2", "svm", {"maxIter": 20, "regParam": 0.5}),
    Preset("forest_1", "forest", {"numTrees": 10, "maxDepth": 10}),
    Preset("forest_2", "forest", {"numTrees": 15, "maxDepth": 15}),
)
PRESET_BY_NAME = {p.name: p for p in PRESETS}


def estimator(preset: Preset, seed: int = 0):
    """The MLlib estimator of a preset, reading the prepared columns.

    Trees remember each row's node, so that a row does not walk down from the root at every level.
    """
    if preset.family == "tree":
        return DecisionTreeClassifier(featuresCol="indexed_features", labelCol="indexed_label",
                                      cacheNodeIds=True, seed=seed, **preset.params)
    if preset.family == "forest":
        return RandomForestClassifier(featuresCol="indexed_features", labelCol="indexed_label",
                                      cacheNodeIds=True, seed=seed, **preset.params)
    if preset.family == "svm":
        return LinearSVC(featuresCol="features", labelCol="label_value", **preset.params)
    raise ValueError(f"unknown family {preset.family!r}")


@dataclass
class Prepared:
    """A featurised, balanced and split table, written once."""

    data: DataFrame
    codes: feat.CategoryCodes
    encoder: OneHotEncoderModel
    slot_model: object
    label_model: StringIndexerModel
    key: str
    label: str
    partitions: int
    rows: int

    @property
    def labels(self) -> list[str]:
        return list(self.label_model.labels)

    def side(self, name: str) -> DataFrame:
        return self.data.where(F.col("side") == name)

    _training: DataFrame | None = None

    def training(self) -> DataFrame:
        """The training side in a fixed partitioning and order, which makes
        bootstrap samples repeatable; cached for all presets until :meth:`release`."""
        if self._training is None:
            self._training = (self.side("train").repartition(self.partitions, self.key)
                              .sortWithinPartitions(self.key).persist(StorageLevel.MEMORY_AND_DISK))
        return self._training

    def featurise(self, rows: DataFrame) -> DataFrame:
        hot, _ = feat.one_hot(self.codes.transform(rows), self.codes)
        vec = feat.assembler(self.codes).transform(hot)
        return self.slot_model.transform(vec)

    def slots(self) -> list[tuple[str, str]]:
        """Column and value that each position of ``features`` stands for."""
        return [(c, value) for c, values in zip(self.codes.input_cols, self.codes.labels) for value in values[:-1]]

    def with_features(self, model) -> PipelineModel:
        """``model`` behind the fitted coding, so that it scores plain rows."""
        return PipelineModel(stages=[*self.codes.model.stages, self.encoder, feat.assembler(self.codes), self.slot_model, model])

    def release(self) -> None:
        if self._training is not None:
            self._training.unpersist()
            self._training = None


def _partitions(rows: int) -> int:
    """How many partitions ``rows`` training rows get; it follows from the rows alone, as bootstrap samples depend on it."""
    return max(1, min(FULL_PARTITIONS, -(-rows // ROWS_PER_PARTITION)), -(-rows // MOST_ROWS_PER_PARTITION))


def prepare(rows: DataFrame, key: str, feature_cols: Sequence[str] = feat.FEATURES,
            label: str = "clase", seed: int = 0, partitions: int | None = None) -> Prepared:
    """Fit codes on ``rows``, balance classes 0 and 1, split 80/20 by key hash
    and write ``(key, label, side, features, indexed_features,
    indexed_label, label_value)``.

    ``rows`` should already be complete (no nulls or NaN).  Codes, label
    codes and slot categories are fitted on all of ``rows``, before
    balancing, so every split side is coded the same way.  Only the balanced
    classes get a code: with a third one, trees treat every slot as unordered,
    which takes them several times as long.
    """
    base = rows.select(key, label, *feature_cols).persist(StorageLevel.MEMORY_AND_DISK)
    # one aggregation codes the features and the class together
    _, both = feat.fit_string_index(base, [*feature_cols, label])
    codes = feat.CategoryCodes(both.input_cols[:-1], both.output_cols[:-1], both.labels[:-1],
                               PipelineModel(stages=both.model.stages[:-1]))
    feat.check_codable(codes)
    hot, _ = feat.one_hot(codes.transform(base), codes)
    vectors = feat.assembler(codes).transform(hot)
    slot_model = VectorIndexer(inputCol="features", outputCol="indexed_features", maxCategories=4).fit(vectors)
    balanced = sampling.undersample(base, label, key, (0, 1), seed)
    sizes = {r["value"]: r["count"] for r in balanced.groupBy(F.col(label).cast("string").alias("value")).count().collect()}
    label_model = StringIndexerModel.from_labels([v for v in both.labels[-1] if v in sizes], inputCol=label, outputCol="indexed_label")
    n = sum(sizes.values())
    wanted = _partitions(n)
    balanced = balanced.repartition(wanted, key)
    sided = balanced.withColumn("side", sampling.split_side(key, (0.8, 0.2), seed))
    hot, encoder = feat.one_hot(codes.transform(sided), codes)
    data = label_model.transform(slot_model.transform(feat.assembler(codes).transform(hot)))
    data = data.select(key, label, "side", "features", "indexed_features", "indexed_label",
                       F.col(label).cast("double").alias("label_value"))
    data = saved(data, "training-split")
    base.unpersist()
    return Prepared(data, codes, encoder, slot_model, label_model, key, label, partitions or wanted, n)


def fit_preset(prep: Prepared, preset: Preset, seed: int = 0):
    return fit_presets(prep, [preset], seed)[preset.name]


def fit_presets(prep: Prepared, presets: Sequence[Preset], seed: int = 0) -> dict[str, object]:
    """Fit several presets on the same prepared split at once."""
    training = prep.training()
    try:
        training.count()
        return _fit_all(training, prep.rows, presets, seed)
    finally:
        prep.release()


def _fit_all(rows: DataFrame, n: int, presets: Sequence[Preset], seed: int) -> dict[str, object]:
    """The fits are independent Spark jobs submitted from driver threads, so a
    small solver job does not leave the rest of the cluster idle.  ``rows`` are
    at most ``n``; trees and forests on very many wait for each other."""
    memory = BoundedSemaphore(max(1, TREE_ROWS_AT_ONCE // max(1, n)))

    def fit(preset: Preset):
        with nullcontext() if preset.family == "svm" else memory:
            return estimator(preset, seed).fit(rows)

    with ThreadPoolExecutor(max_workers=max(1, len(presets))) as pool:
        futures = {p.name: pool.submit(fit, p) for p in presets}
        return {name: f.result() for name, f in futures.items()}


def accuracies(prep: Prepared, models: dict[str, object], rows: DataFrame) -> dict[str, float]:
    """Share of featurised ``rows`` that each fitted preset predicts correctly, in one
    job; empty without rows."""
    scored = None
    for name, model in models.items():
        part = score(prep, PRESET_BY_NAME[name], model, rows).select(
            F.lit(name).alias("model"), F.col(prep.label).alias("_label"), "predicted_label")
        scored = part if scored is None else scored.unionByName(part)
    hit = F.when(F.col("_label").cast("string") == F.col("predicted_label"), 1.0).otherwise(0.0)
    return {r["model"]: r["accuracy"] for r in scored.groupBy("model").agg(F.avg(hit).alias("accuracy")).collect()}


def cross_validated_errors(prep: Prepared, presets: Sequence[Preset], folds: int = 5, seed: int = 0) -> dict[str, float]:
    """Mean error of each preset over ``folds`` parts of the training side, each
    scored by a model fitted on the others.  Rows go to folds by key hash; a fold
    without rows has no error to add."""
    training = prep.training()
    fold = key_hash("fold", seed, F.col(prep.key)) % folds
    errors: dict[str, list[float]] = {p.name: [] for p in presets}
    try:
        for k in range(folds):
            models = _fit_all(training.where(fold != k), prep.rows, presets, seed)
            for name, accuracy in accuracies(prep, models, training.where(fold == k)).items():
                errors[name].append(1.0 - accuracy)
    finally:
        prep.release()
    return {name: sum(e) / len(e) for name, e in errors.items() if e}


def predicted_text(preset: Preset, labels: Sequence[str]) -> Column:
    """The prediction as class text: SVMs predict the raw class, trees and
    forests a class code decoded through ``labels``."""
    if preset.family == "svm":
        return F.col("prediction").cast("int").cast("string")
    return F.element_at(F.array(*[F.lit(v) for v in labels]), F.col("prediction").cast("int") + 1)


def score(prep: Prepared, preset: Preset, model, rows: DataFrame) -> DataFrame:
    """Append ``predicted_label`` (class text) to featurised rows."""
    return model.transform(rows).withColumn("predicted_label", predicted_text(preset, prep.labels))


def accuracy_error(df: DataFrame, label: Column | str, prediction: Column | str) -> DataFrame:
    """One row ``(n, accuracy, error)``: rows scored, the share predicted
    correctly (label and prediction compared as text) and its complement.
    With no rows, accuracy and error are null."""
    lab = F.col(label) if isinstance(label, str) else label
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    hit = F.when(lab.cast("string") == pred.cast("string"), 1.0).otherwise(0.0)
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy")) \
        .withColumn("error", F.lit(1.0) - F.col("accuracy"))


def confusion(df: DataFrame, label: str, prediction: str, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """``(actual, predicted, n)`` for every pair of ``classes``, zeros included."""
    pairs = [(a, p) for a in classes for p in classes]
    counts = df.agg(*[F.count_if((F.col(label).cast("string") == str(a)) &
                                 (F.col(prediction).cast("string") == str(p))).alias(f"c{a}_{p}")
                      for a, p in pairs])
    items = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                               F.col(f"c{a}_{p}").alias("n")) for a, p in pairs])
    return counts.select(F.inline(items))


def staged_tree(train: DataFrame, label: str, preset: Preset = PRESET_BY_NAME["tree_1"],
                seed: int = 0) -> PipelineModel:
    """One model chaining the label coder, slot indexer, tree and decoder,
    fitted on ``train`` (which holds ``features`` and ``label``).

    Rows scored later may hold slot values the training side never showed;
    the slot indexer keeps them in an extra category instead of failing.
    """
    fitted = Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="indexed_label", handleInvalid="keep"),
        VectorIndexer(inputCol="features", outputCol="indexed_features", maxCategories=4,
                      handleInvalid="keep"),
        DecisionTreeClassifier(featuresCol="indexed_features", labelCol="indexed_label",
                               seed=seed, **preset.params),
    ]).fit(train)
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_label",
                            labels=fitted.stages[0].labels)
    return PipelineModel(stages=[*fitted.stages, decoder])


def compare_models(rows: DataFrame, key: str, feature_cols: Sequence[str] = feat.FEATURES,
                   label: str = "clase", presets: Sequence[Preset] = PRESETS, seed: int = 0) -> DataFrame:
    """Fit every preset on one balanced 80/20 split of complete ``rows`` and
    report ``(model, n_train, n_test, accuracy, error)`` on the test side.

    The split is prepared and written once; only the per-preset scores
    (one row each) reach the driver to build the report.
    """
    prep = prepare(rows, key, feature_cols, label, seed=seed)
    n = {r["side"]: r["count"] for r in prep.data.groupBy("side").count().collect()}
    test = prep.side("test")
    models = fit_presets(prep, presets, seed)
    scores = accuracies(prep, models, test)
    report = [(p.name, n.get("train", 0), n.get("test", 0), scores.get(p.name),
               None if scores.get(p.name) is None else 1.0 - scores[p.name]) for p in presets]
    return rows.sparkSession.createDataFrame(
        report, "model string, n_train bigint, n_test bigint, accuracy double, error double")
