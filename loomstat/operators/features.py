"""Categorical coding and feature vectors.

Codes are fitted with one aggregation over all coded columns at once: each
value's count per column, ranked by count descending and then by text.
Only the vocabularies (one small list per column) reach the driver, where
they become MLlib ``StringIndexerModel`` stages; one-hot blocks, assembly
and slot indexing are MLlib transformers, so a fitted chain is an ordinary
``PipelineModel``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexerModel, VectorAssembler, VectorIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.operators.ranking import rank_rows
from loomstat.operators.tables import unpivot_as_text

# The seven categorical feature columns of the labelled table, in vector order.
FEATURES = ("columna10", "columna33", "columna41", "columna51", "columna69", "columna74", "columna78")
LABEL = "clase"


def code_suffix(col: str, suffix: str) -> str:
    return f"{col}_{suffix}"


def category_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, n, code)`` for every distinct non-null value of
    ``cols`` taken as text: code 0 is the most frequent value, ties go to
    the smaller text.  Repeated rows count each time."""
    long = unpivot_as_text(df, [], cols).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = rank_rows(counts, F.col("column_name").asc(), F.col("n").desc(), F.col("value").asc())
    firsts = ranked.groupBy("column_name").agg(F.min("rank").alias("_first"))  # one row per column
    return (ranked.join(firsts, "column_name")
            .select("column_name", "value", "n", (F.col("rank") - F.col("_first")).cast("double").alias("code")))


@dataclass
class CategoryCodes:
    """Fitted codes of several columns: one vocabulary per column, most
    frequent value first, applied by a chain of MLlib indexers.  Numeric
    columns are coded by their text form (7 as '7', 10.0 as '10.0')."""

    input_cols: list[str]
    output_cols: list[str]
    labels: list[list[str]]
    model: PipelineModel

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)

    def flag_known(self, df: DataFrame, output: str) -> DataFrame:
        """Add ``output``: whether every coded column holds a value that was fitted."""
        keep = [m.copy({m.handleInvalid: "keep", m.outputCol: f"_{o}"}) for m, o in zip(self.model.stages, self.output_cols)]
        known = F.lit(True)
        for out, labels in zip(self.output_cols, self.labels):
            known = known & (F.col(f"_{out}") < len(labels))
        return (PipelineModel(stages=keep).transform(df).withColumn(output, known)
                .drop(*[f"_{o}" for o in self.output_cols]))

    def widths(self) -> dict[str, int]:
        return {c: len(lab) - 1 for c, lab in zip(self.input_cols, self.labels)}


def fit_string_index(df: DataFrame, cols: Sequence[str], suffix: str = "idx",
                     invalid: str = "error") -> tuple[DataFrame, CategoryCodes]:
    """Fit codes for ``cols`` in one aggregation pass; returns the code table
    and the fitted codes.  ``invalid`` is MLlib's ``handleInvalid`` for
    values not seen in fitting."""
    table = category_codes(df, cols)
    vocab: dict[str, list[tuple[float, str]]] = {c: [] for c in cols}
    for r in table.select("column_name", "value", "code").collect():
        vocab[r["column_name"]].append((r["code"], r["value"]))
    outputs = [code_suffix(c, suffix) for c in cols]
    labels, stages = [], []
    for c, o in zip(cols, outputs):
        if not vocab[c]:
            raise ValueError(f"column {c!r} has no values to code")
        lab = [v for _, v in sorted(vocab[c])]
        labels.append(lab)
        stages.append(StringIndexerModel.from_labels(lab, inputCol=c, outputCol=o, handleInvalid=invalid))
    return table, CategoryCodes(list(cols), outputs, labels, PipelineModel(stages=stages))


def string_index(df: DataFrame, cols: Sequence[str], suffix: str = "idx",
                 invalid: str = "error") -> tuple[DataFrame, CategoryCodes]:
    """Add one code column per input column; returns ``(coded df, codes)``."""
    _, codes = fit_string_index(df, cols, suffix, invalid)
    return codes.transform(df), codes


def check_codable(codes: CategoryCodes) -> None:
    """A one-hot block needs two values; name the column that has one."""
    for col, width in codes.widths().items():
        if width < 1:
            raise ValueError(f"column {col!r} has a single value and cannot be one-hot encoded")


def one_hot(df: DataFrame, codes: CategoryCodes, suffix: str = "vec"):
    """One-hot blocks of width k-1 for coded columns; the last code is all
    zeros.  Returns ``(df, fitted encoder)``."""
    check_codable(codes)
    enc = OneHotEncoder(inputCols=codes.output_cols,
                        outputCols=[code_suffix(c, suffix) for c in codes.input_cols], dropLast=True)
    fitted = enc.fit(df)
    return fitted.transform(df), fitted


def assembler(codes: CategoryCodes, output: str = "features", suffix: str = "vec") -> VectorAssembler:
    return VectorAssembler(inputCols=[code_suffix(c, suffix) for c in codes.input_cols], outputCol=output)


def encode_features(df: DataFrame, cols: Sequence[str] = FEATURES,
                    output: str = "features") -> tuple[DataFrame, CategoryCodes]:
    """Code, one-hot and assemble ``cols`` (in that order) into one vector."""
    coded, codes = string_index(df, cols)
    hot, _ = one_hot(coded, codes)
    return assembler(codes, output).transform(hot), codes


def vector_index(df: DataFrame, col: str = "features", output: str = "indexed_features",
                 max_categories: int = 4):
    """Mark slots with at most ``max_categories`` distinct values as categorical
    and recode them (0 keeps code 0, others ascending); returns ``(df, model)``."""
    model = VectorIndexer(inputCol=col, outputCol=output, maxCategories=max_categories).fit(df)
    return model.transform(df), model


def label_codes(df: DataFrame, label: str = LABEL) -> DataFrame:
    """``(label, n, code)``: class values as text, most frequent first, ties by text."""
    return category_codes(df, [label]).select(F.col("value").alias("label"), "n", "code")


def fit_label_index(df: DataFrame, label: str = LABEL, output: str = "indexed_label") -> StringIndexerModel:
    """Codes of the class values by frequency over all given rows."""
    _, codes = fit_string_index(df, [label])
    return StringIndexerModel.from_labels(codes.labels[0], inputCol=label, outputCol=output)


def label_index(df: DataFrame, label: str = LABEL, output: str = "indexed_label"):
    """Code the class by frequency over all given rows; returns ``(df, model)``."""
    model = fit_label_index(df, label, output)
    return model.transform(df), model


def index_to_label(df: DataFrame, col: str, labels: Sequence[str],
                   output: str = "predicted_label") -> DataFrame:
    """Turn a class code back into the class value, as text."""
    return IndexToString(inputCol=col, outputCol=output, labels=list(labels)).transform(df)


def category_profile(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Every value of ``cols`` as text (null its own value) with its count and
    its share of all rows; the row total is a scalar subquery."""
    total = df.select(F.count(F.lit(1))).scalar()
    counts = unpivot_as_text(df, [], cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / total)


def feature_class_crosstab(df: DataFrame, cols: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Rows per feature value split by class 0, class 1 and any other class."""
    return unpivot_as_text(df, [label], cols).groupBy("column_name", "value").agg(
        F.count_if(F.col(label) == 0).alias("n_class0"),
        F.count_if(F.col(label) == 1).alias("n_class1"),
        F.count_if(~F.col(label).isin(0, 1)).alias("n_other"))


def approx_cardinality(df: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null values of each column,
    in one aggregation pass."""
    row = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(c) for c in cols])
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("approx_distinct"))
                      for c in cols])
    return row.select(F.inline(items))


def unseen_values(test: DataFrame, train: DataFrame, cols: Sequence[str] = FEATURES,
                  key: str = "row_id") -> DataFrame:
    """Test rows and columns whose value, as exact text, no training row has.

    The training side reduces to its distinct (column, value) pairs, a
    vocabulary-sized table, before the anti join.
    """
    seen = unpivot_as_text(train, [], cols).where(F.col("value").isNotNull()).distinct()
    probe = unpivot_as_text(test, [key], cols)
    return probe.join(seen, ["column_name", "value"], "left_anti").select(key, "column_name", "value")


def value_drift(new: DataFrame, group: str, base: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """How far the values of ``cols`` in each ``group`` of ``new`` have moved from ``base``.

    Per group and column: ``n_rows``; ``n_unseen``, rows whose non-null value
    ``base`` lacks; and ``drift``, half the sum of the differences between each
    value's shares of both sides (0: same shares, 1: no common value).  Values
    compare as exact text, null being one of them.  Only value counts are joined.
    """
    known = category_profile(base, cols).select(F.col("column_name").alias("_column"), F.col("value").alias("_value"),
                                                F.col("share").alias("_base"))
    counts = unpivot_as_text(new, [group], cols).groupBy(group, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = new.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("n_rows"))
    met = (counts.join(known, (F.col("column_name") == F.col("_column")) & F.col("value").eqNullSafe(F.col("_value")), "left")
           .join(totals, F.col(group).eqNullSafe(F.col("_group"))))
    before = F.coalesce("_base", F.lit(0.0))
    # shares of base values that the group lacks are what its own values leave of 1
    moved = F.sum(F.abs(F.col("n") / F.col("n_rows") - before) - before)
    return met.groupBy(group, "column_name", "n_rows").agg(
        F.coalesce(F.sum(F.when(F.col("_base").isNull() & F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("n_unseen"),
        F.greatest(F.lit(0.0), (1 + moved) / 2).alias("drift"))
