"""Row-level operators on labelled tables: cleaning, renaming, filtering,
class counts, limits, unions and de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _floating(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def complete_rows_condition(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """True for rows with no null in ``subset`` (default: every column) and no
    NaN in its floating-point columns."""
    cols = list(subset) if subset else df.columns
    floating = set(_floating(df))
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if c in floating:
            cond = cond & ~F.isnan(F.col(c))
    return cond


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null, or a NaN in a floating-point column, in any
    of ``subset`` (default: every column, even ones no later step uses).
    Empty strings and tokens such as ``?`` are values and stay."""
    return df.where(complete_rows_condition(df, subset))


def rename_label(df: DataFrame, source: str = "clase", target: str = "label") -> DataFrame:
    """Rename the class column; a missing column is an error, not a no-op."""
    if source not in df.columns:
        raise ValueError(f"column {source!r} not found among {df.columns}")
    return df.withColumnRenamed(source, target)


def filter_class(df: DataFrame, label: str, value) -> DataFrame:
    """Rows whose class equals ``value``; null and other classes drop out."""
    return df.where(F.col(label) == F.lit(value))


def class_counts(df: DataFrame, label: str, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """``(label, n, is_majority)``: one row per class in ``classes`` with its
    row count (0 when absent); with equal counts the first class wins.

    A single aggregation pass: each class is a conditional count, and the
    one-row result is unpivoted.
    """
    counts = df.agg(*[F.count_if(F.col(label) == F.lit(c)).alias(f"n{i}") for i, c in enumerate(classes)])
    best = F.greatest(*[F.col(f"n{i}") for i in range(len(classes))]) if len(classes) > 1 else F.col("n0")
    rows = []
    for i, c in enumerate(classes):
        # the first class holding the maximum is the majority
        earlier_max = F.lit(False)
        for j in range(i):
            earlier_max = earlier_max | (F.col(f"n{j}") == best)
        rows.append(F.struct(F.lit(c).alias("label"), F.col(f"n{i}").alias("n"),
                             ((F.col(f"n{i}") == best) & ~earlier_max).alias("is_majority")))
    return counts.select(F.inline(F.array(*rows)))


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a per-partition top-n merged
    once), or any ``n`` rows when no order is given."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate same-schema tables by column name, keeping duplicates."""
    if not dfs:
        raise ValueError("union_all needs at least one table")
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def record_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct record over all columns (nulls equal, NaNs equal,
    text compared exactly).  Partial aggregation runs before the shuffle."""
    return df.distinct()


def unpivot_as_text(df: DataFrame, keep: Sequence[str], cols: Sequence[str],
                    name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form of ``cols``: one row per input row and column, the value as text
    (int 7 as '7', double 10.0 as '10.0', NaN as 'NaN', null kept)."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in cols])
    return df.select(*keep, F.inline(pairs))
