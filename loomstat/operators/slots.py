"""One-hot blocks, feature vectors and slot categories without a vocabulary on the driver.

Codes stay a table that is joined to the rows, so columns may have millions of
values.  Vectors are kept as the list of their active slots.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstat.operators.features import FEATURES, category_codes
from loomstat.operators.tables import unpivot_as_text
from loomstat.session import saved, ship_package

#: The most frequent values of a column, at most this many and this long, are sent to all tasks.
COMMON_VALUES, COMMON_CHARS = 256, 1024


def block_widths(codes: DataFrame) -> DataFrame:
    """``column_name, width``: one slot fewer than the column has values.  A
    column with a single value can't be coded and is named in the error."""
    widths = codes.groupBy("column_name").agg((F.count("*") - 1).cast("int").alias("width"))
    if single := widths.where("width < 1").first():
        raise ValueError(f"column {single['column_name']!r} has a single value and cannot be one-hot encoded")
    return widths


def one_hot_slots(df: DataFrame, codes: DataFrame, cols: Sequence[str] = FEATURES, keep: Sequence[str] = ()) -> DataFrame:
    """``(*keep, column_name, code, width, active_slot)`` for every row and
    non-null value of ``cols``, coded by :func:`category_codes`.

    The last code has no slot.  Frequent values are looked up where the rows
    are; only rows of the others, none of which can be frequent, are shuffled.
    """
    common = (F.col("code") < COMMON_VALUES) & (F.length("value") <= COMMON_CHARS)
    value = ["column_name", "value"]
    rows = unpivot_as_text(df, keep, cols).where(F.col("value").isNotNull())
    met = rows.join(F.broadcast(codes.where(common).select(*value, "code")), value, "left")
    rare = met.where("code IS NULL").drop("code").join(codes.where(~common).select(*value, "code"), value)
    coded = met.where("code IS NOT NULL").unionByName(rare).join(F.broadcast(block_widths(codes)), "column_name")
    return coded.select(*keep, "column_name", "code", "width", F.when(F.col("code") < F.col("width"), F.col("code").cast("int")).alias("active_slot"))


def assembled_slots(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """``df`` with ``slots``, the ascending active slots of each row's vector, and
    ``size``, its length: the one-hot blocks of ``cols`` in that order."""
    rows = saved(df.select(F.struct(*df.columns).alias("_df"), *cols, F.monotonically_increasing_id().alias("_row")), "feature-rows")
    codes = saved(category_codes(rows, cols), "codes")
    place = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    before = Window.orderBy(place).rowsBetween(Window.unboundedPreceding, -1)  # one row per column
    offsets = block_widths(codes).select("column_name", F.coalesce(F.sum("width").over(before), F.lit(0)).cast("int").alias("offset"),
                                         F.sum("width").over(Window.partitionBy()).cast("int").alias("size"))
    vectors = (one_hot_slots(rows, codes, cols, ["_row"]).join(F.broadcast(offsets), "column_name").groupBy("_row")
               .agg(F.array_sort(F.collect_list(F.col("offset") + F.col("active_slot"))).alias("slots"), F.max("size").alias("size")))
    return rows.select("_row", "_df").join(vectors, "_row").select("_df.*", "slots", "size")


def dense(slots: str = "slots", size: str = "size") -> Column:
    """The vector as an array of 0.0 and 1.0."""
    return F.transform(F.sequence(F.lit(0), F.col(size) - 1), lambda i: F.array_contains(slots, i).cast("double"))


def _few_values(most: int):
    """Distinct values of every slot, up to one more than ``most`` from each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, values, full = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, bool)
        for batch in batches:
            lists = batch.column(0)
            sizes = np.asarray(lists.value_lengths().fill_null(0), dtype=np.int64)
            slot = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            full = np.pad(full, (0, max(0, int(sizes.max(initial=0)) - len(full))))
            new = ~full[slot]  # a slot with too many values takes no more
            slots = np.concatenate((slots, slot[new]))
            values = np.concatenate((values, np.asarray(lists.flatten(), dtype=float)[new] + 0.0))
            order = np.lexsort((values, slots))
            slots, values = slots[order], values[order]
            other = np.concatenate(([True], (slots[1:] != slots[:-1]) | (values[1:] != values[:-1])))[:len(slots)]
            slots, values = slots[other], values[other]
            few = np.arange(len(slots)) - np.searchsorted(slots, slots) <= most
            slots, values = slots[few], values[few]
            full |= np.bincount(slots, minlength=len(full)) > most
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(values)], names=["slot", "value"])
    return run


def slot_categories(df: DataFrame, col: str, max_categories: int = 4) -> DataFrame:
    """``slot, value, code`` for the slots of array column ``col`` with at most
    ``max_categories`` distinct values: 0 comes first, then ascending values."""
    ship_package(df.sparkSession)
    found = df.select(col).mapInArrow(_few_values(max_categories), "slot long, value double")
    sets = found.groupBy("slot").agg(F.collect_set("value").alias("values")).where(F.size("values") <= max_categories)
    ordered = F.array_sort(F.transform("values", lambda v: F.struct((v != 0).alias("other"), v.alias("value"))))
    return sets.select("slot", F.posexplode(ordered).alias("code", "v")).select("slot", "v.value", F.col("code").cast("double").alias("code"))


def index_slots(df: DataFrame, col: str, output: str, max_categories: int = 4) -> DataFrame:
    """``df`` with ``output``: array column ``col`` with the values of categorical
    slots replaced by their codes.  Slots whose codes equal their values need no work."""
    rows = saved(df.select(F.struct(*df.columns).alias("_df"), F.monotonically_increasing_id().alias("_row")), "vectors")
    changed = saved(slot_categories(rows.select(f"_df.{col}"), col, max_categories).where("code != value"), "slot-codes")
    if changed.isEmpty():
        return rows.select("_df.*", F.col(f"_df.{col}").alias(output))
    long = rows.select("_row", F.posexplode(f"_df.{col}").alias("slot", "value"))
    coded = (long.join(changed, ["slot", "value"], "left").groupBy("_row")
             .agg(F.array_sort(F.collect_list(F.struct("slot", F.coalesce("code", "value").alias("value")))).alias("v")))
    return rows.join(coded, "_row", "left").select("_df.*", F.coalesce(F.col("v.value"), F.col(f"_df.{col}")).alias(output))
