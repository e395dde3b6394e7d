"""Global ranks without sorting a whole table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstat.session import saved

_ROW_BITS = 33


def rank_rows(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """``df`` with ``name``: the place of each row, from 0, in the order given.

    Rows are dealt into ranges of the order and numbered inside each range; a
    range's offset is the size of the ranges before it.  The numbered rows are
    written before they are counted, so both steps see the same ranges.
    """
    numbered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_place", F.monotonically_increasing_id()))
    numbered = saved(numbered, "ranks")
    part = F.shiftright("_place", _ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (numbered.groupBy(part.alias("_part")).count()  # one row per range
               .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    return (numbered.withColumn("_part", part).join(offsets, "_part")
            .withColumn(name, F.col("_start") + F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1))
            .drop("_part", "_start", "_place"))
