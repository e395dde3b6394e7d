"""Samples landed from a stream, from which rollups are derived.

Samples that arrive later than the allowed lateness are dropped at the source;
the selected rest lands in a table partitioned by day through the exactly-once
file sink.  No watermark takes part, so neither the order in which files come
nor a sample stamped ahead of its time can make a counted sample disappear, and
results do not depend on how the stream is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.timeutil import MICROS, utc_date

LATENESS_S = 600


def on_time(lateness_s: float = LATENESS_S) -> Column:
    """Whether a sample arrived within the allowed lateness."""
    return F.unix_micros("ingested_at") - F.unix_micros("ts") <= int(lateness_s * MICROS)


def start_landing(samples: DataFrame, selected: Column, out_dir: str, checkpoint: str, available_now: bool = True,
                  lateness_s: float = LATENESS_S):
    """Start the stream that appends ``selected`` samples to ``out_dir``; a
    restart from ``checkpoint`` neither loses nor doubles them."""
    writer = (samples.where(on_time(lateness_s) & selected).withColumn("day", utc_date(F.col("ts"))).writeStream.format("parquet")
              .outputMode("append").partitionBy("day").option("path", out_dir).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def landed_samples(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """The landed samples with the columns of ``schema``, that of the stream."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return spark.read.schema(f"{columns}, day date").parquet(out_dir).drop("day")


def is_final(moment: Column, landed: DataFrame, lateness_s: float = LATENESS_S) -> Column:
    """Whether no sample up to ``moment`` can still arrive in time, going by the latest arrival."""
    latest = landed.select(F.max(F.unix_micros("ingested_at"))).scalar()
    return F.unix_micros(moment) + int(lateness_s * MICROS) <= latest
