"""Target health from the scrape log read as a stream.

Scrape results that arrive later than the allowed lateness are dropped at
the source; the rest land, joined to their scrape target, in an
append-only table through the exactly-once file sink.  The tick series
(missing ticks down) is derived from the landed rows, so it is the same
however the stream was cut into batches and after any restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.operators import scrapes as S

LANDED = ("target_id", "scheduled_at", "status", "duration_ms")


def counted_scrapes(log: DataFrame, targets: DataFrame, lateness_s: float = 600) -> DataFrame:
    """Scrape rows of ``scrape`` targets that arrived within the lateness."""
    on_time = log.where(F.unix_micros("ingested_at") <= F.unix_micros("scheduled_at") + int(lateness_s * 1_000_000))
    scraped = targets.where(F.col("source") == "scrape").select("target_id")
    return on_time.join(scraped, "target_id").select(*LANDED)


def start_health_stream(log: DataFrame, targets: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True, lateness_s: float = 600):
    writer = (counted_scrapes(log, targets, lateness_s).writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def health_table(spark: SparkSession, out_dir: str, targets: DataFrame, schema) -> DataFrame:
    """One 0/1 sample per target and 15 s tick from the landed scrape rows."""
    landed = spark.read.schema(schema).parquet(out_dir)
    return S.target_health(landed, targets, 15, 5000)
