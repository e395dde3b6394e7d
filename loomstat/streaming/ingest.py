"""Scrape log to sample table, as a stream.

Each scrape counts once, however late it is repeated: rows whose scrape_id has
landed before are dropped.  Every scrape yields a health sample (metric
``up``, line 0, ts = scheduled time, 1.0 when it answered 200 within the
timeout); successful bodies also yield their parsed sample lines.  Lines
that do not parse go to a quarantine table.  Both tables are written per
micro-batch and partitioned, samples by UTC date of ts first and then by batch
id, so replaying a batch after a restart overwrites rather than doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.timeutil import utc_date
from loomstat.operators.scrapes import healthy
from loomstat.sources import exposition as E

SAMPLE_SCHEMA = ("scrape_id bigint, line_no int, metric string, job string, instance string, "
                 "labels map<string,string>, ts timestamp, value double")


def _ingest_sql() -> str:
    from loomstat.sources.exposition import METRIC_INGEST_SQL
    return f"""
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scrape_id) AS copy FROM scrape_log) WHERE copy = 1)
SELECT scrape_id, 0 AS line_no, 'up' AS metric, job, instance, MAP {{}}::MAP(VARCHAR, VARCHAR) AS labels,
       scheduled_at AS ts, CASE WHEN status = 200 AND duration_ms <= 5000 THEN 1.0 ELSE 0.0 END AS value
FROM s
UNION ALL
SELECT * FROM ({METRIC_INGEST_SQL})
"""


# Health samples of every scrape plus parsed samples of successful bodies.
SCRAPE_INGEST_SQL = _ingest_sql()


def health_samples(scrapes: DataFrame, timeout_ms: int = 5000) -> DataFrame:
    return scrapes.select("scrape_id", F.lit(0).alias("line_no"), F.lit("up").alias("metric"), "job", "instance",
                          F.create_map().cast("map<string,string>").alias("labels"),
                          F.col("scheduled_at").alias("ts"),
                          F.coalesce(healthy(timeout_ms), F.lit(False)).cast("double").alias("value"))


def not_landed(batch: DataFrame, batch_id: int, out_dir: str) -> DataFrame:
    """One row per scrape of ``batch`` that no earlier batch has landed.  Repeats
    share the scheduled time, so only that date's partitions are read."""
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(["scrape_id"])
    if not batch_id:
        return fresh
    dates = [r[0] for r in batch.select(utc_date(F.col("scheduled_at"))).distinct().collect()]
    landed = (spark.read.schema(f"{SAMPLE_SCHEMA}, date date, batch bigint").parquet(f"{out_dir}/samples")
              .where(F.col("date").isin(dates) & (F.col("batch") < batch_id) & (F.col("line_no") == 0)))
    return fresh.join(landed.select("scrape_id"), "scrape_id", "left_anti").select(*batch.columns)


def write_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write one micro-batch: health and parsed samples by UTC date, and the
    unparsable lines; each body is parsed once for both outputs."""
    batch = not_landed(batch, batch_id, out_dir).persist()
    ok = batch.where((F.col("status") == 200) & F.col("body").isNotNull())
    parsed = E.parsed_body_lines(ok).persist()
    try:
        rows = health_samples(batch).unionByName(E.samples_of(parsed))
        (rows.withColumns({"date": utc_date(F.col("ts")), "batch": F.lit(batch_id).cast("bigint")}).write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch")
         .parquet(f"{out_dir}/samples"))
        E.errors_of(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
    finally:
        parsed.unpersist()
        batch.unpersist()


def start_ingest_stream(log: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    writer = (log.writeStream.foreachBatch(lambda df, i: write_batch(df, i, out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def sample_table(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = spark.read.schema(SAMPLE_SCHEMA + ", date date, batch bigint").parquet(f"{out_dir}/samples")
    return rows.drop("batch", "date")
