"""The keyed sample store: a Parquet table partitioned by UTC day of ts.

Merging a batch rewrites only the days the batch touches (dynamic
partition overwrite), after staging the merged days in a separate folder
so that no job overwrites a folder it is reading.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.timeutil import MICROS, utc_date
from loomstat.operators import metrics as M
from loomstat.operators.partitioning import deal
from loomstat.session import run_dir, saved


def store_rows(samples: DataFrame) -> DataFrame:
    return samples.select(*M.SAMPLE_COLUMNS).withColumn("day", utc_date(F.col("ts")))


def write_store(samples: DataFrame, path: str, keyed: bool = False) -> str:
    """Write ``samples`` as a store partitioned by UTC day; returns ``path``.
    A keyed store holds one row per series and ts, the latest arrival winning."""
    rows = store_rows(M.dedup_samples(samples, latest=True) if keyed else samples)
    # Spark sorts what a task writes by day, so a task gets some hours of samples rather than a part of a file
    deal(rows.withColumn("_hour", F.date_trunc("hour", "ts")), samples.count(), "_hour", "instance").drop("_hour").write.mode("overwrite").partitionBy("day").parquet(path)
    return path


def read_store(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a store written by ``write_store`` from samples shaped like ``like``
    (an empty store has no files to infer a schema from)."""
    return spark.read.schema(store_rows(like).schema).parquet(path)


def merge_samples(spark: SparkSession, store: str, batch: DataFrame, staging: str) -> None:
    """Upsert ``batch`` into the store: one row per series and ts, the latest
    arrival winning (ties: smallest value, NaN last).  Merging the same
    batch twice leaves the store unchanged."""
    batch = store_rows(batch)
    days = [r["day"] for r in batch.select("day").distinct().collect()]
    if not days:
        return
    schema = batch.schema
    current = spark.read.schema(schema).parquet(store).where(F.col("day").isin(days))
    merged = M.dedup_samples(current.drop("day").unionByName(batch.drop("day")), latest=True)
    merged.withColumn("day", utc_date(F.col("ts"))).write.mode("overwrite").partitionBy("day").parquet(staging)
    (spark.read.schema(schema).parquet(staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store))


class SampleStore:
    """A store that this run writes, and whose expired days it may therefore delete."""

    def __init__(self, samples: DataFrame, job: str) -> None:
        self.spark, self.like = samples.sparkSession, samples
        self.path = write_store(samples, f"{run_dir(self.spark, job)}/store")

    def rows(self) -> DataFrame:
        return read_store(self.spark, self.path, self.like)

    def delete_days(self, days: list[date]) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = path(self.path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        for day in days:
            files.delete(path(self.path, f"day={day}"), True)

    def expire(self, keep_seconds: int = 7 * 86_400) -> None:
        """Delete samples older than ``keep_seconds`` before the latest one.

        The cutoff's day is replaced first and whole days go last, so a run
        that stops between the two loses nothing that was to stay.
        """
        stored = self.rows()
        newest = stored.agg(F.max(F.unix_micros("ts"))).first()[0]
        if newest is None:
            return
        at = F.timestamp_micros(F.lit(newest - keep_seconds * MICROS))
        kept = saved(stored.where((F.col("day") == utc_date(at)) & (F.col("ts") >= at)), "retention")
        emptied = kept.isEmpty()
        (kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.path))
        before = F.col("day") <= utc_date(at) if emptied else F.col("day") < utc_date(at)
        self.delete_days([r["day"] for r in stored.where(before).select("day").distinct().collect()])

    def upkeep(self, keep_seconds: int = 7 * 86_400) -> DataFrame:
        """Delete samples older than ``keep_seconds`` before the latest one, and
        repeats; returns ``day, n_stored, n_expired, n_repeated, n_kept``.

        Of the rows of one series and ts the first to arrive stays.  Only days
        that lose rows are rewritten, and wholly expired days are removed.
        """
        stored = self.rows()
        newest = stored.agg(F.max(F.unix_micros("ts"))).first()[0]
        cutoff = F.timestamp_micros(F.lit(newest).cast("long") - keep_seconds * MICROS)
        kept = saved(store_rows(M.dedup_samples(stored.where(F.col("ts") >= cutoff))), "upkeep")
        before = stored.groupBy("day").agg(F.count(F.lit(1)).alias("n_stored"), F.count_if(F.col("ts") < cutoff).alias("n_expired"))
        after = kept.groupBy("day").agg(F.count(F.lit(1)).alias("n_kept"))
        n_kept = F.coalesce("n_kept", F.lit(0))
        report = saved(before.join(after, "day", "left").select(
            "day", "n_stored", "n_expired", (F.col("n_stored") - F.col("n_expired") - n_kept).alias("n_repeated"), n_kept.alias("n_kept")), "upkeep")
        changed = report.where("n_stored > n_kept").select("day", "n_kept").collect()  # one row per day
        (kept.where(F.col("day").isin([r["day"] for r in changed if r["n_kept"]])).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.path))
        self.delete_days([r["day"] for r in changed if not r["n_kept"]])
        return report
