"""Operators on the scrape log: per-tick health, availability, stale targets
and scrape-duration quantiles.

A scrape is healthy when it answered 200 within the timeout.  Health is
defined on each target's own 15 s grid, from its first to its last
scheduled scrape, so a skipped tick counts as down.  Ticks are generated
per target and day, so a target with a long history is spread over many
tasks instead of one exploded array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.functions.timeutil import MICROS, floor_time, utc_date

DAY_US = 86_400 * MICROS


def healthy(timeout_ms: int = 5000) -> Column:
    return (F.col("status") == 200) & (F.col("duration_ms") <= timeout_ms)


def tick_outcomes(scrape_log: DataFrame, timeout_ms: int = 5000) -> DataFrame:
    """``(target_id, ts, ok)``: whether any row of the target at that scheduled
    time was healthy; repeated rows change nothing."""
    return (scrape_log.groupBy("target_id", F.col("scheduled_at").alias("ts"))
            .agg(F.max(F.coalesce(healthy(timeout_ms), F.lit(False)).cast("int")).alias("ok")))


def tick_grid(spans: DataFrame, interval_seconds: int = 15) -> DataFrame:
    """``(target_id, ts)`` for every tick ``first + k * interval <= last`` of each
    span ``(target_id, first, last)``, generated one day at a time."""
    step = interval_seconds * MICROS
    t0, t1 = F.unix_micros(F.col("first")), F.unix_micros(F.col("last"))
    days = spans.select("target_id", t0.alias("_t0"), t1.alias("_t1"),
                        F.explode(F.sequence(F.floor(t0 / DAY_US), F.floor(t1 / DAY_US))).alias("_day"))
    # ticks of this span inside [day start, next day start)
    lo = F.greatest(F.col("_t0"), F.col("_day") * DAY_US)
    hi = F.least(F.col("_t1"), (F.col("_day") + 1) * DAY_US - 1)
    k0 = F.ceil((lo - F.col("_t0")) / F.lit(step)).cast("bigint")
    k1 = F.floor((hi - F.col("_t0")) / F.lit(step)).cast("bigint")
    # one row per target and day, spread so a long-lived target's ticks are
    # generated by many tasks
    ranges = (days.select("target_id", "_t0", "_day", k0.alias("_k0"), k1.alias("_k1")).where("_k1 >= _k0")
              .repartition("target_id", "_day").drop("_day"))
    ticks = ranges.select("target_id", "_t0", F.explode(F.sequence("_k0", "_k1")).alias("_k"))
    return ticks.select("target_id", F.timestamp_micros(F.col("_t0") + F.col("_k") * F.lit(step)).alias("ts"))


def target_health(scrape_log: DataFrame, targets: DataFrame, interval_seconds: int = 15,
                  timeout_ms: int = 5000) -> DataFrame:
    """One 0/1 health sample per scrape target per tick; missing, failed,
    erroring and timed-out scrapes all give 0.0.

    ``targets`` is the target table; only ``source = 'scrape'`` targets
    with rows in the log take part.
    """
    scraped = targets.where(F.col("source") == "scrape").select("target_id", "job", "instance")
    log = scrape_log.join(scraped.select("target_id"), "target_id", "left_semi")
    spans = log.groupBy("target_id").agg(F.min("scheduled_at").alias("first"), F.max("scheduled_at").alias("last"))
    ticks = tick_grid(spans, interval_seconds)
    outcomes = tick_outcomes(log, timeout_ms)
    health = ticks.join(outcomes, ["target_id", "ts"], "left")
    return (health.join(scraped, "target_id")
            .select("target_id", "job", "instance", "ts",
                    F.coalesce(F.col("ok"), F.lit(0)).cast("double").alias("value")))


def availability(health: DataFrame) -> DataFrame:
    """Per target and UTC day: ticks expected, ticks healthy and their ratio."""
    return (health.groupBy("target_id", utc_date(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("expected"), F.count_if(F.col("value") == 1.0).alias("healthy"))
            .withColumn("availability", F.col("healthy") / F.col("expected")))


def stale_targets(targets: DataFrame, scrape_log: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Active scrape targets with no 200 response in the last ``window_seconds``
    before the latest scheduled scrape of the log."""
    latest = F.timestamp_micros(scrape_log.select(F.max(F.unix_micros("scheduled_at"))).scalar())
    active = targets.where((F.col("source") == "scrape") &
                           (F.col("removed_at").isNull() | (F.col("removed_at") > latest)))
    success = (scrape_log.where(F.col("status") == 200).groupBy("target_id")
               .agg(F.max("scheduled_at").alias("last_success")))
    cutoff = F.timestamp_micros(F.unix_micros(latest) - F.lit(window_seconds * MICROS))
    return (active.join(success, "target_id", "left")
            .where(F.col("last_success").isNull() | (F.col("last_success") < cutoff))
            .select("target_id", "instance", "last_success"))


def duration_quantiles(scrape_log: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per job and UTC hour: successful scrapes (each scrape_id once) and
    approximate duration quantiles (rank error at most ``1/accuracy`` of n)."""
    ok = scrape_log.where(F.col("status") == 200).dropDuplicates(["scrape_id"])
    q = F.percentile_approx("duration_ms", list(quantiles), accuracy)
    out = (ok.groupBy("job", floor_time(F.col("scheduled_at"), 3600).alias("hour_start"))
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select("job", "hour_start", "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])
