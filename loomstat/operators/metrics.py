"""Operators on metric samples ``(metric, job, instance, labels, ts, value,
ingested_at)``.

A series is metric, job, instance and the labels compared as a set of
pairs (``series.series_key``).  Everything here is built-in Spark SQL:
selection and thresholds are filters, de-duplication and rollups are
aggregations with map-side partial aggregation, and time-ordered work
(gaps, counter deltas, as-of steps, condition runs) goes through the
chunked helpers of ``loomstat.operators.series``.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstat.functions.timeutil import MICROS, floor_time, seconds_between, utc_date
from loomstat.operators.partitioning import deal
from loomstat.operators.series import condition_runs, series_key, with_neighbors

SAMPLE_COLUMNS = ("metric", "job", "instance", "labels", "ts", "value", "ingested_at")
#: Metrics behind the host dashboard.
GAUGES = ("up", "node_load1", "node_memory_MemAvailable_bytes", "node_filesystem_avail_bytes")
COUNTERS = ("node_cpu_seconds_total", "node_network_receive_bytes_total", "node_network_transmit_bytes_total")
COMPARISONS = {"<": operator.lt, ">": operator.gt, "<=": operator.le, ">=": operator.ge, "==": operator.eq}


def with_series(df: DataFrame, name: str = "_lk") -> DataFrame:
    """Add the order-free label key used to group series."""
    return df.withColumn(name, series_key(F.col("labels")))


def matcher_condition(matchers: Mapping[str, str]) -> Column:
    """Exact label matchers: ``job`` and ``instance`` compare to their columns,
    any other key to that label; a missing label never matches."""
    cond = F.lit(True)
    for k, v in matchers.items():
        if k in ("job", "instance", "metric"):
            cond = cond & (F.col(k) == F.lit(v))
        else:
            cond = cond & F.coalesce(F.try_element_at(F.col("labels"), F.lit(k)) == F.lit(v), F.lit(False))
    return cond


def series_select(samples: DataFrame, metric: str, **matchers: str) -> DataFrame:
    """Samples of ``metric`` whose labels equal ``matchers`` exactly."""
    return samples.where((F.col("metric") == F.lit(metric)) & matcher_condition(matchers))


def comparison(value: Column, op: str, threshold: float) -> Column:
    """``value op threshold``; NaN never satisfies any comparison."""
    if op not in COMPARISONS:
        raise ValueError(f"unknown comparison {op!r}")
    return ~F.isnan(value) & COMPARISONS[op](value, F.lit(threshold))


def threshold_filter(samples: DataFrame, below: float = 1.0) -> DataFrame:
    """Samples with value below ``below``, unchanged; NaN is below nothing."""
    return samples.where(comparison(F.col("value"), "<", below))


def dedup_samples(samples: DataFrame, latest: bool = False) -> DataFrame:
    """One row per series and ts: the row that arrived first (or last, with
    ``latest``); among rows sharing that arrival, the smallest value, NaN
    after numbers.  Labels are those stored in the chosen row."""
    keyed = deal(with_series(samples), samples.count(), "metric", "job", "instance", "_lk", "ts")
    arrival = F.col("ingested_at")
    if latest:
        arrival = F.lit(0) - F.unix_micros(arrival)
    chosen = F.min_by(F.struct(*[F.col(c) for c in SAMPLE_COLUMNS]), F.struct(arrival, F.col("value")))
    return (keyed.groupBy("metric", "job", "instance", "_lk", "ts").agg(chosen.alias("_row"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in SAMPLE_COLUMNS]))


def late_report(samples: DataFrame, late_seconds: float = 60.0) -> DataFrame:
    """Per instance and UTC day of ts: rows, rows later than ``late_seconds``,
    and the largest delay (ingested_at - ts, which can be negative)."""
    delay = seconds_between(F.col("ingested_at"), F.col("ts"))
    return (samples.withColumn("_delay", delay)
            .groupBy("instance", utc_date(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_delay") > late_seconds).alias("n_late"),
                 F.max("_delay").alias("max_delay_s")))


def retention_cutoff(samples: DataFrame, keep_seconds: int = 7 * 86_400) -> Column:
    """``max(ts) - keep`` as a scalar subquery."""
    return F.timestamp_micros(samples.select(F.max(F.unix_micros("ts"))).scalar() - F.lit(keep_seconds * MICROS))


def retain(samples: DataFrame, cutoff: Column, day_col: str | None = None) -> DataFrame:
    """Samples at or after ``cutoff``.  With a day partition column, whole
    days before the cutoff's day are pruned before any row is read."""
    out = samples
    if day_col is not None:
        out = out.where(F.col(day_col) >= utc_date(cutoff))
    return out.where(F.col("ts") >= cutoff)


def gap_report(samples: DataFrame, max_step_seconds: float = 30.0, interval_seconds: float = 15.0) -> DataFrame:
    """Per series (job, instance, label set): each pair of consecutive distinct
    ts more than ``max_step_seconds`` apart, with the samples missing between."""
    keyed = with_series(samples).select("job", "instance", "_lk", "ts").distinct()
    nb = with_neighbors(keyed, ["job", "instance", "_lk"], "ts")
    gaps = nb.where(F.col("prev_ts").isNotNull() &
                    (seconds_between(F.col("ts"), F.col("prev_ts")) > max_step_seconds))
    missing = F.round(seconds_between(F.col("ts"), F.col("prev_ts")) / interval_seconds).cast("bigint") - 1
    return gaps.select("job", "instance", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                       missing.alias("missing"))


def rollup(samples: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Per series and UTC-aligned bucket: non-NaN count, min, max, mean, and
    the value at the bucket's largest ts (may be NaN).  Input should be
    de-duplicated to one row per series and ts."""
    keyed = with_series(samples).withColumn("bucket_start", floor_time(F.col("ts"), bucket_seconds))
    v = F.when(~F.isnan("value"), F.col("value"))
    out = keyed.groupBy("metric", "job", "instance", "_lk", "bucket_start").agg(
        F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("avg"),
        F.max_by("value", "ts").alias("last"))
    return out.select("metric", "job", "instance", F.map_from_entries("_lk").alias("labels"), "bucket_start",
                      "n", "min", "max", "avg", "last")


def counter_increase(samples: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Per series (job, instance, label set) and bucket of the later sample:
    the sum of counter deltas, a drop counting as a reset (delta = new value),
    and the per-second rate.  NaN samples are skipped."""
    keyed = (with_series(samples).where(~F.isnan("value"))
             .select("job", "instance", "_lk", "ts", "value"))
    nb = with_neighbors(keyed, ["job", "instance", "_lk"], "ts", ["value"])
    delta = F.when(F.col("value") >= F.col("prev_value"), F.col("value") - F.col("prev_value")) \
        .otherwise(F.col("value"))
    out = (nb.where(F.col("prev_ts").isNotNull())
           .groupBy("job", "instance", "_lk", floor_time(F.col("ts"), bucket_seconds).alias("bucket_start"))
           .agg(F.sum(delta).alias("increase")))
    return out.select("job", "instance", F.map_from_entries("_lk").alias("labels"), "bucket_start",
                      "increase", (F.col("increase") / float(bucket_seconds)).alias("per_second"))


def host_panels(samples: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Health, load, processor use, memory, disk and traffic per host (job and
    instance) and bucket, from samples with one row per series and ts.

    Counters are read as in :func:`counter_increase`.  A column is null where
    the bucket has no sample, or no increase, for it.
    """
    sound = samples.where(~F.isnan("value"))
    bucket = floor_time(F.col("ts"), bucket_seconds).alias("bucket_start")
    gauges = (sound.where(F.col("metric").isin(*GAUGES))
              .select("job", "instance", bucket, "metric", "value", F.lit(False).alias("idle")))
    counted = with_neighbors(with_series(sound.where(F.col("metric").isin(*COUNTERS)))
                             .select("metric", "job", "instance", "_lk", "ts", "value"), ["metric", "job", "instance", "_lk"], "ts", ["value"])
    increase = (F.when(F.col("prev_ts").isNull(), F.lit(None)).when(F.col("value") >= F.col("prev_value"), F.col("value") - F.col("prev_value"))
                .otherwise(F.col("value")))
    idle = F.exists("_lk", lambda e: (e["key"] == "mode") & F.coalesce(e["value"] == "idle", F.lit(False)))
    counters = counted.select("job", "instance", bucket, "metric", increase.alias("value"), idle.alias("idle"))
    of = lambda metric, value=F.col("value"): F.when(F.col("metric") == metric, value)
    busy = F.sum(of("node_cpu_seconds_total", F.when(F.col("idle") & F.col("value").isNotNull(), 0.0).otherwise(F.col("value"))))
    return gauges.unionByName(counters).groupBy("job", "instance", "bucket_start").agg(
        F.avg(of("up")).alias("health"), F.avg(of("node_load1")).alias("load1"),
        (busy / F.nullif(F.sum(of("node_cpu_seconds_total")), F.lit(0.0))).alias("cpu_busy"),
        F.avg(of("node_memory_MemAvailable_bytes")).alias("mem_available"),
        F.min(of("node_filesystem_avail_bytes")).alias("disk_available"),
        (F.sum(of("node_network_receive_bytes_total")) / float(bucket_seconds)).alias("receive_per_s"),
        (F.sum(of("node_network_transmit_bytes_total")) / float(bucket_seconds)).alias("transmit_per_s"))


def at_steps(samples: DataFrame, keys: Sequence[str], start: str, end: str, step_seconds: int = 60,
             lookback_seconds: int = 300) -> DataFrame:
    """Latest sample of each series at each step in ``[start, end]``, looking
    back ``lookback_seconds`` (a sample exactly that old is not used).

    An as-of lookup without a join: each sample is valid from its ts until
    the next sample or the end of the lookback, and emits only the steps in
    that interval (at most lookback/step of them).
    """
    per_ts = samples.groupBy(*keys, "ts").agg(F.min("value").alias("value"))
    nb = with_neighbors(per_ts, keys, "ts")
    t0 = F.unix_micros(F.lit(start).cast("timestamp"))
    t1 = F.unix_micros(F.lit(end).cast("timestamp"))
    step = step_seconds * MICROS
    ts = F.unix_micros(F.col("ts"))
    until = F.least(F.coalesce(F.unix_micros(F.col("next_ts")), ts + lookback_seconds * MICROS),
                    ts + lookback_seconds * MICROS) - 1
    first = F.greatest(F.ceil((ts - t0) / F.lit(step)), F.lit(0)).cast("bigint")
    last = F.floor((F.least(until, t1) - t0) / F.lit(step)).cast("bigint")
    valid = nb.where(last >= first).select(*keys, "ts", "value", first.alias("_a"), last.alias("_b"))
    steps = valid.select(*keys, F.col("ts").alias("sample_ts"), "value",
                         F.explode(F.sequence("_a", "_b")).alias("_k"))
    return steps.withColumn("step", F.timestamp_micros(t0 + F.col("_k") * F.lit(step))).drop("_k")


def episodes(samples: DataFrame, keys: Sequence[str], op: str, threshold: float, hold_seconds: float,
             max_gap_seconds: float = 300.0, end: Column | None = None) -> DataFrame:
    """Runs in which ``value op threshold`` holds, per series ``keys``.

    Rows sharing a ts count once with their smallest value.  ``end`` (the
    largest selected ts by default) closes silent runs: a run whose last
    sample is followed by silence longer than the gap resolves at
    ``last + gap`` when that is not later than ``end``.
    """
    per_ts = samples.groupBy(*keys, "ts").agg(F.min("value").alias("value"))
    if end is None:
        end = F.timestamp_micros(samples.select(F.max(F.unix_micros("ts"))).scalar())
    flagged = per_ts.withColumn("_cond", comparison(F.col("value"), op, threshold))
    return condition_runs(flagged, keys, "ts", "_cond", hold_seconds, max_gap_seconds, end)


def approx_series(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct series (job, instance, label set) per metric, from
    a 64-bit hash of the series identity."""
    ident = F.xxhash64(F.col("job"), F.col("instance"), series_key(F.col("labels")))
    return samples.groupBy("metric").agg(F.approx_count_distinct(ident, rsd).cast("double").alias("approx_series"))


def top_daily(samples: DataFrame, n: int = 5) -> DataFrame:
    """Per UTC day, the ``n`` instances with the highest mean non-NaN value
    (ties by instance), ranked from 1."""
    daily = (samples.where(~F.isnan("value"))
             .groupBy(utc_date(F.col("ts")).alias("day"), "instance").agg(F.avg("value").alias("avg_load")))
    w = Window.partitionBy("day").orderBy(F.col("avg_load").desc(), F.col("instance").asc())
    return (daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("day", F.col("rank").cast("int"), "instance", "avg_load"))


def batch_freshness(samples: DataFrame, label: str = "exported_job") -> DataFrame:
    """Per value of ``label``: the largest non-NaN, non-zero value read as epoch
    seconds, the number of rows and the latest ts."""
    job = F.try_element_at(F.col("labels"), F.lit(label))
    best = F.max(F.when(~F.isnan("value"), F.col("value")))
    out = (samples.withColumn("_job", job).where(F.col("_job").isNotNull())
           .groupBy(F.col("_job").alias(label))
           .agg(best.alias("_best"), F.count(F.lit(1)).alias("n_samples"), F.max("ts").alias("last_report")))
    last = F.when(F.col("_best").isNotNull() & (F.col("_best") != 0),
                  F.timestamp_micros((F.col("_best") * MICROS).cast("bigint")))
    return out.select(label, last.alias("last_success"), "n_samples", "last_report")


def depletion_forecast(samples: DataFrame, window_seconds: int = 86_400) -> DataFrame:
    """When each series runs down to zero, by the least-squares line through its samples
    of the ``window_seconds`` before the latest ``ts`` of all series.

    Takes one finite sample per series and ts.  Series with fewer than two samples in the window give
    no row; ``days_left`` counts from the latest ts, is null without a fall and 0 once the line is at zero.
    """
    end = F.timestamp_micros(samples.select(F.max(F.unix_micros("ts"))).scalar())
    days = seconds_between(F.col("ts"), end) / 86_400.0
    v = F.col("value")
    lines = (with_series(samples).where(F.col("ts") > end - F.make_dt_interval(secs=F.lit(window_seconds)))
             .groupBy("job", "instance", "_lk")
             .agg(F.count("*").alias("n"), F.max("ts").alias("sampled_at"), F.max_by(v, "ts").alias("avail_bytes"),
                  F.regr_slope(v, days).alias("bytes_per_day"), F.regr_intercept(v, days).alias("_at_end")))
    left = F.when(F.col("bytes_per_day") < 0, F.greatest(F.lit(0.0), F.col("_at_end") / -F.col("bytes_per_day")))
    return lines.where("n >= 2").select("job", "instance", F.map_from_entries("_lk").alias("labels"), "sampled_at", "avail_bytes",
                                        "bytes_per_day", left.alias("days_left"))


def finite(samples: DataFrame) -> DataFrame:
    """Samples whose value is neither NaN nor infinite."""
    return samples.where(~F.isnan("value") & (F.abs("value") != float("inf")))


def request_errors(samples: DataFrame) -> DataFrame:
    """Requests answered per job, handler and UTC day, and the share with a code from 500 on.

    Takes finite counter samples ``(origin, job, instance, labels, ts, value)``, one per series and ts;
    series of different ``origin`` are never the same.  A counter that falls has started again from zero.
    """
    keys = ["origin", "job", "instance", "_lk"]
    counted = with_neighbors(with_series(samples).select(*keys, "ts", "value"), keys, "ts", ["value"]).where(F.col("prev_ts").isNotNull())
    label = lambda name: F.try_element_at(F.map_from_entries("_lk"), F.lit(name))
    added = F.when(F.col("value") >= F.col("prev_value"), F.col("value") - F.col("prev_value")).otherwise(F.col("value"))
    failed = F.coalesce(F.startswith(label("code"), F.lit("5")), F.lit(False))
    return (counted.groupBy("job", label("handler").alias("handler"), utc_date(F.col("ts")).alias("day"))
            .agg(F.sum(added).alias("requests"), F.sum(F.when(failed, added).otherwise(0.0)).alias("errors"))
            .withColumn("error_share", F.col("errors") / F.nullif(F.col("requests"), F.lit(0.0))))
