"""State changes of an alert rule, followed series by series on a sample stream.

Each series keeps its samples as state: stretches of evenly spaced samples on
one side of the threshold, in order of time.  A sample that arrives out of
order is put in its place and its run judged again.  The stream appends what
changed to an alert table: a row of 1 for a new transition, and one of -1 for a
transition that a late sample has undone.  A series that falls silent is
resolved by a timer and later forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loomstat.functions.timeutil import MICROS
from loomstat.operators.series import series_key
from loomstat.session import ship_package
from loomstat.streaming.landing import LATENESS_S, on_time

#: Samples that the InstanceDown rule reads.
SERVICES_UP = (("metric", "up"), ("job", "services"))
NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
FORGET_S = 86_400
HISTORY_S = 30 * 86_400
ENTRIES = "array<struct<key: string, value: string>>"
CHANGES = "instance string, series string, state string, at long, change int"


def rule_samples(matches=SERVICES_UP) -> Column:
    """The condition that selects a rule's samples from the stream."""
    condition = F.lit(True)
    for column, value in matches:
        condition = condition & (F.col(column) == value)
    return condition


def pack_samples(times: np.ndarray, below: np.ndarray) -> bytes:
    """Samples in order as stretches ``(first time, step, samples, below)``."""
    step = np.diff(times)
    breaks = np.ones(len(times), dtype=bool)
    breaks[1:] = below[1:] != below[:-1]
    breaks[2:] |= step[1:] != step[:-1]
    first = np.flatnonzero(breaks)
    sizes = np.diff(np.append(first, len(times)))
    steps = np.append(step, 0)[first]
    return np.column_stack((times[first], steps, sizes, below[first])).astype("<i8").tobytes()


def unpack_samples(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    first, step, sizes, below = np.frombuffer(raw, "<i8").reshape(-1, 4).T
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.repeat(first, sizes) + place * np.repeat(step, sizes), np.repeat(below, sizes).astype(bool)


def merged_samples(times: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Samples in order of time; of equal times one, below if any of them is."""
    order = np.argsort(times, kind="stable")
    times, below = times[order], below[order]
    first = np.flatnonzero(np.concatenate(([True], np.diff(times) > 0)))[:len(times)]
    return times[first], np.logical_or.reduceat(below, first) if len(first) else below


def transitions(times: np.ndarray, below: np.ndarray, hold: int, gap: int, silent: bool = False) -> set[tuple[str, int]]:
    """``(state, time)`` of every run below the threshold.  The last run stays
    open until a sample follows it, or the series is known to be ``silent``."""
    at = np.flatnonzero(below)
    if not len(at):
        return set()
    begins = np.concatenate(([True], (np.diff(at) > 1) | (np.diff(times[at]) > gap)))
    run = np.cumsum(begins) - 1
    active = times[at[begins]]
    held = np.flatnonzero(times[at] - active[run] >= hold)
    fired = times[at[held[np.unique(run[held], return_index=True)[1]]]]
    last = at[np.append(np.flatnonzero(begins)[1:], len(at)) - 1]
    if last[-1] == len(times) - 1 and not silent:
        last = last[:-1]
    after = np.append(times, np.iinfo(np.int64).max)[last + 1]
    resolved = np.minimum(after, times[last] + gap)
    return {(state, int(t)) for state, found in (("pending", active), ("firing", fired), ("resolved", resolved)) for t in found}


def _follow(hold: int, gap: int, silence_ms: int, forget_ms: int, history: int):
    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        raw, silent = state.get if state.exists else (b"", False)
        times, below = unpack_samples(bytes(raw))
        written = transitions(times, below, hold, gap, silent)
        if state.hasTimedOut:
            if silent:
                state.remove()
                return
            silent = True
        else:
            parts = [(f["at"].to_numpy(np.int64), f["below"].to_numpy(bool)) for f in frames]
            times, below = merged_samples(*(np.concatenate(x) for x in zip((times, below), *parts)))
            silent = False
        now = transitions(times, below, hold, gap, silent)
        rows = [(s, t, 1) for s, t in sorted(now - written)] + [(s, t, -1) for s, t in sorted(written - now)]
        # runs that ended before the last good sample of the history can go
        old = np.flatnonzero(~below & (times < times[-1] - history))
        keep = int(old[-1]) if len(old) else 0
        state.update((pack_samples(times[keep:], below[keep:]), silent))
        state.setTimeoutDuration(forget_ms if silent else silence_ms)
        rows.append(("seen", int(times[-1]), 0))
        out = pd.DataFrame(rows, columns=["state", "at", "change"])
        yield out.assign(instance=key[0], series=key[1])[["instance", "series", "state", "at", "change"]]
    return follow


def start_alerts(samples: DataFrame, selected: Column, out_dir: str, checkpoint: str, available_now: bool = True,
                 threshold: float = 1.0, hold_s: float = 300, gap_s: float = 300, lateness_s: float = LATENESS_S,
                 forget_s: float = FORGET_S, history_s: float = HISTORY_S):
    """Start the stream that follows the ``selected`` samples and appends changes to ``out_dir``.

    A restart from ``checkpoint`` neither repeats nor loses transitions.  Timers
    go by the clock: an open run resolves when its series has been silent for
    ``gap_s`` and the allowed lateness, and ``forget_s`` later its state goes.
    Samples older than ``history_s`` by the latest of their series are judged
    only with those that still come.
    """
    ship_package(samples.sparkSession)
    below = F.coalesce((F.col("value") < threshold) & ~F.isnan("value"), F.lit(False))
    rows = samples.where(on_time(lateness_s) & selected).select(
        "instance", F.to_json(series_key(F.col("labels"))).alias("series"), F.unix_micros("ts").alias("at"), below.alias("below"))
    follow = _follow(int(hold_s * MICROS), int(gap_s * MICROS), int((gap_s + lateness_s) * 1000), int(forget_s * 1000),
                     int(history_s * MICROS))
    changes = rows.groupBy("instance", "series").applyInPandasWithState(
        follow, CHANGES, "samples binary, silent boolean", "append", GroupStateTimeout.ProcessingTimeTimeout)
    writer = changes.writeStream.format("parquet").outputMode("append").option("path", out_dir).option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.trigger(processingTime="30 seconds").start()
    # timers alone would ask for one more batch for ever, so a stream that is to end runs batches for new rows only
    conf = samples.sparkSession.conf
    before = conf.get(NO_DATA_BATCHES)
    conf.set(NO_DATA_BATCHES, "false")
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        conf.set(NO_DATA_BATCHES, before)


def alert_table(spark: SparkSession, out_dir: str, alert: str = "InstanceDown", gap_s: float = 300) -> DataFrame:
    """``(alert, instance, labels, state, ts)`` as the stream has left it.

    A run is still open when its series' last sample is below the threshold.
    It counts as resolved ``gap_s`` after that sample once any series has a
    sample as late as that.
    """
    changes = spark.read.schema(CHANGES).parquet(out_dir)
    key = ["instance", "series"]
    stand = changes.groupBy(*key, "state", "at").agg(F.sum("change").alias("n")).where("n > 0").drop("n")
    newest = changes.where("state = 'seen'").select(F.max("at")).scalar()
    seen = changes.groupBy(*key).agg(F.max(F.when(F.col("state") == "seen", F.col("at"))).alias("last"))
    still = stand.groupBy(*key).agg((F.count_if(F.col("state") == "pending") > F.count_if(F.col("state") == "resolved")).alias("open"))
    closed = (still.where("open").join(seen, key)
              .select(*key, F.lit("resolved").alias("state"), (F.col("last") + int(gap_s * MICROS)).alias("at")).where(F.col("at") <= newest))
    labels = F.map_from_entries(F.from_json("series", ENTRIES))
    return stand.unionByName(closed).select(F.lit(alert).alias("alert"), "instance", labels.alias("labels"), "state",
                                            F.timestamp_micros("at").alias("ts"))


# Transitions of the InstanceDown runs over samples that arrived within ten minutes.
ALERT_STREAM_SQL = """
WITH sel AS (SELECT * FROM metric_samples WHERE metric = 'up' AND job = 'services'
             AND epoch_us(ingested_at) - epoch_us(ts) <= 600000000),
     s AS (SELECT instance, list_sort(map_entries(labels)) AS lk, ts, min(value) AS value FROM sel GROUP BY ALL),
     t AS (SELECT max(ts) AS top FROM s),
     f AS (SELECT *, coalesce(value < 1 AND lower(CAST(value AS VARCHAR)) <> 'nan', false) AS m FROM s),
     g AS (SELECT *, lag(ts) OVER w AS pts, lag(m) OVER w AS pm, lead(ts) OVER w AS nts
           FROM f WINDOW w AS (PARTITION BY instance, lk ORDER BY ts)),
     h AS (SELECT *, CASE WHEN m AND NOT (coalesce(pm, false) AND epoch_us(ts) - epoch_us(pts) <= 300000000)
                          THEN 1 ELSE 0 END AS st FROM g),
     i AS (SELECT *, sum(st) OVER (PARTITION BY instance, lk ORDER BY ts ROWS UNBOUNDED PRECEDING) AS rid FROM h),
     j AS (SELECT *, min(ts) OVER (PARTITION BY instance, lk, rid) AS act FROM i WHERE m),
     r AS (SELECT instance, lk, act AS active_at,
                  min(ts) FILTER (WHERE epoch_us(ts) - epoch_us(act) >= 300000000) AS fired_at,
                  max(ts) AS last_ts, arg_max_null(nts, ts) AS nxt FROM j GROUP BY instance, lk, act),
     e AS (SELECT instance, lk, active_at, fired_at,
                  CASE WHEN nxt IS NOT NULL AND epoch_us(nxt) - epoch_us(last_ts) <= 300000000 THEN nxt
                       WHEN last_ts + INTERVAL 300 SECOND <= (SELECT top FROM t) THEN last_ts + INTERVAL 300 SECOND
                  END AS resolved_at FROM r)
SELECT 'InstanceDown' AS alert, instance, map_from_entries(lk) AS labels, 'pending' AS state, active_at AS ts FROM e
UNION ALL
SELECT 'InstanceDown', instance, map_from_entries(lk), 'firing', fired_at FROM e WHERE fired_at IS NOT NULL
UNION ALL
SELECT 'InstanceDown', instance, map_from_entries(lk), 'resolved', resolved_at FROM e WHERE resolved_at IS NOT NULL
"""
