"""Time-ordered work on series that stays parallel when one series is huge.

A per-series window (``partitionBy(series).orderBy(ts)``) sends a whole
series through one task; a hot series holding a third of all rows would
then serialise the job.  These helpers cut each series into time chunks
(a day by default), run the window per ``(series, chunk)``, and stitch the
chunk edges through a small per-chunk summary: one row per series and
chunk, joined back on the chunk key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstat.functions.timeutil import MICROS
from loomstat.operators.partitioning import deal

DAY_SECONDS = 86_400


def series_key(labels: Column) -> Column:
    """Labels as a sorted array of (key, value) entries: a groupable series
    identity where label order does not matter."""
    return F.array_sort(F.map_entries(labels))


def canonical_labels(labels: Column) -> Column:
    """The labels map rebuilt from its sorted entries."""
    return F.map_from_entries(F.array_sort(F.map_entries(labels)))


def _chunk(ts: str, chunk_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(chunk_seconds * MICROS)).cast("bigint")


def in_chunks(df: DataFrame, keys: Sequence[str], ts: str, rows: int, chunk_seconds: int = DAY_SECONDS) -> DataFrame:
    """``df``, of about ``rows`` rows, with its time chunk ``_chunk`` and dealt by series and chunk,
    as :func:`condition_runs` needs it.  Rows count four times, as a task groups and sorts each of them in several steps."""
    return deal(df.withColumn("_chunk", _chunk(ts, chunk_seconds)), 4 * rows, *keys, "_chunk")


def with_neighbors(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str] = (),
                   chunk_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for ``ts`` and each of ``cols``: the
    values of the previous and next row of the same series in ``ts`` order.

    Rows must be unique per ``(keys, ts)``.
    """
    names = [ts, *[c for c in cols if c != ts]]
    w = Window.partitionBy(*keys, "_chunk").orderBy(ts)
    d = df.withColumn("_chunk", _chunk(ts, chunk_seconds))
    d = d.select("*", *[F.lag(c).over(w).alias(f"_p_{c}") for c in names],
                 *[F.lead(c).over(w).alias(f"_n_{c}") for c in names])
    edge = F.struct(*[F.col(c) for c in names])
    summary = d.groupBy(*keys, "_chunk").agg(F.min_by(edge, F.col(ts)).alias("_first"),
                                             F.max_by(edge, F.col(ts)).alias("_last"))
    ws = Window.partitionBy(*keys).orderBy("_chunk")
    summary = summary.select(*keys, "_chunk", F.lag("_last").over(ws).alias("_before"),
                             F.lead("_first").over(ws).alias("_after"))
    d = d.join(summary, [*keys, "_chunk"], "left")
    first, last = F.col(f"_p_{ts}").isNull(), F.col(f"_n_{ts}").isNull()
    out = d.select("*", *[F.when(first, F.col(f"_before.{c}")).otherwise(F.col(f"_p_{c}")).alias(f"prev_{c}")
                          for c in names],
                   *[F.when(last, F.col(f"_after.{c}")).otherwise(F.col(f"_n_{c}")).alias(f"next_{c}")
                     for c in names])
    return out.drop("_chunk", "_before", "_after", *[f"_p_{c}" for c in names], *[f"_n_{c}" for c in names])


def condition_runs(df: DataFrame, keys: Sequence[str], ts: str, cond: str, hold_seconds: float | str,
                   max_gap_seconds: float, end: Column | str | None = None,
                   chunk_seconds: int = DAY_SECONDS) -> DataFrame:
    """Runs of consecutive rows where ``cond`` holds, per series.

    ``df`` has one row per ``(keys, ts)`` and a boolean ``cond`` (null
    counts as false).  A run is a maximal sequence of matching rows, each
    within ``max_gap_seconds`` of the previous row of the series.  Returns
    ``(*keys, active_at, fired_at, resolved_at, last_ts)``:

    * ``active_at``: first ts of the run;
    * ``fired_at``: first ts with ``ts - active_at >= hold``, else null;
    * ``resolved_at``: the next row's ts when it comes within the gap; else,
      when ``end`` is given, ``last_ts + gap`` unless that is later than
      ``end``; else null.

    ``hold_seconds`` and ``end`` may also name columns of ``df`` (constant
    within a series), so several rules can be evaluated in one pass.  Rows
    from :func:`in_chunks` keep their chunks and are not dealt out again.

    Run starts are carried across chunk edges through the chunk summary, so
    a long run spanning many chunks needs no per-series task.
    """
    gap = int(max_gap_seconds * MICROS)
    us = lambda c: F.unix_micros(F.col(c))
    w = Window.partitionBy(*keys, "_chunk").orderBy(ts)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = df if "_chunk" in df.columns else df.withColumn("_chunk", _chunk(ts, chunk_seconds))
    d = d.withColumn("_m", F.coalesce(F.col(cond), F.lit(False)))
    d = d.select("*", F.lag(ts).over(w).alias("_pts"), F.lag("_m").over(w).alias("_pm"),
                 F.lead(ts).over(w).alias("_nts"))
    inner = F.col("_pts").isNotNull()
    local_start = F.col("_m") & ~(F.coalesce(F.col("_pm"), F.lit(False)) &
                                  (us(ts) - F.unix_micros(F.col("_pts")) <= gap))
    d = d.withColumn("_ls", F.when(inner & local_start, F.col(ts)))
    d = d.withColumn("_run_local", F.max("_ls").over(running))
    summary = d.groupBy(*keys, "_chunk").agg(
        F.min_by(F.struct(F.col(ts).alias("t"), F.col("_m").alias("m")), F.col(ts)).alias("_first"),
        F.max_by(F.struct(F.col(ts).alias("t"), F.col("_m").alias("m")), F.col(ts)).alias("_last"),
        F.max("_ls").alias("_local_last_start"))
    ws = Window.partitionBy(*keys).orderBy("_chunk")
    prev = F.lag("_last").over(ws)
    summary = summary.select(*keys, "_chunk", "_first", "_local_last_start",
                             prev.alias("_before"), F.lead("_first").over(ws).alias("_after"))
    first_starts = F.col("_first.m") & ~(F.coalesce(F.col("_before.m"), F.lit(False)) &
                                         (F.unix_micros(F.col("_first.t")) -
                                          F.unix_micros(F.col("_before.t")) <= gap))
    summary = summary.withColumn("_first_start", F.when(first_starts, F.col("_first.t")))
    summary = summary.withColumn("_chunk_last_start",
                                 F.coalesce(F.col("_local_last_start"), F.col("_first_start")))
    summary = summary.withColumn(
        "_carried", F.max("_chunk_last_start").over(ws.rowsBetween(Window.unboundedPreceding, -1)))
    summary = summary.select(*keys, "_chunk", "_after",
                             F.coalesce(F.col("_first_start"), F.col("_carried")).alias("_base"))
    d = d.where("_m").join(summary, [*keys, "_chunk"], "left")
    hold = (F.col(hold_seconds).cast("double") if isinstance(hold_seconds, str)
            else F.lit(float(hold_seconds))) * F.lit(MICROS)
    end_col = F.col(end) if isinstance(end, str) else F.lit(None).cast("timestamp")
    d = d.select(*keys, F.col(ts).alias("_ts"),
                 F.coalesce(F.col("_run_local"), F.col("_base")).alias("active_at"),
                 F.coalesce(F.col("_nts"), F.col("_after.t")).alias("_next"),
                 hold.alias("_hold"), end_col.alias("_end"))
    runs = d.groupBy(*keys, "active_at").agg(
        F.min(F.when(F.unix_micros(F.col("_ts")) - F.unix_micros(F.col("active_at")) >= F.col("_hold"),
                     F.col("_ts"))).alias("fired_at"),
        F.max("_ts").alias("last_ts"),
        F.max_by("_next", "_ts").alias("_next"),
        F.max("_end").alias("_end"))
    silence = F.timestamp_micros(F.unix_micros(F.col("last_ts")) + F.lit(gap))
    resolved = F.when(F.col("_next").isNotNull() &
                      (F.unix_micros(F.col("_next")) - F.unix_micros(F.col("last_ts")) <= gap), F.col("_next"))
    if isinstance(end, str):
        resolved = resolved.when(silence <= F.col("_end"), silence)
    elif end is not None:
        resolved = resolved.when(silence <= end, silence)
    return runs.select(*keys, "active_at", "fired_at", resolved.alias("resolved_at"), "last_ts")


def incidents(alerts: DataFrame, keys: Sequence[str] = ("job", "instance")) -> DataFrame:
    """Alerts of one host that overlap or touch in time, directly or through others, as one row.

    An alert lasts from ``active_at`` to ``resolved_at``, without end where that is null; those
    that never fired are left out.
    """
    never = F.lit("9999-12-31 00:00:00").cast("timestamp")
    fired = alerts.where(F.col("fired_at").isNotNull()).withColumn("_end", F.coalesce("resolved_at", never))
    w = Window.partitionBy(*keys).orderBy("active_at", "_end", "rule_id")
    before = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    apart = fired.withColumn("_new", (before.isNull() | (F.col("active_at") > before)).cast("int"))
    numbered = apart.withColumn("_incident", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_incident").agg(
        F.min("active_at").alias("started_at"), F.nullif(F.max("_end"), never).alias("ended_at"), F.count("*").alias("n_alerts"),
        F.array_sort(F.collect_set("alert_name")).alias("alert_names"),
        F.min_by("alert_name", F.struct("fired_at", "rule_id")).alias("first_alert")).drop("_incident")
