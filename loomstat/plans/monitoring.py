"""Monitoring jobs over the sample store, the scrape log and the rule table.

Each job takes ``(spark, tables_dir)`` and reads ``metric_samples``,
``scrape_log``, ``scrape_targets`` or ``alert_rules`` from that folder.
InstanceDown is the watched rule: ``up{job="services"} < 1`` held for five
minutes, with silence longer than five minutes also ending a run.  The
``*_SQL`` constants state results in plain SQL over views of the same
names; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.timeutil import MICROS, seconds_between, utc_date
from loomstat.operators import metrics as M
from loomstat.operators import scrapes as S
from loomstat.operators.series import condition_runs, in_chunks, incidents, series_key
from loomstat.session import run_dir, saved
from loomstat.sources import exposition as E
from loomstat.sources.tables import read_table

ALERT = "InstanceDown"
HOLD_S = 300
GAP_S = 300
SNAPSHOT_AT = "2025-06-09 12:00:00+00:00"
STEPS_FROM = "2025-06-02 00:00:00+00:00"
STEPS_TO = "2025-06-16 00:00:00+00:00"
STORE_SPLIT_AT = "2025-06-09 00:00:00+00:00"

SAMPLE_COLUMNS = "metric, job, instance, labels, ts, value, ingested_at"
# NaN tested through its text form (see the labelled-table statements)
NOT_NAN = "lower(CAST({0} AS VARCHAR)) <> 'nan'"


def samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")


def up_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.series_select(samples(spark, tables_dir), "up", job="services")


# ---- selection and thresholds ----------------------------------------------------------------

def selected_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of metric ``up`` with job ``services``."""
    return up_services(spark, tables_dir)


SERIES_SELECT_SQL = f"SELECT {SAMPLE_COLUMNS} FROM metric_samples WHERE metric = 'up' AND job = 'services'"


def down_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The selected up samples below 1."""
    return M.threshold_filter(up_services(spark, tables_dir), 1.0)


THRESHOLD_FILTER_SQL = (f"SELECT {SAMPLE_COLUMNS} FROM metric_samples WHERE metric = 'up' AND job = 'services' "
                        f"AND value < 1 AND {NOT_NAN.format('value')}")


# ---- InstanceDown episodes -----------------------------------------------------------------------

def _down_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    sel = up_services(spark, tables_dir).withColumn("_lk", series_key(F.col("labels")))
    return M.episodes(sel, ["instance", "_lk"], "<", 1.0, HOLD_S, GAP_S)


def instance_down_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series (instance, label set): runs of up < 1 and when each fired and resolved."""
    runs = _down_runs(spark, tables_dir)
    return runs.select(F.lit(ALERT).alias("alert"), "instance", F.map_from_entries("_lk").alias("labels"),
                       "active_at", "fired_at", "resolved_at")


ALERT_EPISODES_SQL = f"""
WITH s AS (SELECT instance, list_sort(map_entries(labels)) AS lk, ts, min(value) AS value
           FROM metric_samples WHERE metric = 'up' AND job = 'services' GROUP BY ALL),
     t AS (SELECT max(ts) AS top FROM s),
     f AS (SELECT *, coalesce(value < 1 AND {NOT_NAN.format('value')}, false) AS m FROM s),
     g AS (SELECT *, lag(ts) OVER w AS pts, lag(m) OVER w AS pm, lead(ts) OVER w AS nts
           FROM f WINDOW w AS (PARTITION BY instance, lk ORDER BY ts)),
     h AS (SELECT *, CASE WHEN m AND NOT (coalesce(pm, false) AND epoch_us(ts) - epoch_us(pts) <= {GAP_S * MICROS})
                          THEN 1 ELSE 0 END AS st FROM g),
     i AS (SELECT *, sum(st) OVER (PARTITION BY instance, lk ORDER BY ts ROWS UNBOUNDED PRECEDING) AS rid FROM h),
     j AS (SELECT *, min(ts) OVER (PARTITION BY instance, lk, rid) AS act FROM i WHERE m),
     r AS (SELECT instance, lk, act AS active_at,
                  min(ts) FILTER (WHERE epoch_us(ts) - epoch_us(act) >= {HOLD_S * MICROS}) AS fired_at,
                  max(ts) AS last_ts, arg_max_null(nts, ts) AS nxt
           FROM j GROUP BY instance, lk, act)
SELECT '{ALERT}' AS alert, instance, map_from_entries(lk) AS labels, active_at, fired_at,
       CASE WHEN nxt IS NOT NULL AND epoch_us(nxt) - epoch_us(last_ts) <= {GAP_S * MICROS} THEN nxt
            WHEN last_ts + INTERVAL {GAP_S} SECOND <= (SELECT top FROM t) THEN last_ts + INTERVAL {GAP_S} SECOND
       END AS resolved_at
FROM r
"""


def down_outage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per services instance: down runs, runs that fired, and seconds spent firing."""
    sel = up_services(spark, tables_dir)
    top = F.timestamp_micros(sel.select(F.max(F.unix_micros("ts"))).scalar())
    runs = _down_runs(spark, tables_dir)
    firing = F.when(F.col("fired_at").isNotNull(),
                    seconds_between(F.coalesce(F.col("resolved_at"), top), F.col("fired_at")))
    return runs.groupBy("instance").agg(F.count(F.lit(1)).alias("n_runs"),
                                        F.count("fired_at").alias("n_fired"),
                                        F.coalesce(F.sum(firing), F.lit(0.0)).alias("firing_s"))


OUTAGE_SUMMARY_SQL = f"""
WITH e AS ({ALERT_EPISODES_SQL}),
     t AS (SELECT max(ts) AS top FROM metric_samples WHERE metric = 'up' AND job = 'services')
SELECT instance, count(*) AS n_runs, count(fired_at) AS n_fired,
       coalesce(sum(CASE WHEN fired_at IS NOT NULL
                         THEN (epoch_us(coalesce(resolved_at, (SELECT top FROM t))) - epoch_us(fired_at)) / 1e6 END),
                0.0) AS firing_s
FROM e GROUP BY instance
"""


def down_alert_snapshot(spark: SparkSession, tables_dir: str, at: str = SNAPSHOT_AT) -> DataFrame:
    """State of InstanceDown for every series with a sample in the five minutes
    before ``at``: firing, pending or inactive, and since when."""
    t0 = F.lit(at).cast("timestamp")
    sel = up_services(spark, tables_dir).withColumn("_lk", series_key(F.col("labels")))
    live = (sel.where((F.col("ts") <= t0) &
                      (F.col("ts") > F.timestamp_micros(F.unix_micros(t0) - F.lit(GAP_S * MICROS))))
            .select("instance", "_lk").distinct())
    runs = _down_runs(spark, tables_dir)
    current = runs.where((F.col("active_at") <= t0) &
                         (F.col("resolved_at").isNull() | (F.col("resolved_at") > t0)))
    joined = live.join(current, ["instance", "_lk"], "left")
    state = (F.when(F.col("active_at").isNull(), F.lit("inactive"))
             .when(F.col("fired_at").isNotNull() & (F.col("fired_at") <= t0), F.lit("firing"))
             .otherwise(F.lit("pending")))
    return joined.select("instance", F.map_from_entries("_lk").alias("labels"), state.alias("state"),
                         F.col("active_at").alias("since"))


RULE_EPISODE_SCHEMA = ("rule_id int, alert_name string, metric string, job string, instance string, "
                       "labels map<string,string>, active_at timestamp, fired_at timestamp, resolved_at timestamp")


def rule_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes of every enabled rule of the rule table, in one pass over the
    samples: samples join the (small) rule table on metric, then each row's
    matchers, comparison and hold come from its rule."""
    rules = read_table(spark, tables_dir, "alert_rules").where(F.col("enabled"))
    # the threshold as text: to group by a floating point column, Spark would deal all rows out anew
    rules = rules.select("rule_id", "alert_name", F.col("metric").alias("_rule_metric"), "matchers", "op",
                         F.col("threshold").cast("string").alias("threshold"), "hold_s")
    data = samples(spark, tables_dir).join(rules, F.col("metric") == F.col("_rule_metric"))
    data = data.where(_matchers_hold()).withColumn("_lk", series_key(F.col("labels")))
    keys = ["rule_id", "alert_name", "metric", "hold_s", "op", "threshold", "job", "instance", "_lk"]
    # one end time per enabled rule: a configuration-sized map evaluated in
    # place, so the samples are not shuffled by rule id to meet it
    chosen = data.groupBy("rule_id").agg(F.max(F.unix_micros("ts")).alias("end"), F.count("*").alias("n")).collect()
    if not chosen:
        return spark.createDataFrame([], RULE_EPISODE_SCHEMA)
    end_of = F.create_map(*[F.lit(x) for r in chosen for x in (r["rule_id"], r["end"])])
    dealt = in_chunks(data.select(*keys, "ts", "value"), keys, "ts", sum(r["n"] for r in chosen))
    per_ts = dealt.groupBy(*keys, "_chunk", "ts").agg(F.min("value").alias("value"))
    v, th = F.col("value"), F.col("threshold").cast("double")
    cond = ~F.isnan(v) & (F.when(F.col("op") == "<", v < th).when(F.col("op") == ">", v > th)
                          .when(F.col("op") == "<=", v <= th).when(F.col("op") == ">=", v >= th)
                          .when(F.col("op") == "==", v == th).otherwise(F.raise_error(F.concat(F.lit("unknown operator "), "op"))))
    flagged = per_ts.withColumn("_cond", cond).withColumn(
        "_rule_end", F.timestamp_micros(F.element_at(end_of, F.col("rule_id"))))
    runs = condition_runs(flagged, keys, "ts", "_cond", "hold_s", GAP_S, "_rule_end")
    return runs.select("rule_id", "alert_name", "metric", "job", "instance",
                       F.map_from_entries("_lk").alias("labels"), "active_at", "fired_at", "resolved_at")


RULE_EVALUATION_SQL = f"""
WITH r AS (SELECT * FROM alert_rules WHERE enabled),
     sel AS (SELECT r.rule_id, r.alert_name, r.op, r.threshold, r.hold_s, s.metric, s.job, s.instance,
                    list_sort(map_entries(s.labels)) AS lk, s.ts, s.value
             FROM metric_samples s JOIN r ON s.metric = r.metric
             WHERE coalesce(list_bool_and(list_transform(map_entries(r.matchers), lambda e: coalesce(
                       CASE WHEN e.key = 'job' THEN s.job = e.value
                            WHEN e.key = 'instance' THEN s.instance = e.value
                            ELSE s.labels[e.key] = e.value END, false))), true)),
     t AS (SELECT rule_id, max(ts) AS top FROM sel GROUP BY rule_id),
     p AS (SELECT rule_id, alert_name, op, threshold, hold_s, metric, job, instance, lk, ts, min(value) AS value
           FROM sel GROUP BY ALL),
     f AS (SELECT *, coalesce({NOT_NAN.format('value')} AND CASE op WHEN '<' THEN value < threshold
                                  WHEN '>' THEN value > threshold WHEN '<=' THEN value <= threshold
                                  WHEN '>=' THEN value >= threshold WHEN '==' THEN value = threshold
                                  ELSE false END, false) AS m FROM p),
     g AS (SELECT *, lag(ts) OVER w AS pts, lag(m) OVER w AS pm, lead(ts) OVER w AS nts
           FROM f WINDOW w AS (PARTITION BY rule_id, job, instance, lk ORDER BY ts)),
     h AS (SELECT *, CASE WHEN m AND NOT (coalesce(pm, false) AND epoch_us(ts) - epoch_us(pts) <= {GAP_S * MICROS})
                          THEN 1 ELSE 0 END AS st FROM g),
     i AS (SELECT *, sum(st) OVER (PARTITION BY rule_id, job, instance, lk ORDER BY ts ROWS UNBOUNDED PRECEDING)
                     AS rid FROM h),
     j AS (SELECT *, min(ts) OVER (PARTITION BY rule_id, job, instance, lk, rid) AS act FROM i WHERE m),
     e AS (SELECT rule_id, alert_name, metric, job, instance, lk, act AS active_at,
                  min(ts) FILTER (WHERE epoch_us(ts) - epoch_us(act) >= hold_s * {MICROS}) AS fired_at,
                  max(ts) AS last_ts, arg_max_null(nts, ts) AS nxt
           FROM j GROUP BY rule_id, alert_name, metric, job, instance, lk, act)
SELECT e.rule_id, alert_name, metric, job, instance, map_from_entries(lk) AS labels, active_at, fired_at,
       CASE WHEN nxt IS NOT NULL AND epoch_us(nxt) - epoch_us(last_ts) <= {GAP_S * MICROS} THEN nxt
            WHEN last_ts + INTERVAL {GAP_S} SECOND <= t.top THEN last_ts + INTERVAL {GAP_S} SECOND END AS resolved_at
FROM e JOIN t USING (rule_id)
"""


def host_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per outage of a host: all fired alerts of any rule that overlap in time."""
    return incidents(rule_episodes(spark, tables_dir))


HOST_INCIDENTS_SQL = f"""
WITH a AS (SELECT *, coalesce(resolved_at, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS over_at FROM ({RULE_EVALUATION_SQL}) WHERE fired_at IS NOT NULL),
     s AS (SELECT DISTINCT job, instance, active_at AS started_at FROM a
           WHERE NOT EXISTS (FROM a b WHERE b.job = a.job AND b.instance = a.instance AND b.active_at < a.active_at AND b.over_at >= a.active_at))
SELECT a.job, a.instance, started_at, CASE WHEN bool_and(resolved_at IS NOT NULL) THEN max(resolved_at) END AS ended_at,
       count(*) AS n_alerts, list_sort(list(DISTINCT alert_name)) AS alert_names, arg_min(alert_name, (fired_at, rule_id)) AS first_alert
FROM a ASOF JOIN s ON a.job = s.job AND a.instance = s.instance AND a.active_at >= s.started_at GROUP BY ALL
"""


def rule_states_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State of every enabled rule for each series it selects, at the latest
    sample time of the store: firing, pending or inactive, and since when.

    A series is live when the rule selected one of its samples in the five
    minutes up to that moment; its state comes from the rule's episodes.
    """
    rules = read_table(spark, tables_dir, "alert_rules").where(F.col("enabled"))
    data = samples(spark, tables_dir)
    now = F.timestamp_micros(data.select(F.max(F.unix_micros("ts"))).scalar())
    keys = ["rule_id", "alert_name", "job", "instance", "_lk"]
    selected = (data.join(rules.select("rule_id", "alert_name", F.col("metric").alias("_rule_metric"), "matchers"),
                          F.col("metric") == F.col("_rule_metric"))
                .where(_matchers_hold()).withColumn("_lk", series_key(F.col("labels"))))
    live = (selected.where((F.col("ts") <= now) &
                           (F.col("ts") > F.timestamp_micros(F.unix_micros(now) - F.lit(GAP_S * MICROS))))
            .select(*keys).distinct())
    runs = rule_episodes(spark, tables_dir).withColumn("_lk", series_key(F.col("labels")))
    current = runs.where((F.col("active_at") <= now) &
                         (F.col("resolved_at").isNull() | (F.col("resolved_at") > now)))
    joined = live.join(current.select(*keys, "active_at", "fired_at"), keys, "left")
    state = (F.when(F.col("active_at").isNull(), F.lit("inactive"))
             .when(F.col("fired_at").isNotNull() & (F.col("fired_at") <= now), F.lit("firing"))
             .otherwise(F.lit("pending")))
    return joined.select("rule_id", "alert_name", "job", "instance", F.map_from_entries("_lk").alias("labels"),
                         state.alias("state"), F.col("active_at").alias("since"))


def _matchers_hold():
    """Every matcher of the row's rule holds: job and instance compare to
    their columns, other keys to labels; a missing label never matches."""
    return F.forall(F.map_entries(F.col("matchers")), lambda e: F.coalesce(
        F.when(e["key"] == "job", F.col("job") == e["value"])
        .when(e["key"] == "instance", F.col("instance") == e["value"])
        .otherwise(F.try_element_at(F.col("labels"), e["key"]) == e["value"]), F.lit(False)))


def up_at_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each up/services series (instance, label set) sampled every minute over
    the two report weeks, latest sample within five minutes."""
    sel = up_services(spark, tables_dir).withColumn("_lk", series_key(F.col("labels")))
    out = M.at_steps(sel, ["instance", "_lk"], STEPS_FROM, STEPS_TO, 60, 300)
    return out.select("instance", F.map_from_entries("_lk").alias("labels"), "step", "value", "sample_ts")


SERIES_AT_STEPS_SQL = f"""
WITH s AS (SELECT instance, list_sort(map_entries(labels)) AS lk,
                  CAST(list_sort(map_entries(labels)) AS VARCHAR) AS lkey, ts, min(value) AS value
           FROM metric_samples WHERE metric = 'up' AND job = 'services' GROUP BY ALL),
     series AS (SELECT DISTINCT instance, lk, lkey FROM s),
     steps AS (SELECT unnest(generate_series(TIMESTAMPTZ '{STEPS_FROM}', TIMESTAMPTZ '{STEPS_TO}',
                                             INTERVAL 60 SECOND)) AS step),
     grid AS (SELECT * FROM series, steps)
SELECT grid.instance, map_from_entries(grid.lk) AS labels, grid.step, s.value, s.ts AS sample_ts
FROM grid ASOF JOIN s ON grid.instance = s.instance AND grid.lkey = s.lkey AND grid.step >= s.ts
WHERE s.ts > grid.step - INTERVAL 300 SECOND
"""


# ---- sample store ------------------------------------------------------------------------------------

def first_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sample per series and ts: the first to arrive."""
    return M.dedup_samples(samples(spark, tables_dir))


SAMPLE_DEDUP_SQL = f"""
SELECT {SAMPLE_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY metric, job, instance, list_sort(map_entries(labels)), ts
                               ORDER BY ingested_at, CASE WHEN {NOT_NAN.format('value')} THEN 0 ELSE 1 END, value) AS r
  FROM metric_samples) WHERE r = 1
"""


def upserted_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge late and corrected samples into the keyed store, latest arrival winning.

    The store (rows that arrived before the split time) is written as a
    table partitioned by UTC day; the batch (the rest) is merged into it,
    rewriting only the days it touches.  Returns the final store.
    """
    from loomstat.plans.store import merge_samples, read_store, write_store
    data = samples(spark, tables_dir)
    split = F.lit(STORE_SPLIT_AT).cast("timestamp")
    root = run_dir(spark, "sample_store")
    store = write_store(data.where(F.col("ingested_at") < split), f"{root}/store", keyed=True)
    batch = data.where(F.col("ingested_at") >= split)
    merge_samples(spark, store, batch, f"{root}/staging")
    return read_store(spark, store, data).select(*M.SAMPLE_COLUMNS)


SAMPLE_STORE_UPSERT_SQL = f"""
SELECT {SAMPLE_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY metric, job, instance, list_sort(map_entries(labels)), ts
                               ORDER BY ingested_at DESC, CASE WHEN {NOT_NAN.format('value')} THEN 0 ELSE 1 END,
                                        value) AS r
  FROM metric_samples) WHERE r = 1
"""


def arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instance and UTC day of ts: rows, rows over a minute late, largest delay."""
    return M.late_report(samples(spark, tables_dir), 60.0)


LATE_SAMPLE_REPORT_SQL = """
SELECT instance, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(ts)) / 1e6 > 60) AS n_late,
       max((epoch_us(ingested_at) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM metric_samples GROUP BY ALL
"""


def retained_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last seven days of samples, as of the latest sample.

    The samples are stored partitioned by UTC day.  Folders of days before the
    cutoff's day are deleted from the store, only the boundary day is
    rewritten, and the files of later days stay as they are.
    """
    from loomstat.plans.store import SampleStore
    store = SampleStore(samples(spark, tables_dir), "retention")
    store.expire()
    return store.rows().select(*M.SAMPLE_COLUMNS)


RETENTION_SQL = f"""
SELECT {SAMPLE_COLUMNS} FROM metric_samples
WHERE ts >= (SELECT max(ts) FROM metric_samples) - INTERVAL 604800 SECOND
"""


def store_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly upkeep of the stored samples: what expired, what was repeated and what stays, per day."""
    from loomstat.plans.store import SampleStore
    return SampleStore(samples(spark, tables_dir), "store_upkeep").upkeep()


STORE_UPKEEP_SQL = f"""
WITH s AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n_stored,
                  count(*) FILTER (WHERE ts < (SELECT max(ts) FROM metric_samples) - INTERVAL 604800 SECOND) AS n_expired
           FROM metric_samples GROUP BY ALL),
     k AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n_kept FROM ({SAMPLE_DEDUP_SQL})
           WHERE ts >= (SELECT max(ts) FROM metric_samples) - INTERVAL 604800 SECOND GROUP BY ALL)
SELECT day, n_stored, n_expired, n_stored - n_expired - coalesce(n_kept, 0) AS n_repeated, coalesce(n_kept, 0) AS n_kept
FROM s LEFT JOIN k USING (day)
"""


def up_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches where an up series has samples more than 30 s apart."""
    return M.gap_report(M.series_select(samples(spark, tables_dir), "up"), 30.0, 15.0)


SCRAPE_GAP_REPORT_SQL = """
WITH s AS (SELECT DISTINCT job, instance, list_sort(map_entries(labels)) AS lk, ts FROM metric_samples
           WHERE metric = 'up'),
     g AS (SELECT *, lag(ts) OVER (PARTITION BY job, instance, lk ORDER BY ts) AS pts FROM s)
SELECT job, instance, pts AS gap_start, ts AS gap_end,
       CAST(round((epoch_us(ts) - epoch_us(pts)) / 15e6) AS BIGINT) - 1 AS missing
FROM g WHERE pts IS NOT NULL AND epoch_us(ts) - epoch_us(pts) > 30000000
"""


def five_minute_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series downsampled to five-minute buckets after first-arrival de-duplication."""
    return M.rollup(M.dedup_samples(samples(spark, tables_dir)), 300)


METRIC_ROLLUP_SQL = f"""
WITH d AS ({SAMPLE_DEDUP_SQL}),
     b AS (SELECT *, list_sort(map_entries(labels)) AS lk,
                  make_timestamp(CAST(floor(epoch_us(ts) / 300e6) * 300e6 AS BIGINT)) AS bs,
                  CASE WHEN {NOT_NAN.format('value')} THEN value END AS v FROM d)
SELECT metric, job, instance, map_from_entries(lk) AS labels, timezone('UTC', bs) AS bucket_start,
       count(v) AS n, min(v) AS min, max(v) AS max, avg(v) AS avg, arg_max(value, ts) AS last
FROM b GROUP BY metric, job, instance, lk, bs
"""


def receive_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second increase of network receive counters per series and five-minute bucket."""
    sel = M.series_select(samples(spark, tables_dir), "node_network_receive_bytes_total")
    return M.counter_increase(M.dedup_samples(sel), 300)


COUNTER_RATE_SQL = f"""
WITH d AS (SELECT * FROM ({SAMPLE_DEDUP_SQL}) WHERE metric = 'node_network_receive_bytes_total'
           AND {NOT_NAN.format('value')}),
     s AS (SELECT job, instance, list_sort(map_entries(labels)) AS lk, ts, value FROM d),
     g AS (SELECT *, lag(value) OVER (PARTITION BY job, instance, lk ORDER BY ts) AS pv FROM s)
SELECT job, instance, map_from_entries(lk) AS labels,
       timezone('UTC', make_timestamp(CAST(floor(epoch_us(ts) / 300e6) * 300e6 AS BIGINT))) AS bucket_start,
       sum(CASE WHEN value >= pv THEN value - pv ELSE value END) AS increase,
       sum(CASE WHEN value >= pv THEN value - pv ELSE value END) / 300 AS per_second
FROM g WHERE pv IS NOT NULL GROUP BY job, instance, lk, 4
"""


def disk_full_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each file system runs full, from its free space over the last day."""
    free = M.dedup_samples(M.series_select(samples(spark, tables_dir), "node_filesystem_avail_bytes"))
    return M.depletion_forecast(saved(M.finite(free), "disk_full_forecast"))


IS_FINITE = "lower(CAST({0} AS VARCHAR)) NOT IN ('nan', '-nan', 'inf', '-inf')"

DISK_FULL_FORECAST_SQL = f"""
WITH d AS (SELECT *, list_sort(map_entries(labels)) AS lk FROM ({SAMPLE_DEDUP_SQL})
           WHERE metric = 'node_filesystem_avail_bytes' AND {IS_FINITE.format('value')}),
     x AS (SELECT *, (epoch_us(ts) - (SELECT max(epoch_us(ts)) FROM d)) / 86400e6 AS day FROM d),
     f AS (SELECT job, instance, lk, max(ts) AS sampled_at, arg_max(value, ts) AS avail_bytes,
                  regr_slope(value, day) AS bytes_per_day, regr_intercept(value, day) AS at_end
           FROM x WHERE day > -1 GROUP BY ALL HAVING count(*) > 1)
SELECT job, instance, map_from_entries(lk) AS labels, sampled_at, avail_bytes, bytes_per_day,
       CASE WHEN bytes_per_day < 0 THEN greatest(0, -at_end / bytes_per_day) END AS days_left
FROM f
"""


def request_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and share of errors per job, handler and day, over pushed and scraped counters."""
    name, columns = "http_requests_total", ["job", "instance", "labels", "ts", "value"]
    pushed = M.dedup_samples(M.series_select(samples(spark, tables_dir), name)).select(F.lit("pushed").alias("origin"), *columns)
    scraped = (M.with_series(parsed_scrape_samples(spark, tables_dir, name)).groupBy("job", "instance", "_lk", "ts")
               .agg(F.min("value").alias("value")).withColumn("labels", F.map_from_entries("_lk")).select(F.lit("scraped").alias("origin"), *columns))
    return M.request_errors(M.finite(pushed.unionByName(scraped)))


REQUEST_ERROR_REPORT_SQL = f"""
WITH m AS (SELECT job, instance, list_sort(map_entries(labels)) AS lk, ts, value FROM ({E.METRIC_INGEST_SQL}) WHERE metric = 'http_requests_total'),
     d AS (SELECT 'pushed' AS origin, job, instance, list_sort(map_entries(labels)) AS lk, ts, value FROM ({SAMPLE_DEDUP_SQL})
           WHERE metric = 'http_requests_total'
           UNION ALL SELECT 'scraped', job, instance, lk, ts, min(value) FROM m GROUP BY ALL),
     g AS (SELECT *, lag(value) OVER (PARTITION BY origin, job, instance, lk ORDER BY ts) AS pv FROM d WHERE {IS_FINITE.format('value')}),
     i AS (SELECT job, map_from_entries(lk) AS labels, CAST(timezone('UTC', ts) AS DATE) AS day,
                  CASE WHEN value >= pv THEN value - pv ELSE value END AS added FROM g WHERE pv IS NOT NULL),
     t AS (SELECT job, labels['handler'] AS handler, day, sum(added) AS requests,
                  sum(CASE WHEN labels['code'] LIKE '5%' THEN added ELSE 0 END) AS errors FROM i GROUP BY ALL)
SELECT *, errors / nullif(requests, 0) AS error_share FROM t
"""


def host_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table behind the host dashboard, written per host and five minutes."""
    named = samples(spark, tables_dir).where(F.col("metric").isin(*M.GAUGES, *M.COUNTERS))
    return saved(M.host_panels(M.dedup_samples(named)), "host_dashboard")


HOST_DASHBOARD_SQL = f"""
WITH d AS (SELECT metric, job, instance, list_sort(map_entries(labels)) AS lk, labels['mode'] AS mode, ts, value,
                  timezone('UTC', make_timestamp(CAST(floor(epoch_us(ts) / 300e6) * 300e6 AS BIGINT))) AS bucket_start
           FROM ({SAMPLE_DEDUP_SQL}) WHERE {NOT_NAN.format('value')} AND metric IN {(*M.GAUGES, *M.COUNTERS)}),
     g AS (SELECT *, lag(value) OVER (PARTITION BY metric, job, instance, lk ORDER BY ts) AS pv FROM d),
     i AS (SELECT *, CASE WHEN value >= pv THEN value - pv WHEN pv IS NOT NULL THEN value END AS inc FROM g),
     c AS (SELECT *, metric = 'node_cpu_seconds_total' AS cpu FROM i)
SELECT job, instance, bucket_start,
       avg(value) FILTER (WHERE metric = 'up') AS health, avg(value) FILTER (WHERE metric = 'node_load1') AS load1,
       sum(CASE WHEN mode = 'idle' AND inc IS NOT NULL THEN 0 ELSE inc END) FILTER (WHERE cpu)
         / nullif(sum(inc) FILTER (WHERE cpu), 0) AS cpu_busy,
       avg(value) FILTER (WHERE metric = 'node_memory_MemAvailable_bytes') AS mem_available,
       min(value) FILTER (WHERE metric = 'node_filesystem_avail_bytes') AS disk_available,
       sum(inc) FILTER (WHERE metric = 'node_network_receive_bytes_total') / 300 AS receive_per_s,
       sum(inc) FILTER (WHERE metric = 'node_network_transmit_bytes_total') / 300 AS transmit_per_s
FROM c GROUP BY job, instance, bucket_start
"""


def series_per_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct series of each metric."""
    return M.approx_series(samples(spark, tables_dir))


def busiest_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five hosts with the highest mean one-minute load on each UTC day."""
    sel = M.series_select(samples(spark, tables_dir), "node_load1")
    return M.top_daily(M.dedup_samples(sel), 5)


TOP_LOAD_TARGETS_SQL = f"""
WITH d AS (SELECT * FROM ({SAMPLE_DEDUP_SQL}) WHERE metric = 'node_load1' AND {NOT_NAN.format('value')}),
     a AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, instance, avg(value) AS avg_load FROM d GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY avg_load DESC, instance) AS rank FROM a)
SELECT day, CAST(rank AS INTEGER) AS rank, instance, avg_load FROM r WHERE rank <= 5
"""


def push_relay_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch job reporting through the push relay: last success, rows, last report."""
    sel = M.series_select(samples(spark, tables_dir), "batch_job_last_success_timestamp_seconds")
    return M.batch_freshness(sel, "exported_job")


BATCH_JOB_FRESHNESS_SQL = f"""
WITH s AS (SELECT labels['exported_job'] AS exported_job, value, ts FROM metric_samples
           WHERE metric = 'batch_job_last_success_timestamp_seconds'),
     g AS (SELECT exported_job, max(value) FILTER (WHERE {NOT_NAN.format('value')}) AS best,
                  count(*) AS n_samples, max(ts) AS last_report
           FROM s WHERE exported_job IS NOT NULL GROUP BY exported_job)
SELECT exported_job,
       CASE WHEN best IS NOT NULL AND best <> 0 THEN timezone('UTC', make_timestamp(CAST(best * 1e6 AS BIGINT))) END
       AS last_success, n_samples, last_report FROM g
"""


# ---- scrape log ----------------------------------------------------------------------------------------

def scrape_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "scrape_log"), read_table(spark, tables_dir, "scrape_targets")


def rebuilt_up_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 0/1 health sample per scrape target per 15 s tick, missing scrapes down."""
    log, targets = scrape_tables(spark, tables_dir)
    return S.target_health(log, targets, 15, 5000)


def _health_sql(target_filter: str = "", log_filter: str = "") -> str:
    """Health per scrape target and 15 s tick, for targets passing
    ``target_filter`` and scrape rows passing ``log_filter``."""
    return f"""
WITH t AS (SELECT target_id, job, instance FROM scrape_targets WHERE source = 'scrape' {target_filter}),
     l AS (SELECT scrape_log.* FROM scrape_log JOIN t USING (target_id) WHERE true {log_filter}),
     span AS (SELECT target_id, min(scheduled_at) AS first, max(scheduled_at) AS last FROM l GROUP BY target_id),
     ticks AS (SELECT target_id, unnest(generate_series(first, last, INTERVAL 15 SECOND)) AS ts FROM span),
     ok AS (SELECT target_id, scheduled_at AS ts,
                   max(CASE WHEN status = 200 AND duration_ms <= 5000 THEN 1 ELSE 0 END) AS ok
            FROM l GROUP BY ALL)
SELECT ticks.target_id, t.job, t.instance, ticks.ts, CAST(coalesce(ok.ok, 0) AS DOUBLE) AS value
FROM ticks JOIN t USING (target_id) LEFT JOIN ok ON ok.target_id = ticks.target_id AND ok.ts = ticks.ts
"""


TARGET_HEALTH_SQL = _health_sql()

# Health from scrape rows that arrived within ten minutes of their scheduled time.
STREAMING_TARGET_HEALTH_SQL = _health_sql(log_filter="AND ingested_at <= scheduled_at + INTERVAL 600 SECOND")

HEALTH_ALERTING_SQL = f"""
WITH h AS ({_health_sql("AND job = 'services'")}),
     g AS (SELECT *, value < 1 AS m, lag(value < 1) OVER w AS pm, lead(ts) OVER w AS nts
           FROM h WINDOW w AS (PARTITION BY target_id ORDER BY ts)),
     s AS (SELECT *, sum(CASE WHEN m AND NOT coalesce(pm, false) THEN 1 ELSE 0 END)
                     OVER (PARTITION BY target_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS rid FROM g),
     j AS (SELECT *, min(ts) OVER (PARTITION BY target_id, rid) AS act FROM s WHERE m)
SELECT target_id, instance, act AS active_at,
       min(ts) FILTER (WHERE epoch_us(ts) - epoch_us(act) >= {HOLD_S * MICROS}) AS fired_at,
       arg_max_null(nts, ts) AS resolved_at
FROM j GROUP BY target_id, instance, act
"""


def daily_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scrape target and UTC day: the share of scheduled ticks that were healthy."""
    return S.availability(rebuilt_up_series(spark, tables_dir))


TARGET_AVAILABILITY_SQL = f"""
WITH h AS ({TARGET_HEALTH_SQL})
SELECT target_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS expected,
       count(*) FILTER (WHERE value = 1.0) AS healthy,
       count(*) FILTER (WHERE value = 1.0) / count(*) AS availability
FROM h GROUP BY ALL
"""


def stale_scrape_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active scrape targets without a successful scrape in the last five minutes."""
    log, targets = scrape_tables(spark, tables_dir)
    return S.stale_targets(targets, log, 300)


STALE_TARGETS_SQL = """
WITH top AS (SELECT max(scheduled_at) AS t FROM scrape_log),
     ok AS (SELECT target_id, max(scheduled_at) AS last_success FROM scrape_log WHERE status = 200 GROUP BY 1)
SELECT target_id, instance, last_success
FROM scrape_targets LEFT JOIN ok USING (target_id)
WHERE source = 'scrape' AND (removed_at IS NULL OR removed_at > (SELECT t FROM top))
  AND (last_success IS NULL OR last_success < (SELECT t FROM top) - INTERVAL 300 SECOND)
"""


def scrape_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 scrape duration per job and hour."""
    log, _ = scrape_tables(spark, tables_dir)
    return S.duration_quantiles(log)


def services_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 0/1 health series of the services targets, written by UTC day."""
    log, targets = scrape_tables(spark, tables_dir)
    folder = f"{run_dir(spark, 'health')}/health"
    health = (S.target_health(log, targets.where(F.col("job") == "services"), 15, 5000)
              .select("target_id", "instance", "ts", "value", utc_date(F.col("ts")).alias("day")))
    health.write.mode("overwrite").partitionBy("day").parquet(folder)
    return spark.read.schema(health.schema).parquet(folder).drop("day")


HEALTH_SERIES_SQL = f"""SELECT target_id, instance, ts, value FROM ({_health_sql("AND job = 'services'")})"""


def services_health_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health series of the services targets and their InstanceDown episodes.

    Writes the health series (partitioned by UTC day) and the episodes as
    tables; returns the episodes ``(target_id, instance, active_at,
    fired_at, resolved_at)``.  A run is a stretch of consecutive down ticks;
    it resolves at the next healthy tick, or stays open at the last tick.
    """
    flagged = services_health(spark, tables_dir).withColumn("_cond", M.comparison(F.col("value"), "<", 1.0))
    runs = condition_runs(flagged, ["target_id", "instance"], "ts", "_cond", HOLD_S, 15, None)
    return saved(runs.select("target_id", "instance", "active_at", "fired_at", "resolved_at"), "health_alerting")


def parsed_scrape_samples(spark: SparkSession, tables_dir: str, metric: str | None = None) -> DataFrame:
    """One sample row per sample line of every successful scrape body, of ``metric`` only if given."""
    log, _ = scrape_tables(spark, tables_dir)
    return E.ingest_samples(E.successful_scrapes(log), metric)


def exposition_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body lines of successful scrapes that are not comments, blank or valid samples."""
    log, _ = scrape_tables(spark, tables_dir)
    return E.parse_errors(E.successful_scrapes(log))
