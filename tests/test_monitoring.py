"""Monitoring jobs against their SQL statements, plus rule edge cases."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from loomstat.operators import metrics as M
from loomstat.operators import partitioning
from loomstat.operators.series import condition_runs, in_chunks, incidents, with_neighbors
from loomstat.plans import monitoring as P

CASES = [
    (P.selected_samples, P.SERIES_SELECT_SQL),
    (P.down_samples, P.THRESHOLD_FILTER_SQL),
    (P.instance_down_episodes, P.ALERT_EPISODES_SQL),
    (P.down_outage_summary, P.OUTAGE_SUMMARY_SQL),
    (P.up_at_steps, P.SERIES_AT_STEPS_SQL),
    (P.first_arrivals, P.SAMPLE_DEDUP_SQL),
    (P.upserted_store, P.SAMPLE_STORE_UPSERT_SQL),
    (P.arrival_delays, P.LATE_SAMPLE_REPORT_SQL),
    (P.retained_samples, P.RETENTION_SQL),
    (P.up_gaps, P.SCRAPE_GAP_REPORT_SQL),
    (P.five_minute_rollup, P.METRIC_ROLLUP_SQL),
    (P.receive_rate, P.COUNTER_RATE_SQL),
    (P.busiest_hosts, P.TOP_LOAD_TARGETS_SQL),
    (P.push_relay_freshness, P.BATCH_JOB_FRESHNESS_SQL),
    (P.rebuilt_up_series, P.TARGET_HEALTH_SQL),
    (P.daily_availability, P.TARGET_AVAILABILITY_SQL),
    (P.stale_scrape_targets, P.STALE_TARGETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, duck01, job, sql):
    assert_same(job(spark, sf01), duck01, sql)


def _samples(spark, rows):
    return spark.createDataFrame(rows, "k string, ts timestamp, value double")


def _ts(minute: int, second: int = 0):
    return dt.datetime(2025, 6, 3, 23, 50) + dt.timedelta(minutes=minute, seconds=second)


def _episodes(spark, rows, chunk=86_400, end=None):
    df = _samples(spark, rows).withColumn("_cond", M.comparison(F.col("value"), "<", 1.0))
    if end is not None:
        end = F.lit(end).cast("timestamp")
    out = condition_runs(df, ["k"], "ts", "_cond", 300, 300, end, chunk_seconds=chunk)
    return sorted((r.k, r.active_at, r.fired_at, r.resolved_at) for r in out.collect())


def test_twenty_samples_do_not_fire_twenty_one_do(spark):
    rows = [("a", _ts(0, 15 * i), 0.0) for i in range(20)] + [("a", _ts(0, 15 * 20), 1.0)]
    rows += [("b", _ts(0, 15 * i), 0.0) for i in range(21)] + [("b", _ts(0, 15 * 21), 1.0)]
    got = {k: (a, f, r) for k, a, f, r in _episodes(spark, rows)}
    assert got["a"][1] is None and got["a"][2] == _ts(5)
    assert got["b"][1] == _ts(5) and got["b"][2] == _ts(5, 15)


def test_runs_do_not_depend_on_chunking(spark):
    # down stretches crossing midnight and several one-minute chunk edges
    rows = []
    for i in range(200):
        v = 0.0 if (i // 23) % 2 == 0 else 1.0
        if i % 37 == 36:
            v = float("nan")
        rows.append(("a", _ts(0, 15 * i), v))
        if i % 5:
            rows.append(("b", _ts(0, 15 * i), 1.0 - v if v == v else v))
    whole = _episodes(spark, rows, 86_400, dt.datetime(2025, 6, 4, 1))
    assert whole == _episodes(spark, rows, 60, dt.datetime(2025, 6, 4, 1))
    assert whole == _episodes(spark, rows, 45, dt.datetime(2025, 6, 4, 1))


def test_silence_ends_a_run(spark):
    rows = [("a", _ts(0), 0.0), ("a", _ts(0, 15), 0.0), ("a", _ts(20), 0.0), ("a", _ts(30), 1.0)]
    got = _episodes(spark, rows, end=_ts(30))
    assert got[0][1:] == (_ts(0), None, _ts(5, 15))
    assert got[1][1:] == (_ts(20), None, _ts(25))
    assert _episodes(spark, rows[:3], end=_ts(24))[1][1:] == (_ts(20), None, None)


def test_fifteen_down_one_up_fifteen_down_gives_two_runs(spark):
    vals = [0.0] * 15 + [1.0] + [0.0] * 15
    rows = [("a", _ts(0, 15 * i), v) for i, v in enumerate(vals)]
    got = _episodes(spark, rows)
    assert len(got) == 2 and all(r[2] is None for r in got)


def test_neighbors_cross_chunks(spark):
    rows = [("a", _ts(0, 15 * i), float(i)) for i in range(50)]
    df = _samples(spark, rows)
    a = sorted(tuple(r) for r in with_neighbors(df, ["k"], "ts", ["value"], 60)
               .select("ts", "prev_value", "next_value").collect())
    assert a[0][1] is None and a[-1][2] is None
    assert all(a[i][1] == (i - 1 if i else None) and a[i][2] == (i + 1 if i < 49 else None) for i in range(50))


def test_rule_table_episodes_cover_instance_down(spark, sf01):
    rules = P.rule_episodes(spark, sf01).where("rule_id = 1")
    mine = P.instance_down_episodes(spark, sf01)
    a = sorted((r.instance, r.active_at, r.fired_at, r.resolved_at) for r in rules.collect())
    b = sorted((r.instance, r.active_at, r.fired_at, r.resolved_at) for r in mine.collect())
    assert a == b


def test_snapshot_states(spark, sf01):
    out = P.down_alert_snapshot(spark, sf01, at="2025-06-15 22:00:00+00:00").collect()
    assert out and {r.state for r in out} <= {"inactive", "pending", "firing"}
    assert all((r.since is None) == (r.state == "inactive") for r in out)


def test_health_alerting_runs_are_down_ticks(spark, sf01):
    episodes = P.services_health_alerts(spark, sf01).collect()
    health = P.rebuilt_up_series(spark, sf01).where("job = 'services'")
    down = health.where("value < 1").count()
    assert episodes and down > 0
    for e in episodes:
        if e.fired_at is not None:
            assert (e.fired_at - e.active_at).total_seconds() >= 300


def test_quantiles_within_rank_error(spark, sf01):
    got = P.scrape_duration_percentiles(spark, sf01).collect()
    log = spark.read.parquet(f"{sf01}/scrape_log.parquet").where("status = 200").dropDuplicates(["scrape_id"])
    rows = log.select("job", "scheduled_at", "duration_ms").collect()
    import math
    from collections import defaultdict
    groups = defaultdict(list)
    for r in rows:
        groups[(r.job, r.scheduled_at.replace(minute=0, second=0, microsecond=0))].append(r.duration_ms)
    for g in got:
        vals = sorted(groups[(g.job, g.hour_start.replace(tzinfo=None))])
        assert g.n == len(vals)
        for q, est in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            want = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - want) for r in ranks) <= max(1, 0.01 * len(vals))


def test_series_cardinality_within_five_percent(spark, sf01):
    from loomstat.operators.series import series_key
    got = {r.metric: r.approx_series for r in P.series_per_metric(spark, sf01).collect()}
    df = P.samples(spark, sf01)
    exact = {r.metric: r["count"] for r in df.select("metric", "job", "instance", series_key(F.col("labels")).alias("k"))
             .distinct().groupBy("metric").count().collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_health_alerting_matches_sql(spark, sf01, duck01):
    assert_same(P.services_health_alerts(spark, sf01), duck01, P.HEALTH_ALERTING_SQL)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)


def test_rule_states_agree_with_instance_down_snapshot(spark, sf01):
    states = P.rule_states_now(spark, sf01).collect()
    assert states and {r.state for r in states} <= {"inactive", "pending", "firing"}
    top = P.samples(spark, sf01).agg(F.max("ts")).first()[0]
    mine = {(r.instance, tuple(sorted(r.labels.items()))): (r.state, r.since) for r in
            P.down_alert_snapshot(spark, sf01, at=top.strftime("%Y-%m-%d %H:%M:%S.%f+00:00")).collect()}
    rule1 = {(r.instance, tuple(sorted(r.labels.items()))): (r.state, r.since) for r in states if r.rule_id == 1}
    assert rule1 == mine


def test_rule_evaluation_matches_sql(spark, sf01, duck01):
    assert_same(P.rule_episodes(spark, sf01), duck01, P.RULE_EVALUATION_SQL)


def test_rule_evaluation_matches_sql_on_odd_rows(spark, odd, duck_odd):
    assert_same(P.rule_episodes(spark, odd), duck_odd, P.RULE_EVALUATION_SQL)


def test_keyed_store_merge_is_an_upsert(spark):
    import datetime as dt
    import tempfile
    from loomstat.plans.store import merge_samples, read_store, write_store
    # made-up samples for the test: repeats inside the store, and a batch touching one of two days
    t = dt.datetime(2025, 6, 3, 12)
    schema = "metric string, job string, instance string, labels map<string,string>, ts timestamp, value double, ingested_at timestamp"
    store_rows = [("m", "j", "i", {"a": "1", "b": "2"}, t, 1.0, t), ("m", "j", "i", {"b": "2", "a": "1"}, t, 2.0, t + dt.timedelta(seconds=5)),
                  ("m", "j", "i", {}, t + dt.timedelta(days=1), 3.0, t + dt.timedelta(days=1))]
    batch_rows = [("m", "j", "i", {"a": "1", "b": "2"}, t, 9.0, t + dt.timedelta(days=6))]
    root = tempfile.mkdtemp(prefix="store-")
    store = write_store(spark.createDataFrame(store_rows, schema), f"{root}/store", keyed=True)
    batch = spark.createDataFrame(batch_rows, schema)
    merge_samples(spark, store, batch, f"{root}/s1")
    once = sorted((r.ts, r.value) for r in read_store(spark, store, batch).collect())
    merge_samples(spark, store, batch, f"{root}/s2")
    twice = sorted((r.ts, r.value) for r in read_store(spark, store, batch).collect())
    assert once == twice == [(t, 9.0), (t + dt.timedelta(days=1), 3.0)]


def test_stale_targets_rules(spark):
    import datetime as dt
    from loomstat.operators import scrapes as S
    # made-up targets and scrape rows for the test
    t = dt.datetime(2025, 6, 3, 12)
    targets = spark.createDataFrame([
        (1, "services", "a:1", "scrape", None), (2, "services", "b:1", "scrape", None),
        (3, "services", "c:1", "scrape", t - dt.timedelta(hours=1)), (4, "batch", "d:1", "remote_write", None),
        (5, "services", "e:1", "scrape", None)],
        "target_id bigint, job string, instance string, source string, removed_at timestamp")
    log = spark.createDataFrame([
        (1, t, 200), (2, t - dt.timedelta(minutes=6), 200), (2, t, 503), (3, t - dt.timedelta(hours=2), 200),
        (5, t - dt.timedelta(minutes=5), 200)],
        "target_id bigint, scheduled_at timestamp, status int")
    got = {r.target_id: r.last_success for r in S.stale_targets(targets, log, 300).collect()}
    assert got == {2: t - dt.timedelta(minutes=6)}


def test_health_alerting_matches_sql_on_odd_rows(spark, odd, duck_odd):
    assert_same(P.services_health_alerts(spark, odd), duck_odd, P.HEALTH_ALERTING_SQL)


def test_health_series_matches_sql(spark, sf01, duck01, odd, duck_odd):
    assert_same(P.services_health(spark, sf01), duck01, P.HEALTH_SERIES_SQL)
    assert_same(P.services_health(spark, odd), duck_odd, P.HEALTH_SERIES_SQL)


def test_host_dashboard_matches_sql(spark, sf01, duck01, odd, duck_odd):
    assert_same(P.host_dashboard(spark, sf01), duck01, P.HOST_DASHBOARD_SQL)
    assert_same(P.host_dashboard(spark, odd), duck_odd, P.HOST_DASHBOARD_SQL)


def test_store_upkeep_matches_sql_and_ends(spark, sf01, duck01):
    from loomstat.plans.store import SampleStore
    samples = P.samples(spark, sf01)
    store = SampleStore(samples, "upkeep_test")
    assert_same(store.upkeep(), duck01, P.STORE_UPKEEP_SQL)
    cutoff = "ts >= (SELECT max(ts) FROM metric_samples) - INTERVAL 604800 SECOND"
    assert_same(store.rows().drop("day"), duck01, f"SELECT * FROM ({P.SAMPLE_DEDUP_SQL}) WHERE {cutoff}")
    again = store.upkeep().collect()
    assert again and all(r.n_stored == r.n_kept and not r.n_expired and not r.n_repeated for r in again)
    assert SampleStore(samples.limit(0), "upkeep_test").upkeep().count() == 0


@pytest.mark.parametrize("job,sql", [(P.host_incidents, P.HOST_INCIDENTS_SQL), (P.disk_full_forecast, P.DISK_FULL_FORECAST_SQL),
                                     (P.request_error_report, P.REQUEST_ERROR_REPORT_SQL)], ids=["incidents", "disk_full", "request_errors"])
def test_host_reports_match_sql(spark, sf01, duck01, odd, duck_odd, job, sql):
    assert_same(job(spark, sf01), duck01, sql, digits=4)
    assert_same(job(spark, odd), duck_odd, sql, digits=4)


def test_incidents_join_alerts_through_others(spark):
    rows = [(1, "a", 0, 10), (2, "b", 2, 4), (3, "c", 10, 12), (1, "a", 13, None), (2, "b", 20, 21), (3, "unfired", 12, 13)]
    alerts = spark.createDataFrame([(r, n, "j", "h", _ts(s), None if n == "unfired" else _ts(s + 1), None if e is None else _ts(e)) for r, n, s, e in rows],
                                   "rule_id int, alert_name string, job string, instance string, active_at timestamp, fired_at timestamp, resolved_at timestamp")
    got = incidents(alerts).orderBy("started_at").collect()
    assert [(r["started_at"], r["ended_at"], r["n_alerts"], r["alert_names"], r["first_alert"]) for r in got] == [
        (_ts(0), _ts(12), 3, ["a", "b", "c"], "a"), (_ts(13), None, 2, ["a", "b"], "a")]


def test_forecast_of_flat_falling_and_empty_disks(spark):
    rows = [(name, _ts(60 * k), float(value)) for name, values in
            {"flat": [5, 5, 5], "falling": [30, 20, 10], "empty": [4, 0, 0], "growing": [1, 2, 3]}.items() for k, value in enumerate(values)]
    samples = spark.createDataFrame(rows + [("single", _ts(0), 1.0)], "instance string, ts timestamp, value double").select(
        F.lit("node").alias("job"), "instance", F.create_map(F.lit("mount"), F.lit("/")).alias("labels"), "ts", "value")
    got = {r["instance"]: r for r in M.depletion_forecast(samples).collect()}
    assert got.keys() == {"flat", "falling", "empty", "growing"}
    assert got["flat"]["bytes_per_day"] == 0 and got["flat"]["days_left"] is None and got["growing"]["days_left"] is None
    assert got["falling"]["days_left"] == pytest.approx(1 / 24) and got["empty"]["days_left"] == 0


def _dealt_out(df) -> set[int]:
    """Partitions that rows are dealt over by number."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {int(n) for n in re.findall(r"hashpartitioning\([^\n]*, (\d+)\), REPARTITION_BY_NUM", plan)}


@pytest.fixture
def many_samples(spark, tmp_path, monkeypatch) -> str:
    """Six hundred samples of a made-up host, down for the first half, where a task gets ten rows."""
    monkeypatch.setattr(partitioning, "TASK_ROWS", 10)
    (spark.range(600).selectExpr("'up' AS metric", "'services' AS job", "'a:1' AS instance", "map('k', 'v') AS labels",
                                 "timestamp_seconds(1749000000 + id * 15) AS ts", "CAST(id >= 300 AS double) AS value",
                                 "timestamp_seconds(1749000000 + id * 15) AS ingested_at")
     .write.parquet(f"{tmp_path}/metric_samples.parquet"))
    (spark.range(1).selectExpr("1 AS rule_id", "'Down' AS alert_name", "'up' AS metric", "map('job', 'services') AS matchers", "'<' AS op",
                               "1.0D AS threshold", "300 AS hold_s", "true AS enabled").write.parquet(f"{tmp_path}/alert_rules.parquet"))
    return str(tmp_path)


def test_tasks_of_rule_evaluation_are_sized_by_rows(spark, many_samples):
    episodes = P.rule_episodes(spark, many_samples)
    assert _dealt_out(episodes) == {200}
    (row,) = episodes.selectExpr("unix_seconds(fired_at) - unix_seconds(active_at)", "unix_seconds(resolved_at) - unix_seconds(active_at)").collect()
    assert tuple(row) == (300, 4500)


def test_tasks_that_remove_repeated_samples_are_sized_by_rows(spark, many_samples):
    kept = P.first_arrivals(spark, many_samples)
    assert _dealt_out(kept) == {60}
    assert kept.count() == 600


@pytest.mark.parametrize("job", [P.host_incidents, P.rule_states_now])
def test_jobs_on_rule_episodes_have_tasks_sized_by_rows(spark, many_samples, job):
    found = job(spark, many_samples)
    assert 200 in _dealt_out(found)
    assert found.count() == 1


def test_chunks_are_dealt_by_rows_up_to_what_is_written_unsorted(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "TASK_ROWS", 10)
    rows = spark.range(10).selectExpr("id", "timestamp_seconds(id) AS ts")
    assert [_dealt_out(in_chunks(rows, ["id"], "ts", n)) for n in (300, 500, 501, 100_000)] == [{120}, {200}, {200}, {200}]


@pytest.mark.parametrize("job", [P.host_incidents, P.rule_states_now])
def test_no_task_sorts_the_samples_it_sends_out(spark, many_samples, job):
    assert max(_dealt_out(job(spark, many_samples))) <= 200
