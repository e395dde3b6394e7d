"""Alerts and rollups of the sample stream equal their SQL, however files arrive."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
import pytest
from loomstat.streaming import alerts, rollup


def _views(pattern: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW metric_samples AS SELECT * FROM read_parquet('{pattern}', hive_partitioning = false)")
    return con


def test_silence_resolves_and_then_forgets():
    class State:  # stands in for Spark's, whose timers go by the clock
        exists, hasTimedOut, value = False, False, None
        get = property(lambda self: self.value)
        update = lambda self, value: self.__dict__.update(exists=True, value=value)
        remove = lambda self: self.__dict__.update(exists=False, value=None)
        setTimeoutDuration = lambda self, ms: None

    state, follow = State(), alerts._follow(300, 300, 1, 1, 10_000)
    changes = lambda *rows: [tuple(r)[2:] for f in follow(("h", "[]"), iter([pd.DataFrame(rows, columns=["at", "below"])]), state)
                             for r in f.itertuples(index=False) if r.change]
    assert changes((0, False), (15, True), (30, True)) == [("pending", 15, 1)]
    state.hasTimedOut = True
    assert changes() == [("resolved", 330, 1)] and state.exists
    state.hasTimedOut = False
    assert changes((45, False)) == [("resolved", 45, 1), ("resolved", 330, -1)]
    state.hasTimedOut = True
    assert changes() == [] and state.exists and changes() == [] and not state.exists


def test_packed_samples_come_back():
    rng = np.random.default_rng(1)
    for _ in range(200):
        times = np.cumsum(rng.choice([15, 15, 15, 15, 60, 7], rng.integers(0, 60)))
        below = rng.random(len(times)) < rng.random()
        got = alerts.unpack_samples(alerts.pack_samples(times, below))
        assert got[0].tolist() == times.tolist() and got[1].tolist() == below.tolist()


def test_a_running_stream_reports_only_final_windows(spark):
    # made-up samples of one host, a minute apart
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(minutes=m) for m in range(17)]
    landed = spark.createDataFrame([("node_load1", "node", "h", {}, t, 1.0, t) for t in times],
                                   "metric string, job string, instance string, labels map<string,string>, ts timestamp, value double, ingested_at timestamp")
    assert rollup.window_rollup(landed, ended=True).count() == 4
    assert [r.n for r in rollup.window_rollup(landed).collect()] == [5]
