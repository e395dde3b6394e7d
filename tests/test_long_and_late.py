"""Long quoted text, tables stored as folders, late repeats and expiry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loomstat.plans import monitoring
from loomstat.sources.tables import read_table


def test_retention_leaves_only_kept_days(spark, sf001):
    kept = monitoring.retained_samples(spark, sf001)
    files = {f.rsplit("day=", 1)[1][:10] for f in kept.inputFiles()}
    days = {str(r[0]) for r in kept.select(F.to_date("ts")).distinct().collect()}
    assert files == days and len(days) <= 8


def test_a_stopped_retention_loses_no_sample(spark, sf001, monkeypatch):
    from loomstat.plans.store import SampleStore
    samples = read_table(spark, sf001, "metric_samples")
    store = SampleStore(samples, "stopped_retention")

    def stop(self, days):
        raise InterruptedError

    monkeypatch.setattr(SampleStore, "delete_days", stop)
    try:
        store.expire()
    except InterruptedError:
        pass
    kept = samples.where(F.col("ts") >= samples.select(F.max("ts")).scalar() - F.expr("INTERVAL 7 DAYS"))
    columns = ["metric", "job", "instance", "ts", "value", "ingested_at"]
    assert kept.select(*columns).exceptAll(store.rows().select(*columns)).isEmpty() and kept.count() > 0
