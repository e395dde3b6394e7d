"""Window rollups of samples landed from a stream, each window once, when final."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.functions.timeutil import MICROS
from loomstat.operators import metrics as M
from loomstat.streaming.landing import LATENESS_S, is_final


def window_rollup(landed: DataFrame, window_s: int = 300, ended: bool = False, lateness_s: float = LATENESS_S) -> DataFrame:
    """Per series (job, instance, label set) and window: non-NaN count, mean and max.

    Repeats of one series and ts count once, with the value that arrived first.
    Unless the stream has ``ended``, windows that can still get samples are left out.
    """
    windows = M.rollup(M.dedup_samples(landed), window_s).select(
        "job", "instance", "labels", F.col("bucket_start").alias("window_start"), "n", "avg", "max")
    if ended:
        return windows
    end = F.timestamp_micros(F.unix_micros("window_start") + window_s * MICROS)
    return windows.where(is_final(end, landed, lateness_s))


# Five-minute load windows over samples that arrived within ten minutes, first arrival per series and ts.
STREAMING_METRIC_ROLLUP_SQL = """
WITH c AS (SELECT * FROM metric_samples WHERE metric = 'node_load1'
           AND epoch_us(ingested_at) - epoch_us(ts) <= 600000000),
     d AS (SELECT *, row_number() OVER (PARTITION BY job, instance, list_sort(map_entries(labels)), ts
                                        ORDER BY ingested_at, value) AS r FROM c),
     f AS (SELECT job, instance, list_sort(map_entries(labels)) AS lk,
                  make_timestamp(CAST(floor(epoch_us(ts) / 300e6) * 300e6 AS BIGINT)) AS ws,
                  CASE WHEN lower(CAST(value AS VARCHAR)) <> 'nan' THEN value END AS v FROM d WHERE r = 1)
SELECT job, instance, map_from_entries(lk) AS labels, timezone('UTC', ws) AS window_start,
       count(v) AS n, avg(v) AS avg, max(v) AS max
FROM f GROUP BY job, instance, lk, ws
"""
