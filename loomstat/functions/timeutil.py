"""Time arithmetic that does not depend on the session time zone.

Timestamps are instants; calendar days and buckets here are always UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket, aligned to UTC midnight, holding ``ts``."""
    width = seconds * MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)).cast("bigint") * F.lit(width))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in (fractional) seconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS))


def plus_seconds(ts: Column, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(seconds * MICROS)))
