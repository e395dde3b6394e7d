"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return "NaN"
        return float(f"{float(v):.{digits + 4}g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        if items and isinstance(items[0], tuple) and len(items[0]) == 2 and not isinstance(items[0][0], (list, tuple)):
            # a map delivered as a list of (key, value) pairs
            return tuple(sorted((k, _norm(x, digits)) for k, x in items))
        return tuple(_norm(x, digits) for x in items)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, digits: int) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in pdf.itertuples(index=False, name=None))


def spark_rows(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 6) -> Counter:
    rel = con.sql(sql)
    return Counter(tuple(_norm(v, digits) for v in r) for r in rel.fetchall())


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, digits)
    if got != want:
        extra = got - want
        missing = want - got
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"extra {_short(extra)}; missing {_short(missing)}")


def _short(c: Counter) -> str:
    return repr([tuple(str(v)[:40] for v in row) for row in list(c)[:5]])
