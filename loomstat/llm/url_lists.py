"""Block captures whose URL stood on a list when it was fetched.

Lists change: an entry is added on one date and may be taken off and added
again later.  Each pattern's dated entries become intervals of validity, and every
capture is held against the intervals that contain its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host without port or user, and path without query or fragment."""
    rest = F.regexp_replace(F.trim(url), r"^(?i)[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.regexp_extract(rest, r"^([^/?#]*)", 1), r"^.*@|:\d*$|\.$", "")
    return F.lower(host), F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)?", 1)


def patterns_of(url: Column) -> Column:
    """All patterns that cover a URL: its host and each parent domain, alone and with each leading part of the path."""
    host, path = url_parts(url)
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    steps = F.filter(F.split(path, "/"), lambda s: s != "")
    paths = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda k: F.when(k == 0, "").otherwise(
        F.concat(F.lit("/"), F.array_join(F.slice(steps, F.lit(1), k), "/"))))
    return F.array_distinct(F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p)))))


def validity(entries: DataFrame) -> DataFrame:
    """``pattern, listed_from, listed_until`` from dated ``pattern, at, listed``; an open end is null.

    Of several entries of a pattern at one time, one that lists it wins.  Entries with a null
    pattern or time say nothing; a null ``listed`` counts as taken off.
    """
    host, path = url_parts(F.col("pattern"))
    dated = (entries.select(F.concat(host, F.regexp_replace(path, "/+$", "")).alias("pattern"), "at",
                            F.coalesce("listed", F.lit(False)).alias("listed"))
             .where("pattern <> '' AND at IS NOT NULL").groupBy("pattern", "at").agg(F.max("listed").alias("listed")))
    later = F.lead("at").over(Window.partitionBy("pattern").orderBy("at"))
    return dated.withColumn("listed_until", later).where("listed").select("pattern", F.col("at").alias("listed_from"), "listed_until")


def listed_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Per capture ``id_col, url_col, time_col, blocked, pattern, listed_from``.

    ``pattern`` is the longest listed one that covers the URL at the fetch time.  A null URL or time is
    never blocked.  Rows that are equal in all three columns come out once.
    """
    rows = captures.select(id_col, url_col, time_col).distinct()
    key = F.xxhash64(id_col, url_col, time_col)
    tries = rows.select(key.alias("_key"), F.col(time_col).alias("_at"), F.explode(patterns_of(F.col(url_col))).alias("pattern"))
    hits = (tries.join(validity(entries), "pattern")
            .where((F.col("_at") >= F.col("listed_from")) & (F.col("listed_until").isNull() | (F.col("_at") < F.col("listed_until"))))
            .groupBy("_key").agg(F.max(F.struct(F.length("pattern").alias("n"), "pattern", "listed_from")).alias("hit")))
    return (rows.withColumn("_key", key).join(hits, "_key", "left")
            .select(id_col, url_col, time_col, F.col("hit").isNotNull().alias("blocked"), "hit.pattern", "hit.listed_from"))
