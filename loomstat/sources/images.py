"""Loading image bytes: files through Spark's ``binaryFile`` source, or the
locations in a url column through a fetch function run inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FETCH_SCHEMA = "image_id bigint, url string, content binary, status int, error string"


def read_image_files(spark: SparkSession, path: str, pattern: str = "*.png") -> DataFrame:
    """``(image_id, url, content, error)`` for every file under ``path`` matching
    ``pattern``; the id is a hash of the file path."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern) \
        .option("recursiveFileLookup", "true").load(path)
    return files.select(F.xxhash64("path").alias("image_id"), F.col("path").alias("url"), "content",
                        F.lit(None).cast("string").alias("error"))


def fetch_images(urls: DataFrame, fetch: Callable[[str], tuple[int | None, bytes | None]]) -> DataFrame:
    """Fetch the bytes behind each ``(image_id, url)`` with ``fetch(url) ->
    (status, content)``, called inside tasks.  Failures become rows with an
    error ('timeout' when no status, 'http_<status>') instead
    of failing the job."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for iid, url in zip(pdf["image_id"], pdf["url"]):
                try:
                    status, content = fetch(url)
                except Exception:
                    status, content = None, None
                error = None
                if status is None:
                    error, content = "timeout", None
                elif status != 200:
                    error, content = f"http_{status}", None
                rows.append((iid, url, content, status, error))
            yield pd.DataFrame(rows, columns=["image_id", "url", "content", "status", "error"])

    return urls.select("image_id", "url").mapInPandas(run, FETCH_SCHEMA)
