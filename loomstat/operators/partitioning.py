"""Partitioning for per-row work that is heavy on CPU rather than on bytes.

Adaptive execution sizes partitions by bytes, and a small file is read as
one partition, so a few megabytes of image bytes or scrape bodies can land
in one task even though decoding or parsing them is the expensive part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over the session's shuffle partitions, or over
    two per core if those are fewer; Spark does not merge them again."""
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    return df.repartition(parts, *keys)


def spread_scan(scan: DataFrame, *keys: str) -> DataFrame:
    """``scan``, a table read and filtered, as it stands if its files already give
    every core two partitions; a table in fewer is dealt out by :func:`spread`.

    Heavy columns such as texts and photos thus stay where they are read.
    """
    enough = 2 * scan.sparkSession.sparkContext.defaultParallelism
    return scan if scan.rdd.getNumPartitions() >= enough else spread(scan, *keys)


#: Rows that a task sorts or groups at once; at a few hundred bytes each they stay well below a gigabyte.
TASK_ROWS = 1_500_000


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt by ``keys`` so that a task gets about ``TASK_ROWS`` at most.

    Small files and well compressed shuffles hold many rows a megabyte, so partitions sized by
    bytes take memory that grows with the table.  Very large tables get more rows a task instead of
    more partitions than Spark fills without sorting: to sort, a task would hold all it reads of a file.
    """
    spark = df.sparkSession
    unsorted = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return df.repartition(max(spark.sparkContext.defaultParallelism, min(unsorted, -(-rows // TASK_ROWS))), *keys)
