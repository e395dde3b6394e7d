"""Session-level helpers: where jobs keep checkpoints and written tables, and
shipping this package to Python workers."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
_SHIPPED: set[str] = set()
_WRITTEN: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.
    Only a local-mode session without the setting gets a private folder,
    so that tests and laptops work without configuration.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="loomstat-")
    spark.conf.set(CHECKPOINT_KEY, root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/loomstat/{job}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder of ``job`` and read back, so
    later steps start from files that every executor can reach."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    _WRITTEN.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame], job: str) -> DataFrame:
    """The table that ``make`` returns, written; tables that :func:`saved` wrote
    for it meanwhile are deleted, as nothing reads them any more."""
    before = len(_WRITTEN)
    out = saved(make(), job)
    spark, spent = out.sparkSession, _WRITTEN[before:-1]
    del _WRITTEN[before:-1]
    for name in spent:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return out


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of the session.

    Jobs with Python functions, such as the image codecs, call this once; the package is zipped on the driver and handed to
    ``addPyFile``, which copies it to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    fd, archive = tempfile.mkstemp(prefix="loomstat-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
