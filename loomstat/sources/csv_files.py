"""CSV files on storage: Spark's CSV source with header names.

Types are inferred from the values (one extra pass) unless a schema is
declared, which is the better choice for large or recurring loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, sep: str = ",", schema: StructType | str | None = None) -> DataFrame:
    """Read the CSV files under ``path`` with names from the header; empty
    fields are null.  Without ``schema`` the column types are inferred."""
    reader = (spark.read.option("header", True).option("sep", sep).option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
