"""Jobs over the labelled table: cleaning, class handling, sampling,
balancing, splitting and categorical coding.

Each job takes ``(spark, tables_dir)``, reads ``labelled_rows`` from that
folder and returns a DataFrame.  The ``*_SQL`` constants state the same
results in plain SQL over a view named ``labelled_rows``; the tests compare
each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.operators import features as feat
from loomstat.operators import sampling, slots, tables
from loomstat.session import saved
from loomstat.sources.tables import read_table

TABLE = "labelled_rows"
KEY = "row_id"
COLUMNS = ("row_id, columna1, columna2, columna5, columna10, columna33, columna41, columna51, "
           "columna69, columna74, columna78, clase")

# A labelled row is complete when no column is null and neither double column is NaN
# (NaN is tested through its text form, which every SQL engine here prints as 'nan').
COMPLETE_SQL = ("row_id IS NOT NULL AND columna1 IS NOT NULL AND lower(CAST(columna1 AS VARCHAR)) <> 'nan' "
                "AND columna2 IS NOT NULL AND columna5 IS NOT NULL AND columna10 IS NOT NULL "
                "AND columna33 IS NOT NULL AND columna41 IS NOT NULL AND columna51 IS NOT NULL "
                "AND lower(CAST(columna51 AS VARCHAR)) <> 'nan' AND columna69 IS NOT NULL AND columna74 IS NOT NULL "
                "AND columna78 IS NOT NULL AND clase IS NOT NULL")

# Key hash of a purpose, seed 0 and row_id: first 8 hex digits of the MD5, unsigned.
def hash_sql(purpose: str) -> str:
    return f"CAST(('0x' || substr(md5('{purpose}:0:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT)"


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.drop_missing(labelled(spark, tables_dir))


# ---- cleaning and class handling -------------------------------------------------

def drop_missing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows with no null in any column and no NaN in a double column."""
    return complete(spark, tables_dir)


DROP_MISSING_SQL = f"SELECT {COLUMNS} FROM labelled_rows WHERE {COMPLETE_SQL}"


def label_renamed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All labelled rows with ``clase`` renamed to ``label``."""
    return tables.rename_label(labelled(spark, tables_dir), "clase", "label")


RENAME_LABEL_SQL = f"SELECT {COLUMNS.replace('clase', 'clase AS label')} FROM labelled_rows"


def class_one_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows of class 1."""
    return tables.filter_class(labelled(spark, tables_dir), "clase", 1)


FILTER_CLASS_SQL = f"SELECT {COLUMNS} FROM labelled_rows WHERE clase = 1"


def complete_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows of classes 0 and 1, and which class is the majority."""
    return tables.class_counts(complete(spark, tables_dir), "clase", (0, 1))


CLASS_COUNTS_SQL = f"""
WITH c AS (SELECT count(*) FILTER (WHERE clase = 0) AS n0, count(*) FILTER (WHERE clase = 1) AS n1
           FROM labelled_rows WHERE {COMPLETE_SQL})
SELECT 0 AS label, n0 AS n, n0 >= n1 AS is_majority FROM c
UNION ALL
SELECT 1 AS label, n1 AS n, n1 > n0 AS is_majority FROM c
"""


def keyed_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About a tenth of the labelled rows, chosen by the sample hash of row_id."""
    return sampling.sample_rows(labelled(spark, tables_dir), 0.1, seed=0, key=KEY)


SAMPLE_ROWS_SQL = (f"SELECT {COLUMNS} FROM labelled_rows "
                   f"WHERE {hash_sql('sample')} < CAST(0.1 * 4294967296 AS BIGINT)")


def first_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1000 labelled rows with the smallest row_id."""
    return tables.limit_rows(labelled(spark, tables_dir), 1000, order_by=[KEY])


LIMIT_ROWS_SQL = f"SELECT {COLUMNS} FROM labelled_rows ORDER BY row_id LIMIT 1000"


def class_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-0 rows and class-1 rows concatenated, duplicates kept."""
    df = labelled(spark, tables_dir)
    return tables.union_all(tables.filter_class(df, "clase", 0), tables.filter_class(df, "clase", 1))


UNION_ALL_SQL = (f"SELECT {COLUMNS} FROM labelled_rows WHERE clase = 0 "
                 f"UNION ALL SELECT {COLUMNS} FROM labelled_rows WHERE clase = 1")


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct labelled record once."""
    return tables.record_dedup(labelled(spark, tables_dir))


RECORD_DEDUP_SQL = f"SELECT DISTINCT {COLUMNS} FROM labelled_rows"


# ---- balancing and splitting -------------------------------------------------------

def balanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows of classes 0 and 1, the majority cut to the minority size."""
    return sampling.undersample(complete(spark, tables_dir), "clase", KEY, (0, 1), seed=0)


UNDERSAMPLE_SQL = f"""
WITH c AS (SELECT * FROM labelled_rows WHERE {COMPLETE_SQL} AND clase IN (0, 1)),
     n AS (SELECT count(*) FILTER (WHERE clase = 0) AS n0, count(*) FILTER (WHERE clase = 1) AS n1 FROM c),
     major AS (SELECT CASE WHEN n0 > n1 THEN 0 WHEN n1 > n0 THEN 1 END AS cls, least(n0, n1) AS m FROM n),
     ranked AS (SELECT c.*, row_number() OVER (ORDER BY {hash_sql('balance')}, row_id) AS r
                FROM c, major WHERE c.clase = major.cls)
SELECT {COLUMNS} FROM c, major WHERE major.cls IS NULL OR c.clase <> major.cls
UNION ALL
SELECT {COLUMNS} FROM ranked, major WHERE r <= major.m
"""


def with_side(df: DataFrame) -> DataFrame:
    return df.withColumn("side", sampling.split_side(KEY, (0.8, 0.2), seed=0))


def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced rows with their side, train or test, by the split hash."""
    return with_side(balanced(spark, tables_dir)).select(KEY, "clase", "side")


TRAIN_TEST_SPLIT_SQL = f"""
SELECT row_id, clase,
       CASE WHEN {hash_sql('split')} < CAST(0.8 * 4294967296 AS BIGINT) THEN 'train' ELSE 'test' END AS side
FROM ({UNDERSAMPLE_SQL}) b
"""


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per side and class of the balanced split, four rows, zeros included."""
    sided = split_rows(spark, tables_dir)
    counts = sided.agg(*[F.count_if((F.col("side") == s) & (F.col("clase") == c)).alias(f"{s}_{c}")
                         for s in ("train", "test") for c in (0, 1)])
    items = F.array(*[F.struct(F.lit(s).alias("side"), F.lit(c).alias("clase"), F.col(f"{s}_{c}").alias("n"))
                      for s in ("train", "test") for c in (0, 1)])
    return counts.select(F.inline(items))


BALANCED_SPLIT_SUMMARY_SQL = f"""
WITH s AS ({TRAIN_TEST_SPLIT_SQL}),
     k AS (SELECT * FROM (VALUES ('train'), ('test')) a(side), (VALUES (0), (1)) b(clase))
SELECT k.side, k.clase, count(s.row_id) AS n
FROM k LEFT JOIN s ON k.side = s.side AND k.clase = s.clase GROUP BY k.side, k.clase
"""


# ---- categorical coding -------------------------------------------------------------

def feature_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency codes of every value of the seven features over complete rows."""
    return feat.category_codes(complete(spark, tables_dir), feat.FEATURES)


def _feature_long_sql(source: str, keep: str = "") -> str:
    # values as text, NaN written 'NaN'
    parts = [f"SELECT {keep}'{c}' AS column_name, CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN 'NaN' "
             f"ELSE CAST({c} AS VARCHAR) END AS value FROM {source}"
             for c in feat.FEATURES]
    return " UNION ALL ".join(parts)


STRING_INDEX_SQL = f"""
WITH c AS (SELECT * FROM labelled_rows WHERE {COMPLETE_SQL}),
     l AS ({_feature_long_sql('c')}),
     n AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY column_name, value)
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS DOUBLE) AS code
FROM n
"""


def one_hot_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per complete row and feature: code, block width k-1 and the active slot."""
    rows = complete(spark, tables_dir)
    return slots.one_hot_slots(rows, saved(feat.category_codes(rows, feat.FEATURES), "codes"), keep=[KEY])


ONE_HOT_SQL = f"""
WITH codes AS ({STRING_INDEX_SQL}),
     k AS (SELECT column_name, count(*) AS k FROM codes GROUP BY column_name),
     c AS (SELECT * FROM labelled_rows WHERE {COMPLETE_SQL}),
     l AS ({_feature_long_sql('c', 'row_id, ')})
SELECT l.row_id, l.column_name, codes.code, CAST(k.k - 1 AS INTEGER) AS width,
       CASE WHEN codes.code < k.k - 1 THEN CAST(codes.code AS INTEGER) END AS active_slot
FROM l JOIN codes USING (column_name, value) JOIN k USING (column_name)
"""


def _assembled(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = slots.assembled_slots(complete(spark, tables_dir).select(KEY, "clase", *feat.FEATURES))
    return rows.select(KEY, F.col("clase").alias("label"), slots.dense().alias("features"))


def assembled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 0/1 vector per complete row: the seven one-hot blocks in order."""
    return _assembled(spark, tables_dir)


def indexed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The assembled vectors after slot indexing with at most 4 categories."""
    return slots.index_slots(_assembled(spark, tables_dir), "features", "indexed_features", 4).select(KEY, "indexed_features")


def class_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency codes of the class values over complete rows."""
    return feat.label_codes(complete(spark, tables_dir), "clase")


LABEL_INDEX_SQL = f"""
WITH n AS (SELECT CAST(clase AS VARCHAR) AS label, count(*) AS n FROM labelled_rows
           WHERE {COMPLETE_SQL} GROUP BY 1)
SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS code FROM n
"""


def decoded_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete row's class code and the class text decoded from it."""
    rows = complete(spark, tables_dir)
    coded, model = feat.label_index(rows, "clase", "code")
    out = feat.index_to_label(coded, "code", model.labels, "label_text")
    return out.select(KEY, "code", "label_text")


INDEX_TO_LABEL_SQL = f"""
WITH codes AS ({LABEL_INDEX_SQL})
SELECT row_id, codes.code, codes.label AS label_text
FROM labelled_rows JOIN codes ON CAST(clase AS VARCHAR) = codes.label
WHERE {COMPLETE_SQL}
"""


# ---- profiles -------------------------------------------------------------------------

def feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of the seven features over all rows, nulls included, with count and share."""
    return feat.category_profile(labelled(spark, tables_dir), feat.FEATURES)


CATEGORY_PROFILE_SQL = f"""
WITH l AS ({_feature_long_sql('labelled_rows')})
SELECT column_name, value, count(*) AS n,
       count(*) / (SELECT count(*) FROM labelled_rows) AS share
FROM l GROUP BY column_name, value
"""


def feature_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows per feature value and class."""
    return feat.feature_class_crosstab(complete(spark, tables_dir), feat.FEATURES, "clase")


FEATURE_CLASS_CROSSTAB_SQL = f"""
WITH c AS (SELECT * FROM labelled_rows WHERE {COMPLETE_SQL}),
     l AS ({_feature_long_sql('c', 'clase, ')})
SELECT column_name, value, count(*) FILTER (WHERE clase = 0) AS n_class0,
       count(*) FILTER (WHERE clase = 1) AS n_class1,
       count(*) FILTER (WHERE clase NOT IN (0, 1)) AS n_other
FROM l GROUP BY column_name, value
"""


def category_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values of the free-text column and the seven features."""
    return feat.approx_cardinality(labelled(spark, tables_dir), ("columna2",) + feat.FEATURES)


def unseen_test_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-side rows and features whose value never occurs on the training side."""
    sided = with_side(balanced(spark, tables_dir))
    train = sided.where(F.col("side") == "train")
    test = sided.where(F.col("side") == "test")
    return feat.unseen_values(test, train, feat.FEATURES, KEY)


UNSEEN_CATEGORIES_SQL = f"""
WITH s AS (SELECT b.*, CASE WHEN {hash_sql('split')} < CAST(0.8 * 4294967296 AS BIGINT)
                            THEN 'train' ELSE 'test' END AS side
           FROM ({UNDERSAMPLE_SQL}) b),
     tr AS (SELECT * FROM s WHERE side = 'train'),
     te AS (SELECT * FROM s WHERE side = 'test'),
     seen AS (SELECT DISTINCT column_name, value FROM ({_feature_long_sql('tr')})),
     probe AS ({_feature_long_sql('te', 'row_id, ')})
SELECT row_id, column_name, value FROM probe
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.column_name = probe.column_name
                  AND seen.value = probe.value)
"""
