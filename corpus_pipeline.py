"""Prepare the ``documents`` table for training: drop poor documents, near
duplicates and leaked benchmark items, mix the sources and write token ids.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
:func:`run` writes as Parquet and reads again as the next stage's ``docs``.  All
stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.contamination import benchmark_matches
from loomstat.llm.mixing import mixed_documents
from loomstat.llm.near_duplicates import near_duplicates
from loomstat.llm.quality import scored_documents
from loomstat.llm.token_files import token_index
from loomstat.session import saved, settled
from loomstat.sources.tables import read_table


#: Words of 64 bits in the filter of rejected keys, which all tasks get.
FILTER_WORDS = 1 << 20


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc``, a row of ``docs``, with ``_key``, the hash of its id and text."""
    return docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("_key"))


def _possibly(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with ``possible``: false where ``_key`` is surely not among ``keys``.

    The keys set bits of a filter of at most ``FILTER_WORDS`` words, so their
    number doesn't matter to what is sent to the tasks.
    """
    word, bit = F.pmod("_key", F.lit(FILTER_WORDS)).alias("word"), F.shiftrightunsigned("_key", 58).cast("int")
    words = keys.groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    hit = F.coalesce(F.call_function("shiftright", F.col("bits"), bit).bitwiseAND(1) == 1, F.lit(False))
    return rows.withColumn("word", word).join(F.broadcast(words), "word", "left").select("doc", "_key", hit.alias("possible"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for rows whose hash of id and text is a ``_key`` of ``rejected``.
    Only texts that may be rejected are shuffled."""
    rows = _possibly(_keyed(docs), rejected)
    doubtful = rows.where("possible").join(rejected.select("_key"), "_key", "left_anti")
    return rows.where("NOT possible").select("doc.*").unionAll(doubtful.select("doc.*"))


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents more likely good than poor, by text and source."""
    labels = read_table(spark, tables_dir, "labels")
    return _without(docs, settled(lambda: scored_documents(docs, labels).where("score < 0.5").select("_key"), "rejected"))


def _copies(docs: DataFrame) -> DataFrame:
    """``_key, repeated`` of documents to drop: near copies of an earlier one, and rows that repeat the first of a group."""
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_key"))
    groups = near_duplicates(keyed, id_col="_key").select("_key", "component_id").distinct()
    rows = keyed.where("doc_id IS NOT NULL").groupBy("_key", "doc_id").agg(F.count("*").alias("n"))
    placed = saved(rows.join(groups, "_key"), "near-duplicates")
    first = placed.groupBy("component_id").agg(F.min(F.struct("doc_id", "_key")).alias("first")).select("first._key")
    copies = placed.join(first, "_key", "left_anti").select("_key", F.lit(False).alias("repeated"))
    return copies.unionAll(placed.where("n > 1").join(first, "_key", "left_semi").select("_key", F.lit(True)))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group linked by 80 percent of word 5-grams.

    Documents without an id have no place in that order and stay.  Of rows equal in id and text one stays.
    """
    rejected = settled(lambda: _copies(docs), "rejected")
    kept, repeated = _without(docs, rejected), rejected.where("repeated")
    if repeated.isEmpty():
        return kept
    once = _possibly(_keyed(docs), repeated).where("possible").join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return kept.unionAll(once.select("doc.*"))


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    return _without(docs, settled(lambda: benchmark_matches(docs, benchmark).select("_key").distinct(), "rejected"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the mix, and where each document's ids stand in them."""
    return token_index(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", clean_of_benchmark),
    ("source mixing", mixed),
    ("token files", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
