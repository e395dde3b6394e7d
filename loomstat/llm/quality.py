"""Document quality from the text and from the site it comes from.

A classifier reads the text.  Its scores are averaged per host and per path of
the host; averages over few documents shrink towards the level above, by a
strength that the data themselves give (empirical Bayes).  The shrunken average
is then the prior of the next document from the same place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.words import IS_WORD, split_words, text_slices
from loomstat.session import saved, ship_package
from loomstat.sources.tables import read_table

BITS = 16
#: The feature of a word that repeats the one before it.
REPEATED = (2 << BITS) - 1
#: Letters by case, digits and other bytes of longer characters as one sign each; the rest stand for themselves.
SIGNS = np.array([ord("a") if b >= 0x80 or chr(b).islower() else ord("A") if chr(b).isupper()
                  else ord("0") if chr(b).isdigit() else b for b in range(256)], dtype=np.uint8)


def word_shapes(column: pa.Array) -> pa.Array:
    """Texts with runs of like signs cut to one: ``Hello!!! 42`` gives ``Aa! 0``."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    signs = SIGNS[np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    keep = np.ones(len(signs), dtype=bool)
    keep[1:] = (signs[1:] != signs[:-1]) | ~IS_WORD[signs[1:]]
    cuts = np.concatenate(([0], np.cumsum(keep)))[offsets - offsets[0]]
    return pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(signs[keep])])


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature and value of each word, word shape and repeat, scaled to length 1 per text."""
    texts, features = [], []
    for part, words in enumerate((split_words(column), split_words(word_shapes(column)))):
        texts.append(np.repeat(np.arange(len(column)), words.counts))
        hashes = words.hashes(lower=part == 0)
        features.append((hashes >> np.uint64(64 - BITS)).astype(np.int64) + (part << BITS))
        if not part:
            again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (texts[0][1:] == texts[0][:-1]))
            texts.append(texts[0][again])
            features.append(np.full(len(again), REPEATED))
    keys, counts = np.unique(np.concatenate(texts) << (BITS + 1) | np.concatenate(features), return_counts=True)
    text, value = keys >> (BITS + 1), np.sqrt(counts)
    return text, keys & ((2 << BITS) - 1), value / np.sqrt(np.bincount(text, value ** 2, len(column)))[text]


def fit(texts: pa.Array, labels: np.ndarray, turns: int = 100, rate: float = 0.3, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on :func:`text_features`."""
    parts = []
    for low, high in text_slices(texts):
        text, feature, value = text_features(texts.slice(low, high - low))
        parts.append((text + low, feature, value))
    text, feature, value = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, int),) * 3
    weights, sums, squares = (np.zeros((2 << BITS) + 1) for _ in range(3))
    weights[-1] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    for turn in range(1, turns + 1 if len(labels) else 1):
        chance = _chance(weights, text, feature, value, len(labels))
        error = (chance - labels) / len(labels)
        slope = np.append(np.bincount(feature, value * error[text], 2 << BITS), error.sum()) + decay * weights
        sums, squares = 0.9 * sums + 0.1 * slope, 0.99 * squares + 0.01 * slope ** 2
        weights = weights - rate * sums / (1 - 0.9 ** turn) / (np.sqrt(squares / (1 - 0.99 ** turn)) + 1e-6)
    return weights[:-1], float(weights[-1])


def _chance(weights: np.ndarray, text: np.ndarray, feature: np.ndarray, value: np.ndarray, texts: int) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(weights[-1] + np.bincount(text, value * weights[feature], texts))))


def _score(weights: np.ndarray, bias: float):
    full = np.append(weights, bias)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch.column("text")):
                part = batch.slice(low, high - low)
                chance = _chance(full, *text_features(part.column("text")), part.num_rows)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("_key", "id", "host", "path")), pa.array(chance)],
                                                 names=["_key", "id", "host", "path", "text_score"])
    return score


def _logit(chance: Column) -> Column:
    held = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), chance))
    return F.log(held / (1 - held))


def _shrunken(level: DataFrame, above: Column) -> DataFrame:
    """Adds ``strength``: how many documents the level above counts for, from how far the averages
    of groups differ beyond what their sizes explain."""
    within = above * (1 - above)
    spread = level.agg(F.sum(F.col("n") * (F.pow(F.col("total") / F.col("n") - above, 2) - within / F.col("n"))).alias("s"),
                       F.sum("n").alias("n"), F.avg(within).alias("w")).select(
        F.least(F.lit(1000.0), F.greatest(F.lit(2.0), F.col("w") / F.greatest(F.lit(1e-6), F.col("s") / F.col("n")))).alias("strength"))
    return level.crossJoin(F.broadcast(spread))  # one row


def document_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, most_rows: int = 8000,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``_key`` (a hash of id and text), ``id_col, text_score, host_score, path_score, score``.

    ``score`` joins the text's evidence with the path's shrunken average over
    its other documents.  The classifier learns from up to ``most_rows`` rows of
    ``labels`` (``id_col``, ``quality`` 0 or 1), chosen by the hash of their id.  Null texts
    are empty and get the classifier's base rate; null hosts and paths are groups of their own.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.xxhash64(id_col, text_col).alias("_key"), F.col(id_col).cast("long").alias("id"),
                        F.coalesce(host.cast("string"), F.lit("")).alias("host"),
                        F.coalesce(path.cast("string"), F.lit("")).alias("path"), F.col(text_col).cast("string").alias("text"))
    chosen = (labels.where(F.col("quality").isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), "quality")
              .orderBy(F.xxhash64("id"), "id", "quality").limit(most_rows))
    sample = texts.join(F.broadcast(chosen), "id").select("text", "quality").toArrow()  # at most most_rows ids
    column = pa.concat_arrays([pa.array([], pa.string()), *(c.cast(pa.string()) for c in sample.column("text").chunks)])
    weights, bias = fit(column, np.asarray(sample.column("quality")).astype(np.float64))
    scored = saved(texts.mapInArrow(_score(weights, bias), "_key long, id long, host string, path string, text_score double"), "quality")

    paths = saved(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("text_score").alias("total")), "quality")
    overall = F.lit(scored.agg(F.avg("text_score")).first()[0] or 0.5)
    hosts = _shrunken(paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), overall)
    hosts = hosts.select("host", ((F.col("total") + F.col("strength") * overall) / (F.col("n") + F.col("strength"))).alias("host_score"))
    paths = _shrunken(paths.join(hosts, "host"), F.col("host_score"))
    others = ((F.col("total") - F.col("text_score") + F.col("strength") * F.col("host_score"))
              / (F.col("n") - 1 + F.col("strength")))
    joined = scored.join(paths, ["host", "path"]).withColumn("path_score", others)
    odds = _logit(F.col("text_score")) + _logit(F.col("path_score")) - _logit(overall)
    return joined.select("_key", F.col("id").alias(id_col), "text_score", "host_score", "path_score",
                         (1 / (1 + F.exp(-odds))).alias("score"))


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of ``documents`` rows: a source is a host, its languages are the paths."""
    return document_quality(docs, labels, F.col("source"), F.col("lang"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document with the evidence behind it; ``keep`` at even odds or better."""
    scored = scored_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.drop("_key").withColumn("keep", F.col("score") >= 0.5)
