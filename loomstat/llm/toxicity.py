"""Toxic documents and the sentences that make them so.

Only whole documents carry labels.  Each sentence gets a probability from its
words, and a document is toxic if any sentence is (noisy-or), so training on
document labels teaches the sentence scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.words import split_words, text_slices
from loomstat.session import ship_package
from loomstat.sources.tables import read_table

BITS = 18
SENTENCE_ENDS = b".!?\n"
#: ASCII letters, digits and all bytes of longer characters make up words here.
IS_LETTER = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
ENDS_SENTENCE = np.isin(np.arange(256), list(SENTENCE_ENDS))


def sentence_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word its feature and sentence, and for each sentence its text
    and the byte at which it begins, counted from the start of the text."""
    words = split_words(column, IS_LETTER)
    features = (words.hashes(lower=True) >> np.uint64(64 - BITS)).astype(np.int64)
    row = np.repeat(np.arange(len(column)), words.counts)
    ends = np.concatenate(([0], np.cumsum(ENDS_SENTENCE[words.data])))[words.starts]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (ends[1:] != ends[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0)).astype(np.int64)
    return features, np.cumsum(new) - 1, row[first], words.starts[first] - (np.cumsum(sizes) - sizes)[row[first]]


def noisy_or(weights: np.ndarray, bias: float, features: np.ndarray, sentence: np.ndarray, text: np.ndarray,
             texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Sentence probabilities and, per text, minus the log chance that no sentence is toxic."""
    logits = bias + np.bincount(sentence, weights=weights[features], minlength=len(text))
    return np.exp(-np.logaddexp(0, -logits)), np.bincount(text, weights=np.logaddexp(0, logits), minlength=texts)


def fit(texts: pa.Array, labels: np.ndarray, turns: int = 120, rate: float = 0.15, sparsity: float = 2e-4,
        least_texts: int = 3) -> tuple[np.ndarray, float]:
    """Weights and bias of the sentence score, fitted to document labels.

    Gradient steps with a sparsity penalty keep words that are seen with few
    documents from carrying their labels; words in under ``least_texts`` texts get no weight.
    """
    held, parts, sentences = np.zeros(1 << BITS, dtype=np.int64), [], 0
    for low, high in text_slices(texts):
        features, sentence, text, _ = sentence_words(texts.slice(low, high - low))
        pairs = np.unique(text[sentence] * (1 << BITS) + features)
        held += np.bincount(pairs & ((1 << BITS) - 1), minlength=1 << BITS)
        parts.append((features.astype(np.int32), (sentence + sentences).astype(np.int32), text + low))
        sentences += len(text)
    features, sentence, text = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, int),) * 3
    kept = held[features] >= least_texts
    features, sentence = features[kept], sentence[kept]
    share = min(max(labels.mean() if len(labels) else 0.0, 1e-4), 1 - 1e-4)
    bias = math.log(share / max(1.0, len(text) / max(1, len(labels))))
    weights, sums, squares = np.zeros(1 << BITS), np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    for turn in range(1, turns + 1 if len(set(labels.tolist())) > 1 else 1):
        chance, none = noisy_or(weights, bias, features, sentence, text, len(labels))
        pull = np.where(labels > 0, -1 / np.expm1(np.clip(none, 1e-6, 500)), 1.0) / len(labels)
        slope = chance * pull[text]
        steps = np.append(np.bincount(features, weights=slope[sentence], minlength=1 << BITS), slope.sum())
        sums = 0.9 * sums + 0.1 * steps
        squares = 0.99 * squares + 0.01 * steps ** 2
        move = rate * (sums / (1 - 0.9 ** turn)) / (np.sqrt(squares / (1 - 0.99 ** turn)) + 1e-5)
        weights = weights - move[:-1]
        shrink = rate * sparsity / (np.sqrt(squares[:-1] / (1 - 0.99 ** turn)) + 1e-5)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - shrink, 0)
        bias -= move[-1]
    return weights, float(bias)


def _score(weights: np.ndarray, bias: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch.column("text")):
                part = batch.slice(low, high - low)
                features, sentence, text, at = sentence_words(part.column("text"))
                chance, none = noisy_or(weights, bias, features, sentence, text, part.num_rows)
                worst = np.full(part.num_rows, -1)
                order = np.argsort(chance, kind="stable")
                worst[text[order]] = order  # the last one written is the highest
                some = worst >= 0
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(-np.expm1(-none)),
                     pa.array(np.where(some, at[worst] if len(at) else 0, 0), mask=~some),
                     pa.array(np.where(some, chance[worst] if len(at) else 0.0, 0.0), mask=~some)],
                    names=["id", "score", "worst_sentence_at", "worst_sentence_score"])
    return score


def toxic_documents(docs: DataFrame, labels: DataFrame, train: Column, most_rows: int = 8000,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``id_col, score, worst_sentence_at, worst_sentence_score``.

    The model learns from up to ``most_rows`` rows of ``labels`` (``id_col``,
    ``toxic``) for which ``train`` holds, chosen by the hash of their id; rows without an id or
    label teach nothing.  ``worst_sentence_at`` is the UTF-8 byte in the text where the most
    toxic sentence begins.  Null and empty texts have no sentence and score 0; without labels of
    both kinds, every sentence scores alike.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    chosen = (labels.where(train & F.col("toxic").isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), "toxic").orderBy(F.xxhash64("id"), "id", "toxic").limit(most_rows))
    sample = texts.join(F.broadcast(chosen), "id").select("text", "toxic").toArrow()  # at most most_rows ids
    column = sample.column("text").combine_chunks()
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    weights, bias = fit(column, np.asarray(sample.column("toxic")).astype(np.float64))
    return (texts.mapInArrow(_score(weights, bias), "id long, score double, worst_sentence_at long, worst_sentence_score double")
            .withColumnRenamed("id", id_col))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = toxic_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
                         "worst_sentence_at", "worst_sentence_score")
