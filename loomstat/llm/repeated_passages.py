"""Remove passages that already stand in an earlier document.

Every run of ``window`` consecutive words gets a Rabin-Karp hash.  A run whose
words also stand in a document with a smaller id is a repeat, and overlapping
repeats merge into the longest intervals to remove.  What counts is the input
text, not what is left of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.exchange import Bucket, Found, Windows, compare_windows, pack_deltas, unpack_deltas
from loomstat.llm.words import split_words, text_slices, window_hashes
from loomstat.session import ship_package
from loomstat.sources.tables import read_table

HASH_BYTES = 7


def _later(prints: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Marks windows whose hash also occurs under a smaller rank."""
    order = np.lexsort((ranks, prints))
    prints, sorted_ranks = prints[order], ranks[order]
    opens = np.ones(len(order), dtype=bool)
    opens[1:] = prints[1:] != prints[:-1]
    smallest = sorted_ranks[opens][np.cumsum(opens) - 1] if len(order) else sorted_ranks
    out = np.zeros(len(order), dtype=bool)
    out[order] = sorted_ranks > smallest
    return out


def _cut(window: int):
    def cut(batch: pa.RecordBatch) -> Windows:
        words = split_words(batch.column("text"))
        counts = words.counts
        hashes = window_hashes(words.hashes(), window)
        row = np.repeat(np.arange(len(counts)), counts)
        whole = row[:len(hashes)] == row[window - 1:] if len(hashes) else np.zeros(0, bool)
        positions = np.flatnonzero(whole)
        hashes = hashes[positions]
        ranks = np.asarray(batch.column("_rank"), dtype=np.int64)[row[positions]]
        # repeats inside the chunk are known here; one document per hash goes on
        known = _later(hashes, ranks)
        local = positions[known]
        head = np.array([len(counts), len(local)], dtype="<i8").tobytes()
        keys = np.asarray(batch.column("_key"), dtype="<i8").tobytes()
        extra = head + keys + words.first.astype("<i8").tobytes() + (pack_deltas(local) if len(local) else b"")
        return Windows(hashes[~known], positions[~known], ranks[~known], extra)
    return cut


def _repeats(bucket: Bucket) -> tuple[np.ndarray, np.ndarray]:
    found = np.flatnonzero(_later(bucket.prints, bucket.ranks))
    return found, np.zeros(len(found), dtype=np.int64)


def _intervals(window: int):
    def finish(found: Found) -> pa.Table:
        rows, n_local = np.frombuffer(found.extra, dtype="<i8", count=2).tolist()
        keys = np.frombuffer(found.extra, dtype="<i8", count=rows, offset=16)
        first = np.frombuffer(found.extra, dtype="<i8", count=rows + 1, offset=16 + 8 * rows)
        rest = found.extra[16 + 8 * (2 * rows + 1):]
        marks = np.concatenate((found.positions, unpack_deltas(rest, n_local) if n_local else found.positions[:0]))
        steps = np.bincount(marks, minlength=first[-1] + 1) - np.bincount(marks + window, minlength=first[-1] + 1)
        covered = np.cumsum(steps)[:first[-1]] > 0
        before = np.concatenate(([False], covered[:-1])) if len(covered) else covered
        after = np.concatenate((covered[1:], [False])) if len(covered) else covered
        edge = np.zeros(first[-1] + 1, dtype=bool)
        edge[first] = True
        starts = np.flatnonzero(covered & (~before | edge[:-1]))
        ends = np.flatnonzero(covered & (~after | edge[1:])) + 1
        row = np.searchsorted(first, starts, side="right") - 1
        cuts = np.searchsorted(row, np.arange(rows + 1))
        hit = np.flatnonzero(np.diff(cuts))
        lists = lambda values: pa.ListArray.from_arrays(
            pa.array(np.append(cuts[hit], len(row)).astype(np.int32)), pa.array(values.astype(np.int32)))
        return pa.Table.from_arrays([pa.array(keys[hit]), lists(starts - first[row]), lists(ends - first[row])],
                                    names=["_key", "starts", "ends"])
    return finish


def repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """``_key, starts, ends``: the word intervals to remove, for documents that
    have any.  ``docs`` carries ``_key``, ``_rank`` and ``text``."""
    return compare_windows(docs, _cut(window), _repeats, _intervals(window),
                           "_key long, starts array<int>, ends array<int>", HASH_BYTES)


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in text_slices(batch.column("text")):
            part = batch.slice(low, high - low)
            words = split_words(part.column("text"))
            counts, first = words.counts, words.first
            row = np.repeat(np.arange(len(counts)), np.asarray(pc.fill_null(pc.list_value_length(part.column("starts")), 0)))
            steps = np.zeros(first[-1] + 1, dtype=np.int64)
            np.add.at(steps, first[row] + np.asarray(part.column("starts").flatten()), 1)
            np.add.at(steps, first[row] + np.asarray(part.column("ends").flatten()), -1)
            kept = np.cumsum(steps)[:first[-1]] == 0
            # kept words with one space after each, minus the last space of a text
            starts, lengths = words.starts[kept], (words.ends - words.starts)[kept]
            totals = np.concatenate(([0], np.cumsum(lengths + 1)))
            source = np.arange(totals[-1]) - np.repeat(totals[:-1], lengths + 1)
            space = source == np.repeat(lengths, lengths + 1)
            data = np.full(totals[-1], ord(" "), dtype=np.uint8)
            data[~space] = words.data[(source + np.repeat(starts, lengths + 1))[~space]]
            left = np.diff(np.concatenate(([0], np.cumsum(kept)))[first])
            edges = totals[np.concatenate(([0], np.cumsum(left)))]
            texts = [data[a:max(a, b - 1)].tobytes().decode() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("_id"), pa.array(counts.astype(np.int64)), pa.array((counts - left).astype(np.int64)),
                 pa.array(texts, pa.string())], names=["_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``id_col, n_words, n_removed, kept_text``.

    ``kept_text`` holds the words left, joined by single spaces.  A null or
    empty text has no words.  A null id ranks after all others.  Rows that repeat an id never
    count as earlier than each other; equal rows get equal results.  Hashes are
    cut to 56 bits within a bucket, which also tells windows apart, so a clean window is
    taken for a repeat with a chance of about ``BUCKET_WINDOWS / 2**56``.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("text"))
    docs = docs.withColumns({"_rank": F.coalesce("_id", F.lit((1 << 62))), "_key": F.xxhash64("_id", "text")})
    found = repeated_passages(docs.select("_key", "_rank", "text"), window).dropDuplicates(["_key"])
    joined = docs.join(found, "_key", "left").select("_id", "text", "starts", "ends")
    kept = joined.mapInArrow(_keep, "_id long, n_words long, n_removed long, kept_text string")
    return kept.withColumnRenamed("_id", id_col)


def removed_passages_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages of 13 or more words that an earlier
    document holds: word counts and the SHA-256 of the text that is left."""
    out = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
