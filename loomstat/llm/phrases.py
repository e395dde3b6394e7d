"""Phrases whose words stand together more often than apart, by language.

The first pass finds which word n-grams can be frequent.  Tasks sum the hashes
of their n-grams and send them to partitions of the hash space, where
Misra-Gries summaries merge.  A summary has more counters than the partition's
mass divided by the threshold, so every n-gram that reaches the threshold keeps
one.  Those that may have reached it set bits of a filter of fixed size.  The second pass
counts exactly, by their words, the n-grams that the filter lets through; those
that pass by chance fall below the threshold there.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.llm.words import Words, mix64, split_words, text_slices
from loomstat.session import saved, ship_package
from loomstat.sources.tables import read_table

LONGEST = 4
#: Bytes that end a phrase, and those that only part its words.
ENDS = b".,;:!?\n\x0b\x0c\r"
GAPS = b" \t"
FILTER_BITS = 28
#: N-gram occurrences of a partition of the hash space, and of a task's summary.
PARTITION_MASS = 1 << 23
SUMMARY_SIZE = 1 << 20
SLICE_BYTES = 2 << 20
#: Counters of a summary, in multiples of the fewest that keep every frequent n-gram; more let fewer others through.
SPARE = 4

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(ENDS + GAPS)] = False
_IS_END = np.zeros(256, dtype=bool)
_IS_END[list(ENDS)] = True
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))[:len(keys)]
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def merge_summaries(parts: Iterator[tuple[np.ndarray, np.ndarray]], capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """One Misra-Gries summary of ``capacity`` counters for all ``parts``, and by
    how much its counts may fall short.

    That is at most the sum of all counts divided by ``capacity + 1``.  A key
    without a counter has no larger count either.
    """
    keys, counts, short = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
    held, size = [], 0
    for part in (*parts, None):
        if part:
            held.append(part)
            size += len(part[0])
            if size < capacity:  # a merge sorts all counters, so it waits until there is as much to add
                continue
        keys, counts = summed(*(np.concatenate(x) for x in zip((keys, counts), *held)))
        held, size = [], 0
        if len(keys) > capacity:
            least = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
            keys, counts, short = keys[counts > least], counts[counts > least] - least, short + least
    return keys, counts, short


@functools.lru_cache(maxsize=4096)
def _language_seed(lang: str) -> int:
    return int(split_words(pa.array([lang]), np.ones(256, dtype=bool)).hashes().sum(dtype=np.uint64))


def _ngrams(langs: pa.Array, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts, and first word, number of words and hash of every
    n-gram of 1 to ``LONGEST`` words that no phrase end interrupts."""
    words = split_words(texts, _IS_WORD)
    found, coded = words.hashes(lower=True), langs.dictionary_encode()
    seeds = np.array([_language_seed(v) for v in coded.dictionary.to_pylist()], dtype=np.uint64)
    text = np.repeat(np.arange(len(texts)), words.counts)
    seed = seeds[np.asarray(coded.indices)][text] if len(found) else found
    piece = np.cumsum(_IS_END[words.data])[words.starts] if len(found) else text
    with_next = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
    at, running, firsts, hashes = np.arange(len(found)), found.copy(), [], []
    for n in range(1, LONGEST + 1):
        firsts.append(at)
        hashes.append(mix64(running + mix64(seed[at] + np.uint64(n))))
        if n < LONGEST:
            on = at + n < len(found)
            on[on] = with_next[at[on] + n - 1]
            at = at[on]
            running = mix64(running[on]) + found[at + n]
    sizes = np.repeat(np.arange(1, LONGEST + 1), [len(f) for f in firsts])
    return words, np.concatenate(firsts), sizes, np.concatenate(hashes)


def _summaries(part_bits: int):
    """Summed hashes of a task's n-grams, one row for each partition: the bits
    after those that tell the partition, and counts."""
    def rows(held: list) -> pa.RecordBatch:
        keys, counts = summed(*(np.concatenate(x) for x in zip(*held)))
        part = (keys >> np.uint64(64 - part_bits)).astype(np.int32)
        edges = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        cuts = pa.array(np.append(edges, len(keys)).astype(np.int32))
        prints = (keys << np.uint64(part_bits) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(part[edges]), pa.ListArray.from_arrays(cuts, pa.array(prints)),
                                           pa.ListArray.from_arrays(cuts, pa.array(counts.astype(np.int32)))],
                                          names=["part", "prints", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for low, high in text_slices(batch.column("text"), SLICE_BYTES):
                keys = _ngrams(batch.column("lang").slice(low, high - low), batch.column("text").slice(low, high - low))[3]
                if len(keys):
                    held.append(summed(keys, np.ones(len(keys), np.int64)))
                    size += len(held[-1][0])
                if size > SUMMARY_SIZE:
                    yield rows(held)
                    held, size = [], 0
        if held:
            yield rows(held)
    return run


def _frequent_bits(part_bits: int, least: int):
    """The partition's share of the filter, from the merged summary of all tasks."""
    def run(table: pa.Table) -> pa.Table:
        column = lambda name, kind: [np.asarray(c.values, dtype=kind) for c in table.column(name)]
        counts = column("counts", np.int64)
        keys, found, short = merge_summaries(zip((p.view(np.uint32) for p in column("prints", np.int32)), counts),
                                             SPARE * sum(int(c.sum()) for c in counts) // least + 1)
        keys = keys[found + short >= least]
        bits = np.zeros(1 << (FILTER_BITS - part_bits), dtype=bool)
        bits[keys >> np.uint32(32 - FILTER_BITS + part_bits)] = True
        return pa.table({"part": [table.column("part")[0].as_py()], "bits": [np.packbits(bits, bitorder="little").tobytes()]},
                        pa.schema([("part", pa.int32()), ("bits", pa.binary())]))
    return run


def frequent_filter(texts: DataFrame, least: int) -> np.ndarray:
    """Bits, packed in bytes, of the first ``FILTER_BITS`` hash bits of every n-gram
    of ``texts`` (lang, text) that can occur ``least`` times; always 32 MB."""
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    part_bits = min(FILTER_BITS - 3, max(4, int(chars // (2 * PARTITION_MASS)).bit_length()))
    shares = (texts.mapInArrow(_summaries(part_bits), "part int, prints array<int>, counts array<int>")
              .groupBy("part").applyInArrow(_frequent_bits(part_bits, least), "part int, bits binary"))
    out = np.zeros((1 << part_bits, 1 << (FILTER_BITS - part_bits - 3)), dtype=np.uint8)
    for row in shares.collect():
        out[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def _phrases(words: Words, first: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Phrases in lower case, their words joined by one space."""
    lengths = words.ends - words.starts + 1
    stops = np.cumsum(lengths)
    data = np.full(int(stops[-1]) if len(stops) else 0, 0x20, np.uint8)
    inside = np.ones(len(data), dtype=bool)
    inside[stops - 1] = False
    data[inside] = _LOWER[words.data[_IS_WORD[words.data]]]
    begins = (stops - lengths)[first]
    size = stops[first + sizes - 1] - 1 - begins
    cuts = np.concatenate(([0], np.cumsum(size)))
    text = data[np.arange(cuts[-1]) + np.repeat(begins - cuts[:-1], size)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(cuts), pa.py_buffer(text)]).cast(
        pa.large_string()).cast(pa.string())


def _counted(bits: Broadcast):
    """The n-grams that pass the filter, with their counts in a few megabytes of text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = np.frombuffer(bits.value, np.uint8)
        for batch in batches:
            for low, high in text_slices(batch.column("text"), SLICE_BYTES):
                langs = batch.column("lang").slice(low, high - low)
                words, first, sizes, keys = _ngrams(langs, batch.column("text").slice(low, high - low))
                top = keys >> np.uint64(64 - FILTER_BITS)
                on = np.flatnonzero((passes[top >> np.uint64(3)] >> (top & np.uint64(7)).astype(np.uint8)) & 1)
                _, one, counts = np.unique(keys[on], return_index=True, return_counts=True)
                one = on[one]
                text = np.searchsorted(words.first, first[one], side="right") - 1
                # an empty phrase stands at every word
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([langs.take(pa.array(text)), langs]),
                     pa.concat_arrays([_phrases(words, first[one], sizes[one]), pa.array([""] * len(langs))]),
                     pa.array(np.concatenate((sizes[one], np.zeros(len(langs), np.int64))).astype(np.int32)),
                     pa.array(np.concatenate((counts, words.counts)))], names=["lang", "phrase", "words", "f"])
    return run


def frequent_phrases(docs: DataFrame, least: int = 30, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, phrase, words, f``: all phrases of up to ``LONGEST`` words that occur at least ``least``
    times in texts of a language, counted exactly; the empty phrase has the number of all words.

    Phrases end at ``.,;:!?`` and line breaks; letters A-Z are folded.  A null
    language is ``und``; null and empty texts have no phrases.  Repeated rows count
    each time.  Other columns of ``docs`` take no part, whatever their names.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    bits = spark.sparkContext.broadcast(frequent_filter(texts, least).tobytes())
    counted = texts.mapInArrow(_counted(bits), "lang string, phrase string, words int, f long")
    return saved(counted.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where(F.col("f") >= least), "phrases")


def collocations(frequent: DataFrame, top: int = 2000, inside_percent: int = 80) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the first ``top`` phrases of each language.

    A phrase of ``a`` occurrences scores ``floor(2000000 * a / (l + r))``, where l
    and r count its parts at the cut that scores least (of equal ones the first).
    A phrase is dropped if it stands inside a longer one that occurs at least
    ``inside_percent`` percent as often.  Ties go to the more frequent phrase, then in
    byte order.  Products are computed as decimals, so they can't overflow.
    """
    exact = lambda column: F.col(column).cast("decimal(20,0)")
    phrases = frequent.where("words >= 2").select("lang", "phrase", "words", F.col("f").alias("a"), F.split("phrase", " ").alias("w"))
    inner = F.expr("flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), k -> array_join(slice(w, k, n), ' '))))")
    longer = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("outer")))
    kept = (phrases.join(longer, ["lang", "phrase"], "left")
            .where(F.col("outer").isNull() | (100 * exact("outer") < inside_percent * exact("a"))))
    parts = F.expr("""flatten(transform(sequence(1, words - 1), k -> array(
        named_struct('k', k, 'left', true, 'part', array_join(slice(w, 1, k), ' ')),
        named_struct('k', k, 'left', false, 'part', array_join(slice(w, k + 1, words), ' ')))))""")
    counts = frequent.select("lang", F.col("phrase").alias("part"), "f")
    cuts = (kept.select("lang", "phrase", "a", F.inline(parts)).join(counts, ["lang", "part"])
            .groupBy("lang", "phrase", "a", "k").agg(F.max(F.when(F.col("left"), F.col("f"))).alias("l"),
                                                     F.max(F.when(~F.col("left"), F.col("f"))).alias("r"))
            .withColumn("score", F.expr("(2000000 * CAST(a AS DECIMAL(20,0))) div (CAST(l AS DECIMAL(20,0)) + r)")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    words = frequent.where("words = 0").select("lang", F.col("f").alias("n"))
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(words, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 tightest phrases of each language in all documents, for a phrase list."""
    return collocations(frequent_phrases(read_table(spark, tables_dir, "documents")))
