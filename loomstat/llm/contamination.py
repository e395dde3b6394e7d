"""Training documents that hold items of a benchmark.

The items form a BM25 inverted index.  Every passage of every document is a
query.  The most that its terms can add in each block of items tells which
passages and blocks cannot reach the threshold and are passed over (block-max
WAND).  An item found is confirmed if the passage also holds the word n-grams
of both its question and its answer.

Items are indexed by length, and passages are cut anew for each length, so how
far apart the words of an item may stand depends on that item alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.toxicity import IS_LETTER
from loomstat.llm.words import split_words, text_slices, window_hashes
from loomstat.session import saved, ship_package
from loomstat.sources.tables import read_table

BLOCK_ITEMS = 8
GRAM = 3
#: Least number of words between the starts of passages.
LEAST_STEP = 16
#: Bytes of text searched at once; postings of their words take many times as much.
SEARCHED_BYTES = 1 << 20


def _grams(words: np.ndarray) -> np.ndarray:
    """Distinct hashes of the word trigrams; of all words if there are fewer."""
    return np.unique(window_hashes(words, min(GRAM, max(1, len(words)))))


@dataclass
class ItemIndex:
    """Postings of items of like length in order of term, and bounds on what a term can add.

    Terms are places in the vocabulary of all items.  A weight is a term's BM25 score over the score of the
    item's own text, so 1 is a full match.  Passages start every ``step`` words and are twice as long.
    """

    step: int
    ids: list[int]
    starts: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    held: np.ndarray
    rare: np.ndarray
    common_most: float
    block_starts: np.ndarray
    blocks: np.ndarray
    block_most: np.ndarray
    questions: list[np.ndarray]
    answers: list[np.ndarray]


def _common_terms(held: np.ndarray, starts: np.ndarray, item: np.ndarray, weight: np.ndarray, items: int, most: float) -> tuple[np.ndarray, float]:
    """Terms of many items that together carry at most ``most`` of any item's weight, and the most they carry."""
    common, carried = np.zeros(len(held), dtype=bool), np.zeros(items)
    many = np.flatnonzero(held > max(2, items // 20))
    for term in many[np.argsort(-held[many], kind="stable")].tolist():
        own = slice(starts[term], starts[term + 1])
        total = carried[item[own]] + weight[own]
        if total.max() <= most:
            common[term], carried[item[own]] = True, total
    return common, float(carried.max(initial=0.0))


def _item_words(questions: pa.Array, answers: pa.Array) -> list[list[np.ndarray]]:
    """Word hashes of each question and of each answer."""
    texts = [split_words(part, IS_LETTER) for part in (questions, answers)]
    return [[h[a:z] for a, z in zip(w.first[:-1].tolist(), w.first[1:].tolist())] for w in texts for h in [w.hashes(lower=True)]]


@dataclass
class Benchmark:
    """Figures of all items: their number, and how many hold each of ``terms`` (ascending)."""

    items: int
    terms: np.ndarray
    held: np.ndarray


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per item a row without a term, and one for each of its terms."""
    for batch in batches:
        own = [np.unique(np.concatenate(pair)) for pair in zip(*_item_words(batch.column("question"), batch.column("answer")))]
        if own:
            terms = pa.concat_arrays([pa.nulls(len(own), pa.int64()), pa.array(np.concatenate(own).view(np.int64))])
            item = np.concatenate((np.arange(len(own)), np.repeat(np.arange(len(own)), [len(w) for w in own])))
            yield pa.RecordBatch.from_arrays([batch.column("share").take(pa.array(item)), terms], names=["share", "term"])


def _benchmark(terms: DataFrame, share: int) -> Benchmark:
    """Figures of all items for the terms of one share."""
    rows = terms.where(F.col("term").isNull() | F.array_contains("shares", share)).select("term", "held").orderBy("term").toArrow()
    term, held = (rows.column(c).combine_chunks() for c in ("term", "held"))  # the row without a term comes first
    hashes, held = np.asarray(term[1:]).view(np.uint64), np.asarray(held)
    order = np.argsort(hashes)
    return Benchmark(int(held[0]), hashes[order], held[1:][order])


def build_indexes(ids: list[int], questions: list[str | None], answers: list[str | None], threshold: float,
                  benchmark: Benchmark | None = None, k1: float = 1.2) -> tuple[np.ndarray, list[ItemIndex]]:
    """The vocabulary of the items, and an index for each power of two that their lengths come up to.

    ``benchmark`` has the figures of all items where these are a share of them.
    """
    parts = _item_words(pa.array(questions, pa.string()), pa.array(answers, pa.string()))
    words = [np.concatenate(pair) for pair in zip(*parts)]
    terms, held = np.unique(np.concatenate([np.unique(w) for w in words]) if words else np.zeros(0, np.uint64), return_counts=True)
    whole = benchmark or Benchmark(len(words), terms, held)
    all_held = whole.held[np.searchsorted(whole.terms, terms)]
    rarity = np.log1p((whole.items - all_held + 0.5) / (all_held + 0.5))
    alike: dict[int, list[int]] = {}
    for item, own in enumerate(words):
        if len(own):
            alike.setdefault(max(LEAST_STEP, 1 << (len(own) - 1).bit_length()), []).append(item)
    return terms, [_build_index(step, [ids[i] for i in own], [np.searchsorted(terms, words[i]) for i in own], rarity, threshold, k1,
                                *([_grams(part[i]) for i in own] for part in parts)) for step, own in sorted(alike.items())]


def _build_index(step: int, ids: list[int], words: list[np.ndarray], rarity: np.ndarray, threshold: float, k1: float,
                 questions: list[np.ndarray], answers: list[np.ndarray]) -> ItemIndex:
    item = np.repeat(np.arange(len(words)), [len(w) for w in words])
    keys, counts = np.unique(np.concatenate(words) * len(words) + item, return_counts=True)
    term, item = keys // len(words), keys % len(words)
    held = np.bincount(term, minlength=len(rarity))
    # BM25 without its factor for length: that compares items, while these scores are shares of the item's own
    weight = rarity[term] * counts * (k1 + 1) / (counts + k1)
    weight /= np.bincount(item, weight)[item]
    starts = np.searchsorted(term, np.arange(len(rarity) + 1))
    # one bound on all common terms together serves every passage; they stay well below the threshold,
    # so whatever reaches it holds a rare term too
    common, common_most = _common_terms(held, starts, item, weight, len(words), threshold / 2)
    new = np.ones(len(term), dtype=bool)
    new[1:] = (term[1:] != term[:-1]) | (item[1:] // BLOCK_ITEMS != item[:-1] // BLOCK_ITEMS)
    first = np.flatnonzero(new)
    return ItemIndex(step, ids, starts, item, weight, held > 0, (held > 0) & ~common, common_most,
                     np.searchsorted(term[first], np.arange(len(rarity) + 1)), item[first] // BLOCK_ITEMS,
                     np.maximum.reduceat(weight, first), questions, answers)


def _within_reach(index: ItemIndex, threshold: float, rare: np.ndarray, term: np.ndarray, start: np.ndarray,
                  place: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Passages and the blocks of items in which their rare terms, at their most, could reach the threshold."""
    # a passage spans two steps, so a word counts for its own step and the one before
    step = np.searchsorted(start, rare, side="right") - 1
    before = place[step] > 0
    pairs = np.unique(np.concatenate((step, step[before] - 1)) * len(index.held) + np.concatenate((term[rare], term[rare[before]])))
    passage, own = pairs // len(index.held), pairs % len(index.held)
    lists = index.block_starts[own + 1] - index.block_starts[own]
    ends = np.cumsum(lists)
    posting = np.arange(ends[-1] if len(ends) else 0) + np.repeat(index.block_starts[own] - ends + lists, lists)
    passage = np.repeat(passage, lists)
    count = int(index.blocks.max()) + 1
    keys, back = np.unique(passage * count + index.blocks[posting], return_inverse=True)
    bound = np.bincount(back, index.block_most[posting], len(keys)) + index.common_most
    keys = keys[bound >= threshold - 1e-9]
    passages, first = np.unique(keys // count, return_index=True)
    yield from zip(passages.tolist(), np.split(keys % count, first[1:]))


def _find(terms: np.ndarray, indexes: list[ItemIndex], threshold: float, overlap: float):
    def find(column: pa.Array) -> Iterator[tuple[int, int, float, float, float, int]]:
        words = split_words(column, IS_LETTER)
        hashes = words.hashes(lower=True)
        if not len(hashes) or not len(terms):
            return
        term = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        known = terms[term] == hashes
        for index in indexes:
            steps = np.maximum(1, -(-words.counts // index.step))
            text = np.repeat(np.arange(len(steps)), steps)
            place = np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)
            start = words.first[text] + place * index.step
            stop = np.minimum(start + 2 * index.step, words.first[text + 1])  # at half steps, one passage holds any item whole
            held = known & index.held[term]
            for passage, blocks in _within_reach(index, threshold, np.flatnonzero(known & index.rare[term]), term, start, place):
                span = slice(start[passage], stop[passage])
                own = np.unique(term[span][held[span]])
                postings = np.concatenate([np.arange(index.starts[t], index.starts[t + 1]) for t in own.tolist()])
                postings = postings[np.isin(index.items[postings] // BLOCK_ITEMS, blocks)]
                scores = np.bincount(index.items[postings], index.weights[postings])
                grams = None
                for item in np.flatnonzero(scores >= threshold).tolist():
                    grams = {k: np.unique(window_hashes(hashes[span], k)) for k in range(1, GRAM + 1)} if grams is None else grams
                    parts = [max(np.isin(part, grams[k]).mean() for k in grams) if len(part) else 1.0
                             for part in (index.questions[item], index.answers[item])]
                    if min(parts) >= overlap:
                        yield int(text[passage]), index.ids[item], float(scores[item]), *parts, int(start[passage] - words.first[text[passage]])
    return find


def _search(terms: np.ndarray, indexes: list[ItemIndex], threshold: float, overlap: float):
    find = _find(terms, indexes, threshold, overlap)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch.column("text"), SEARCHED_BYTES):
                best: dict[tuple[int, int], tuple] = {}
                for row, item, *rest in find(batch.column("text").slice(low, high - low)):
                    best[row, item] = max(best.get((row, item), (0.0,)), tuple(rest))
                if best:
                    rows = pa.array([row + low for row, _ in best])
                    columns = list(zip(*best.values()))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("_key").take(rows), batch.column("id").take(rows), pa.array([item for _, item in best], pa.int64()),
                         *(pa.array(c) for c in columns)],
                        names=["_key", "id", "item_id", "score", "question_overlap", "answer_overlap", "passage_start"])
    return search


def contaminated_documents(docs: DataFrame, items: DataFrame, question: Column, answer: Column, threshold: float = 0.6,
                           overlap: float = 0.5, index_items: int = 50_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and item it holds: ``_key`` (a hash of id and text),
    ``id_col, item_id, score, question_overlap, answer_overlap, passage_start`` (in words, best passage).

    ``threshold`` is the BM25 score over the item's score for its own text, and
    ``overlap`` the share of word trigrams found.  ``items`` is read in shares of about
    ``index_items``, each an index that every task holds and one pass over ``docs``; term
    statistics are those of all items.  Items and texts without words match nothing; rows of
    ``docs`` that repeat give a row each, items that share an id one row for the best of them.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.xxhash64(id_col, text_col).alias("_key"), F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    parts = items.select("item_id", question.alias("question"), answer.alias("answer")).where("item_id IS NOT NULL").dropDuplicates()
    shares = max(1, -(-parts.count() // index_items))
    parts = parts.withColumn("share", F.pmod(F.xxhash64("item_id"), F.lit(shares)).cast("int"))
    if shares > 1:
        terms = saved(parts.select("share", "question", "answer").mapInArrow(_item_terms, "share int, term long")
                      .groupBy("term").agg(F.count("*").alias("held"), F.collect_set("share").alias("shares")), "item-terms")
    found = None
    for share in range(shares):
        rows = parts.where(F.col("share") == share).orderBy("item_id", "question").collect()
        vocabulary, indexes = build_indexes([r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows], threshold,
                                          _benchmark(terms, share) if shares > 1 else None)
        hits = texts.mapInArrow(_search(vocabulary, indexes, threshold, overlap), "_key long, id long, item_id long, score double, "
                                "question_overlap double, answer_overlap double, passage_start long")
        found = hits if found is None else found.unionAll(hits)
    return found.withColumnRenamed("id", id_col)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Matches with items given as one text, whose last quarter of words counts as the answer."""
    words = F.split(F.trim("text"), r"\s+")
    cut = F.ceil(F.size(words) * 0.75).cast("int")
    return contaminated_documents(docs, benchmark, F.array_join(F.slice(words, F.lit(1), cut), " "),
                                  F.array_join(F.slice(words, cut + 1, F.size(words)), " "))


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in training documents."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop("_key")
