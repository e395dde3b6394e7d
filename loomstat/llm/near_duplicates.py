"""Near-duplicate documents by an exact Jaccard join on word n-grams.

Two documents link when the n-grams they share are at least ``percent`` percent
of those that either holds.  Each document's n-grams are put in several global
orders; linked documents must share an n-gram within a short prefix under every
order.  All orders begin with n-grams that no other document holds, so a
document with too many of these links with nothing and drops out at once.

Documents with equal sets count once.  Where many documents share a prefix
n-gram, each is first compared with one of them; what links then forms one
component, and only documents of different components are compared further.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.exchange import Bucket, Found, Windows, compare_windows
from loomstat.llm.words import mix64, split_words, window_hashes
from loomstat.operators.components import components
from loomstat.session import saved, ship_package
from loomstat.sources.tables import read_table

HASH_BYTES = 5
BUCKET_BITS = 24
SETS = "doc_id long, n_shingles long, node long, shared long, central double, first_order array<long>, second_prefix array<long>"


def _cut(size: int):
    def cut(batch: pa.RecordBatch) -> Windows:
        words = split_words(batch.column("text"))
        counts, hashes = words.counts, words.hashes(lower=True)
        row = np.repeat(np.arange(len(counts)), counts)
        windows = window_hashes(hashes, size)
        whole = row[:len(windows)] == row[size - 1:] if len(windows) else np.zeros(0, bool)
        sets, rows = [windows[whole]], [row[:len(windows)][whole]]
        for short in range(1, size):  # a text with fewer words is one n-gram
            texts = np.flatnonzero(counts == short)
            own = hashes[(words.first[texts][:, None] + np.arange(short)).ravel()]
            sets.append(window_hashes(own, short)[::short])
            rows.append(texts)
        hashes, row = np.concatenate(sets), np.concatenate(rows)
        order = np.lexsort((hashes, row))
        hashes, row = hashes[order], row[order]
        new = np.ones(len(row), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        hashes, row = hashes[new], row[new]
        sizes = np.bincount(row, minlength=len(counts))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix64(hashes), dtype=np.uint64)))
        ends = np.cumsum(sizes)
        node = mix64(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))
        ids = batch.column("doc_id")
        extra = b"".join(x.astype("<i8").tobytes() for x in (
            np.asarray(ids.fill_null(0)), np.asarray(ids.is_null()), sizes, node.view(np.int64)))
        return Windows(hashes, np.arange(len(row)), np.zeros(len(row), np.int64), extra)
    return cut


def _frequencies(bucket: Bucket) -> tuple[np.ndarray, np.ndarray]:
    """Windows that several documents hold, with the number of these documents."""
    prints = bucket.prints
    order = np.argsort(prints)
    prints = prints[order]
    edges = np.flatnonzero(np.concatenate(([True], prints[1:] != prints[:-1], [True])))
    del prints
    counts = np.diff(edges).astype(np.int32)
    held = np.empty(len(order), dtype=np.int32)
    held[order] = np.repeat(counts, counts)
    del order
    found = np.flatnonzero(held > 1)
    return found, held[found]


def _documents(percent: int):
    def finish(found: Found) -> pa.Table:
        ids, null, sizes, node = np.frombuffer(found.extra, dtype="<i8").reshape(4, -1)
        row = np.searchsorted(np.cumsum(sizes), found.positions, side="right")
        grams = (found.prints << np.uint64(BUCKET_BITS)) | found.buckets
        shared = np.bincount(row, minlength=len(ids))
        least = -(-percent * sizes // 100)
        may = (shared >= least) & (sizes > 0)
        cuts, keep = np.concatenate(([0], np.cumsum(np.where(may, shared, 0)))), may[row]
        row, grams, frequency = row[keep], grams[keep], found.values[keep]
        central = np.bincount(row, weights=frequency, minlength=len(ids)) / np.maximum(sizes, 1)
        scattered = mix64(grams)
        first = grams[np.lexsort((scattered, frequency, row))]
        second = np.lexsort((mix64(scattered), row))
        place = np.arange(len(row)) - cuts[row[second]]
        short = place <= (shared - least)[row[second]]
        prefix = np.concatenate(([0], np.cumsum(np.where(may, shared - least + 1, 0))))
        lists = lambda edges, values: pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(values.view(np.int64)))
        return pa.Table.from_arrays(
            [pa.array(ids, mask=null.astype(bool)), pa.array(sizes), pa.array(node), pa.array(shared.astype(np.int64)), pa.array(central),
             lists(cuts, first), lists(prefix, grams[second][short])],
            names=["doc_id", "n_shingles", "node", "shared", "central", "first_order", "second_prefix"])
    return finish


def _reaches(percent: int, a: str, b: str) -> Column:
    """Whether two sets could link, going by their sizes and shared n-grams."""
    common = F.least(f"{a}.shared", f"{b}.shared")
    return 100 * common >= percent * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles") - common)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that pass the second order and do link."""
    joined = (pairs.join(sets.alias("x"), F.col("a") == F.col("x.node")).join(sets.alias("y"), F.col("b") == F.col("y.node"))
              .where(F.arrays_overlap("x.second_prefix", "y.second_prefix")))
    common = F.size(F.array_intersect("x.first_order", "y.first_order"))
    return joined.where(100 * common >= percent * (F.col("x.n_shingles") + F.col("y.n_shingles") - common)).select("a", "b")


def _open_lists(postings: DataFrame, percent: int) -> DataFrame:
    """Postings whose n-gram stands in several components and that could link
    with a set as small as the smallest in the list."""
    lists = postings.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.min("n_shingles").alias("smallest"))
    other = F.greatest("smallest", "shared")
    return (postings.join(lists.where("low < high"), "gram")
            .where(100 * F.col("shared") >= percent * (F.col("n_shingles") + other - F.col("shared")))
            .select(*postings.columns))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``id_col, n_shingles, component_id``.

    ``component_id`` is the smallest id reachable through links, the document's
    own included.  Words are taken with A-Z lower-cased; a text with fewer than
    ``size`` words is one n-gram; null and empty texts have none and link with
    nothing.  A null id stays null unless an equal or linked document has an id.  Equal
    rows link.  N-grams are told apart by at least 44 bits within a pair, sets by 64.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = saved(compare_windows(docs, _cut(size), _frequencies, _documents(percent), SETS, HASH_BYTES), "near-duplicates")
    sets = saved(rows.where(F.size("first_order") > 0).drop("doc_id").dropDuplicates(["node"]), "near-duplicates")
    least = F.ceil(F.col("n_shingles") * percent / 100).cast("int")
    # of two linked sets' first common n-gram, all they share stands at or after it
    postings = saved(sets.select("node", "n_shingles", "shared", "central", F.posexplode(
        F.slice("first_order", F.lit(1), F.col("shared").cast("int") - least + 1)).alias("place", "gram"))
        .withColumn("shared", F.col("shared") - F.col("place")).drop("place"), "near-duplicates")

    # the text that others were copied from holds the most frequent n-grams
    centre = F.struct("central", "node")
    centres = (postings.groupBy("gram").agg(F.max(F.struct(centre.alias("by"), "node", "n_shingles", "shared")).alias("c"),
                                            F.count("*").alias("n")).where("n > 1").select("gram", "c.*"))
    stars = (postings.alias("x").join(centres.alias("y"), "gram").where(F.col("x.node") != F.col("y.node"))
             .where(_reaches(percent, "x", "y")).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    links = saved(_linked(stars, sets, percent), "near-duplicates")
    groups = saved(components(links), "near-duplicates")

    placed = (postings.join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    rest = saved(_open_lists(_open_lists(placed, percent), percent), "near-duplicates")
    pairs = (rest.alias("x").join(rest.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (F.col("x.node") < F.col("y.node"))
                                  & (F.col("x.component") != F.col("y.component")) & _reaches(percent, "x", "y"))
             .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    more = saved(_linked(pairs, sets, percent), "near-duplicates")
    if not more.isEmpty():
        groups = saved(components(links.unionAll(more)), "near-duplicates")

    members = rows.where(F.size("first_order") > 0).select("node", "doc_id")
    members = (members.groupBy("node").agg(F.min("doc_id").alias("least"))
               .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    named = members.groupBy("component").agg(F.min("least").alias("component_id"))
    named = members.select("node", "component").join(named, "component").select("node", "component_id")
    return (rows.select("doc_id", "n_shingles", F.when(F.size("first_order") > 0, F.col("node")).alias("node"))
            .join(named, "node", "left")
            .select(F.col("doc_id").alias(id_col), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of all documents that share 85 percent of their 4-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=4, percent=85)
