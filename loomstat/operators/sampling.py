"""Repeatable sampling, exact class balancing and key-hash splits.

Every selection is a filter on a key hash (``loomstat.functions.hashing``),
so it needs no shuffle, does not depend on partitioning and is the same on
every run.  Exact balancing picks the minority-size prefix of the majority
class in hash order without sending a class through one task: it narrows
the cut to one hash with histograms over hash ranges, locates the exact cut
from the counts of the keys that share this hash, and cuts a duplicated record at
the boundary by per-partition quotas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstat.functions.hashing import HASH_SPACE, hash_below, key_hash
from loomstat.operators.tables import class_counts

HISTOGRAM_BITS = 12


def sample_rows(df: DataFrame, fraction: float, seed: int = 0, key: str | None = None) -> DataFrame:
    """Sample without replacement.  With a key, rows with ``h(sample) <
    fraction * 2^32`` are kept, so copies of a key go together and the
    result is independent of row order; without one, Spark's seeded sampler."""
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.where(hash_below("sample", seed, F.col(key), fraction))


def _prefix_cut(rows: DataFrame, hcol: str, need: int) -> tuple[int, int, int]:
    """Find the hash range holding the ``need``-th smallest hash.

    Returns ``(lo, hi, before)``: the ``before`` rows with hash below ``lo``
    all belong to the prefix, and the boundary rows lie in ``[lo, hi)``.
    Each step is one aggregation into at most 4096 bins of the current
    range, so a 32-bit range narrows to a single hash in three steps.
    """
    lo, hi, before = 0, HASH_SPACE, 0
    while hi - lo > 1:
        shift = max(0, (hi - lo - 1).bit_length() - HISTOGRAM_BITS)
        bins = (rows.where((F.col(hcol) >= lo) & (F.col(hcol) < hi))
                .groupBy(F.shiftright(F.col(hcol) - F.lit(lo), shift).alias("bin"))
                .count().orderBy("bin").collect())
        running = before
        for b in bins:
            if running + b["count"] >= need:
                lo, hi = lo + (b["bin"] << shift), min(hi, lo + ((b["bin"] + 1) << shift))
                before = running
                break
            running += b["count"]
        else:
            return hi, hi, running
    return lo, hi, before


def _take_copies(rows: DataFrame, k: int) -> DataFrame:
    """Exactly ``k`` of ``rows``, which are copies of one record.

    Each input partition keeps a quota of its copies (quotas from one count
    per partition), so even a group of copies holding a large share of the
    table is cut without passing through one task."""
    tagged = rows.withColumn("_p", F.spark_partition_id())
    counts = sorted((r["_p"], r["count"]) for r in tagged.groupBy("_p").count().collect())
    quota, left = {}, k
    for part, count in counts:
        quota[part] = min(count, left)
        left -= quota[part]
    if not quota:
        return rows.where(F.lit(False))
    allowed = F.create_map(*[F.lit(x) for kv in quota.items() for x in kv])
    ranked = tagged.withColumn("_r", F.row_number().over(Window.partitionBy("_p").orderBy(F.monotonically_increasing_id())))
    return ranked.where(F.col("_r") <= F.element_at(allowed, F.col("_p"))).drop("_p", "_r")


def hash_prefix(df: DataFrame, key: str, purpose: str, seed: int, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``(h(purpose), key)``, exactly.

    Rows below the boundary hash range are kept by a plain filter.  Inside
    it, which is one hash, the counts per key locate the exact cut;
    copies of the record at the cut are taken by per-partition quotas.
    """
    hashed = df.withColumn("_h", key_hash(purpose, seed, F.col(key)))
    if n <= 0:
        return hashed.where(F.lit(False)).drop("_h")
    lo, hi, before = _prefix_cut(hashed, "_h", n)
    need = n - before
    boundary = hashed.where((F.col("_h") >= lo) & (F.col("_h") < hi))
    pairs = boundary.groupBy("_h", key).count().orderBy("_h", key).collect()
    running, cut = 0, None
    for r in pairs:
        if running + r["count"] >= need:
            cut = (r["_h"], r[key], need - running, r["count"])
            break
        running += r["count"]
    if cut is None:
        return hashed.where(F.col("_h") < hi).drop("_h")
    h_cut, k_cut, rest, total = cut
    below = (F.col("_h") < h_cut) | ((F.col("_h") == h_cut) & (F.col(key) < k_cut))
    at_cut = hashed.where((F.col("_h") == h_cut) & (F.col(key) == k_cut))
    copies = at_cut if rest == total else _take_copies(at_cut, rest)
    return hashed.where(below).unionByName(copies).drop("_h")


def undersample(df: DataFrame, label: str, key: str, classes: Sequence[int] = (0, 1),
                seed: int = 0) -> DataFrame:
    """Keep only ``classes``; cut the larger class to exactly the smaller
    class's size, taking its rows with the smallest ``(h(balance), key)``.

    The smaller class stays whole; equal classes are returned whole.  An
    absent class is an error.
    """
    if len(classes) != 2:
        raise ValueError("undersample balances exactly two classes")
    kept = df.where(F.col(label).isin(*classes))
    counts = {r["label"]: r["n"] for r in class_counts(kept, label, classes).collect()}
    n0, n1 = counts[classes[0]], counts[classes[1]]
    if n0 == 0 or n1 == 0:
        raise ValueError(f"class {classes[0] if n0 == 0 else classes[1]} is absent; cannot balance")
    if n0 == n1:
        return kept
    major, minor = (classes[0], classes[1]) if n0 > n1 else (classes[1], classes[0])
    m = min(n0, n1)
    minority = kept.where(F.col(label) == minor)
    majority = hash_prefix(kept.where(F.col(label) == major), key, "balance", seed, m)
    return minority.unionByName(majority)


def split_side(key: str, weights: Sequence[float] = (0.8, 0.2), seed: int = 0,
               names: Sequence[str] = ("train", "test")):
    """Column naming each row's side: the first side takes hashes below
    ``weights[0] / sum * 2^32``, and so on."""
    total = float(sum(weights))
    h = key_hash("split", seed, F.col(key))
    edge, expr = 0.0, None
    for w, name in zip(weights[:-1], names[:-1]):
        edge += w / total
        cond = h < F.lit(int(edge * HASH_SPACE))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(names[-1])) if expr is not None else F.lit(names[-1])


def train_test_split(df: DataFrame, key: str | None, weights: Sequence[float] = (0.8, 0.2),
                     seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Disjoint, complete split by key hash; copies of a key share a side.

    Without a key, Spark's seeded ``randomSplit`` is used; its sides then
    depend on partitioning and row order.
    """
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    sided = df.withColumn("_side", split_side(key, weights, seed))
    return (sided.where(F.col("_side") == "train").drop("_side"),
            sided.where(F.col("_side") == "test").drop("_side"))
