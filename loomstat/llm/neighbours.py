"""Nearest neighbours by largest inner product, through collision counting.

Each vector is projected on several random directions, and each direction keeps
its vectors in sorted order.  A query opens a window around its own projection
in every direction and widens all windows step by step.  Vectors that fall
into enough windows at once are compared exactly.

An index is built for each block of vectors and meets each block of queries in
one task, so no task holds more than a block of either.
"""

from __future__ import annotations

import bisect

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.session import ship_package
from loomstat.sources.tables import read_table

DIRECTIONS = 48
#: Half-widths of the windows in turn, as shares of the typical distance of two projections.
WIDTHS = (0.5, 0.7, 0.9, 1.1, 1.4, 2.0, 4.0, np.inf)
COLLISIONS = 0.75


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, nearest: int,
                 longest: float, compared: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and inner product of up to ``nearest`` vectors of the block per query.

    Windows widen until at least the share ``compared`` of the block, or four times
    ``nearest`` vectors, lie in three quarters of them.
    """
    # one more component turns the largest product into the smallest distance
    rest = np.sqrt(np.maximum(0, longest ** 2 - (vectors ** 2).sum(axis=1)))
    turned = np.column_stack((vectors, rest))
    length = np.sqrt((queries ** 2).sum(axis=1, keepdims=True))
    asked = np.column_stack((queries / length * longest, np.zeros(len(queries))))
    directions = np.random.default_rng(7).standard_normal((turned.shape[1], DIRECTIONS))
    projected = (turned @ directions).T
    order = np.argsort(projected, axis=1)
    levels = np.take_along_axis(projected, order, axis=1)
    places = np.empty(order.shape, dtype=np.uint16 if len(ids) < 1 << 16 else np.uint32)
    np.put_along_axis(places, order, np.arange(len(ids), dtype=places.dtype)[None, :], axis=1)
    centres = (asked @ directions).T
    # each window is a run of places in a direction's sorted vectors
    edges = np.array([[[np.searchsorted(levels[d], centres[d] + side * width * longest) for d in range(DIRECTIONS)]
                       for side in (-1, 1)] for width in WIDTHS]).astype(places.dtype)
    wanted = min(len(ids), max(4 * nearest, int(compared * len(ids))))
    out = []
    for q in range(len(queries)):
        def in_windows(step: int) -> np.ndarray:
            low, high = edges[step, :, :, q, None]
            inside = places - low < high - low  # unsigned, so places below the window fail too
            return np.flatnonzero(np.add.reduce(inside, axis=0, dtype=np.uint8) >= COLLISIONS * DIRECTIONS)
        step = bisect.bisect_left(range(len(WIDTHS) - 1), wanted, key=lambda step: len(in_windows(step)))
        near = in_windows(step)
        near = near[ids[near] != query_ids[q]]
        scores = vectors[near] @ queries[q]
        best = np.lexsort((ids[near], -scores))[:nearest]
        out.append((np.full(len(best), query_ids[q]), ids[near][best], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


def _search(nearest: int, longest: float, compared: float):
    def side(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        vectors = table.column("vector").combine_chunks()
        vectors = pa.concat_arrays(vectors.chunks) if isinstance(vectors, pa.ChunkedArray) else vectors
        return np.asarray(table.column("id")), np.asarray(vectors.flatten()).astype(np.float64).reshape(table.num_rows, -1)

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not vectors.num_rows or not queries.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        return pa.table([pa.array(x) for x in search_block(*side(vectors), *side(queries), nearest, longest, compared)], names)
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = 20, compared: float = 0.3, block_rows: int = 1 << 14,
                       query_rows: int = 1 << 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``nearest`` other rows found for each row where ``is_query``.

    Ranks start at 1; ties go to the smaller id.  Rows take no part if their id or vector is null or if the
    vector is zero, holds null or non-finite parts, or has another length than most.  Rows that
    repeat an id are one vector; which of them is not defined.
    """
    ship_package(vectors.sparkSession)
    parts = F.col("vector")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    sound = ~F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(parts, lambda x: x != 0)
    rows = rows.where(F.col("id").isNotNull() & parts.isNotNull() & sound)
    size = rows.agg(F.mode(F.size(parts))).first()[0]
    rows = rows.where(F.size(parts) == F.lit(size)).dropDuplicates(["id"])
    norm = F.sqrt(F.aggregate(parts, F.lit(0.0), lambda s, x: s + x * x))
    count, asked, longest = rows.agg(F.count("*"), F.count_if("asks"), F.max(norm)).first()
    blocks, turns = max(1, -(-count // block_rows)), max(1, -(-asked // query_rows))
    place = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = rows.select("id", "vector", place(blocks, 1).alias("block"), every(turns).alias("turn"))
    asking = rows.where("asks").select("id", "vector", place(turns, 2).alias("turn"), every(blocks).alias("block"))
    found = (stored.groupBy("block", "turn").cogroup(asking.groupBy("block", "turn"))
             .applyInArrow(_search(nearest, longest or 1.0, compared), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
