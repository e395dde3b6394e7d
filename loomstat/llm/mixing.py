"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should be copied the same fractional number of
times.  Whole copies are given outright.  The fractions left are settled in
pairs: words move at random from one document to the other until one of them
gets a whole number of copies, which keeps both the expected copies of each
document and the words of the source.  Groups of a few dozen documents settle
first, their one open document each moves up a level, and so on to a single
open document per source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.operators.ranking import rank_rows
from loomstat.session import saved, settled
from loomstat.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
GROUP = 32

# One step of settling a group.  ``s`` holds the open document (row, draw, p, z)
# and the rows taken so far; ``u`` is the next document.  p is the open part of
# a copy and z the size in words, so p * z words are still to be settled.
SETTLE = """
aggregate(units, named_struct('row', CAST(NULL AS BIGINT), 'draw', 0D, 'p', 0D, 'z', 0L, 'taken', CAST(array() AS ARRAY<BIGINT>)),
  (s, u) -> CASE
    WHEN s.row IS NULL THEN named_struct('row', u.row, 'draw', u.draw, 'p', u.p, 'z', u.z, 'taken', s.taken)
    WHEN u.draw * (least(s.p * s.z, (1 - u.p) * u.z) + least((1 - s.p) * s.z, u.p * u.z)) < least((1 - s.p) * s.z, u.p * u.z)
    THEN CASE WHEN s.p * s.z <= (1 - u.p) * u.z
         THEN named_struct('row', u.row, 'draw', u.draw, 'p', u.p + s.p * s.z / u.z, 'z', u.z, 'taken', s.taken)
         ELSE named_struct('row', s.row, 'draw', s.draw, 'p', s.p - (1 - u.p) * u.z / s.z, 'z', s.z, 'taken', array_append(s.taken, u.row)) END
    ELSE CASE WHEN u.p * u.z <= (1 - s.p) * s.z
         THEN named_struct('row', s.row, 'draw', s.draw, 'p', s.p + u.p * u.z / s.z, 'z', s.z, 'taken', s.taken)
         ELSE named_struct('row', u.row, 'draw', u.draw, 'p', u.p - (1 - s.p) * s.z / u.z, 'z', u.z, 'taken', array_append(s.taken, s.row)) END
  END)
"""


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """``source, source_size, target`` in words for each source of ``sizes``.

    Sources in code point order, null last, take the weights in turn and divide
    ``share`` times all words.  A target stops at ``cap`` times its source's
    size; what is over goes to the other sources by weight until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = rank_rows(sources, F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumns({"weight": F.get(turn, (F.col("rank") % len(weights)).cast("int")),
                                 "most": cap * F.col("source_size")})
    total = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:  # the level only rises, and each turn stops at least one more source
        full = F.col("weight") * level >= F.col("most")
        held, free = ranked.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        above = (total - (held or 0.0)) / free if free else math.inf
        if above <= level or not free:
            break
        level = above
    target = F.least(F.col("most"), F.col("weight") * level) if math.isfinite(level) else F.col("most")
    return ranked.select("source", "source_size", target.alias("target"))


def _settled(open_rows: DataFrame, rows: int) -> DataFrame:
    """Rows that get one more copy; ``open_rows`` has row, source, key, p and size."""
    units = open_rows.select("source", "row", "key", "p", F.col("size").alias("z"))
    taken, level, groups = [], 0, max(1, rows // GROUP)
    while True:
        draw = F.pmod(F.xxhash64("key", F.lit(level), F.lit("draw")), F.lit(1 << 52)) / float(1 << 52)
        unit = F.struct(draw.alias("draw"), "key", "z", "p", "row")
        settled = saved(
            units.groupBy("source", F.pmod(F.xxhash64("key", F.lit("group")), F.lit(groups)).alias("part"))
            .agg(F.array_sort(F.collect_list(unit)).alias("units"))
            .select("source", F.expr(SETTLE).alias("s"), "units")
            .select("source", "s.row", "s.draw", "s.p", "s.z", "s.taken",
                    F.expr("element_at(filter(units, u -> u.row = s.row), 1).key").alias("key")), "mixing")
        taken.append(settled.select(F.explode("taken").alias("row")))
        if groups == 1:
            # the nearer side keeps a source within half a document of its target
            taken.append(settled.where(F.col("p") >= 0.5).select("row"))
            break
        units, level, groups = settled.select("source", "row", "key", "p", "z"), level + 1, max(1, groups // GROUP)
    out = taken[0]
    for more in taken[1:]:
        out = out.unionAll(more)
    return out


def word_count(text: str) -> Column:
    """Words of a text column; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _mixed(docs: DataFrame, size: Column, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
           cap: int = 2, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """``doc``, a row of ``docs``, with ``size, source_size, target, copies``; see :func:`mix_sources`."""
    rows = saved(docs.select(F.struct(*docs.columns).alias("doc"), F.col(source_col).alias("source"), size.alias("size"),
                             F.xxhash64(id_col, size).alias("key"), F.monotonically_increasing_id().alias("row")), "mixing")
    copies = settled(lambda: _copies(rows.drop("doc"), weights, share, cap), "mixing")
    # copies has a row for each document, so it is never a side to send to all tasks
    return rows.join(copies.hint("merge"), "row").select("doc", "size", "source_size", "target", "copies")


def _copies(rows: DataFrame, weights: tuple[float, ...], share: float, cap: int) -> DataFrame:
    """``row, source_size, target, copies`` of every row."""
    targets = saved(source_targets(rows, weights, share, cap), "mixing")
    factor = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    sized = (rows.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
             .select("r.*", "source_size", "target", factor.alias("factor"), F.floor(factor).alias("whole")))
    open_rows = sized.withColumn("p", F.col("factor") - F.col("whole")).where((F.col("p") > 0) & (F.col("size") > 0))
    extra = _settled(open_rows, rows.count()).withColumn("extra", F.lit(1))
    return sized.join(extra, "row", "left").select("row", "source_size", "target",
                                                   (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("long").alias("copies"))


def mix_sources(docs: DataFrame, size: Column, **settings) -> DataFrame:
    """``docs`` with ``size, source_size, target, copies`` added (columns of
    these names are replaced); the ``size`` given counts a document's words.

    Settings are the ``weights`` of sources, the ``share`` of all words to take, the ``cap`` on copies, ``id_col`` and
    ``source_col``.  ``copies`` is the whole number of times the mix takes a document, at most
    ``cap`` (a whole number).  Rows without words count 0 words and get the
    whole copies of their source only.  A null source is a source of its own.  Equal rows are
    separate documents.  Choices hang on the id and size, so reruns agree.
    """
    added = ["size", "source_size", "target", "copies"]
    return _mixed(docs, size, **settings).select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in added], *added)


def word_count(text: str) -> Column:
    """Words of a text column; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def mixed_documents(docs: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """The mix itself: the columns of ``docs``, each row as often as it is taken."""
    mixed = _mixed(docs, word_count(text_col), **settings).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all documents takes."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", word_count("text").alias("words"))
    return mix_sources(sized, F.col("words")).select("doc_id", "size", "source_size", "target",
                                     (F.col("copies") * F.col("size")).alias("taken"))
