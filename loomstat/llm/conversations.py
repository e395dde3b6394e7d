"""Repair the turn structure of conversations at least cost.

A repaired conversation may begin with a system turn, then alternates between
user and assistant and ends with the assistant.  Turns are kept, given another
role, deleted or inserted.  Of all cheapest repairs, the one whose audit, the
initials of its edits in order, comes first in ASCII order is taken.

All turns get a place in one global order and are cut into blocks of equal
size, so a conversation of any length spreads over as many tasks as it fills.
Edge parts of blocks first exchange the costs at which they can pass from one
grammar state to another.  Then every block computes its costs from the end to
the start, keeps the arcs that lie on cheapest repairs, and ranks these by
their next 1, 2, 4, ... edits, until ranks tell all audits apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.operators.ranking import rank_rows
from loomstat.session import saved, ship_package

BLOCK_TURNS = 1 << 12
WHITE = " \t\n\x0b\f\r"
NONE, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Delete, insert, keep and relabel.
EDITS = "DIKR"
DELETE, RELABEL, INSERT, COMPLETE = 4, 3, 3, 3
FAR = 1 << 40

# Grammar states: 0 at the start, 1 after a system turn, 2 after a user turn,
# 3 after an assistant turn.  A conversation may end in 0 or 3.
#: State after a new turn of the role that the state asks for: the assistant's after a user turn, else the user's.
NEXT = np.array([2, 2, 3, 2])
#: State after keeping a turn, by the initial of its role (s, u, a, any other); -1 where it can't stand.
KEPT = np.array([[1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1], [-1, -1, -1, -1]])
ENDS = np.array([0, FAR, FAR, 0])


def with_inserts(costs: np.ndarray) -> np.ndarray:
    """Costs by state, if turns may be inserted first."""
    for _ in range(2):  # a third insertion would only repeat a state
        costs = np.minimum(costs, INSERT + costs[..., NEXT])
    return costs


def _edit_costs(after: np.ndarray, initial: np.ndarray, fault: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cost by state of deleting, keeping and relabelling a turn, given the costs after it."""
    extra = np.where(fault == TRUNCATED, COMPLETE, np.where(fault == NONE, 0, FAR))
    extra, to = extra.reshape(-1, *[1] * (after.ndim - 1)), KEPT[initial]
    to = np.broadcast_to(to.reshape(len(to), *[1] * (after.ndim - 2), 4), after.shape)
    keep = np.where(to < 0, FAR, np.take_along_axis(after, np.maximum(to, 0), axis=-1)) + extra
    return DELETE + after, keep, RELABEL + after[..., NEXT] + extra


def costs_to_end(initial: np.ndarray, fault: np.ndarray, sizes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least cost from every place and state to the end of its part.

    A part of n turns has n + 1 places.  ``ends`` holds each part's costs at its
    last place, with the states on the last axis.
    """
    first = np.cumsum(sizes) - sizes
    base = first + np.arange(len(sizes))
    out = np.zeros((len(initial) + len(sizes), *ends.shape[1:]), dtype=np.int64)
    out[base + sizes] = ends
    order = np.argsort(-sizes, kind="stable")
    active = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), side="right")
    for step, n in enumerate(active, start=1):
        part = order[:n]
        turn, at = (first + sizes - step)[part], (base + sizes - step)[part]
        out[at] = np.minimum(with_inserts(np.minimum.reduce(_edit_costs(out[at + 1], initial[turn], fault[turn]))), FAR)
    return out


def least_audits(initial: np.ndarray, fault: np.ndarray, sizes: np.ndarray, ends: np.ndarray, last: np.ndarray,
                 part: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Cost, edits and final state of the cheapest repair that enters ``part`` in ``state``.

    Edits are the letters of the audit, in lower case where a turn becomes the assistant's.
    ``last`` marks parts that end their conversation; insertions at the end of
    any other part belong to the next one.
    """
    first = np.cumsum(sizes) - sizes
    base = first + np.arange(len(sizes))
    costs = costs_to_end(initial, fault, sizes, np.where(last[:, None], with_inserts(ends), ends))
    places = len(costs)
    stop = np.zeros(places, dtype=bool)
    stop[base + sizes] = True
    turns = np.flatnonzero(~stop)
    nodes = np.arange(places * 4).reshape(places, 4)

    # slots of a node: the end of the audit, then one arc for each edit in ASCII order; an edit leads to one node only
    target = np.repeat(nodes[:, :, None], 5, axis=2)
    valid = np.zeros((places, 4, 5), dtype=bool)
    delete, keep, relabel = _edit_costs(costs[turns + 1], initial, fault)
    inside = ~stop | np.isin(np.arange(places), (base + sizes)[last])
    valid[:, :, 2] = inside[:, None] & (costs == INSERT + costs[:, NEXT])
    target[:, :, 2] = nodes[:, NEXT]
    for slot, cost, to in ((1, delete, np.broadcast_to(np.arange(4), delete.shape)), (3, keep, np.maximum(KEPT[initial], 0)),
                           (4, relabel, np.broadcast_to(NEXT, delete.shape))):
        valid[turns, :, slot] = costs[turns] == cost
        target[turns, :, slot] = (turns[:, None] + 1) * 4 + to
    valid[stop, :, 0] = ~valid[stop, :, 2]

    # rank arcs by their next 1, 2, 4, ... edits; at each length the least arc of the node reached goes on
    rank = np.where(valid, np.arange(5), 5).reshape(-1)
    least = lambda node: node * 5 + np.argmin(rank.reshape(-1, 5)[node], axis=1)
    start = base[part] * 4 + state
    after = least(target.reshape(-1))
    length = (np.arange(len(rank)) % 5 > 0).astype(np.int64)
    jumps = []
    while True:
        jumps.append(after)
        longer = length + length[after]
        if (longer == length)[least(start)].all():
            break
        _, rank = np.unique(rank * (int(rank.max()) + 1) + rank[after], return_inverse=True)
        length, after = longer, after[after]
    begin = least(start)
    sizes_out = length[begin]
    step = np.arange(sizes_out.sum()) - np.repeat(np.cumsum(sizes_out) - sizes_out, sizes_out)
    arc, final = np.repeat(begin, sizes_out), begin
    for k, jump in enumerate(jumps):
        arc = np.where(step >> k & 1, jump[arc], arc)
        final = np.where(sizes_out >> k & 1, jump[final], final)
    slot, role = arc % 5, NEXT[arc // 5 % 4] - 2
    letters = (np.frombuffer(EDITS.encode(), np.uint8)[slot - 1] + 32 * (role * (slot % 2 == 0)).astype(np.uint8)).tobytes().decode()
    cuts = np.concatenate(([0], np.cumsum(sizes_out))).tolist()
    return costs.reshape(-1)[start], [letters[a:b] for a, b in zip(cuts, cuts[1:])], final // 5 % 4


def _parts(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A block in order, and first turn and size of each conversation's part."""
    table = table.sort_by("rank").combine_chunks()
    talk = table.column("talk").combine_chunks().dictionary_encode(null_encoding="encode")
    code = np.asarray((talk.chunk(0) if isinstance(talk, pa.ChunkedArray) else talk).indices)
    first = np.flatnonzero(np.concatenate(([True], code[1:] != code[:-1])))
    return table, first, np.diff(np.append(first, len(code)))


def _edge_costs(table: pa.Table) -> pa.Table:
    """For the first and last part of a block: the costs from each state before it to each state after it."""
    table, first, sizes = _parts(table)
    edges = np.unique([0, len(first) - 1])
    turns = np.concatenate([np.arange(first[k], first[k] + sizes[k]) for k in edges])
    initial, fault = (np.asarray(table.column(c))[turns] for c in ("initial", "fault"))
    ends = np.broadcast_to(np.where(np.eye(4, dtype=bool), 0, FAR), (len(edges), 4, 4))
    costs = costs_to_end(initial, fault, sizes[edges], ends)
    heads = np.cumsum(sizes[edges]) - sizes[edges] + np.arange(len(edges))
    rows = table.take(pa.array(first[edges])).select(["talk", "block"])
    return rows.append_column("costs", pa.array([c.reshape(-1).tolist() for c in costs[heads]], pa.list_(pa.int64())))


def _edge_ends(table: pa.Table) -> pa.Table:
    """For the parts of one conversation: the costs after each, and whether it is the first or last."""
    table = table.sort_by([("block", "descending")])
    after, out = with_inserts(ENDS), []
    for costs in table.column("costs").to_pylist():
        out.append(after.tolist())
        after = np.minimum(np.min(np.array(costs).reshape(4, 4) + after[:, None], axis=0), FAR)
    n = len(out)
    return (table.select(["block"]).append_column("ends", pa.array(out, pa.list_(pa.int64())))
            .append_column("last", pa.array([k == 0 for k in range(n)])).append_column("first", pa.array([k == n - 1 for k in range(n)])))


def _audits(block: pa.Table, edges: pa.Table) -> pa.Table:
    """Audits of all parts of a block; a part that continues a conversation has one for each state it may begin in."""
    table, first, sizes = _parts(block)
    n = len(first)
    ends, last, begins = np.tile(ENDS, (n, 1)), np.ones(n, dtype=bool), np.ones(n, dtype=bool)
    for edge in edges.to_pylist():  # at most two: one that began before, one that goes on
        at = 0 if not edge["first"] else n - 1
        if not (edge["first"] and edge["last"]):
            begins[at] = edge["first"]
            if not edge["last"]:
                ends[at], last[at] = edge["ends"], False
    states = np.where(begins, 1, 4)
    part = np.repeat(np.arange(n), states)
    state = np.arange(len(part)) - np.repeat(np.cumsum(states) - states, states)
    initial, fault = (np.asarray(table.column(c)) for c in ("initial", "fault"))
    costs, audits, finals = least_audits(initial, fault, sizes, ends, last, part, state)
    legal = np.isin(initial[:-1] * 4 + initial[1:], [1, 6, 9])  # su, ua, au
    wrong = np.concatenate(([0], np.cumsum(~legal)))
    cuts = pa.array(np.concatenate(([0], np.cumsum(states))).astype(np.int32))
    listed = lambda values: pa.ListArray.from_arrays(cuts, pa.array(values))
    rows = table.take(pa.array(first)).select(["talk", "rank"])
    return pa.table({"talk": rows.column("talk"), "start": rows.column("rank"), "cost": pa.array(costs[cuts.to_numpy()[:-1]]),
                     "edits": listed(audits), "finals": listed(finals.astype(np.int32)),
                     "head": pa.array(initial[first]), "tail": pa.array(initial[first + sizes - 1]),
                     "illegal": pa.array(wrong[first + sizes - 1] - wrong[first])})


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that edits leave, in order of ``start, step``: the rank of kept
    and relabelled ones, and the new role of relabelled and inserted ones."""
    for batch in batches:
        edits = batch.column("edits").to_pylist()
        sizes = np.array([len(e) for e in edits], dtype=np.int64)
        row = np.repeat(np.arange(len(edits)), sizes)
        letter = np.frombuffer("".join(edits).encode(), np.uint8)
        head = np.cumsum(sizes) - sizes
        given = (letter | 32) != ord("i")
        before = np.concatenate(([0], np.cumsum(given)))
        rank = np.asarray(batch.column("start"))[row] + before[:-1] - before[head][row]
        role = np.where(letter == ord("K"), 0, np.where(letter > 96, 1, 2))
        left = letter != ord("D")
        yield pa.RecordBatch.from_arrays(
            [batch.column("talk").take(pa.array(row[left])), batch.column("start").take(pa.array(row[left])),
             pa.array((np.arange(len(row)) - head[row])[left]), pa.array(rank[left], mask=~given[left]),
             pa.array([None, "assistant", "user"], pa.string()).take(pa.array(role[left]))],
            names=["talk", "start", "step", "rank", "new_role"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lines of each conversation, which arrive in order."""
    talk, digest = None, None
    out = lambda: pa.RecordBatch.from_arrays([talk, pa.array([digest.hexdigest()])], names=["talk", "repaired_sha256"])
    for batch in batches:
        lines = batch.column("line").to_pylist()
        code = np.asarray(batch.column("talk").dictionary_encode(null_encoding="encode").indices)
        edges = np.flatnonzero(np.concatenate(([True], code[1:] != code[:-1], [True]))).tolist() if len(lines) else []
        for a, b in zip(edges, edges[1:]):
            text = "\n".join(lines[a:b]).encode()
            if digest and batch.column("talk").slice(a, 1).equals(talk):
                digest.update(b"\n" + text)
                continue
            if digest:
                yield out()
            talk, digest = batch.column("talk").slice(a, 1), hashlib.sha256(text)
    if digest:
        yield out()


def _initial(role: Column) -> Column:
    """0, 1 and 2 for roles that begin with s, u and a, 3 for others."""
    letter = F.substring(role, 1, 1)
    return F.when(letter == "s", 0).when(letter == "u", 1).when(letter == "a", 2).otherwise(3).cast("long")


def ordered_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """``talk, turn, role, text, rank, initial, fault`` of every row: its place among
    all rows and its first fault (1 blank, 2 said before in the conversation, 3 cut off, 0 none).

    Rows go by conversation and turn, null turns first; rows of one turn go by
    role and text hash.  A null text is blank and a null role fits nowhere.  A null
    conversation id is a conversation of its own.  Other columns take no part.
    """
    rows = turns.select(F.col(id_col).alias("talk"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    # a text counts as said before by its 128-bit hash, so that only hashes are compared across tasks
    rows = rows.withColumn("said", F.md5("text"))
    ranked = saved(rank_rows(rows, F.col("talk"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("said")), "turns")
    first = ranked.groupBy("talk", "role", "said").agg(F.min("rank").alias("rank")).select("rank", F.lit(True).alias("new"))
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = (F.when(last == "", BLANK).when(F.col("new").isNull(), DUPLICATE)
             .when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(NONE).cast("long"))
    return ranked.join(first, "rank", "left").select("talk", "turn", "role", "text", "rank", _initial(F.col("role")).alias("initial"),
                                                     fault.alias("fault"))


CHAIN = """
aggregate(parts, named_struct('state', 0, 'tail', -1L, 'illegal', 0L, 'taken', CAST(array() AS ARRAY<STRUCT<start: BIGINT, edits: STRING>>)),
  (s, p) -> named_struct(
    'state', p.finals[IF(size(p.finals) > 1, s.state, 0)], 'tail', p.tail,
    'illegal', s.illegal + p.illegal + IF(s.tail < 0 OR (s.tail * 4 + p.head) IN (1, 6, 9), 0, 1),
    'taken', array_append(s.taken, named_struct('start', p.start, 'edits', p.edits[IF(size(p.finals) > 1, s.state, 0)]))))
"""


def planned_repairs(ordered: DataFrame) -> DataFrame:
    """``talk, cost, illegal, taken``: for each conversation of :func:`ordered_turns` the cost of its repair, the
    neighbours whose roles can't follow each other, and the edits of each block part."""
    ship_package(ordered.sparkSession)
    kind = ordered.schema["talk"].dataType.simpleString()
    block = F.floor(F.col("rank") / BLOCK_TURNS).alias("block")
    turns = saved(ordered.select("talk", "rank", "initial", "fault", block), "turn-blocks")
    edges = turns.groupBy("block").applyInArrow(_edge_costs, f"talk {kind}, block long, costs array<long>")
    ends = edges.groupBy("talk").applyInArrow(_edge_ends, "block long, ends array<long>, last boolean, first boolean")
    parts = turns.groupBy("block").cogroup(ends.groupBy("block")).applyInArrow(
        _audits, f"talk {kind}, start long, cost long, edits array<string>, finals array<int>, head long, tail long, illegal long")
    part = F.struct("start", "cost", "edits", "finals", "head", "tail", "illegal")
    return (parts.groupBy("talk").agg(F.array_sort(F.collect_list(part)).alias("parts"))
            .select("talk", F.col("parts")[0]["cost"].alias("cost"), F.expr(CHAIN).alias("c"))
            .select("talk", "cost", "c.illegal", "c.taken"))


def repaired_turns(ordered: DataFrame, repairs: DataFrame) -> DataFrame:
    """``talk, start, step, role, text``: the turns of repaired conversations, in order of ``start, step``."""
    kind = ordered.schema["talk"].dataType.simpleString()
    left = (repairs.select("talk", F.inline("taken"))
            .mapInArrow(_remaining, f"talk {kind}, start long, step long, rank long, new_role string"))
    given = left.where("rank IS NOT NULL").join(ordered.select("rank", "role", "text"), "rank")
    return (given.select("talk", "start", "step", F.coalesce("new_role", "role").alias("role"), "text")
            .unionAll(left.where("rank IS NULL").select("talk", "start", "step", "new_role", F.lit(""))))


def repair_report(turns: DataFrame, **columns: str) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256`` for each conversation of ``turns``; see :func:`ordered_turns`.

    ``gaps`` counts turn numbers missing between the first and the last.  The digest covers lines of ``role:text``;
    it is the only step that reads a conversation in one task, row by row.
    """
    ordered = saved(ordered_turns(turns, **columns), "turns")
    repairs = saved(planned_repairs(ordered), "repairs")
    kind = ordered.schema["talk"].dataType.simpleString()
    lines = repaired_turns(ordered, repairs).select("talk", "start", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = (lines.repartition("talk").sortWithinPartitions("talk", "start", "step").select("talk", "line")
               .mapInArrow(_digests, f"talk {kind}, repaired_sha256 string"))
    count = lambda fault: F.sum(F.when(F.col("fault") == fault, F.col("n")).otherwise(0))
    by_turn = ordered.groupBy("talk", "turn", "fault").agg(F.count("*").alias("n"))
    faults = by_turn.groupBy("talk").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"), count(TRUNCATED).alias("truncated"))
    f, r, d = faults.alias("f"), repairs.alias("r"), digests.alias("d")
    return (f.join(r, F.col("f.talk").eqNullSafe(F.col("r.talk"))).join(d, F.col("f.talk").eqNullSafe(F.col("d.talk")), "left")
            .select(F.col("f.talk").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                    F.upper(F.array_join(F.col("taken.edits"), "")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
