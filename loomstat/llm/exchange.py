"""Compare the hashed windows of all documents through one compact shuffle.

A window per row would shuffle several times the size of the text.  Here each
task packs the windows of a few megabytes of text (a chunk) into one row per
bucket of the hash space: truncated hashes, positions and document ranks, each
stored as byte planes, which Spark's shuffle compression shrinks well.  A group
per bucket then sees every window with a given hash, and a second group per
chunk hands each document what was found about its windows.

The number of buckets follows the amount of text, so a group stays at about
``BUCKET_WINDOWS`` windows at any size of input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.llm.words import text_slices

BUCKET_WINDOWS = 1 << 21
PACKED = "bucket int, chunk long, kind int, n int, positions binary, ranks binary, prints binary, extra binary"


def to_planes(values: np.ndarray, width: int) -> bytes:
    """The ``width`` low bytes of unsigned integers, one plane per byte."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def from_planes(raw: bytes, n: int) -> np.ndarray:
    """Inverse of :func:`to_planes` for ``n`` values."""
    width = len(raw) // n if n else 0
    out = np.zeros((n, 8), dtype=np.uint8)
    out[:, :width] = np.frombuffer(raw, dtype=np.uint8).reshape(width, n).T
    return out.reshape(-1).view("<u8")


def pack_deltas(values: np.ndarray) -> bytes:
    """Integers as planes of their zigzag-coded differences."""
    deltas = np.diff(values.astype(np.int64), prepend=np.int64(0))
    coded = ((deltas << 1) ^ (deltas >> 63)).view(np.uint64)
    top = int(coded.max()) if len(coded) else 0
    return to_planes(coded, max(1, (top.bit_length() + 7) // 8))


def unpack_deltas(raw: bytes, n: int) -> np.ndarray:
    coded = from_planes(raw, n)
    return np.cumsum((coded >> np.uint64(1)).view(np.int64) ^ -(coded & np.uint64(1)).view(np.int64))


@dataclass
class Windows:
    """The windows a chunk sends out: hash, position in the chunk (ascending)
    and rank of the document; ``extra`` travels to the chunk's own group."""

    hashes: np.ndarray
    positions: np.ndarray
    ranks: np.ndarray
    extra: bytes = b""


def _joined(parts: Iterable[np.ndarray], size: int, kind: type) -> np.ndarray:
    """``parts`` end to end, without holding them all beside the result."""
    out, at = np.empty(size, dtype=kind), 0
    for part in parts:
        out[at:at + len(part)] = part
        at += len(part)
    return out


@dataclass
class Bucket:
    """All windows of one bucket, in the order of the packed rows they come from.
    Only what a judge asks for is unpacked, as a bucket may hold millions of windows."""

    rows: list[dict]

    def __len__(self) -> int:
        return sum(r["n"] for r in self.rows)

    @property
    def prints(self) -> np.ndarray:
        return _joined((from_planes(r["prints"], r["n"]) for r in self.rows), len(self), np.uint64)

    @property
    def ranks(self) -> np.ndarray:
        return _joined((unpack_deltas(r["ranks"], r["n"]) for r in self.rows), len(self), np.int64)


def bucket_count(docs: DataFrame, text: str = "text") -> int:
    """Buckets for the windows of ``docs``, from the characters of all texts."""
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    return max(16, -(-chars // (6 * BUCKET_WINDOWS)))


def _packer(cut: Callable[[pa.RecordBatch], Windows], buckets: int, width: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for low, high in text_slices(batch.column("text")):
                part = cut(batch.slice(low, high - low))
                where = (part.hashes % np.uint64(buckets)).astype(np.uint32)
                order = np.argsort(where, kind="stable")
                edges = np.searchsorted(where[order], np.arange(buckets + 1))
                rows = [(chunk % buckets, chunk, 1, 0, b"", b"", b"", part.extra)]
                for bucket in np.flatnonzero(np.diff(edges)).tolist():
                    own = order[edges[bucket]:edges[bucket + 1]]
                    rows.append((bucket, chunk, 0, len(own), pack_deltas(part.positions[own]),
                                 pack_deltas(part.ranks[own]),
                                 to_planes(part.hashes[own] >> np.uint64(64 - 8 * width), width), b""))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int32(), pa.int64(), pa.int32(), pa.int32(), *[pa.binary()] * 4))],
                    names=["bucket", "chunk", "kind", "n", "positions", "ranks", "prints", "extra"])
                chunk += 1
    return pack


def _judge(judge: Callable[[Bucket], tuple[np.ndarray, np.ndarray]]):
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own = [r for r in rows if r["kind"] == 0]
        out = [(r["chunk"], 0, b"", b"", r["extra"]) for r in rows if r["kind"] == 1]
        if own:
            found, values = judge(Bucket(own))
            # windows stand in the order of their packed rows, so found ones do too
            starts = np.concatenate(([0], np.cumsum([r["n"] for r in own])))
            edges = np.searchsorted(found, starts)
            number = own[0]["bucket"]
            for k in np.flatnonzero(np.diff(edges)).tolist():
                part, row = slice(edges[k], edges[k + 1]), own[k]
                inside = found[part] - starts[k]
                prints = from_planes(row["prints"], row["n"])[inside]
                width = max(1, (int(prints.max()).bit_length() + 7) // 8)
                out.append((row["chunk"], len(inside), pack_deltas(unpack_deltas(row["positions"], row["n"])[inside]),
                            pack_deltas(values[part]), number.to_bytes(4, "little") + to_planes(prints, width)))
        columns = list(zip(*out)) or [[]] * 5
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, (
            pa.int64(), pa.int32(), *[pa.binary()] * 3))], names=["chunk", "n", "positions", "found", "extra"])
    return run


@dataclass
class Found:
    """What the buckets found in one chunk: window positions, a value for each,
    and the bucket and truncated hash, which together identify the window."""

    positions: np.ndarray
    values: np.ndarray
    buckets: np.ndarray
    prints: np.ndarray
    extra: bytes


def _finish(finish: Callable[[Found], pa.Table]):
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own = [r for r in rows if r["n"]]
        joined = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        return finish(Found(
            joined([unpack_deltas(r["positions"], r["n"]) for r in own], np.int64),
            joined([unpack_deltas(r["found"], r["n"]) for r in own], np.int64),
            joined([np.full(r["n"], int.from_bytes(r["extra"][:4], "little"), np.uint64) for r in own], np.uint64),
            joined([from_planes(r["extra"][4:], r["n"]) for r in own], np.uint64),
            b"".join(r["extra"] for r in rows if not r["n"])))
    return run


def compare_windows(docs: DataFrame, cut: Callable[[pa.RecordBatch], Windows],
                    judge: Callable[[Bucket], tuple[np.ndarray, np.ndarray]],
                    finish: Callable[[Found], pa.Table], schema: str, width: int) -> DataFrame:
    """Run ``cut`` on chunks of ``docs`` (with a column ``text``), ``judge`` on
    all windows of a bucket, and ``finish`` on what was found for each chunk.

    ``judge`` returns ascending indexes of found windows and a value for each.
    Windows are identified by ``8 * width`` bits of their hash and the bucket.
    A chunk's number comes from its partition and place in it, so a task that
    runs again after a lost executor numbers its chunks alike.
    """
    buckets = bucket_count(docs)
    return (docs.mapInArrow(_packer(cut, buckets, width), PACKED)
            .groupBy("bucket").applyInArrow(_judge(judge), "chunk long, n int, positions binary, found binary, extra binary")
            .groupBy("chunk").applyInArrow(_finish(finish), schema))
