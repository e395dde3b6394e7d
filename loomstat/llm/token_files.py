"""Token ids of documents as fixed-width bit-packed files.

Each id takes the fewest bits that hold the largest id of the vocabulary.  A
file holds the ids of consecutive documents as blocks of ``BLOCK_IDS`` ids, each
padded to whole bytes, then a footer::

    blocks | block offsets (u64) | document ids (i64) | ids before each document (u64)
           | null document ids (u8) | bits, block ids, ids, documents, blocks (5 x u64) | magic

All numbers are little-endian.  A reader unpacks any range of ids with numpy
after seeking to the blocks that hold it.  Files are written under names of
their own and listed in a manifest table that Spark commits, so files left by a
lost task are never read.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.llm.words import Words, text_slices
from loomstat.session import run_dir, saved, ship_package
from loomstat.sources.tables import read_table

MAGIC = b"IDBITS01"
BLOCK_IDS = 1 << 16
CACHED_PIECES = 1 << 21
PIECES_PER_CALL = 4096
#: First bytes after a space at which a text may be cut in front of that space:
#: all but white space and the lead bytes of multi-byte white space.
CUTS = np.ones(256, dtype=bool)
CUTS[[*range(0x00, 0x21), 0x7F, 0x85, 0xA0, 0xC2, 0xE1, 0xE2, 0xE3]] = False


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids as ``bits`` bits each, lowest bit first, padded to whole bytes."""
    raw = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(raw[:, :bits], bitorder="little").tobytes()


def unpack_bits(raw: bytes, n: int, bits: int) -> np.ndarray:
    """The first ``n`` ids of a block."""
    flat = np.unpackbits(np.frombuffer(raw, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    wide = np.zeros((n, 32), dtype=np.uint8)
    wide[:, :bits] = flat
    return np.packbits(wide, axis=1, bitorder="little").reshape(-1).view("<u4")


class PieceEncoder:
    """Encodes texts through their distinct pieces.

    The tokenizer never joins characters across a space before a word, so a
    text may be cut there.  A piece that was seen before takes its ids from a
    bounded cache; pieces are told apart by a 64-bit hash.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        # byte-level vocabularies write each byte as one character
        self.lengths = np.zeros(max(vocab.values()) + 1, dtype=np.int64)
        self.lengths[list(vocab.values())] = [len(token) for token in vocab]
        self._forget()

    def _forget(self) -> None:
        self.known, self.at, self.size = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        self.pool = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes], per_text: int) -> None:
        """Encode new pieces, in order of hash, ``per_text`` of them joined to one text."""
        groups = [pieces[k:k + per_text] for k in range(0, len(pieces), per_text)]
        texts = [b"".join(group).decode() for group in groups]
        ends = np.cumsum([len(piece) for piece in pieces])
        ids = [np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate(ids)
        stops = np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1
        starts = np.concatenate(([0], stops[:-1]))
        place = np.searchsorted(self.known, hashes)
        self.at = np.insert(self.at, place, starts + len(self.pool))
        self.size = np.insert(self.size, place, stops - starts)
        self.known, self.pool = np.insert(self.known, place, hashes), np.concatenate((self.pool, ids))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column and their number per text; null is empty."""
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[:-2] = (data[:-1] == 0x20) & CUTS[data[1:]] if len(data) > 1 else cut[:-2]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(column), np.int64)
        hashes = Words(data, starts, ends, offsets).hashes()
        distinct, place, back = np.unique(hashes, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            if len(self.known) + new.sum() > CACHED_PIECES:
                self._forget()
                new[:] = True
            # a piece that doesn't begin with a cut could join the one before it
            joins = ~((data[starts] == 0x20) & CUTS[data[np.minimum(starts + 1, len(data) - 1)]] & (ends - starts > 1))[place]
            for rows, per_text in ((np.flatnonzero(new & ~joins), PIECES_PER_CALL), (np.flatnonzero(new & joins), 1)):
                if len(rows):
                    self._learn(distinct[rows], [data[a:b].tobytes() for a, b in zip(
                        starts[place[rows]].tolist(), ends[place[rows]].tolist())], per_text)
        found = np.searchsorted(self.known, distinct)
        at, size = self.at[found][back], self.size[found][back]
        stops = np.cumsum(size)
        ids = self.pool[np.arange(stops[-1]) + np.repeat(at - stops + size, size)]
        total = np.concatenate(([0], stops))
        return ids, np.diff(total[np.searchsorted(starts, offsets)])


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_json)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class TokenWriter:
    """Writes one file; ids arrive in order and leave in full blocks."""

    def __init__(self, uri: str, bits: int):
        store, path = open_store(uri)
        store.create_dir(os.path.dirname(path), recursive=True)
        self.out, self.bits = store.open_output_stream(path), bits
        self.rest = np.zeros(0, np.uint32)
        self.offsets, self.doc_ids, self.before, self.nulls = [0], [], [], []
        self.ids = 0

    def add(self, ids: np.ndarray, counts: np.ndarray, doc_ids: pa.Array) -> None:
        self.before.append(self.ids + np.cumsum(counts) - counts)
        self.ids += len(ids)
        self.doc_ids.append(np.asarray(doc_ids.fill_null(0), dtype="<i8"))
        self.nulls.append(np.asarray(doc_ids.is_null()).astype(np.uint8))
        rest = np.concatenate((self.rest, ids))
        whole = len(rest) // BLOCK_IDS * BLOCK_IDS
        for k in range(0, whole, BLOCK_IDS):
            self._block(rest[k:k + BLOCK_IDS])
        self.rest = rest[whole:]

    def _block(self, ids: np.ndarray) -> None:
        raw = pack_bits(ids, self.bits)
        self.out.write(raw)
        self.offsets.append(self.offsets[-1] + len(raw))

    def close(self) -> tuple[int, int]:
        if len(self.rest):
            self._block(self.rest)
        docs = sum(map(len, self.doc_ids))
        for parts, kind in (([self.offsets], "<u8"), (self.doc_ids, "<i8"), (self.before, "<u8"), (self.nulls, "u1")):
            for part in parts:
                self.out.write(np.asarray(part).astype(kind).tobytes())
        self.out.write(np.array([self.bits, BLOCK_IDS, self.ids, docs, len(self.offsets) - 1], "<u8").tobytes() + MAGIC)
        self.out.close()
        return docs, self.ids


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        self.file = store.open_input_file(path)
        size = self.file.size()
        tail = self.file.read_at(48, size - 48)
        if tail[40:] != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        self.bits, self.block_ids, self.n_ids, docs, blocks = np.frombuffer(tail, "<u8", 5).tolist()
        length = 8 * (blocks + 1) + 17 * docs
        footer = self.file.read_at(length, size - 48 - length)
        self.offsets = np.frombuffer(footer, "<u8", blocks + 1).astype(np.int64)
        at = 8 * (blocks + 1)
        self.doc_ids = pa.array(np.frombuffer(footer, "<i8", docs, at),
                                mask=np.frombuffer(footer, np.uint8, docs, at + 16 * docs).astype(bool))
        self.before = np.append(np.frombuffer(footer, "<u8", docs, at + 8 * docs).astype(np.int64), self.n_ids)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` (excluded) of the file."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // self.block_ids, (stop - 1) // self.block_ids
        raw = memoryview(self.file.read_at(int(self.offsets[last + 1] - self.offsets[first]), int(self.offsets[first])))
        parts = [unpack_bits(raw[self.offsets[k] - self.offsets[first]:self.offsets[k + 1] - self.offsets[first]],
                             min(self.block_ids, self.n_ids - k * self.block_ids), self.bits)
                 for k in range(first, last + 1)]
        return np.concatenate(parts)[start - first * self.block_ids:stop - first * self.block_ids]


def _write(folder: str, tokenizer_json: str, end_id: int, bits: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, writer = _encoder(tokenizer_json), TaskContext.get().partitionId(), None
        uri = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.ids"
        for batch in batches:
            for low, high in text_slices(batch.column("text")):
                writer = writer or TokenWriter(uri, bits)
                rows = batch.slice(low, high - low)
                ids, counts = encoder.encode(rows.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                writer.add(ids, counts + 1, rows.column("id"))
        if writer:
            docs, n = writer.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "uri": [uri], "docs": [docs], "ids": [n]},
                                             pa.schema([("part", pa.int64()), ("uri", pa.string()), ("docs", pa.int64()), ("ids", pa.int64())]))
    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and write the files under ``folder`` in ascending
    order of ``id_col``; returns their manifest ``part, uri, docs, ids, start``.

    ``end_id`` follows each document.  A null text is empty.  Null ids come
    first; rows with equal ids follow each other in order of text.  ``start`` counts the ids
    in all files before.  The tokenizer must be a byte-level one.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as source:
        tokenizer_json = source.read()
    bits = max(1, int(max(len(_encoder(tokenizer_json).lengths) - 1, end_id)).bit_length())
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    manifest = saved(ordered.mapInArrow(_write(folder, tokenizer_json, end_id, bits),
                                        "part long, uri string, docs long, ids long"), "token-manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return manifest.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    for row in (r for batch in batches for r in batch.to_pylist()):
        file = TokenFile(row["uri"])
        low, docs = 0, len(file.doc_ids)
        while low < docs:
            high = max(low + 1, int(np.searchsorted(file.before, file.before[low] + most, side="right")) - 1)
            edges = file.before[low:high + 1]
            raw = file.read(int(edges[0]), int(edges[-1])).tobytes()
            cuts = pa.array(((edges - edges[0]) * 4).astype(np.int32))
            ids = pa.Array.from_buffers(pa.binary(), high - low, [None, cuts.buffers()[1], pa.py_buffer(raw)])
            yield pa.RecordBatch.from_arrays(
                [file.doc_ids.slice(low, high - low), pa.array(edges[:-1] + row["start"]), pa.array(np.diff(edges)), ids],
                names=["doc_id", "start", "n_tokens", "ids"])
            low = high


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files, one task
    per file; ``ids`` holds little-endian unsigned 32-bit integers."""
    files = max(1, manifest.count())
    return (manifest.repartitionByRange(files, "part")
            .mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary"))


def token_index(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as token files and list, from the files, where each
    document's ids stand and their CRC-32."""
    manifest = write_token_files(docs, run_dir(docs.sparkSession, "token-files"), tokenizer_file, end_id)
    return read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents with the byte-level vocabulary of 50,257 ids."""
    docs = read_table(spark, tables_dir, "documents")
    return token_index(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
