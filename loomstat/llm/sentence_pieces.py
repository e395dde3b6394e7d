"""SentencePiece ids of documents, and their texts again, in vectorised merge rounds.

Merging never joins characters across a space before a word, so texts are cut
there and each distinct word is encoded once per few megabytes of text.  All
words lie in one flat array of symbols.  In each round every word merges the
pair that its vocabulary ranks first, at all places from left to right at once;
words without such a pair leave the array, until none is left.

The vocabulary must be a SentencePiece BPE model with byte fallback and without
text normalisation other than the space put before each text.
"""

from __future__ import annotations

import codecs
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.words import Words, text_slices
from loomstat.session import ship_package
from loomstat.sources.tables import read_table

SPACE = "▁"
NONE = np.iinfo(np.int32).max
SLOT_BITS = 18
SLICE_BYTES = 2 << 20
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


def _slot(keys: np.ndarray) -> np.ndarray:
    return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def gather(pool: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``pool[at[k]:at[k] + size[k]]`` of all k, one after the other."""
    stops = np.cumsum(size)
    return pool[np.arange(stops[-1] if len(stops) else 0) + np.repeat(at - stops + size, size)]


def _replaced(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _replaced)


class PieceModel:
    """A vocabulary as arrays: the symbol of each character, and for each pair
    of symbols what it merges to and how soon."""

    def __init__(self, model: bytes):
        from sentencepiece.sentencepiece_model_pb2 import ModelProto
        proto = ModelProto.FromString(model)
        rules, kinds = proto.normalizer_spec, {p.type for p in proto.pieces}
        normal = {p.piece: k for k, p in enumerate(proto.pieces) if p.type == _NORMAL}
        if (proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or kinds - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix):
            raise ValueError("needs a BPE model with byte fallback, a space before each text and no other normalisation")
        if any(SPACE in piece.lstrip(SPACE) for piece in normal):
            raise ValueError("needs a vocabulary without spaces inside or after words")
        self.bytes_at = {int(p.piece[1:-1], 16): k for k, p in enumerate(proto.pieces) if p.type == _BYTE}
        self._runs(proto, normal)
        self._pairs(proto, normal)
        self._texts(proto)

    def _runs(self, proto, normal: dict[str, int]) -> None:
        """Pieces of spaces alone share one score below all others, so they merge
        last and from the left: a run falls into longest pieces and a rest."""
        runs = {len(piece): k for piece, k in normal.items() if not piece.strip(SPACE)}
        scores = {proto.pieces[k].score for n, k in runs.items() if n > 1}
        others = [proto.pieces[k].score for piece, k in normal.items() if len(piece) > 1 and piece.strip(SPACE)]
        most = max(runs)

        def pieces(length: int) -> list[int]:
            parts = [1] * length
            while joins := [k for k in range(len(parts) - 1) if parts[k] + parts[k + 1] in runs]:
                parts[joins[0]:joins[0] + 2] = [parts[joins[0]] + parts[joins[0] + 1]]
            return parts

        if (len(scores) > 1 or scores and min(others) <= min(scores) or any(p.startswith(2 * SPACE) and p.strip(SPACE) for p in normal)
                or any(pieces(most + n) != [most, *pieces(n)] for n in range(most + 2))):
            raise ValueError("needs pieces of spaces that merge last and from the left")
        self.space = normal[SPACE]
        #: piece that begins at a place of a run, by the run's length; 0 where none does
        self.run_ids = np.zeros((most + 1, most), dtype=np.int64)
        for length in range(1, most + 1):
            parts = pieces(length)
            self.run_ids[length, np.cumsum(parts) - parts] = [runs[n] for n in parts]

    def _pairs(self, proto, normal: dict[str, int]) -> None:
        # characters that only occur inside pieces get symbols after all ids
        letters = sorted({c for piece in normal for c in piece} - set(normal))
        symbols = normal | {c: len(proto.pieces) + k for k, c in enumerate(letters)}
        self.letters = letters
        self.symbol_of = np.full(0x110000, -1, dtype=np.int64)
        for text, symbol in symbols.items():
            if len(text) == 1:
                self.symbol_of[ord(text)] = symbol
        self.symbol_of[ord(" ")] = self.space
        self.width = len(proto.pieces) + len(letters)
        place = {score: rank for rank, score in enumerate(sorted({p.score for p in proto.pieces}, reverse=True))}
        pairs = [(symbols[piece[:k]] * self.width + symbols[piece[k:]], place[proto.pieces[at].score], at)
                 for piece, at in normal.items() if piece.strip(SPACE)
                 for k in range(1, len(piece)) if piece[:k] in symbols and piece[k:] in symbols]
        self._index(np.array(pairs, dtype=np.int64).reshape(-1, 3))
        joints = np.unique([ord(a) << 21 | ord(b) for piece in normal for a, b in zip(piece, piece[1:])])
        self.joints = joints.astype(np.int64)

    def _index(self, pairs: np.ndarray) -> None:
        """Pairs in a hash table of slots; ``layers[n]`` holds those that found n slots taken."""
        self.layers = []
        while len(pairs):
            keys = np.full(1 << SLOT_BITS, -1)
            ranks, merged = np.full(len(keys), NONE), np.zeros(len(keys), dtype=np.int64)
            _, first = np.unique(_slot(pairs[:, 0]), return_index=True)
            own = pairs[first]
            at = _slot(own[:, 0])
            keys[at], ranks[at], merged[at] = own.T
            self.layers.append((keys, ranks, merged))
            pairs = np.delete(pairs, first, axis=0)

    def _texts(self, proto) -> None:
        self.surfaces = [{_UNKNOWN: proto.trainer_spec.unk_surface.encode(), _CONTROL: b"", _BYTE: b""}.get(
            p.type, p.piece.replace(SPACE, " ").encode()) for p in proto.pieces]
        for value, at in self.bytes_at.items():
            self.surfaces[at] = bytes([value])
        self.sizes = np.array([len(s) for s in self.surfaces], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.pool = np.frombuffer(b"".join(self.surfaces), np.uint8)
        self.silent = np.array([p.type == _CONTROL for p in proto.pieces])
        self.spaced = np.array([p.type == _NORMAL and p.piece.startswith(SPACE) for p in proto.pieces])

    def pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of pairs; ``NONE`` where a pair never merges."""
        keys = np.where((left < 0) | (right < 0), -2, left * self.width + right)
        slot = _slot(keys)
        rank, merged = np.full(len(keys), NONE), np.zeros(len(keys), dtype=np.int64)
        for held, ranks, symbols in self.layers:
            hit = np.flatnonzero(held[slot] == keys)
            rank[hit], merged[hit] = ranks[slot[hit]], symbols[slot[hit]]
        return rank, merged

    def merge(self, chars: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of words after all merges, and the word of each.

        ``chars`` holds code points, ``word`` ascending word numbers.  A
        character outside the vocabulary stays as ``-1 - code point``.
        """
        symbols = self.symbol_of[chars]
        symbols[symbols < 0] = -1 - chars[symbols < 0].astype(np.int64)
        place = np.arange(len(chars))
        # no piece spans two characters that never stand side by side in one
        joint = (np.where(chars[:-1] == 0x20, ord(SPACE), chars[:-1]).astype(np.int64) << 21) | chars[1:]
        near = (self.joints[np.minimum(np.searchsorted(self.joints, joint), len(self.joints) - 1)] == joint) & (word[1:] == word[:-1])
        group = np.cumsum(np.concatenate(([True], ~near)))[:len(chars)]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank, merged = self._next(symbols, group)
        while len(symbols):
            first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
            sizes = np.diff(np.append(first, len(group)))
            least = np.repeat(np.minimum.reduceat(rank, first), sizes)
            over = least == NONE
            if over.mean() > 0.25:  # compacting at each finished word would copy more than it saves
                done.append((place[over], symbols[over]))
                symbols, place, group, rank, merged, least = (x[~over] for x in (symbols, place, group, rank, merged, least))
                if not len(symbols):
                    break
            at = self._leftmost(symbols, group, rank, merged, least)
            symbols[at] = merged[at]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))  # places after compaction: one symbol fewer per merge before
            symbols, place, group, rank, merged = (x[keep] for x in (symbols, place, group, rank, merged))
            touched = np.zeros(len(symbols), dtype=bool)
            touched[at] = touched[np.maximum(at - 1, 0)] = True
            changed = np.flatnonzero(touched)
            rank[changed], merged[changed] = self._next(symbols, group, changed)
        if not done:
            return symbols, word[place]
        place, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place)
        return self._spaces(symbols[order], word[place[order]])

    def _next(self, symbols: np.ndarray, group: np.ndarray, at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each symbol with the one after it in its word."""
        at = np.arange(len(symbols)) if at is None else at
        after = np.minimum(at + 1, len(symbols) - 1)
        rank, merged = self.pair(symbols[at], symbols[after])
        rank[(after == at) | (group[after] != group[at])] = NONE
        return rank, merged

    def _leftmost(self, symbols, group, rank, merged, least) -> np.ndarray:
        """Where pairs of least rank merge now: from the left, without overlap.

        A merge may open a pair that ranks no later than the one just merged.
        Such a pair comes before what lies to the right, so the rest of that
        word waits for the next round.
        """
        at = np.flatnonzero((rank == least) & (rank < NONE))
        if not len(at):
            return at
        begins = np.concatenate(([True], np.diff(at) > 1))
        run = np.flatnonzero(begins)
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
        new, own = merged[at], group[at]
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbols) - 1)
        joined = np.concatenate(([False], np.diff(at) == 2))  # the symbol before is itself just merged
        left = np.where(joined, np.concatenate(([0], new[:-1])), symbols[before])
        opened = np.minimum(np.where((at > 0) & (group[before] == own), self.pair(left, new)[0], NONE),
                            np.where((at + 2 < len(symbols)) & (group[after] == own), self.pair(new, symbols[after])[0], NONE))
        early = np.flatnonzero(opened <= rank[at])
        if not len(early):
            return at
        words, first = np.unique(own[early], return_index=True)
        stop = np.full(len(at), len(at))
        where = np.minimum(np.searchsorted(words, own), len(words) - 1)
        hit = words[where] == own
        stop[hit] = early[first[where[hit]]]
        return at[np.arange(len(at)) <= stop]

    def _spaces(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of single spaces as pieces of several spaces."""
        single, most = symbols == self.space, self.run_ids.shape[1]
        if not (single[1:] & single[:-1]).any():
            return symbols, word
        run = np.flatnonzero(np.concatenate(([True], ~(single[1:] & single[:-1] & (word[1:] == word[:-1])))))
        sizes = np.diff(np.append(run, len(symbols)))
        inside = np.arange(len(symbols)) - np.repeat(run, sizes)
        length = np.minimum(np.repeat(sizes, sizes) - inside // most * most, most)
        out = np.where(single, self.run_ids[length, inside % most], symbols)
        keep = ~single | (out > 0)
        return out[keep], word[keep]

    def ids(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vocabulary ids of merged symbols; characters without one become bytes."""
        odd = np.flatnonzero((symbols < 0) | (symbols >= len(self.surfaces)))
        if not len(odd):
            return symbols, word
        raw = [(chr(-1 - s) if s < 0 else self.letters[s - len(self.surfaces)]).encode() for s in symbols[odd].tolist()]
        sizes = np.ones(len(symbols), dtype=np.int64)
        sizes[odd] = [len(r) for r in raw]
        out = np.repeat(symbols, sizes)
        out[np.repeat(np.isin(np.arange(len(symbols)), odd), sizes)] = [self.bytes_at[b] for r in raw for b in r]
        return out, np.repeat(word, sizes)

    def encode(self, column: pa.Array) -> pa.Array:
        """The ids of every text, as lists; a null text is empty and has none."""
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 0x20)
        offsets = offsets + np.concatenate(([0], np.cumsum(filled)))
        # a space that follows a space, or a last byte of the space symbol, isn't a word's first
        cut = np.concatenate(([True], (data[1:] == 0x20) & (data[:-1] != 0x20) & (data[:-1] != 0x81)))[:len(data)]
        cut[offsets[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        if not len(starts):
            return pa.array([[]] * len(column), pa.list_(pa.int32()))
        ends = np.append(starts[1:], len(data))
        _, one, back = np.unique(Words(data, starts, ends, offsets).hashes(), return_index=True, return_inverse=True)
        sizes = ends[one] - starts[one]
        text = gather(data, starts[one], sizes)
        chars = np.frombuffer(text.tobytes().decode().encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(one)), sizes)[(text & 0xC0) != 0x80]
        ids, word = self.ids(*self.merge(chars, word))
        n = np.bincount(word, minlength=len(one))
        total = np.concatenate(([0], np.cumsum(n[back])))
        lists = total[np.searchsorted(starts, offsets)]
        return pa.ListArray.from_arrays(pa.array(lists.astype(np.int32)), pa.array(gather(ids, (np.cumsum(n) - n)[back], n[back]).astype(np.int32)))

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of every list of ids; a null list has none.  Bytes that form
        no character become U+FFFD each."""
        edges = np.concatenate(([0], np.cumsum(np.asarray(lists.value_lengths().fill_null(0))))).astype(np.int64)
        ids = np.asarray(lists.flatten(), dtype=np.int64)
        size = self.sizes[ids]
        at = self.starts[ids]
        # the first piece that is heard loses the space put before the text
        heard = np.flatnonzero(~self.silent[ids])
        first = heard[np.minimum(np.searchsorted(heard, edges[:-1]), len(heard) - 1)] if len(heard) else edges[:-1][:0]
        if len(heard):
            first = np.unique(first[(first >= edges[:-1]) & (first < edges[1:])])
            first = first[self.spaced[ids[first]]]
            at[first], size[first] = at[first] + 1, size[first] - 1
        data = gather(self.pool, at, size).tobytes()
        cuts = np.concatenate(([0], np.cumsum(size)))[edges]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace-each-byte") for t in texts.to_pylist()], pa.string())


@functools.lru_cache(maxsize=2)
def _model(model: bytes) -> PieceModel:
    return PieceModel(model)


def _encoded(model: bytes, decoded: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch.column(1), SLICE_BYTES):
                ids = _model(model).encode(batch.column(1).slice(low, high - low))
                columns = [batch.column(0).slice(low, high - low), ids, *([_model(model).decode(ids)] if decoded else [])]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "ids", "text"][:len(columns)])
    return encode


def _decoded(model: bytes):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _model(model).decode(batch.column(1))], names=["id", "ids", "text"])
    return decode


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``id, ids`` of every row of ``docs``: the ids of its whole text, without
    begin or end ids.  With ``decoded``, also the ``text`` that these ids stand for.

    A null text is empty; an empty text has no ids.  Null ids and repeated rows
    stay as they are.  Other columns of ``docs`` take no part, whatever their names.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_encoded(_read(model_file), decoded), f"id {kind}, ids array<int>" + ", text string" * decoded)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``id, ids, text``: rows of :func:`encode_pieces` with the text that their ids stand for."""
    ship_package(encoded.sparkSession)
    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "ids").mapInArrow(_decoded(_read(model_file)), f"id {kind}, ids array<int>, text string")


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and a digest of
    the text decoded from them, to compare tokenizer versions across runs."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = encode_pieces(read_table(spark, tables_dir, "documents"), model_file, decoded=True)
    return decoded.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
