"""Vectorised word splitting and Rabin-Karp hashing of whole Arrow text columns.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  These are single bytes in UTF-8,
so words are found on the raw column buffer without decoding it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def _tables() -> tuple[np.ndarray, np.ndarray]:
    values = np.random.default_rng(20250602).integers(1, 1 << 63, 256, dtype=np.uint64)
    lowered = values.copy()
    lowered[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values, lowered


BYTE_VALUES, BYTE_VALUES_LOWER = _tables()
#: Bytes of text hashed at once; only a longer word takes more.
HASHED_BYTES = (1 << 18) - 1
IS_WORD = np.ones(256, dtype=bool)
IS_WORD[list(SPACES)] = False
_POWERS = np.ones(1, dtype=np.uint64)
_INVERSE_POWERS = np.ones(1, dtype=np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    global _POWERS, _INVERSE_POWERS
    if len(_POWERS) < n:
        size = 1 << int(n - 1).bit_length()
        for name, base in (("_POWERS", _BASE), ("_INVERSE_POWERS", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base & _MASK, dtype=np.uint64)
            table[0] = 1
            globals()[name] = np.multiply.accumulate(table)
    return _POWERS[:n], _INVERSE_POWERS[:n]


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a column of texts.

    ``data`` holds the UTF-8 bytes of all texts; word ``i`` is
    ``data[starts[i]:ends[i]]``; text ``t`` owns words ``first[t]`` up to
    ``first[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """One 64-bit Rabin-Karp hash per word; ``lower`` folds A-Z to a-z first."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        values, out, low = BYTE_VALUES_LOWER if lower else BYTE_VALUES, np.empty(len(self.starts), dtype=np.uint64), 0
        while low < len(out):  # a stretch of words at a time, as sums over bytes take many times the size of the text
            begin = self.starts[low]
            high = max(low + 1, int(np.searchsorted(self.ends, begin + HASHED_BYTES, side="right")))
            starts, ends = self.starts[low:high] - begin, self.ends[low:high] - begin
            powers, inverse = _powers(int(ends[-1]) + 1)
            sums = np.zeros(len(powers), dtype=np.uint64)
            np.cumsum(values[self.data[begin:begin + ends[-1]]] * powers[:-1], out=sums[1:])
            out[low:high] = (sums[ends] - sums[starts]) * inverse[starts]
            low = high
        return mix64(out)


def split_words(column: pa.Array, is_word: np.ndarray = IS_WORD) -> Words:
    """Words of every whole text of ``column``; a null text has none.
    ``is_word`` tells for each byte whether it belongs to words."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[low:high] if raw is not None and high > low else np.zeros(0, np.uint8)
    inside = is_word[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets - low] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (edge[:-1] | ~before))
    ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets - low))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``size`` consecutive word hashes; runs
    that cross from one text into the next are the caller's to discard."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_BASE)
        out += words[k:k + n]
    return mix64(out)


def text_slices(column: pa.Array, max_bytes: int = 4 << 20) -> list[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text each, so that working arrays
    stay small; a longer text forms a range of its own and stays whole."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
    ranges, start, held = [], 0, 0
    for row, size in enumerate(sizes.tolist()):
        if row > start and held + size > max_bytes:
            ranges.append((start, row))
            start, held = row, 0
        held += size
    if start < len(sizes):
        ranges.append((start, len(sizes)))
    return ranges
