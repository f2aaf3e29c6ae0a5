"""Vectorised words, lines and shingles of Arrow text columns.

A word is a maximal run of bytes other than space and the controls 9 to 13.
Hashes are 64-bit polynomial sums over the UTF-8 bytes, so the hash of any
slice follows from two prefix sums and equal slices have equal hashes in every
process. All arrays cover one bounded piece of a batch (``pieces``), which
keeps memory small however large the batch is; a single text longer than the
bound is one piece by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_rng = np.random.Generator(np.random.PCG64(20240607))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_STEP = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@lru_cache(4)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power_table(n: int, base: int) -> np.ndarray:
    return _powers(max(PIECE_BYTES, 1 << (n - 1).bit_length() if n > 1 else 1), base)[:n]


def pieces(batch: pa.RecordBatch, column: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose texts together stay within ``limit`` bytes."""
    sizes = batch.column(column).cast(pa.large_string()).cast(pa.large_binary())
    length = np.diff(_offsets(sizes))
    first, held = 0, 0
    for i, n in enumerate(length.tolist()):
        if held and held + n > limit:
            yield batch.slice(first, i - first)
            first, held = i, 0
        held += n
    if batch.num_rows > first:
        yield batch.slice(first)


def _offsets(a: pa.Array) -> np.ndarray:
    return np.frombuffer(a.buffers()[1], np.int64)[a.offset:a.offset + len(a) + 1]


class Texts:
    """Byte-level view of a text column; nulls count as empty texts."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = column.cast(pa.large_string()).fill_null("")
        at = _offsets(column)
        buffer = column.buffers()[2]
        self.data = (np.frombuffer(buffer, np.uint8)[at[0]:at[-1]] if buffer is not None
                     else np.zeros(0, np.uint8))
        self.offsets = at - at[0]
        self.lower = lower
        solid = ~_SPACE[self.data]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        edge = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        begins[edge] = solid[edge]
        ends[edge - 1] = solid[edge - 1]
        self.solid = solid
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.first_word = np.searchsorted(self.starts, self.offsets)
        self._sums: np.ndarray | None = None

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first_word)

    def word_text(self) -> np.ndarray:
        """Number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.n_words)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(total[self.offsets])

    def slice_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each slice [start, end)."""
        if self._sums is None:
            table = _BYTE_LOWER if self.lower else _BYTE
            n = len(self.data)
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(table[self.data] * _power_table(n, _BASE), out=self._sums[1:])
        inverse = _power_table(len(self.data) + 1, _BASE_INVERSE)
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def word_hashes(self) -> np.ndarray:
        return self.slice_hashes(self.starts, self.ends)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; one value per full run."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n] * _STEP[0]
    for k in range(1, size):
        out = out + hashes[k:n + k] * _STEP[k]
    return mix(out)


def shingle_sets(texts: Texts, size: int = 5) -> list[np.ndarray]:
    """Sorted distinct word shingles of each text; a shorter text is one shingle, none is empty."""
    words = texts.word_hashes()
    runs = windows(words, size)
    out = []
    for a, b in zip(texts.first_word[:-1].tolist(), texts.first_word[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        else:
            out.append(windows(words[a:b], b - a) if b > a else runs[:0])
    return out
