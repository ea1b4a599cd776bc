"""Vectorised work on the UTF-8 bytes of many texts at once, for use inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def filled(texts: pa.Array) -> pa.Array:
    """The texts with null read as empty."""
    return pc.fill_null(texts, "")


def chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch holding about `limit` text bytes; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and the offsets at which each begins (one more for the end)."""
    array = filled(texts).cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset:array.offset + len(array) + 1]
    if data is None or not len(array):
        return np.empty(0, np.uint8), np.zeros(len(array) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        p = np.full(n, base, np.uint64)
        p[0] = 1
        return np.multiply.accumulate(p)
    return of(_BASE), of(_INVERSE)


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


class SpanHashes:
    """64-bit hashes of any spans of a byte array, from one running polynomial sum."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(20, int(len(data) + 1).bit_length())
        self._power, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * self._power[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def sliding(self, length: int) -> np.ndarray:
        """The hash of every span of `length` bytes, by start."""
        n = max(0, len(self._sums) - length)
        return mixed((self._sums[length:] - self._sums[:n]) * self._inverse[:n]) if n else np.empty(0, np.uint64)


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space, A-Z lower-cased), and each text's first word."""
    solid = np.zeros(len(data) + 1, bool)
    solid[:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], solid[:-1]])
    starts = np.flatnonzero(solid & (~before | edge))
    ends = np.flatnonzero(before & (~solid | edge))
    return SpanHashes(_LOWER[data]).of(starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its `size`-word shingles.

    A text with fewer words gives its whole word sequence as one shingle; one
    without words gives none.
    """
    words, first = word_hashes(*as_bytes(texts))
    grams = _sequences(words, size)
    found = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            found.append(np.unique(grams[a:b - size + 1]))
        else:
            found.append(_sequences(words[a:b], b - a) if b > a else words[:0])
    return found


def _sequences(words: np.ndarray, size: int) -> np.ndarray:
    n = max(0, len(words) - size + 1)
    h = np.full(n, size, np.uint64)
    for i in range(size):
        h = h * np.uint64(_BASE) + words[i:i + n]
    return mixed(h)
