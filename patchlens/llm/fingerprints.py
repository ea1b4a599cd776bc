"""Document fingerprints from content-defined chunks.

A gear hash over the last 16 bytes decides where a text is split, so a change
moves only the boundaries near it. Splitting is normalised: before a chunk has
its normal size a boundary needs more zero bits than after it, which keeps
chunk sizes close together. The fingerprint is the set of the chunks' digests
with their lengths; the share of the shorter text's length that lies in common
chunks measures containment.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patchlens.llm.text import SpanHashes, as_bytes, chunks, mixed

SMALLEST, NORMAL, LARGEST = 16, 48, 192
HARD_BITS, EASY_BITS = 8, 4

_GEAR = (mixed(np.arange(1000, 1256, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the 16-bit gear hash of the 16 bytes that end there (fewer at the start)."""
    h = _GEAR[data]
    for step in (1, 2, 4, 8):
        h[step:] += h[:-step] << np.uint16(step)  # the right side is evaluated before it is added
    return h


def boundaries(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks of the texts begin, and each text's first chunk (one more for the end)."""
    h = gear_hashes(data)
    hard = (np.flatnonzero(h < 1 << (16 - HARD_BITS)) + 1).tolist()
    easy = (np.flatnonzero(h < 1 << (16 - EASY_BITS)) + 1).tolist()
    hard.append(len(data) + LARGEST)
    easy.append(len(data) + LARGEST)
    starts, first, i, j = [], [0], 0, 0
    for at, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        while at < end:
            starts.append(at)
            i = bisect_left(hard, at + SMALLEST, i)
            cut = hard[i]
            if cut >= at + NORMAL:
                j = bisect_left(easy, at + NORMAL, j)
                cut = min(easy[j], at + LARGEST)
            at = min(cut, end)
        first.append(len(starts))
    return np.array(starts, np.int64), np.array(first, np.int64)


Chunks = dict[int, int]  # digest: length


def chunk_sets(texts: pa.Array) -> list[Chunks]:
    """Each text's distinct chunks; none for an empty or null text."""
    data, offsets = as_bytes(texts)
    starts, first = boundaries(data, offsets)
    ends = np.append(starts[1:], len(data))
    digests = (SpanHashes(data).of(starts, ends) >> np.uint64(8)).tolist()
    lengths = (ends - starts).tolist()
    return [dict(zip(digests[a:b], lengths[a:b])) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def containment(a: Chunks, b: Chunks) -> float:
    """Share of the smaller set's length that both have; two empty sets are alike, one is like nothing else."""
    smaller = min(sum(a.values()), sum(b.values()))
    if not smaller:
        return float(not a and not b)
    return sum(n for digest, n in a.items() if digest in b) / smaller


def written(own: Chunks) -> str:
    """Sixteen hex digits for each chunk: digest and length."""
    return "".join([f"{digest:014x}{n:02x}" for digest, n in own.items()])


def compare(rows: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprint `text` and measure how alike it is to the texts in other columns.

    `others` maps a column to the name of its likeness (0 to 1). All columns are
    kept but the texts named here; `<column>_fingerprint` is added for each of
    them. Whole texts count; null counts as empty.
    """
    named = [text, *others]
    kept = [c for c in rows.columns if c not in named]
    rows = rows.select(*kept, *named)
    schema = rows.select(*kept).schema
    for c in named:
        schema = schema.add(f"{c}_fingerprint", "string")
    for c in others.values():
        schema = schema.add(c, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                sets = {c: chunk_sets(part[c]) for c in named}
                yield pa.RecordBatch.from_arrays(
                    [part[c] for c in kept] + [pa.array(map(written, sets[c]), pa.string()) for c in named]
                    + [pa.array(map(containment, sets[text], sets[c]), pa.float64()) for c in others], schema.names)

    return rows.mapInArrow(run, schema)
