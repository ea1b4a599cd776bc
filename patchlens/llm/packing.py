"""Packing tokenised documents into fixed-length training sequences.

Documents are dealt at random into groups of a bounded number of tokens, and
each group is packed on its own by first-fit decreasing: pieces in order of
length go to the first sequence with enough room, which a tournament tree over
the remaining room finds in logarithmic time. Documents longer than a sequence
are cut first. What first-fit leaves open is then filled by cutting pieces of
the emptiest sequences, so a group ends with one partly filled sequence at most;
that one is split into sequences whose lengths are powers of two.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from patchlens.llm.text import chunks, mixed
from patchlens.llm.tokens import library_ids, tokenizer_path

Piece = tuple[int, int, int]  # item, start in the item, length

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items by bin; every size is between 1 and the capacity."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # a parent has the larger room of its two children
    bins: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, node = sizes[item], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(item)
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def fill_up(bins: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Fill open room with pieces cut from the emptiest bins; the last one left is split at powers of two."""
    used = [sum(length for _, _, length in b) for b in bins]
    order = sorted(range(len(bins)), key=lambda i: -used[i])
    to, source = 0, len(order) - 1
    while to < source:
        a, b = order[to], order[source]
        if used[a] == capacity:
            to += 1
        elif not bins[b]:
            source -= 1
        else:
            item, start, length = bins[b].pop()
            moved = min(length, capacity - used[a])
            bins[a].append((item, start, moved))
            if moved < length:
                bins[b].append((item, start + moved, length - moved))
            used[a] += moved
            used[b] -= moved
    done = [bins[i] for i in order if used[i] == capacity]
    for i in order:
        if 0 < used[i] < capacity:
            done += split_at_powers(bins[i], used[i])
    return done


def split_at_powers(pieces: list[Piece], total: int) -> list[list[Piece]]:
    """Deal one bin's pieces into bins whose sizes are the powers of two that make up the total."""
    bins, pieces = [], pieces[::-1]
    for bit in reversed(range(total.bit_length())):
        room, own = total & (1 << bit), []
        while room:
            item, start, length = pieces.pop()
            taken = min(room, length)
            own.append((item, start, taken))
            if taken < length:
                pieces.append((item, start + taken, length - taken))
            room -= taken
        if own:
            bins.append(own)
    return bins


def pack(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, capacity: int = 4096,
         group_tokens: int = 1 << 22) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens.

    A document is its text's ids followed by `end_id`; a null text counts as
    empty. Returns one row per piece: `doc_id`, `start` (the document's ids
    before it), `length`, `doc_tokens`, `sequence_id`, `offset` in the sequence,
    and `ids` (little-endian 32-bit). Every id of every row lies in exactly one
    piece; repeated rows are packed as often as they occur, null ids kept.
    """
    path = tokenizer_path(tokenizer)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for part in chunks(batch, limit=8 << 20):
                ids, first = library_ids(path)(part.column(1))
                rows, starts, totals, own, copies = [], [], [], [], []
                for row, (doc, a, b) in enumerate(zip(part.column(0).to_pylist(), first[:-1].tolist(), first[1:].tolist())):
                    whole = np.append(ids[a:b], np.uint32(end_id)).tobytes()
                    copies += [seen[doc]] * -(-(len(whole) // 4) // capacity)
                    seen[doc] += 1
                    for at in range(0, len(whole), 4 * capacity):
                        rows.append(row)
                        starts.append(at // 4)
                        totals.append(len(whole) // 4)
                        own.append(whole[at:at + 4 * capacity])
                docs_of = part.column(0).take(pa.array(rows, pa.int64()))
                key = mixed(mixed(pc.fill_null(docs_of, -1).to_numpy(zero_copy_only=False).view(np.uint64))
                            + np.array(copies, np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.array(starts, np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), docs_of, pa.array(starts, pa.int64()),
                                                  pa.array(totals, pa.int64()), pa.array(own, pa.binary())],
                                                 ["deal", "doc_id", "start", "doc_tokens", "ids"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for group in _groups(batches, 4 * group_tokens):
            sizes = (pc.binary_length(group["ids"]).to_numpy() // 4).tolist()
            bins = fill_up([[(i, 0, sizes[i]) for i in b] for b in first_fit_decreasing(sizes, capacity)], capacity)
            ids = group["ids"].to_pylist()
            items, starts, lengths, sequences, offsets = [], [], [], [], []
            for own in bins:
                offset = 0
                for item, start, length in own:
                    items.append(item)
                    starts.append(start)
                    lengths.append(length)
                    sequences.append(number)
                    offsets.append(offset)
                    offset += length
                number += 1
            at = pa.array(items, pa.int64())
            cut = [ids[i][4 * s:4 * (s + n)] for i, s, n in zip(items, starts, lengths)]
            yield from pa.table({
                "doc_id": group["doc_id"].take(at), "start": pc.add(group["start"].take(at), pa.array(starts, pa.int64())),
                "length": pa.array(lengths, pa.int64()), "doc_tokens": group["doc_tokens"].take(at),
                "sequence_id": pa.array(sequences, pa.int64()), "offset": pa.array(offsets, pa.int64()),
                "ids": pa.array(cut, pa.binary()),
            }).combine_chunks().to_batches(10_000)

    pieces = docs.select("doc_id", "text").mapInArrow(
        tokenise, "deal long, doc_id long, start long, doc_tokens long, ids binary")
    # Sorting fixes each group's members, so a task that runs again packs the same sequences.
    dealt = pieces.repartition("deal").sortWithinPartitions("deal", "doc_id", "start")
    return dealt.mapInArrow(fill, PIECES)


def _groups(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Consecutive rows with about `limit` bytes of ids."""
    held, size = [], 0
    for batch in batches:
        for part in chunks(batch, "ids", limit):
            held.append(part)
            size += pc.sum(pc.binary_length(part["ids"])).as_py()
            if size >= limit:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
