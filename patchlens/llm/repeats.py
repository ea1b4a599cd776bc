"""Removing long passages that an earlier document has too, exactly, with a logarithmic family of suffix arrays.

Two passages of `length` bytes are equal only if the least-hashed 16-byte string
inside each, its anchor, is. So a text is described by its runs: stretches of
passages that share an anchor, a few for every hundred bytes. Runs travel to
where their anchor is compared:

1. A run that an earlier document has unchanged is removed at once. Most
   repeated text ends here, much of it before any data moves.
2. Where documents share an anchor but not the run (at the edges of repeated
   text), the runs' bytes go through suffix arrays. Documents come in batches by
   id; each batch gets a suffix array, is merge-scanned against the levels that
   hold all earlier ones, and becomes a level itself. Levels of similar size
   merge, so their number stays logarithmic. An anchor with very many passages
   would fill one task; they travel in short stretches, dealt by bytes that all
   passages of a stretch share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchlens.llm.tables import stored
from patchlens.llm.text import SpanHashes, as_bytes, chunks, mixed

ANCHOR = 16
LONGEST_RUN = 256
KEY_BYTES = 50
GATHERED_BYTES = 6 << 20  # text that one task describes before it sends runs on
CROWDED = 1 << 18  # passages on one anchor, from which on they are dealt over all tasks
SENT_BYTES = 4 << 20
WINDOW_BYTES = 1 << 20

RUN = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("version", "<i8"), ("start", "<i8"), ("count", "<i8")])


def _least(h: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbours."""
    size = 1
    while 2 * size <= width:
        h = np.minimum(h[:-size], h[size:])
        size *= 2
    return np.minimum(h[:len(h) - (width - size)], h[width - size:]) if size < width else h


def runs_of(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, versions: np.ndarray, length: int) -> np.ndarray:
    """All runs of some texts: anchor, hash of the run's bytes, document and version, first passage and number of passages."""
    if len(data) < length:
        return np.empty(0, RUN)
    hashes = SpanHashes(data)
    anchors = _least(hashes.sliding(ANCHOR), length - ANCHOR + 1)
    at = np.arange(len(anchors))
    owner = np.searchsorted(offsets, at, "right") - 1
    inside = at + length <= offsets[owner + 1]
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
    begun = np.maximum.accumulate(np.where(new, at, 0))
    starts = np.flatnonzero(new | ((at - begun) % LONGEST_RUN == 0))
    ends = np.append(starts[1:], len(anchors))
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    runs = np.empty(len(starts), RUN)
    runs["anchor"], runs["content"] = anchors[starts], hashes.of(starts, ends - 1 + length)
    runs["doc"], runs["version"] = ids[owner[starts]], versions[owner[starts]]
    runs["start"], runs["count"] = starts - offsets[owner[starts]], ends - starts
    return runs


def windows_of(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, versions: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """`runs_of` with bounded memory: a text beyond WINDOW_BYTES is described in windows that overlap by one byte less than a passage."""
    if len(data) <= 2 * WINDOW_BYTES or len(ids) > 1:
        yield runs_of(data, offsets, ids, versions, length)
        return
    for start in range(0, len(data), WINDOW_BYTES):
        part = data[start:start + WINDOW_BYTES + length - 1]
        runs = runs_of(part, np.array([0, len(part)]), ids, versions, length)
        runs["start"] += start
        yield runs


def split_repeated(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs that no earlier document has unchanged, by anchor and content, and those that one has."""
    runs = runs[np.lexsort((runs["start"], runs["doc"], runs["content"], runs["anchor"]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs["anchor"][1:] != runs["anchor"][:-1]) | (runs["content"][1:] != runs["content"][:-1])
    earliest = runs["doc"][np.maximum.accumulate(np.where(new, np.arange(len(runs)), 0))] if len(runs) else runs["doc"]
    repeated = runs["doc"] > earliest
    return runs[~repeated], runs[repeated]


def _packed(runs: np.ndarray) -> bytes:
    """Runs in few bytes: anchor and document ascending as differences, each byte place on its own, compressed."""
    runs = runs[np.lexsort((runs["start"], runs["doc"]))]
    doc, start = np.diff(runs["doc"], prepend=0), runs["start"].copy()
    start[1:] -= np.where(doc[1:] == 0, runs["start"][:-1], 0)
    small = np.stack([doc, start, runs["count"], runs["version"]]).astype("<i8").view(np.uint8).reshape(4, len(runs), 8).transpose(0, 2, 1)
    whole = runs["anchor"].tobytes() + runs["content"].tobytes() + small.tobytes()
    return len(runs).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(whole, asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    whole = np.frombuffer(pa.Codec("zstd").decompress(data[8:], 48 * n, asbytes=True), np.uint8)
    runs = np.empty(n, RUN)
    runs["anchor"], runs["content"] = whole[:8 * n].view("<u8"), whole[8 * n:16 * n].view("<u8")
    doc, start, runs["count"], runs["version"] = np.ascontiguousarray(
        whole[16 * n:].reshape(4, 8, n).transpose(0, 2, 1)).view("<i8")[..., 0]
    runs["doc"] = np.cumsum(doc)
    sums, new = np.cumsum(start), (doc != 0) | (np.arange(n) == 0)
    runs["start"] = sums - (sums - start)[np.maximum.accumulate(np.where(new, np.arange(n), 0))] if n else start
    return runs


def shared_stretches(data: np.ndarray, anchor: int, length: int) -> Iterator[tuple[int, int, int]]:
    """Cut the bytes of one run into stretches of neighbouring passages: a hash to deal each by, its first byte and its end.

    A stretch is laid out from its passages' first anchor, and the hash is that
    of the bytes that all its passages share. So equal passages have equal
    hashes, whatever surrounds them.
    """
    size = max(1, length // 4)
    hashes = SpanHashes(data)
    at = np.arange(len(data) - length + 1)
    anchors = np.flatnonzero(hashes.sliding(ANCHOR) == np.int64(anchor).view(np.uint64))
    first = anchors[np.searchsorted(anchors, at)]
    core = first - (first - at) // size * size  # where the shared bytes begin
    starts = np.flatnonzero(np.append(True, (np.diff(core) != 0) | (np.diff(first) != 0)))
    ends = np.append(starts[1:], len(at)) - 1 + length
    to = hashes.of(core[starts], core[starts] + length - size + 1).view(np.int64)
    yield from zip(to.tolist(), starts.tolist(), ends.tolist())


def suffix_keys(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The `length` bytes from each start, as sortable strings of at most KEY_BYTES.

    A longer suffix is its first bytes and a 64-bit hash of the others, so an
    index takes the same memory for any length.
    """
    shown = length if length <= KEY_BYTES else KEY_BYTES - 8
    keys = np.lib.stride_tricks.sliding_window_view(data, shown)[starts]
    if shown < length:
        rest = SpanHashes(data).of(starts + shown, starts + length)
        keys = np.concatenate([keys, rest[:, None].view(np.uint8)], axis=1)
    return np.ascontiguousarray(keys).view(f"S{keys.shape[1]}")[:, 0]


class SuffixLevels:
    """Sorted suffixes of all documents so far, each with the first document that has it."""

    def __init__(self):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, suffixes: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Take in a batch, none of whose documents comes before earlier ones; tell which suffixes an earlier document has."""
        order = np.lexsort((docs, suffixes))
        ranked = suffixes[order]
        new = np.ones(len(ranked), bool)
        new[1:] = ranked[1:] != ranked[:-1]
        array, first = ranked[new], docs[order][new]
        known = np.zeros(len(array), bool)
        for level, owners in self._levels:
            at = np.minimum(np.searchsorted(level, array), len(level) - 1)
            same = level[at] == array
            first = np.where(same, np.minimum(first, owners[at]), first)
            known |= same
        earlier = np.empty(len(suffixes), bool)
        earlier[order] = first[np.cumsum(new) - 1] < docs[order]
        if not known.all():
            self._levels.append((array[~known], first[~known]))
        while len(self._levels) > 1 and 2 * len(self._levels[-1][0]) > len(self._levels[-2][0]):
            (a, x), (b, y) = self._levels.pop(), self._levels.pop()
            at = np.searchsorted(b, a)
            self._levels.append((np.insert(b, at, a), np.insert(y, at, x)))
        return earlier


SPAN = "doc_id long, _version long, start long, stop long"


def _with_versions(docs: DataFrame) -> DataFrame:
    """Add `_version`, which tells apart the texts of an id that stands on several; 0 for all other rows."""
    texts = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("_hash"))
    several = texts.groupBy("doc_id").agg(F.min("_hash").alias("a"), F.max("_hash").alias("b")).where("a <> b").select("doc_id")
    versions = stored(texts.join(several, "doc_id", "left_semi").distinct()
                      .withColumn("_version", F.monotonically_increasing_id() + 1), "text-versions")
    return (docs.withColumn("_hash", F.xxhash64("text")).join(versions, ["doc_id", "_hash"], "left")
            .select(*docs.columns, F.coalesce("_version", F.lit(0).cast("long")).alias("_version")))


def _repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Byte spans (`doc_id`, `_version`, `start`, `stop`) covered by passages that an earlier document has; they may overlap."""
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in chunks(batch):
                data, offsets = as_bytes(part["text"])
                for runs in windows_of(data, offsets, part["doc_id"].to_numpy(), part["_version"].to_numpy(), length):
                    held.append(runs)
                    size += min(len(data), WINDOW_BYTES)
                    if size >= GATHERED_BYTES:
                        yield from send(np.concatenate(held))
                        held, size = [], 0
        if held:
            yield from send(np.concatenate(held))

    def send(runs: np.ndarray) -> Iterator[pa.RecordBatch]:
        first, repeated = split_repeated(runs)
        to = first["anchor"] % np.uint64(parts)
        order = np.argsort(to, kind="stable")
        cuts = np.searchsorted(to[order], np.arange(parts + 1))
        rows = [(i, _packed(first[order[a:b]]), False) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        if len(repeated):
            rows.append((int(repeated["anchor"][0] % np.uint64(parts)), _packed(repeated), True))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)] if rows else
                                         [pa.array([], t) for t in (pa.int64(), pa.binary(), pa.bool_())], ["part", "runs", "repeated"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []
        for batch in batches:
            for own, runs, repeated in zip(*(c.to_pylist() for c in batch.columns)):
                if repeated:
                    yield spans(_unpacked(runs), False)
                    continue
                if own != part and held:
                    yield from compare(np.concatenate(held))
                    held = []
                part = own
                held.append(_unpacked(runs))
        if held:
            yield from compare(np.concatenate(held))

    def compare(runs: np.ndarray) -> Iterator[pa.RecordBatch]:
        first, repeated = split_repeated(runs)
        yield spans(repeated, False)
        # Unlike runs on one anchor, of different documents: their passages must be compared one by one.
        new = np.ones(len(first), bool)
        new[1:] = first["anchor"][1:] != first["anchor"][:-1]
        starts = np.flatnonzero(new)
        if len(starts):
            several = np.minimum.reduceat(first["doc"], starts) < np.maximum.reduceat(first["doc"], starts)
            yield spans(first[np.repeat(several, np.diff(np.append(starts, len(first))))], True)

    def spans(runs: np.ndarray, open_: bool) -> pa.RecordBatch:
        anchor = pa.array(runs["anchor"].view(np.int64)) if open_ else pa.nulls(len(runs), pa.int64())
        return pa.RecordBatch.from_arrays([*(pa.array(runs[c]) for c in ("doc", "version", "start")), pa.array(
            runs["start"] + runs["count"] - 1 + length), anchor], ["doc_id", "_version", "start", "stop", "anchor"])

    found = stored(docs.where("doc_id is not null and text is not null").select("doc_id", "_version", "text")
                   .mapInArrow(describe, "part long, runs binary, repeated boolean")
                   .repartition("part").sortWithinPartitions("part").mapInArrow(settle, SPAN + ", anchor long"), "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.filter(batch["_open"].is_valid())):
                rows, size = [], 0
                for row in stretches(part):
                    rows.append(row)
                    size += len(row[-1])
                    if size >= SENT_BYTES:
                        yield sent(rows)
                        rows, size = [], 0
                yield sent(rows)

    def stretches(part: pa.RecordBatch) -> Iterator[tuple]:
        texts = part["text"].cast(pa.binary()).to_pylist()
        for doc, version, text, own in zip(part["doc_id"].to_pylist(), part["_version"].to_pylist(), texts, part["_open"].to_pylist()):
            for run in own if text else ():
                start, stop = run["start"], run["stop"]
                if not run["crowded"]:
                    yield run["anchor"], doc, version, start, text[start:stop]
                    continue
                for to, a, b in shared_stretches(np.frombuffer(text, np.uint8)[start:stop], run["anchor"], length):
                    yield to, doc, version, start + a, text[start + a:start + b]

    def sent(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
            (*[pa.int64()] * 4, pa.binary()))], ["to", "doc_id", "_version", "start", "bytes"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = SuffixLevels()
        for batch in batches:
            for part in chunks(batch, "bytes"):
                data, offsets = as_bytes(part["bytes"])
                counts = np.maximum(0, np.diff(offsets) - length + 1)
                row = np.repeat(np.arange(len(counts)), counts)
                if not len(row):
                    continue
                within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                docs_of = part["doc_id"].to_numpy()[row]
                earlier = np.flatnonzero(levels.add(suffix_keys(data, offsets[row] + within, length), docs_of))
                # Neighbouring passages of one run make one span.
                cuts = np.flatnonzero((np.diff(earlier) != 1) | (np.diff(row[earlier]) != 0)) + 1
                first, last = earlier[np.append(0, cuts)[:len(earlier)]], earlier[np.append(cuts, len(earlier))[:len(earlier)] - 1]
                begin = part["start"].to_numpy()[row[first]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs_of[first]), pa.array(part["_version"].to_numpy()[row[first]]), pa.array(begin + within[first]),
                    pa.array(begin + within[last] + length)], ["doc_id", "_version", "start", "stop"])

    open_ = found.where("anchor is not null")
    crowded = stored(open_.groupBy("anchor").agg(F.sum(F.col("stop") - F.col("start") - (length - 1)).alias("n"))
                     .where(F.col("n") > CROWDED).select("anchor", F.lit(True).alias("crowded")), "crowded-anchors")
    open_ = (open_.join(crowded, "anchor", "left").groupBy("doc_id", "_version")
             .agg(F.collect_list(F.struct("anchor", "start", "stop", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("_open")))
    # All columns stay, though only the text is read: so Spark shuffles the documents once for this join and the one with the spans.
    scanned = (docs.join(open_, ["doc_id", "_version"], "left")
               .mapInArrow(cut, "to long, doc_id long, _version long, start long, bytes binary")
               .repartition("to").sortWithinPartitions("doc_id", "start").mapInArrow(scan, SPAN))
    return found.where("anchor is null").drop("anchor").union(scanned)


def _merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    done: list[tuple[int, int]] = []
    for a, b in sorted((s["start"], s["stop"]) for s in spans or ()):
        if done and a <= done[-1][1]:
            done[-1] = (done[-1][0], max(b, done[-1][1]))
        else:
            done.append((a, b))
    return done


def _with_spans(docs: DataFrame, length: int, finish: Callable, schema) -> DataFrame:
    """Hand each row's kept bytes and removed spans to `finish(part, kept, spans)` in Arrow batches."""
    docs = _with_versions(docs)
    spans = (_repeated_spans(docs, length).groupBy("doc_id", "_version")
             .agg(F.collect_list(F.struct("start", "stop")).alias("_spans")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                removed = [_merged(s) for s in part["_spans"].to_pylist()]
                kept = []
                for text, own in zip(part["text"].cast(pa.binary()).to_pylist(), removed):
                    edges = [0, *(x for span in own for x in span), None]
                    kept.append(b"".join((text or b"")[a:b] for a, b in zip(edges[::2], edges[1::2])))
                yield finish(part, kept, removed)

    return docs.join(spans, ["doc_id", "_version"], "left").mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Documents without the bytes covered by a `length`-byte string that also starts in a document with a smaller `doc_id`.

    Texts are compared as they came in, as UTF-8 bytes; matches never cross
    documents, and overlaps count. A character that loses some of its bytes goes
    whole. All rows and columns stay. A null text stays null; a row without id
    is left as it is and removes nothing. Rows that share an id never remove from
    each other.
    """
    columns = docs.columns

    def finish(part: pa.RecordBatch, kept: list[bytes], removed: list) -> pa.RecordBatch:
        texts = [k.decode(errors="ignore") if t.is_valid else None for k, t in zip(kept, part["text"])]
        return pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else part[c] for c in columns], columns)

    return _with_spans(docs, length, finish, docs.schema)


def repeat_digests(docs: DataFrame, length: int = 50) -> DataFrame:
    """What `remove_repeats` does to each document, in bytes: its size, removed bytes and runs, SHA-256 of the rest."""
    def finish(part: pa.RecordBatch, kept: list[bytes], removed: list[list[tuple[int, int]]]) -> pa.RecordBatch:
        gone = [sum(b - a for a, b in own) for own in removed]
        return pa.RecordBatch.from_arrays([
            part["doc_id"], pa.array([len(k) + n for k, n in zip(kept, gone)], pa.int64()), pa.array(gone, pa.int64()),
            pa.array([len(own) for own in removed], pa.int64()), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
        ], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_spans(docs.select("doc_id", "text"), length, finish,
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
