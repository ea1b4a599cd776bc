"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Texts with equal shingle sets are one node. Banded MinHash signatures bring
similar nodes into common buckets. A pair from a bucket is compared on batches
of its signatures, and dropped as soon as the posterior probability that it
reaches the threshold falls below the chosen miss probability. What survives is
verified on the full shingle sets.

Large buckets never give all their pairs. First every node is compared with the
leader of each of its buckets, which joins nearly all of a group of copies.
Then only the nodes that a leader didn't join remain; these are compared with
all others in the leader's buckets, in blocks whose pairs never become rows. So
no link that a bucket shows is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchlens.llm.components import connected_components
from patchlens.llm.tables import stored
from patchlens.llm.text import chunks, mixed, shingle_sets

BANDS, ROWS = 32, 5  # a pair of similarity 0.8 shares no bucket with probability 3e-6
HASHES = BANDS * ROWS
BATCH = 32
MISS = 1e-6
BLOCK = 2048  # nodes

_FACTORS = (mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_TERMS = mixed(np.arange(5001, 5001 + HASHES, dtype=np.uint64)).astype(np.uint32)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures, one row for each non-empty set."""
    out = np.empty((len(sets), HASHES), np.uint32)
    if sets:
        values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        starts = np.concatenate([[0], np.cumsum([len(s) for s in sets[:-1]])]).astype(np.int64)
        for i in range(HASHES):
            out[:, i] = np.minimum.reduceat(values * _FACTORS[i] + _TERMS[i], starts)
    return out


def buckets(signature: np.ndarray) -> np.ndarray:
    """A bucket key for each band of each signature."""
    h = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signature), 1))
    for i in range(ROWS):
        h = mixed(h + signature[:, i::ROWS].astype(np.uint64))
    return h.view(np.int64)


@lru_cache(maxsize=8)
def least_matches(threshold: float, miss: float) -> tuple[int, ...]:
    """For each number of compared batches, the fewest matching hashes with which a pair stays in.

    With m of n hashes equal and all similarities equally likely beforehand, the
    similarity has a Beta(m + 1, n - m + 1) posterior. Signatures are compared by
    one byte, which unequal hashes share once in 256 times.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    equal = grid + (1 - grid) / 256
    found = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(equal) + (n - m) * np.log(1 - equal)
            weight = np.exp(log - log.max())
            if weight[grid >= threshold].sum() >= miss * weight.sum():
                found.append(m)
                break
    return tuple(found)


def likely(left: np.ndarray, right: np.ndarray, threshold: float, miss: float) -> np.ndarray:
    """Which pairs of one-byte signatures may reach the threshold, by sequential comparison."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for i, least in enumerate(least_matches(threshold, miss)):
        at = slice(i * BATCH, (i + 1) * BATCH)
        matches[alive] += (left[alive, at] == right[alive, at]).sum(axis=1)
        alive = alive[matches[alive] >= least]
    return alive


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, miss: float = MISS) -> DataFrame:
    """Group documents whose sets of `words`-word shingles have a Jaccard similarity of `percent` / 100 or more.

    Returns for each row `doc_id`, `n_shingles`, `component_id` (the smallest
    doc_id reachable over links) and `kept` (whether that is its own). Words are
    runs without ASCII white space, with A-Z in lower case. A text with fewer
    words is one shingle; one without words is linked with nothing. Repeated
    rows are all returned; a row without id joins the others' component, and has
    none if all lack ids.
    """
    sketches = stored(docs.select("doc_id", "text").mapInArrow(
        _sketch(words), "doc_id long, n_shingles long, digest binary, text_key string, signature binary, buckets array<long>"), "sketches")
    nodes = sketches.where("n_shingles > 0").groupBy("digest").agg(
        F.first("n_shingles").alias("n_shingles"), F.min("text_key").alias("text_key"), F.first("signature").alias("signature"),
        F.first("buckets").alias("buckets"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")

    members = nodes.select(F.explode("buckets").alias("bucket"), "node")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(sizes, "bucket"), "bucket-members")
    # The text that copies were made from shares more buckets with them than they do with each other.
    central = members.groupBy("node").agg(F.sum("n").alias("central"))
    leaders = (members.join(central, "node").groupBy("bucket")
               .agg(F.max_by("node", F.struct("central", "node")).alias("leader")))
    members = stored(members.join(leaders, "bucket").select("bucket", "node", "leader"), "led-buckets")
    involved = nodes.join(members.select("node").distinct(), "node").select("node", "text_key")
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = stored(docs.select(F.md5(text.cast("binary")).alias("text_key"), text.alias("text"))
                   .join(involved, "text_key").dropDuplicates(["text_key"]).select("node", "text"), "texts")

    first = members.where("node <> leader").select(
        F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b")).distinct()
    links = _verified(first, nodes, texts, words, percent, miss)
    roots = connected_components(links)
    more = _left_over(members, roots, nodes, texts, words, percent, miss)
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    placed = (sketches.select("doc_id", "n_shingles", "digest").join(nodes.select("digest", "node"), "digest", "left")
              .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    least = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return placed.join(least, "root", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(own == F.col("doc_id"), F.lit(False)).alias("kept"))


def _sketch(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                sets = shingle_sets(part["text"], words)
                full = [i for i, s in enumerate(sets) if len(s)]
                signature = signatures([sets[i] for i in full])
                short, keys = signature.astype(np.uint8), buckets(signature)
                at = dict(zip(full, range(len(full))))
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([_text_key(t) for t in part["text"].to_pylist()], pa.string()),
                    pa.array([short[at[i]].tobytes() if i in at else None for i in range(len(sets))], pa.binary()),
                    pa.array([keys[at[i]] if i in at else None for i in range(len(sets))], pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "digest", "text_key", "signature", "buckets"])
    return run


def _text_key(text: str | None) -> str:
    return hashlib.md5((text or "").encode(), usedforsecurity=False).hexdigest()


def _left_over(members: DataFrame, roots: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, percent: int,
               miss: float) -> DataFrame:
    """Links of the nodes outside their leaders' components with nodes of other components, one for each such component.

    All nodes that share a leader are dealt into blocks, and every block meets
    every block of the outside nodes.
    """
    own = (members.select("leader", "node").distinct().join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
           .join(roots.select(F.col("node").alias("leader"), F.col("root").alias("leading")), "leader", "left")
           .select("leader", "node", "root", (F.col("root") != F.coalesce("leading", "leader")).alias("outside")))
    own = stored(own, "led-nodes")
    groups = (own.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).alias("n"), F.ceil(F.count_if("outside") / BLOCK).alias("m"))
              .where("m > 0"))
    own = own.join(groups, "leader").join(nodes.select("node", "signature"), "node").join(texts, "node")

    def dealt(rows: DataFrame, block: str, n: str, other: str, m: str) -> DataFrame:
        return (rows.withColumn(block, F.pmod(F.xxhash64("node"), F.col(n)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(m) - 1)))
                .select(*(F.col(c).alias(c) for c in ("leader", "block", "outside_block", "node", "root", "signature", "text")))
                .groupBy("leader", "block", "outside_block"))

    def compare(found: pa.Table, outside: pa.Table) -> pa.Table:
        links: list[tuple[int, int]] = []
        if found.num_rows and outside.num_rows:
            sets, wanted = (shingle_sets(t["text"].combine_chunks(), words) for t in (found, outside))
            sizes = np.array([len(s) for s in sets])
            theirs, asked = (np.frombuffer(b"".join(t["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
                             for t in (found, outside))
            nodes_of, roots_of = found["node"].to_numpy(), found["root"].to_numpy()
            for node, root, signature, own_set in zip(outside["node"].to_pylist(), outside["root"].to_pylist(), asked, wanted):
                at = np.flatnonzero(roots_of != root)
                at = at[likely(theirs[at], np.broadcast_to(signature, (len(at), HASHES)), percent / 100, miss)]
                if len(at):
                    every = np.concatenate([sets[i] for i in at])
                    place = np.minimum(np.searchsorted(own_set, every), len(own_set) - 1)
                    common = np.add.reduceat(own_set[place] == every, np.cumsum(sizes[at]) - sizes[at], dtype=np.int64)
                    at = at[100 * common >= percent * (len(own_set) + sizes[at] - common)]
                    links += [(node, nodes_of[at[i]]) for i in np.unique(roots_of[at], return_index=True)[1]]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    every = dealt(own, "block", "n", "outside_block", "m")
    return stored(every.cogroup(dealt(own.where("outside"), "outside_block", "m", "block", "n"))
                  .applyInArrow(compare, "a long, b long"), "more-links")


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, percent: int, miss: float) -> DataFrame:
    """The pairs that reach the threshold: sequential comparison of signatures, then of the full sets."""
    def sieve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, HASHES) for c in ("_a", "_b"))
            yield batch.take(pa.array(likely(left, right, percent / 100, miss))).select(["a", "b"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "_a"):
                left, right = (shingle_sets(part[c], words) for c in ("_a", "_b"))
                common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)]
                linked = [100 * n >= percent * (len(x) + len(y) - n) for n, x, y in zip(common, left, right)]
                yield part.filter(pa.array(linked, pa.bool_())).select(["a", "b"])

    def with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for c in ("a", "b"):
            pairs = pairs.join(table.select(F.col("node").alias(c), F.col(column).alias(f"_{c}")), c)
        return pairs.select("a", "b", "_a", "_b")

    likely_pairs = with_both(pairs, nodes, "signature").mapInArrow(sieve, "a long, b long")
    return stored(with_both(likely_pairs, texts, "text").mapInArrow(verify, "a long, b long"), "links")
