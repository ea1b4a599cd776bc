"""A Merkle manifest of a table: one root digest that vouches for every row.

Each row's fields give a leaf digest. The leaves of one source, in order of id,
form a tree in which every 16 neighbours share a parent, and the sources' roots
form a last tree above them. To check a row as it is found now, its digest is
folded up to the root: every parent keeps a copy of its hash state from before
each child's slot, so folding resumes there and hashes only the replacement and
the siblings to its right.

The tree is built level by level with grouped DataFrames, sixteen times fewer
rows each. Hash states can't leave a process, so a task makes a parent again
when it first meets it; all leaves below it then share the states.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchlens.llm.tables import stored

CHILDREN = 16
HEX = 64
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
FOLDED_ROWS = 512


def field_digest(*fields: Column) -> Column:
    """SHA-256 of some values: `-` for null, else the value's UTF-8 length, a colon and the value."""
    def part(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(part, fields)), 256)


class Parent:
    """A node above up to 16 digests, with the hash state from before each of them."""

    def __init__(self, children: tuple[str, ...]):
        self._joined = "".join(children).encode()
        state, self._before = hashlib.sha256(), []
        for child in children:
            self._before.append(state.copy())
            state.update(child.encode())

    def fold(self, slot: int, child: bytes) -> bytes:
        """The parent's digest with another child in this slot."""
        state = self._before[slot].copy()
        state.update(child + self._joined[HEX * (slot + 1):])
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return self._joined[:HEX * slot] + self._joined[HEX * (slot + 1):]


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Add `pos`, each row's place in its `tree` from 0, and `n`, the tree's number of rows.

    Rows are dealt in ranges of the whole order, so a tree with most of the rows
    is numbered by many tasks; only the counts of each range are added up.
    """
    ranges = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
        {"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "ordered-leaves")
    counts = ranges.groupBy("tree", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("tree")
    before = F.sum("_rows").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    shifts = counts.select("tree", "_range", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_rows").over(whole).alias("n"))
    return ranges.join(shifts, ["tree", "_range"]).withColumn("pos", F.col("_at") + F.col("_shift")).drop(
        "_range", "_at", "_shift")


def _grown(leaves: DataFrame, *carried: str) -> tuple[DataFrame, DataFrame]:
    """Build all trees over `tree`, `n`, `pos` and `digest`.

    Returns each tree's root digest, and the leaves in runs of 16 neighbours with
    their `path`: the digests of the run itself and of every run above it.
    """
    def runs_of(nodes: DataFrame, *more: str) -> DataFrame:
        children = F.array_sort(F.collect_list(F.struct("pos", "digest", *more)))
        return stored(nodes.groupBy("tree", "n", F.expr(f"pos div {CHILDREN}").alias("run"))
                      .agg(children.alias("children")), "manifest-level")

    levels = [runs_of(leaves, *carried)]
    largest = levels[0].agg(F.max("n")).first()[0] or 1
    while largest > 1:
        below = levels[-1].where("n > 1")
        levels.append(runs_of(below.select(
            "tree", F.expr(f"(n + {CHILDREN - 1}) div {CHILDREN}").alias("n"), F.col("run").alias("pos"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"))))
        largest = -(-largest // CHILDREN)

    def tops(runs: DataFrame) -> DataFrame:
        return runs.where("n = 1").select("tree", F.col("children")[0]["digest"].alias("root"))

    roots, path, above = tops(levels[-1]), F.array().cast("array<array<string>>"), None
    for runs in levels[-2::-1]:
        roots = roots.union(tops(runs))
    for runs in reversed(levels):
        own = F.array("children.digest")
        if above is not None:
            runs = runs.join(above, (runs.tree == above.of) & (F.expr(f"run div {CHILDREN}") == above.up), "left")
            own = F.concat(own, F.coalesce("upper", path))
        paths = runs.select("tree", "run", "children", F.when(F.col("n") > 1, own).otherwise(path).alias("path"))
        above = paths.select(F.col("tree").alias("of"), F.col("run").alias("up"), F.col("path").alias("upper"))
    return roots, paths


def check_manifest(docs: DataFrame, found: Column | str = "text") -> DataFrame:
    """Build the manifest of a table of documents and check each one's text, as `found` now, against it.

    Returns per row: `doc_id`; its `leaf`; `subroot` of its source and the `root`;
    `proof_sha256`, the digest of all siblings from the leaf up; `folded_root`,
    the root that follows from the found text and the original siblings; and
    `verified`, whether that is the root. Other columns are left out.

    Nulls are values of their own, and a null source or id goes first. Rows that
    share an id go by digest, and repeated rows are leaves of their own. An empty
    table gives no rows.
    """
    found = F.col(found) if isinstance(found, str) else found
    fields = [F.col(c) for c in FIELDS]
    leaves = stored(docs.select(
        "doc_id", "source", F.coalesce(F.concat(F.lit(":"), "source"), F.lit("-")).alias("tree"),
        field_digest(*fields).alias("digest"), field_digest(*fields[:-1], found).alias("found")), "leaves")
    subroots, runs = _grown(_placed(leaves, "source", "doc_id", "digest").drop("source"), "doc_id", "found")
    sources = leaves.select("tree", "source").distinct().join(subroots, "tree").select(
        F.lit("").alias("tree"), "source", F.col("tree").alias("key"), F.col("root").alias("digest"))
    roots, tops = _grown(_placed(sources, "source").drop("source"), "key")
    tops = tops.join(roots, "tree").select(F.explode("children").alias("top"), F.col("path").alias("top_path"), "root")
    rows = runs.join(tops.select(F.col("top.key").alias("tree"), F.col("top.pos").alias("top_pos"),
                                 F.col("top.digest").alias("subroot"), "top_path", "root"), "tree")
    return rows.select("children", "path", "top_pos", "top_path", "subroot", "root").mapInArrow(
        _fold, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold every leaf of runs with their paths up to the root."""
    parent = lru_cache(maxsize=4096)(Parent)
    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    for batch in batches:
        for start in range(0, batch.num_rows, FOLDED_ROWS):
            done = []
            for row in batch.slice(start, FOLDED_ROWS).to_pylist():
                path = [parent(tuple(p)) for p in row["path"] + row["top_path"]]
                height, first = len(row["path"]), row["children"][0]["pos"] // CHILDREN
                slots = [first // CHILDREN ** k % CHILDREN for k in range(height - 1)]
                slots += [row["top_pos"] // CHILDREN ** k % CHILDREN for k in range(len(row["top_path"]))]
                own, above = (path[:1], path[1:]) if height else ([], path)
                upper = b"".join(p.siblings(slot) for p, slot in zip(above, slots))
                for leaf in row["children"]:
                    slot, node, proof = leaf["pos"] % CHILDREN, leaf["found"].encode(), hashlib.sha256()
                    for p in own:
                        proof.update(p.siblings(slot))
                        node = p.fold(slot, node)
                    proof.update(upper)
                    for p, at in zip(above, slots):
                        node = p.fold(at, node)
                    folded = node.decode()
                    done.append((leaf["doc_id"], leaf["digest"], row["subroot"], row["root"], proof.hexdigest(), folded,
                                 folded == row["root"]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*done), (pa.int64(), *[pa.string()] * 5, pa.bool_()))], names)
