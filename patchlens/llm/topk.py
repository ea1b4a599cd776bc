"""Exact top-k inner products with an impact-ordered index, score at a time.

Within a block of vectors, each dimension's values are quantised and vectors of
equal quantised value form a posting segment. A query processes segments by
descending impact (its own component times the segment's value). Bounds on what
is still missing tell when no other vector can reach the best k; only then does
it stop, and it computes the exact scores of all vectors that may belong there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEP = 16  # integer values for each quantised one
CHECKS = 12  # times that a query looks for a proof


class ImpactIndex:
    """Posting segments of a block of integer vectors (one row each)."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors.astype(np.int64)
        self._postings: list[np.ndarray] = []
        dims, values = [], []
        for d in range(vectors.shape[1]):
            levels = self._vectors[:, d] // STEP
            order = np.argsort(levels, kind="stable")
            cuts = np.flatnonzero(np.diff(levels[order])) + 1
            self._postings += np.split(order, cuts)
            found = levels[order[np.concatenate([[0], cuts])]]
            dims.append(np.full(len(found), d))
            values.append(found * STEP)
        self._dims, self._values = np.concatenate(dims), np.concatenate(values)

    def candidates(self, query: np.ndarray, k: int, barred: np.ndarray) -> np.ndarray:
        """Positions of all vectors that may be among the k best, without the barred ones."""
        query = query.astype(np.int64)
        impacts = query[self._dims] * self._values
        order = np.argsort(-np.abs(impacts), kind="stable")
        scores = np.zeros(len(self._vectors), np.int64)
        scores[barred] = np.iinfo(np.int64).min // 2
        open_ = len(scores) - len(barred)
        if open_ <= k:
            return np.flatnonzero(scores == 0)
        # What quantising hides in every dimension, and the range of each dimension's segments still to come.
        hidden_low, hidden_high = (np.minimum(query, 0) * (STEP - 1)).sum(), (np.maximum(query, 0) * (STEP - 1)).sum()
        stops = np.linspace(0, len(order), CHECKS + 1).astype(int)[1:]
        done = 0
        for stop in stops:
            for s in order[done:stop].tolist():
                scores[self._postings[s]] += impacts[s]
            done = stop
            left = order[done:]
            low, high = np.zeros(len(query), np.int64), np.zeros(len(query), np.int64)
            np.minimum.at(low, self._dims[left], impacts[left])
            np.maximum.at(high, self._dims[left], impacts[left])
            proven = np.partition(scores, len(scores) - k)[len(scores) - k] + low.sum() + hidden_low
            found = np.flatnonzero(scores + high.sum() + hidden_high >= proven)
            if len(found) <= 4 * k:
                break
        return found

    def top(self, query: np.ndarray, k: int, ids: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the k best vectors, ties by smaller id, without those of id `own`."""
        found = self.candidates(query, k, np.flatnonzero(ids == own))
        found = found[ids[found] != own]
        scores = self._vectors[found] @ query.astype(np.int64)
        best = np.lexsort((ids[found], -scores))[:k]
        return ids[found][best], scores[best]


def _matrix(rows: pa.Table) -> np.ndarray:
    """The `vector` lists as rows of equal length, shorter ones filled up with zeros."""
    lists = rows["vector"].combine_chunks()
    sizes = np.asarray(lists.value_lengths())
    out = np.zeros((len(lists), max(1, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.asarray(lists.flatten())
    return out


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = 1 << 15, query_block: int = 1 << 10) -> DataFrame:
    """The k rows of `vectors` with the highest inner product for each row of `queries`.

    Both have `vec_id` and `vector` (array of integers). A query never finds rows
    of its own `vec_id`; with fewer than k others, all are returned. Returns
    `query_id`, `rank` from 1, `vec_id` and `score`, ties by smaller `vec_id`.
    Rows without id or vector take no part. Repeated rows of `vectors` are found
    as often as they occur; repeated queries are answered once.
    """
    vectors = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector")
    queries = queries.where("vec_id is not null and vector is not null").select("vec_id", "vector").dropDuplicates(["vec_id"])
    blocks, asked = max(1, -(-vectors.count() // block)), max(1, -(-queries.count() // query_block))

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Rows in n blocks, a copy for each of the m blocks on the other side."""
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))).groupBy("block", "query_block"))

    def search(found: pa.Table, wanted: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if found.num_rows and wanted.num_rows:
            data, asked_for = _matrix(found), _matrix(wanted)
            width = max(data.shape[1], asked_for.shape[1])
            data, asked_for = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (data, asked_for))
            index, ids = ImpactIndex(data), found["vec_id"].to_numpy()
            for own, query in zip(wanted["vec_id"].to_pylist(), asked_for):
                near, scores = index.top(query, k, ids, own)
                out["query_id"] += [own] * len(near)
                out["vec_id"] += near.tolist()
                out["score"] += scores.tolist()
        return pa.table({c: pa.array(x, pa.int64()) for c, x in out.items()})

    parts = dealt(vectors, "block", blocks, "query_block", asked).cogroup(dealt(queries, "query_block", asked, "block", blocks))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (parts.applyInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def scaled_floor(embedding: str, scale: int = 1024) -> F.Column:
    """An embedding as integers, floor(scale * x) in double precision; null if any component is null, NaN or infinite."""
    x = F.col(embedding)
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.when(whole, F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")))
