"""Dealing whole groups of rows into shards: a fixed number of nearly equal ones, or as few as a fixed capacity allows.

Best-fit decreasing: groups in order of size enter the shard with the tightest
room for them, which a balanced tree over the remaining capacities finds.

* For a number of shards, groups far smaller than a shard are first gathered into
  parcels by the same rule, in parallel over a hash of the group; only the
  parcels, whose number depends on the number of shards and tasks and not on the
  data, are then dealt into the shards.
* For a capacity, groups are dealt by hash into cells of some shards' worth, and
  each cell is packed by itself. What the cells leave half empty is put together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchlens.llm.tables import stored

CELL_SHARDS = 32


class RoomTree:
    """Bins by remaining room, in a complete binary tree whose leaves are all rooms from 0 to the capacity.

    Node n has the children 2n and 2n + 1. Only nodes with bins below them are
    stored, so memory follows the bins and each step takes log2(capacity).
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._below: dict[int, int] = defaultdict(int)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def _count(self, node: int, change: int) -> None:
        while node:
            self._below[node] += change
            if not self._below[node]:
                del self._below[node]
            node >>= 1

    def add(self, room: int, number: int) -> None:
        leaf = self._leaves + room
        heappush(self._bins[leaf], number)
        self._count(leaf, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove the bin with the least room of at least `size`, the first of several; None if there is none."""
        if size >= self._leaves:
            return None
        node = self._leaves + size
        while node not in self._below:
            while node & 1:  # nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if 2 * node in self._below else 2 * node + 1
        number = heappop(self._bins[node])
        if not self._bins[node]:
            del self._bins[node]
        self._count(node, -1)
        return node - self._leaves, number


class BestFit:
    """Bins of one capacity, opened as items need them."""

    def __init__(self, capacity: int):
        self._capacity, self._tree, self.opened = capacity, RoomTree(capacity), 0

    def place(self, size: int) -> int:
        """The bin that an item enters; one above the capacity gets a bin of its own."""
        found = self._tree.take(size)
        if found is None:
            found = max(self._capacity, size), self.opened
            self.opened += 1
        room, number = found
        self._tree.add(room - size, number)
        return number


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """The bin of each item, and the number of bins."""
    fit, found = BestFit(capacity), [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found[item] = fit.place(sizes[item])
    return found, fit.opened


def nearly_equal(sizes: list[int], bins: int) -> list[int]:
    """The bin of each item, at the smallest capacity found with which best-fit decreasing needs no more bins."""
    low = max([-(-sum(sizes) // bins), *sizes, 1])
    high = 2 * low  # enough: all bins but one would be more than half full
    while low < high:
        middle = (low + high) // 2
        if best_fit_decreasing(sizes, middle)[1] <= bins:
            high = middle
        else:
            low = middle + 1
    return best_fit_decreasing(sizes, high)[0]


def _into_number(groups: DataFrame, shards: int, parcels: int) -> DataFrame:
    """The shard of each group, for a fixed number of shards."""
    spark = groups.sparkSession
    total = groups.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    capacity = max(1, total // (shards * parcels))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, fit = TaskContext.get().partitionId() << 40, BestFit(capacity)
        for batch in batches:
            found = [base + fit.place(x) for x in batch["_size"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], ["_group", "_size", "_parcel"])

    kind = groups.schema["_group"].dataType.simpleString()
    gathered = stored(groups.sortWithinPartitions(F.desc("_size"), "_group")
                      .mapInArrow(gather, f"_group {kind}, _size long, _parcel long"), "shard-groups")

    # At most two parcels for each `capacity` of the total, one open parcel a task, and the groups above it.
    found = gathered.groupBy("_parcel").agg(F.sum("_size")).orderBy("_parcel").collect()
    shard_of = spark.createDataFrame(
        [(p, s) for (p, _), s in zip(found, nearly_equal([x for _, x in found], shards))], "_parcel long, shard int")
    return gathered.join(F.broadcast(shard_of), "_parcel").select("_group", "shard")


def _into_capacity(groups: DataFrame, capacity: int) -> DataFrame:
    """The shard of each group, for shards of a fixed capacity."""
    spark = groups.sparkSession
    total = groups.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    cells = max(1, total // (capacity * CELL_SHARDS))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, fit = None, BestFit(capacity)
        for batch in batches:
            found = []
            for own, size in zip(batch["_cell"].to_pylist(), batch["_size"].to_pylist()):
                if own != cell:
                    cell, fit = own, BestFit(capacity)
                found.append(fit.place(size))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], ["_group", "_size", "_cell", "_bin"])

    kind = groups.schema["_group"].dataType.simpleString()
    filled = stored(groups.withColumn("_cell", F.pmod(F.xxhash64("_group"), F.lit(cells))).repartition("_cell")
                    .sortWithinPartitions("_cell", F.desc("_size"), "_group")
                    .mapInArrow(fill, f"_group {kind}, _size long, _cell long, _bin long"), "shard-cells")
    bins = stored(filled.groupBy("_cell", "_bin").agg(F.sum("_size").alias("_size")), "shard-bins")

    # At most one a cell: the group that opened a second one would have fitted into the first.
    half_empty = bins.where(2 * F.col("_size") <= capacity).orderBy("_cell").collect()
    together = best_fit_decreasing([r["_size"] for r in half_empty], capacity)[0]
    joined = spark.createDataFrame([(r["_cell"], r["_bin"], t) for r, t in zip(half_empty, together)], "_cell long, _bin long, _joined long")
    numbered = bins.join(F.broadcast(joined), ["_cell", "_bin"], "left").withColumn("_key", F.struct(
        F.when(F.col("_joined").isNull(), F.col("_cell")).otherwise(-1).alias("cell"), F.coalesce("_joined", "_bin").alias("bin")))
    # One row a shard, so this window stays small.
    numbered = numbered.select("_cell", "_bin", (F.dense_rank().over(Window.orderBy("_key")) - 1).alias("shard"))
    return filled.join(numbered, ["_cell", "_bin"]).select("_group", "shard")


def shard(rows: DataFrame, group: str, size: str, order: list[str], shards: int = 8, parcels: int = 512,
          capacity: int | None = None) -> DataFrame:
    """Add `shard` (from 0) and `slot` (gapless from 0 in each shard) to all rows.

    Rows with equal `group` stay together, those without one too. With `capacity`,
    no shard's sum of `size` (positive) exceeds it, and as few shards are opened as
    best-fit decreasing needs; a larger group has a shard of its own. Without it,
    the sums of `shards` shards come out nearly equal unless a single group is
    larger than a shard's share. `order` names columns that tell rows apart; equal
    rows get different slots. Columns of the input named `shard` or `slot` are
    replaced. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    rows = stored(rows.withColumns({"_group": F.col(group), "_size": F.col(size)}).drop("shard", "slot"), "shard-rows")
    groups = rows.groupBy("_group").agg(F.sum("_size").cast("long").alias("_size"))
    shard_of = _into_capacity(groups, capacity) if capacity else _into_number(groups, shards, parcels)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (rows.drop("_size").join(shard_of.withColumnRenamed("_group", "_same"), F.col("_group").eqNullSafe(F.col("_same")))
              .drop("_group", "_same").withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int")))
    placed = stored(placed, "shard-placed")
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = (placed.groupBy("shard", "_slice").count()
              .select("shard", "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin")))
    begins = begins if capacity else F.broadcast(begins)  # `shards` times `parts` rows
    within = F.row_number().over(Window.partitionBy("shard", "_slice").orderBy(*order))
    return (placed.withColumn("_place", within).join(begins, ["shard", "_slice"])
            .withColumn("slot", F.col("_begin") + F.col("_place") - 1).drop("_slice", "_begin", "_place"))
