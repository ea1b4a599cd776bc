"""Append-only Parquet tables with a batch log, for safe incremental runs.

Each run writes its new rows as one batch folder (`data/batch=<id>/`,
partitioned inside by the table's partition columns) and only then records
the batch in `_batches/`. Readers see committed batches only. A run stopped
before its commit leaves an uncommitted folder that the rerun, which gets the
same batch id, overwrites: no duplicates and no gaps.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from .checkpoints import path_exists

LOG_SCHEMA = "rows bigint, rows_read bigint, finished_at timestamp, batch int"

_locks: dict[str, threading.Lock] = {}
_guard = threading.Lock()


def table_lock(root: str) -> threading.Lock:
    """One lock per table root, so concurrent runs in one session serialise."""
    with _guard:
        return _locks.setdefault(root, threading.Lock())


class BatchTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType, partition_by: list[str],
                 log_of: BatchTable | None = None):
        """With `log_of`, the table shares that table's batch log: one record commits a batch of both."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self._log = log_of._log if log_of else f"{self.root}/_batches"

    def committed(self) -> list[int]:
        """Committed batch ids (one small row per run)."""
        if not path_exists(self.spark, self._log):
            return []
        return sorted(r["batch"] for r in self.spark.read.schema(LOG_SCHEMA).parquet(self._log).select("batch").collect())

    def next_batch(self) -> int:
        done = self.committed()
        return (done[-1] + 1) if done else 1

    def read(self, batches: list[int] | None = None, with_batch: bool = False) -> DataFrame:
        """Rows of committed batches (or of the given ones), on request with their `batch`."""
        done = self.committed() if batches is None else batches
        full = StructType(list(self.schema.fields) + [StructField("batch", IntegerType())])
        if not done:
            return self.spark.createDataFrame([], full if with_batch else self.schema)
        df = self.spark.read.schema(full).parquet(f"{self.root}/data")
        return df.where(F.col("batch").isin(done)).select(*(full if with_batch else self.schema).fieldNames())

    def write_batch(self, df: DataFrame, batch: int) -> None:
        """Write (or rewrite) one batch folder; not visible until committed."""
        w = df.select(*self.schema.fieldNames()).write.mode("overwrite")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(f"{self.root}/data/batch={batch}")

    def commit(self, batch: int, rows: int, rows_read: int | None = None) -> None:
        """Record the batch as complete, with the rows it stored and read; this is the last write of a run."""
        rec = self.spark.createDataFrame([(rows, rows_read)], "rows bigint, rows_read bigint")
        rec = rec.withColumn("finished_at", F.current_timestamp())
        rec.coalesce(1).write.mode("overwrite").parquet(f"{self._log}/batch={batch}")

    def log(self) -> DataFrame:
        """The record of each committed batch: `batch`, `rows` stored, `rows_read` and `finished_at`."""
        if not self.committed():
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self._log)
