"""Tables derived from inputs that seldom change, built once for each state of the input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from .store import BatchTable, table_lock


def content_key(df: DataFrame) -> str:
    """A key of the table's rows in any order: their number and the sum of their hashes.

    A plain hash skips nulls and so can't tell which column holds a value. That is hashed too, and nested values are hashed as JSON.
    """
    nested = {f.name for f in df.schema if isinstance(f.dataType, (ArrayType, MapType, StructType))}
    values = [F.to_json(c) if c in nested else F.col(c) for c in sorted(df.columns)]
    row = F.xxhash64(*values, *[F.isnull(c) for c in sorted(df.columns)]).cast("decimal(20,0)")
    rows, total = df.agg(F.count("*"), F.coalesce(F.sum(row), F.lit(0))).first()
    return f"{rows}-{int(total) % (1 << 64):016x}"


def derived(root: str, name: str, source: DataFrame, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`build(source)`, stored under `root` and only read back while the source keeps the same rows.

    Each state of the source has a folder of its own, so readers of an older one
    aren't disturbed. A stopped build is done again. After a change to what
    `build` computes, use another `name`.
    """
    spark = source.sparkSession
    table = BatchTable(spark, f"{root}/derived/{name}/{content_key(source)}", StructType(), [])
    with table_lock(table.root):
        if not table.committed():
            build(source).write.mode("overwrite").parquet(f"{table.root}/data")
            table.commit(1, -1)
    return spark.read.parquet(f"{table.root}/data")
