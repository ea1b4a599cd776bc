"""Loading the raw input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = [
    "commit_objects", "release_lines", "release_tags", "source_tree",
    "config_lines", "exclusion_lines", "advisory_pages", "run_history_lines",
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
