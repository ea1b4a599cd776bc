"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patchlens.plans.checkpoints import fresh_dir


def stored(df: DataFrame, label: str, rows_a_file: int = 0) -> DataFrame:
    """Write a DataFrame as Parquet in the shared working folder and read it back.

    This cuts the lineage like a checkpoint, survives lost executors, and lets
    later steps read only the columns they need. A reader unpacks thousands of
    rows of a file at once, so a table of very large rows should have few in each (0: any number).
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("maxRecordsPerFile", rows_a_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
