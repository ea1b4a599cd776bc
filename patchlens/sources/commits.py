"""The commit export: one typed row per commit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import parse_wallclock


def parse_commit_export(commit_objects: DataFrame) -> DataFrame:
    """Typed commits, one row per distinct hash.

    Repeated export records are identical, so one per hash is kept
    (a shuffle on hash; map-side partial dedup keeps it cheap). Dates keep the
    wall-clock value and drop the zone offset.
    """
    return typed_commits(commit_objects.dropDuplicates(["hash"]))


def typed_commits(commit_objects: DataFrame) -> DataFrame:
    """Typed commits, one row per export record."""
    return commit_objects.select(
        "hash",
        "parents",
        parse_wallclock("author_date").alias("author_ts"),
        parse_wallclock("commit_date").alias("commit_ts"),
        F.col("subject").alias("description"),
        "message",
        "files",
    )
