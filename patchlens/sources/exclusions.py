"""Lists of never-shipped files and directories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_exclusions(exclusion_lines: DataFrame) -> DataFrame:
    """Distinct (kind, path) entries; directories end in exactly one slash.

    Lines are trimmed of spaces and tabs; blanks and `#` comments are dropped.
    """
    return exclusion_entries(exclusion_lines).drop("line_no")


def exclusion_entries(exclusion_lines: DataFrame) -> DataFrame:
    """The entries of `parse_exclusions` with the line_no where each first stands."""
    t = F.regexp_replace("line", r"^[ \t]+|[ \t]+$", "")
    rows = exclusion_lines.select("kind", "line_no", t.alias("_t")).where((F.col("_t") != "") & ~F.col("_t").startswith("#"))
    path = F.when(F.col("kind") == "dir", F.concat(F.regexp_replace("_t", "/+$", ""), F.lit("/"))).otherwise(F.col("_t"))
    return rows.groupBy("kind", path.alias("path")).agg(F.min("line_no").alias("line_no"))
