"""Release logs: `<version> <hash> <subject>` lines per branch."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import strip_ws

log = logging.getLogger(__name__)


def _split_lines(release_lines: DataFrame) -> DataFrame:
    t = strip_ws("line")
    return (
        release_lines.select("branch", "line_no", "line", t.alias("_t"))
        .where((F.col("_t") != "") & ~F.col("_t").startswith("#"))
        .withColumn("_f", F.split("_t", r"(?U)\s+", 3))
    )


def malformed_log_lines(release_lines: DataFrame) -> DataFrame:
    """Lines that are neither blank, nor comments, nor `version hash ...`."""
    return _split_lines(release_lines).where(F.size("_f") == 1).select("branch", "line_no", "line")


def malformed_counts(release_lines: DataFrame) -> DataFrame:
    """Malformed line count per branch (small: one row per branch)."""
    return malformed_log_lines(release_lines).groupBy("branch").agg(F.count("*").alias("malformed"))


def report_malformed(release_lines: DataFrame) -> list[tuple[str, int]]:
    """Log the malformed-line count of each branch and return them."""
    counts = [(r["branch"], int(r["malformed"])) for r in malformed_counts(release_lines).collect()]
    for branch, n in sorted(counts):
        log.warning("release log %s: %d malformed line(s) skipped", branch, n)
    return counts


def parse_release_log(release_lines: DataFrame) -> DataFrame:
    """One entry per (branch, hash): first position, last version and subject.

    Lines are trimmed; blanks and `#` comments are skipped; the rest is split
    on white space into at most three fields (the subject keeps its inner
    spacing). A hash listed again keeps its first line_no as seq and takes
    version and subject from its last listing.
    """
    return merge_entries(partial_entries(release_lines))


def partial_entries(release_lines: DataFrame) -> DataFrame:
    """What some of the lines say on each (branch, hash): its first and last position, and the last listing's fields."""
    rows = _split_lines(release_lines).where(F.size("_f") >= 2).select(
        "branch", F.col("_f")[1].alias("hash"), F.col("line_no").cast("bigint").alias("first_no"),
        F.col("line_no").cast("bigint").alias("last_no"), F.col("_f")[0].alias("version"), F.get(F.col("_f"), 2).alias("description"))
    return _merged(rows)


def _merged(partial: DataFrame) -> DataFrame:
    last = F.max(F.struct("last_no", "version", "description"))
    return partial.groupBy("branch", "hash").agg(F.min("first_no").alias("first_no"), last.alias("_last")).select(
        "branch", "hash", "first_no", "_last.*")


def merge_entries(partial: DataFrame) -> DataFrame:
    """Log entries from the partial entries of any split of the lines, in any order."""
    return _merged(partial).select("branch", F.col("first_no").alias("seq"), "hash", "version", "description")


def last_logged_version(release_lines: DataFrame) -> DataFrame:
    """Per branch, the first field of the line with the greatest line_no (null if blank)."""
    last = release_lines.groupBy("branch").agg(F.max_by("line", "line_no").alias("line"))
    first = F.get(F.split(strip_ws("line"), r"(?U)\s+"), 0)
    return last.select("branch", F.when(strip_ws("line") != "", first).alias("last_version"))
