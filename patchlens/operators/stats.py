"""Summaries over commit rows: counts, breakdowns, coverage and spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import version_key
from ..functions.severity import SEVERITY_LEVELS

APPLICABILITY_LABELS = ["y-applicable", "m-applicable", "Not applicable"]


def count_matches(commits: DataFrame) -> DataFrame:
    """Rows per branch plus a total row (branch null); empty input gives total 0."""
    per = commits.groupBy("branch").agg(F.count("*").alias("rows"))
    total = commits.agg(F.count("*").alias("rows")).select(F.lit(None).cast("string").alias("branch"), "rows")
    return per.unionByName(total)


def _label_breakdown(commits: DataFrame, column: str, labels: list[str]) -> DataFrame:
    per = commits.groupBy("branch", column).agg(F.count("*").alias("count"))
    w = Window.partitionBy("branch")
    # Partial counts per (branch, label) are tiny; the window only sees them.
    return (
        per.withColumn("_all", F.sum("count").over(w))
        .where(F.col(column).isin(labels))
        .select("branch", column, F.col("count").cast("bigint").alias("count"),
                (F.lit(100.0) * F.col("count") / F.col("_all")).alias("pct"))
    )


def severity_breakdown(commits: DataFrame) -> DataFrame:
    """Per branch and level: count and share of the branch's rows (zeros omitted)."""
    return _label_breakdown(commits, "severity", SEVERITY_LEVELS)


def applicability_breakdown(commits: DataFrame) -> DataFrame:
    """Per branch and applicability label: count and share (zeros omitted)."""
    return _label_breakdown(commits, "applicability", APPLICABILITY_LABELS)


def coverage_stats(annotated: DataFrame) -> DataFrame:
    """Per branch: rows, rows with an advisory and their share, rows Cc'd to stable."""
    return annotated.groupBy("branch").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("cves").isNotNull()).alias("cve_commits"),
        F.count_if(F.col("cc_stable")).alias("cc_stable"),
    ).select("branch", "total", "cve_commits",
             (F.lit(100.0) * F.col("cve_commits") / F.col("total")).alias("cve_pct"), "cc_stable")


def version_span(commits: DataFrame) -> DataFrame:
    """Per branch: numerically lowest and highest version and the distinct count.

    Between different strings with equal keys, min takes the first logged and
    max the last logged.
    """
    v = commits.where(F.col("version").isNotNull()).select("branch", "version", "seq", version_key("version").alias("k"))
    return v.groupBy("branch").agg(
        F.min_by("version", F.struct("k", "seq")).alias("min_version"),
        F.max_by("version", F.struct("k", "seq")).alias("max_version"),
        F.count_distinct("version").alias("distinct_versions"),
    )


def branch_report(annotated: DataFrame) -> DataFrame:
    """One row per branch: totals, severity counts, coverage and version span."""
    agg = annotated.groupBy("branch").agg(
        F.count("*").alias("total"),
        *[F.count_if(F.col("severity") == lv).alias(lv.lower()) for lv in SEVERITY_LEVELS],
        F.count_if(F.col("cves").isNotNull()).alias("cve_commits"),
        F.count_if(F.col("cc_stable")).alias("cc_stable"),
    )
    span = version_span(annotated)
    return agg.join(span, "branch", "left").select(
        "branch", "total", "critical", "high", "medium", "low", "unknown", "cve_commits", "cc_stable",
        "min_version", "max_version", F.coalesce("distinct_versions", F.lit(0)).alias("distinct_versions"),
    )


def batch_summary(new_commits: DataFrame) -> DataFrame:
    """(dimension, label, count): total plus counts by severity, applicability and
    backport status, blanks counted as Unknown; one pass with grouping sets."""
    def lab(c: str):
        return F.when(F.col(c).isNull() | (F.trim(F.col(c)) == ""), F.lit("Unknown")).otherwise(F.col(c))

    base = new_commits.select(lab("severity").alias("severity"), lab("applicability").alias("applicability"),
                              lab("backport_status").alias("backport_status"))
    base.createOrReplaceTempView("_batch_rows")
    g = base.sparkSession.sql(
        "SELECT severity, applicability, backport_status, grouping_id() AS gid, count(*) AS n "
        "FROM _batch_rows GROUP BY GROUPING SETS ((), (severity), (applicability), (backport_status))"
    )
    return g.select(
        F.when(F.col("gid") == 7, F.lit("total")).when(F.col("gid") == 3, F.lit("severity"))
        .when(F.col("gid") == 5, F.lit("applicability")).otherwise(F.lit("backport_status")).alias("dimension"),
        F.when(F.col("gid") == 7, F.lit(None).cast("string")).when(F.col("gid") == 3, F.col("severity"))
        .when(F.col("gid") == 5, F.col("applicability")).otherwise(F.col("backport_status")).alias("label"),
        F.col("n").cast("bigint").alias("count"),
    )


def top_subsystems(commits: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent subsystems, ignoring blank and Unknown; ties go to
    the one seen first (smallest seq, then branch). A top-k report."""
    s = commits.where(F.col("subsystem").isNotNull() & (F.col("subsystem") != "") & (F.col("subsystem") != "Unknown"))
    per = s.groupBy("subsystem").agg(F.count("*").alias("commits"), F.min(F.struct("seq", "branch")).alias("_first"))
    # A distributed top-k (take-ordered) keeps k rows; only those are numbered.
    top = per.orderBy(F.desc("commits"), F.col("_first")).limit(k)
    w = Window.orderBy(F.desc("commits"), F.col("_first"))
    return top.withColumn("rank", F.row_number().over(w)).select(
        "subsystem", "commits", F.col("rank").cast("int").alias("rank")
    )
