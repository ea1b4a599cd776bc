"""Linking commits to advisories by fix hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import version_key

# Prefixes are matched by an equi-join on their first digits (a hash join, no
# nested loop) with the full prefix test as the residual condition. Each prefix
# is keyed by its own length up to this one, so a short one widens only its own matches.
FIX_KEY_WIDTH = 12
TRACKED_BRANCHES = ["5.10.y", "6.1.y", "6.12.y"]


def advisory_fixes(advisories: DataFrame, fixes: DataFrame) -> DataFrame:
    """Fix rows with the advisory's cve_id and page order, and the normalised hash."""
    a = advisories.select("source_url", F.col("cve_id").alias("_cve"), F.col("seq").alias("_seq"))
    return fixes.drop("cve_id", "seq").join(a, "source_url").select(
        F.col("_seq").alias("seq"), F.col("_cve").alias("cve_id"), "source_url", "branch", "fixed_version",
        "fix_hash", "link", F.lower(F.trim("fix_hash")).alias("fix_key"),
    )


def starting_with(whole: DataFrame, starts: DataFrame, text: str, start: str, on: list[str] = ()) -> DataFrame:
    """Pairs of rows, equal in `on`, where column `text` of `whole` begins with column `start` of `starts`."""
    keyed = starts.withColumn("_n", F.least(F.length(start), F.lit(FIX_KEY_WIDTH))).withColumn("_k", F.expr(f"substring({start}, 1, _n)"))
    # The lengths in use, at most FIX_KEY_WIDTH + 1; `whole` is keyed once for each of them.
    lengths = keyed.where("_n is not null").agg(F.collect_set("_n")).scalar()
    return (whole.withColumn("_n", F.explode(lengths)).withColumn("_k", F.expr(f"substring({text}, 1, _n)"))
            .join(keyed, [*on, "_n", "_k"]).where(F.col(text).startswith(F.col(start))).drop("_n", "_k"))


def _hashes(commits: DataFrame) -> DataFrame:
    return commits.select("branch", "hash", F.lower("hash").alias("_h"))


def cve_annotate(commits: DataFrame, fixes: DataFrame) -> DataFrame:
    """Adds `cves`: IDs of same-branch fixes whose hash is a prefix of the commit's.

    Ordered by fix hash, then page order; repeats kept; null when none. Fixes
    are aggregated per (branch, hash) before the join, matches are gathered per
    commit, and the row count never changes.
    """
    per_fix = fixes.groupBy("branch", "fix_key").agg(
        F.sort_array(F.collect_list(F.struct("seq", "cve_id"))).alias("_ids")
    ).select("branch", "fix_key", F.transform("_ids", lambda s: s["cve_id"]).alias("_ids"))
    matched = (
        starting_with(_hashes(commits), per_fix, "_h", "fix_key", ["branch"])
        .groupBy("branch", "hash")
        .agg(F.sort_array(F.collect_list(F.struct("fix_key", "_ids"))).alias("_m"))
        .select("branch", "hash", F.flatten(F.transform("_m", lambda s: s["_ids"])).alias("cves"))
    )
    return commits.drop("cves").join(matched, ["branch", "hash"], "left")


def cve_xref(commits: DataFrame, fixes: DataFrame) -> DataFrame:
    """Commits some same-branch fix names by hash prefix; each kept once (semi join)."""
    found = starting_with(_hashes(commits), fixes.select("branch", "fix_key").distinct(), "_h", "fix_key", ["branch"])
    return commits.join(found, ["branch", "hash"], "left_semi")


def cve_join_exact(commits: DataFrame, fixes: DataFrame, branch: str, only_matched: bool = False) -> DataFrame:
    """Commits of one branch with distinct sorted IDs of exactly equal fix hashes, comma-joined."""
    g = fixes.where(F.col("branch") == branch).groupBy(F.col("fix_key").alias("_h")).agg(
        F.array_join(F.array_sort(F.collect_set("cve_id")), ",").alias("cves")
    )
    rows = commits.where(F.col("branch") == branch).drop("cves").withColumn("_h", F.lower("hash"))
    return rows.join(g, "_h", "inner" if only_matched else "left").drop("_h")


def matching_hashes(commits: DataFrame, hashes: DataFrame | list[str]) -> DataFrame:
    """Commits whose hash starts with a listed one or is the start of one, case-blind; each kept once.

    `hashes` is a list or a one-column DataFrame of any size; nulls match nothing.
    """
    if isinstance(hashes, list):
        hashes = commits.sparkSession.createDataFrame([(h,) for h in hashes], "h string")
    pool = hashes.select(F.lower(hashes.columns[0]).alias("_item")).where("_item is not null").distinct()
    named = commits.select("hash", F.lower("hash").alias("_h"))
    found = starting_with(named, pool, "_h", "_item").select("hash").union(starting_with(pool, named, "_item", "_h").select("hash"))
    return commits.join(found, "hash", "left_semi")


def fix_hash_pool(fixes: DataFrame, ids: list[str], branches: list[str] | None = None) -> DataFrame:
    """Fix hashes (`fix_key`) of the named advisories over the chosen branches."""
    f = fixes.where(F.upper("cve_id").isin([i.upper() for i in ids]))
    return (f.where(F.col("branch").isin(branches)) if branches else f).select("fix_key")


def commits_for_cves(commits: DataFrame, fixes: DataFrame, ids: list[str], hashes: list[str] = (),
                     branches: list[str] | None = None) -> DataFrame:
    """Commits fixing the named advisories, plus explicitly named hashes.

    The hashes are pooled over the chosen branches; rows of those branches match
    by prefix in either direction. An empty pool gives no rows.
    """
    named = commits.sparkSession.createDataFrame([(h,) for h in hashes], "fix_key string")
    rows = commits if not branches else commits.where(F.col("branch").isin(branches))
    return matching_hashes(rows, fix_hash_pool(fixes, ids, branches).union(named))


def lookup_cves(advisories: DataFrame, fixes: DataFrame, ids: list[str],
                branches: list[str] | None = None) -> DataFrame:
    """One row per matching advisory page and chosen branch, with that branch's fix or nulls."""
    branches = list(branches or TRACKED_BRANCHES)
    a = advisories.where(F.upper("cve_id").isin([i.upper() for i in ids])).select(
        "source_url", "cve_id", "description", F.explode(F.array(*[F.lit(b) for b in branches])).alias("branch")
    )
    f = fixes.select("source_url", "branch", "fixed_version", "fix_hash", "link")
    return a.join(f, ["source_url", "branch"], "left").select(
        "source_url", "cve_id", "description", "branch", "fixed_version", "fix_hash", "link"
    )


def cves_per_fix(fixes: DataFrame, distinct: bool = False) -> DataFrame:
    """(branch, fix_hash, cves) per normalised fix hash: page order, or distinct sorted."""
    g = fixes.groupBy("branch", F.col("fix_key").alias("fix_hash"))
    if distinct:
        return g.agg(F.array_sort(F.collect_set("cve_id")).alias("cves"))
    return g.agg(F.sort_array(F.collect_list(F.struct("seq", "cve_id"))).alias("_c")).select(
        "branch", "fix_hash", F.transform("_c", lambda s: s["cve_id"]).alias("cves")
    )


def branch_labels(fixes: DataFrame) -> list[str]:
    """Distinct branch labels in numeric order (a handful of series)."""
    b = fixes.select("branch").distinct().select("branch", version_key(F.regexp_replace("branch", r"\.y$", "")).alias("k"))
    return [r["branch"] for r in b.orderBy("k", "branch").collect()]


def cves_to_wide(advisories: DataFrame, fixes: DataFrame, branch_order: list[str] | None = None) -> DataFrame:
    """One row per announcement: CVE Number, Description, Source URL, then per
    branch (numeric order; against an existing layout, new ones last)
    `<b> Fixed Version`, `<b> Fixed Commit` and `<b> Git Link`."""
    labels = branch_labels(fixes)
    if branch_order:
        labels = list(branch_order) + [b for b in labels if b not in branch_order]
    p = fixes.groupBy("source_url").pivot("branch", labels).agg(
        F.first("fixed_version").alias("v"), F.first("fix_hash").alias("h"), F.first("link").alias("l")
    )
    cols = [F.col("cve_id").alias("CVE Number"), F.col("description").alias("Description"),
            F.col("source_url").alias("Source URL")]
    for b in labels:
        cols += [F.col(f"`{b}_v`").alias(f"{b} Fixed Version"), F.col(f"`{b}_h`").alias(f"{b} Fixed Commit"),
                 F.col(f"`{b}_l`").alias(f"{b} Git Link")]
    return advisories.join(p, "source_url", "left").orderBy("seq").select(*cols)
