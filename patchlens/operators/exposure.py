"""What installed releases lack: open advisories, the fixes to apply, and how well the records of both agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import branch_of_series, days_between, version_key
from .buildopts import apply_exclusions, config_applicability
from .cve import starting_with
from .lineage import applicability_label, fix_edges, linked_commits, release_dates


def logged_fixes(fixes: DataFrame, entries: DataFrame) -> DataFrame:
    """Advisory fixes with `matches`, the number of logged commits of their branch that the fix hash abbreviates.

    `hash` and `version` are those of the match if there is just one, else null.
    """
    keys = fixes.select("branch", "fix_key").where("fix_key <> ''").distinct()
    log = entries.select("branch", "hash", "version", F.lower("hash").alias("_h"))
    found = (starting_with(log, keys, "_h", "fix_key", ["branch"]).groupBy("branch", "fix_key")
             .agg(F.count("*").alias("matches"), F.min(F.struct("hash", "version")).alias("_one")))
    one = F.when(F.col("matches") == 1, F.col("_one"))
    return fixes.join(found, ["branch", "fix_key"], "left").select(
        *fixes.columns, F.coalesce("matches", F.lit(0)).alias("matches"), one["hash"].alias("hash"), one["version"].alias("version"))


def advisory_audit(fixes: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare the fix that each advisory claims with the release logs; branches without a log are left out."""
    same = F.coalesce(version_key("version") == version_key("fixed_version"), F.lit(False))
    verdict = (F.when(F.col("matches") == 0, "not logged").when(F.col("matches") > 1, "ambiguous")
               .when(same, "confirmed").otherwise("other version"))
    return logged_fixes(fixes.join(entries.select("branch").distinct(), "branch", "left_semi"), entries).select(
        "source_url", "branch", "cve_id", "fixed_version", verdict.alias("verdict"),
        F.col("hash").alias("logged_hash"), F.col("version").alias("logged_version"))


def _with_upstream(rows: DataFrame, commits: DataFrame) -> DataFrame:
    return rows.join(linked_commits(commits).select("hash", "upstream_id"), "hash")


def carried_commits(entries: DataFrame, commits: DataFrame) -> DataFrame:
    """(branch, upstream_id, since_version): the mainline commits that each branch took over, and the first release with each."""
    mainline = commits.join(entries, "hash", "left_anti").select(F.col("hash").alias("upstream_id"))
    return (_with_upstream(entries, commits).join(mainline, "upstream_id", "left_semi")
            .groupBy("branch", "upstream_id").agg(F.min_by("version", "seq").alias("since_version")))


def missing_fixes(entries: DataFrame, commits: DataFrame) -> DataFrame:
    """Mainline fixes that a branch still needs: it carries the faulty mainline commit, but not the one that mends it."""
    mainline = commits.join(entries, "hash", "left_anti")
    carried = carried_commits(entries, commits)
    mends = fix_edges(commits).where("resolved").join(mainline.select("hash", "description", "commit_ts"), "hash")
    return (mends.join(carried.withColumnRenamed("upstream_id", "target"), "target")
            .select("branch", F.col("hash").alias("fix_hash"), "description", "commit_ts", F.col("target").alias("blamed_hash"), "since_version")
            .join(carried.select("branch", F.col("upstream_id").alias("fix_hash")), ["branch", "fix_hash"], "left_anti"))


def backport_lag(rows: DataFrame, entries: DataFrame, commits: DataFrame) -> DataFrame:
    """Days from a mainline commit to the release that has its backport, per branch and severity of enriched rows."""
    mainline = commits.join(entries, "hash", "left_anti").select(F.col("hash").alias("upstream_id"), F.col("commit_ts").alias("_begun"))
    lags = (_with_upstream(rows.select("branch", "hash", "version", "severity"), commits).join(mainline, "upstream_id")
            .join(release_dates(rows), ["branch", "version"])
            .withColumn("lag", days_between("_begun", "release_ts")).where("lag is not null"))
    return lags.groupBy("branch", "severity").agg(
        F.count("*").alias("commits"), F.expr("percentile(lag, 0.5)").alias("median_days"),
        F.expr("percentile_disc(0.9) within group (order by lag)").alias("p90_days"))


def exclusions_report(rows: DataFrame, exclusion_entries: DataFrame) -> DataFrame:
    """The changed path and list entry that mark each commit as never shipped.

    exclusion_entries: (kind, path, line_no) with each entry where it first
    stands. File entries decide before directories, then the order of a commit's
    files, then that of the list.
    """
    parts = F.split("path", "/")
    folders = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.struct(
        F.lit("dir").alias("kind"), F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")).alias("entry")))
    keys = F.concat(folders, F.array(F.struct(F.lit("file").alias("kind"), F.col("path").alias("entry"))))
    changed = rows.select("branch", "hash", F.posexplode("files").alias("nth", "path"))
    hits = changed.select("branch", "hash", "nth", "path", F.inline(keys)).join(
        exclusion_entries.withColumnRenamed("path", "entry"), ["kind", "entry"])
    first = hits.groupBy("branch", "hash").agg(F.min_by(
        F.struct("kind", "entry", "path"), F.struct(F.col("kind") == "dir", "nth", "line_no")).alias("hit"))
    return rows.join(first, ["branch", "hash"]).select(
        "branch", "hash", "version", "description", "hit.*", F.col("applicability").alias("overridden"))


def release_exposure(settings: DataFrame, fixes: DataFrame, entries: DataFrame, rows: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Advisories that each installed release still lacks the fix for.

    An installed release is a build configuration file. The fix's severity,
    applicability (under that file's settings) and version applicability come
    from the enriched rows; they are null if the log doesn't show the commit.
    """
    installed = settings.select("config_name", "config_version", branch_of_series("series").alias("branch")).distinct()
    fixed_in = F.when(F.col("hash").isNull(), F.col("fixed_version")).otherwise(F.col("version"))
    lacking = (installed.join(logged_fixes(fixes, entries).withColumn("fixed_in", fixed_in), "branch")
               .where(version_key("fixed_in") > version_key("config_version"))
               .select("config_name", "config_version", "source_url", "branch", "cve_id", "fixed_in", "hash"))
    dates = release_dates(rows).select("branch", F.col("version").alias("config_version"), F.col("release_ts").alias("_d"))
    found = (lacking.where("hash is not null").select("config_name", "config_version", "branch", "hash").distinct()
             .join(rows.select("branch", "hash", "severity", "fixes", "files", "configs"), ["branch", "hash"])
             .join(dates, ["branch", "config_version"], "left")
             .select(F.col("config_name").alias("branch"), "hash", "severity", "files", "configs",
                     applicability_label("_d").alias("version_applicability")))
    # Each file's settings take the place of a branch's.
    own = settings.select(F.col("config_name").alias("branch"), "symbol", "value")
    labels = config_applicability(found, found.select("hash", "configs").dropDuplicates(["hash"]), own)
    found = apply_exclusions(found.join(labels, ["branch", "hash"]), exclusions).withColumnRenamed("branch", "config_name")
    return lacking.join(found, ["config_name", "hash"], "left").select(
        "config_name", "source_url", "branch", "cve_id", "fixed_in", "hash", "severity", "applicability", "version_applicability")


def security_patch_set(exposure: DataFrame, entries: DataFrame, rows: DataFrame, commits: DataFrame) -> DataFrame:
    """The commits to apply to each installed release, in log order: fixes it lacks, and later commits that repair those."""
    open_ = exposure.where("hash is not null").groupBy("config_name", "branch", "hash").agg(
        F.array_sort(F.collect_set("cve_id")).alias("cves"))
    chains = rows.select("branch", "hash", F.transform("fixes", lambda f: f["hash"]).alias("refs"))
    exposed = open_.select("branch", "hash").distinct()
    backported = (_with_upstream(exposed, commits).join(chains, ["branch", "hash"])
                  .where(~F.array_contains("refs", F.col("upstream_id"))).select("branch", "hash", F.col("upstream_id").alias("ref")))
    names = exposed.withColumn("ref", F.col("hash")).union(backported).distinct().withColumnRenamed("hash", "repaired")
    repairs = chains.select("branch", "hash", F.explode("refs").alias("ref")).join(names, ["branch", "ref"]).where("hash <> repaired")
    log = entries.select("branch", "hash", "version", "seq")
    later = (repairs.select("branch", "hash", "repaired").distinct()
             .join(open_.select("config_name", "branch", F.col("hash").alias("repaired")), ["branch", "repaired"])
             .join(log, ["branch", "hash"])
             .where(version_key("version") > version_key(F.regexp_replace("config_name", "^config-", "")))
             .groupBy("config_name", "branch", "hash").agg(F.array_sort(F.collect_set("repaired")).alias("repairs")))
    order = Window.partitionBy("config_name").orderBy("seq")
    return open_.join(later, ["config_name", "branch", "hash"], "full").join(log, ["branch", "hash"]).select(
        "config_name", "hash", "branch", F.row_number().over(order).cast("long").alias("position"), "version", "cves", "repairs")
