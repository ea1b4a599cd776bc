"""Faults that releases carry: shipped regressions, what an upgrade mends or brings, and what stands in a backport's way."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import branch_of_series, days_between, version_key
from .exposure import carried_commits
from .lineage import fix_edges, linked_commits


def shipped_regressions(entries: DataFrame, commits: DataFrame, dates: DataFrame) -> DataFrame:
    """Commits that a release carried before a later release of the branch brought their repair, one row for each repair.

    A repair's Fixes tag names the commit itself or the mainline commit that it was
    taken from. `dates` are the release dates; `days` is null where one is missing.
    """
    commits = linked_commits(commits)
    edges = fix_edges(commits).where("resolved").select("hash", "target")
    log = entries.select("branch", "hash", "version")
    mainline = commits.join(entries, "hash", "left_anti").select(F.col("hash").alias("name"))
    origins = (commits.join(entries, "hash", "left_semi").select("hash", F.col("upstream_id").alias("name"))
               .join(mainline, "name", "left_semi")
               # A backport can name only the commit that it repairs; that isn't where it comes from.
               .join(edges.withColumnRenamed("target", "name"), ["hash", "name"], "left_anti"))
    names = log.withColumn("name", F.col("hash")).unionByName(log.join(origins, "hash"))
    repairs = log.join(edges, "hash").select(
        "branch", F.col("hash").alias("repair_hash"), F.col("version").alias("repair_version"), F.col("target").alias("name"))
    began = dates.select("branch", "version", F.col("release_ts").alias("_began"))
    ended = dates.select("branch", F.col("version").alias("repair_version"), F.col("release_ts").alias("_ended"))
    return (names.join(repairs, ["branch", "name"])
            .where((F.col("hash") != F.col("repair_hash")) & (version_key("repair_version") > version_key("version")))
            .join(commits.select("hash", "description"), "hash")
            .join(began, ["branch", "version"], "left").join(ended, ["branch", "repair_version"], "left")
            .select("branch", "hash", "repair_hash", "version", "description", "repair_version",
                    days_between("_began", "_ended").alias("days")))


def upgrade_options(settings: DataFrame, entries: DataFrame, exposure: DataFrame, regressions: DataFrame) -> DataFrame:
    """For each installed release and later release of its branch: advisories fixed and left open, and known faults taken in.

    Everything is counted where it changes along the branch's versions, and
    running totals over those few places give the figures of each target.
    """
    installed = settings.select("config_name", branch_of_series("series").alias("branch"),
                                version_key("config_version").alias("_own")).distinct()
    # A commit is a known fault from its own release until just before that of its last repair.
    faulty = regressions.groupBy("branch", "hash").agg(
        F.first("version").alias("version"), F.max(version_key("repair_version")).alias("_until"))
    spans = installed.join(faulty.withColumn("_at", version_key("version")), "branch").where("_at > _own")
    logged = (installed.join(entries.groupBy("branch", "version").agg(F.count("*").alias("commits"))
                             .withColumn("_at", version_key("version")), "branch").where("_at > _own"))
    built = F.coalesce(F.col("applicability").isin("y-applicable", "m-applicable"), F.lit(False)).cast("bigint")
    one = F.lit(1).cast("bigint")
    steps = [logged.select("config_name", "_at", "commits"),
             exposure.select("config_name", version_key("fixed_in").alias("_at"), one.alias("fixed"), built.alias("built")),
             spans.select("config_name", "_at", one.alias("faults")),
             spans.select("config_name", F.col("_until").alias("_at"), (-one).alias("faults"))]
    every = steps[0]
    for s in steps[1:]:
        every = every.unionByName(s, allowMissingColumns=True)
    counts = ["commits", "fixed", "built", "faults"]
    places = every.groupBy("config_name", "_at").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    whole, upto = Window.partitionBy("config_name"), Window.partitionBy("config_name").orderBy("_at")
    totals = places.select(
        "config_name", "_at", F.sum("commits").over(upto).alias("commits"), F.sum("fixed").over(upto).alias("fixed"),
        (F.sum("fixed").over(whole) - F.sum("fixed").over(upto)).alias("remaining"),
        (F.sum("built").over(whole) - F.sum("built").over(upto)).alias("remaining_built"),
        F.sum("faults").over(upto).alias("new_faults"))
    return logged.select("config_name", F.col("version").alias("target"), "branch", "_at").join(totals, ["config_name", "_at"]).drop("_at")


def backport_conflicts(missing: DataFrame, entries: DataFrame, commits: DataFrame) -> DataFrame:
    """For each missing fix and file it changes: how many mainline changes to the file, made between fault and fix, the branch lacks.

    `missing` are rows of missing_fixes. Changes are counted along each file's
    time line, so a file that most commits touch isn't paired with all its fixes.
    """
    paths = commits.select("hash", "commit_ts", F.explode(F.array_distinct("files")).alias("path")).where("path is not null")
    blamed = commits.select(F.col("hash").alias("blamed_hash"), F.col("commit_ts").alias("_from"))
    wanted = (missing.select("branch", "fix_hash", "blamed_hash").join(blamed, "blamed_hash")
              .join(paths.select(F.col("hash").alias("fix_hash"), F.col("commit_ts").alias("_to"), "path"), "fix_hash"))
    changes = (paths.where("commit_ts is not null").join(entries, "hash", "left_anti")
               .join(wanted.select("branch", "path").distinct(), "path")
               .join(carried_commits(entries, commits).select("branch", F.col("upstream_id").alias("hash")), ["branch", "hash"], "left_anti")
               .groupBy("branch", "path", F.col("commit_ts").alias("_at")).agg(F.count("*").alias("_n"), F.min("hash").alias("_latest")))
    # At one time, the end of a fix's span comes before the changes and the start of one after them.
    ends = wanted.select("branch", "path", "fix_hash", F.inline(F.array(
        F.struct(F.col("_to").alias("_at"), F.lit(-1).alias("_side")), F.struct(F.col("_from").alias("_at"), F.lit(1).alias("_side")))))
    line = Window.partitionBy("branch", "path").orderBy("_at", "_side").rowsBetween(Window.unboundedPreceding, 0)
    marks = changes.withColumn("_side", F.lit(0)).unionByName(ends, allowMissingColumns=True).select(
        "branch", "path", "fix_hash", "_side", F.coalesce(F.sum("_n").over(line), F.lit(0)).alias("_before"),
        F.last("_latest", ignorenulls=True).over(line).alias("_latest")).where("fix_hash is not null")
    found = marks.groupBy("branch", "path", "fix_hash").agg(
        (F.max(F.when(F.col("_side") == -1, F.col("_before"))) - F.max(F.when(F.col("_side") == 1, F.col("_before")))).alias("_n"),
        F.max(F.when(F.col("_side") == -1, F.col("_latest"))).alias("_latest"))
    lacking = F.when(F.col("_from").isNotNull() & F.col("_to").isNotNull(), F.greatest("_n", F.lit(0)))
    return wanted.join(found, ["branch", "path", "fix_hash"]).select(
        "branch", "fix_hash", "path", lacking.alias("lacking"), F.when(lacking > 0, F.col("_latest")).alias("latest_hash"))
