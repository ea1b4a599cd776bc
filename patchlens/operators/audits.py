"""Checks of the records against each other: release logs, build configurations and the origins that backports name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import branch_of_series, strip_ws, version_key
from ..sources.tags import numeric_tags

_NAMES_ORIGIN = r"(?iU)commit\s+[0-9a-f]{40}\s+upstream|upstream\s+commit\s+[0-9a-f]{40}(?![0-9a-f])"


def release_log_audit(entries: DataFrame, assigned: DataFrame, release_tags: DataFrame) -> DataFrame:
    """Compare each branch's log with the releases that the history gives (`assigned`, from the lowest tag on).

    Logged commits of releases outside the tagged range can't be checked and are left out.
    """
    range_ = numeric_tags(release_tags, with_series_tag=False).groupBy("branch").agg(
        F.min("vkey").alias("_low"), F.max("vkey").alias("_high"))
    tagged = range_.join(entries, "branch", "left_semi")
    logged = entries.select("branch", "hash", F.col("version").alias("logged_version"))
    both = logged.join(assigned.select("branch", "hash", F.col("version").alias("assigned_version")), ["branch", "hash"], "full")
    key = version_key("logged_version")
    verdict = (F.when(F.col("logged_version").isNull(), "not logged").when(F.col("assigned_version").isNull(), "not in history")
               .when(key == version_key("assigned_version"), "confirmed").otherwise("other version"))
    return both.join(tagged, "branch").where(F.col("assigned_version").isNotNull() | ((key > F.col("_low")) & (key <= F.col("_high")))).select(
        "branch", "hash", "logged_version", "assigned_version", verdict.alias("verdict"))


def config_change_impact(settings: DataFrame, rows: DataFrame) -> DataFrame:
    """Enriched commits whose applicability changes from one configuration file of their series to the next.

    `symbols` are the commit's build options that changed between y, m and off.
    """
    files = settings.select("series", "config_name", "config_version").distinct()
    order = Window.partitionBy("series").orderBy(version_key("config_version"), "config_name")
    steps = files.select(branch_of_series("series").alias("branch"), F.col("config_name").alias("from_config"),
                         F.lead("config_name").over(order).alias("to_config")).where("to_config is not null")
    value = F.lower("value")
    on = settings.select("config_name", "symbol", F.when(value == "y", 2).when(value == "m", 1).alias("state")).where("state is not null")
    states = (steps.join(on.withColumnRenamed("config_name", "from_config"), "from_config").select(*steps.columns, "symbol", F.col("state").alias("a"), F.lit(0).alias("b"))
              .union(steps.join(on.withColumnRenamed("config_name", "to_config"), "to_config").select(*steps.columns, "symbol", F.lit(0), "state"))
              .groupBy(*steps.columns, "symbol").agg(F.max("a").alias("a"), F.max("b").alias("b")))
    # Options that are off in both files can't tell the two apart.
    found = (rows.select("branch", "hash", F.posexplode("configs").alias("nth", "symbol")).join(states, ["branch", "symbol"])
             .groupBy("from_config", "hash", "to_config", "branch")
             .agg(F.max("a").alias("a"), F.max("b").alias("b"),
                  F.array_sort(F.collect_list(F.when(F.col("a") != F.col("b"), F.struct("nth", "symbol")))).alias("_s")))

    def label(c: str):
        return F.when(F.col(c) == 2, "y-applicable").when(F.col(c) == 1, "m-applicable").otherwise("Not applicable")

    return found.where("a <> b").select("from_config", "hash", "to_config", "branch", label("a").alias("before"), label("b").alias("after"),
                                        F.transform("_s", lambda s: s["symbol"]).alias("symbols"))


def recover_origins(entries: DataFrame, commits: DataFrame) -> DataFrame:
    """Mainline commits that backports naming no origin can come from: same subject, and a changed path in common.

    `origin` is set where just one fits. Commits alike in subject and paths are
    compared as one, so many copies don't make many pairs.
    """
    paths = F.array_sort(F.array_distinct(F.filter("files", lambda p: p.isNotNull())))
    alike = commits.select("hash", "message", strip_ws("description").alias("subject"), paths.alias("paths")).where("subject <> ''").withColumn(
        "kind", F.sha2(F.to_json(F.struct("subject", "paths")), 256))
    logged = entries.select("branch", "hash").join(alike.where(~F.col("message").rlike(_NAMES_ORIGIN)), "hash")
    mainline = alike.join(entries, "hash", "left_anti").groupBy("kind").agg(
        F.first("subject").alias("subject"), F.first("paths").alias("paths"), F.count("*").alias("n"), F.min("hash").alias("origin"))
    ours = logged.groupBy(F.col("kind").alias("ours")).agg(F.first("subject").alias("subject"), F.first("paths").alias("paths"))
    pairs = (ours.select("ours", "subject", F.explode("paths").alias("path"))
             .join(mainline.select("kind", "subject", "n", "origin", F.explode("paths").alias("path")), ["subject", "path"])
             .select("ours", "kind", "n", "origin").distinct())
    found = pairs.groupBy(F.col("ours").alias("kind")).agg(F.sum("n").alias("candidates"), F.min("origin").alias("_first"))
    return logged.join(found, "kind").select("branch", "hash", F.when(F.col("candidates") == 1, F.col("_first")).alias("origin"), "candidates")
