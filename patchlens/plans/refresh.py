"""The daily refresh: stored state, resume dates, status records and history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.exprs import version_key
from ..sources.release_log import parse_release_log
from ..sources.run_history import BRANCH_STATUS_TYPE, latest_run, parse_run_history
from ..sources.tags import latest_release
from .jobs import advisory_stores, commit_store, enrich_release_commits, ingest_advisories, stored_advisories
from .store import BatchTable

START_OF_ADVISORIES = "2020-01-01"
STATUS_COLUMNS = ["run_ts", "kernel_status", "cve_status", "branches", "cve_start", "new_cves"]


def history_cutoffs(run_history_lines: DataFrame) -> tuple[DataFrame, dt.datetime | None]:
    """Per-branch version cutoffs and the cutoff time of the latest history record.

    The latest record is one row; its run time is brought to the driver as a
    scalar and its branches stay a DataFrame.
    """
    latest = latest_run(parse_run_history(run_history_lines))
    row = latest.select("run_ts").first()
    cutoffs = latest.select(F.explode("branches").alias("b")).select(
        F.col("b.branch").alias("branch"), F.col("b.last_version").alias("cutoff_version")
    )
    return cutoffs, (row["run_ts"] if row else None)


def stored_commit_rows(enriched: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Enriched rows whose version is at most their branch's cutoff."""
    return enriched.join(F.broadcast(cutoffs), "branch").where(
        version_key("version") <= version_key("cutoff_version")
    ).drop("cutoff_version")


def stored_advisory_rows(advisories: DataFrame, cutoff_ts) -> DataFrame:
    if cutoff_ts is None:
        return advisories.where(F.lit(False))
    return advisories.where(F.col("fetched_at") < F.lit(cutoff_ts))


def new_commits(release_lines: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Logged entries whose (branch, hash) the stored table does not hold (anti join)."""
    return parse_release_log(release_lines).join(stored_keys, ["branch", "hash"], "left_anti").select(
        "branch", "hash", "version", "seq"
    )


def seed_stores(spark: SparkSession, root: str, commits: DataFrame | None, advisories: DataFrame | None,
                fixes: DataFrame | None) -> None:
    """Write an existing state as the first committed batch of fresh stores."""
    if commits is not None:
        cs = commit_store(spark, root)
        cs.write_batch(commits, 1)
        cs.commit(1, -1)
    if advisories is not None:
        adv, fx = advisory_stores(spark, root)
        adv.write_batch(advisories, 1)
        fx.write_batch(fixes, 1)
        adv.commit(1, -1)


def advisory_resume_start(stored_days: DataFrame) -> DataFrame:
    """One `start` day: the one after the last stored one, or the first advisory day when none are stored."""
    return stored_days.agg(F.coalesce(F.date_add(F.max("day"), 1), F.to_date(F.lit(START_OF_ADVISORIES))).alias("start"))


def advisory_resume_dates(spark: SparkSession, stored_days: DataFrame, as_of: dt.date) -> DataFrame:
    """Days still to load, from advisory_resume_start through as_of; none when the start is later."""
    start = F.col("start")
    return advisory_resume_start(stored_days).select(F.explode(
        F.when(start <= F.lit(as_of), F.sequence(start, F.lit(as_of), F.expr("interval 1 day")))
        .otherwise(F.array().cast("array<date>"))
    ).alias("day"))


def status_record(spark: SparkSession, run_ts: dt.datetime, branches: DataFrame, new_cves: int,
                  cve_start) -> DataFrame:
    """One typed status record from per-branch counts (branch, last_version,
    latest_tag, new_commits) and the advisory count."""
    b = branches.select(F.struct(
        version_key(F.regexp_replace("branch", r"\.y$", "")).alias("_k"), "branch", "last_version",
        "latest_tag", F.col("new_commits").cast("bigint").alias("new_commits")).alias("s"))
    agg = b.agg(F.sort_array(F.collect_list("s")).alias("_b")).select(
        F.transform("_b", lambda s: s.dropFields("_k")).cast(BRANCH_STATUS_TYPE).alias("branches"))
    any_commits = F.exists("branches", lambda s: s["new_commits"] > 0)
    return agg.select(
        F.lit(run_ts).cast("timestamp_ntz").alias("run_ts"),
        F.when(any_commits, "UPDATED").otherwise("UP-TO-DATE").alias("kernel_status"),
        F.lit("UPDATED" if new_cves > 0 else "UP-TO-DATE").alias("cve_status"),
        "branches",
        F.lit(cve_start).cast("date").alias("cve_start"),
        F.lit(new_cves).cast("bigint").alias("new_cves"),
    )


def _started_run(spark: SparkSession, root: str) -> tuple[int, int, int, dt.date | None]:
    """The run's number, the last batches of both stores and the first day to load, as they were before it began.

    The first attempt at a run saves them ahead of all other writes. After a stop,
    the next attempt goes on with the saved ones, as the run has no status record yet.
    """
    number = BatchTable(spark, f"{root}/run_status", StructType(), []).next_batch()
    starts = BatchTable(spark, f"{root}/run_starts", StructType.fromDDL("commits int, advisories int, cve_start date"), [])
    if number not in starts.committed():
        stores = commit_store(spark, root), advisory_stores(spark, root)[0]
        first_day = advisory_resume_start(stores[1].read().select("day")).first()[0]
        state = spark.createDataFrame([(*(s.next_batch() - 1 for s in stores), first_day)], starts.schema)
        starts.write_batch(state, number)
        starts.commit(number, 1)
    return (number, *starts.read([number]).first())


def refresh_daily(spark: SparkSession, root: str, run_ts: dt.datetime, release_lines: DataFrame,
                  commit_objects: DataFrame, source_tree: DataFrame, config_lines: DataFrame,
                  advisory_pages: DataFrame, release_tags: DataFrame, stable_addr: str,
                  security_addr: str, cutoffs: DataFrame, kept: str | None = None) -> DataFrame:
    """Bring both stores up to date, then append a status record to the history.

    The record counts every row stored since the run first began, also by attempts
    that were stopped, so a run that is stopped anywhere and started again leaves
    the tables and the record of a clean one. The record is the last write.
    """
    number, commits_before, advisories_before, first_day = _started_run(spark, root)
    enrich_release_commits(spark, root, release_lines, commit_objects, source_tree, config_lines, stable_addr, security_addr, kept)
    ingest_advisories(spark, root, advisory_pages)

    def added(store: BatchTable, before: int) -> DataFrame:
        return store.read([b for b in store.committed() if b > before])

    per_branch = added(commit_store(spark, root), commits_before).groupBy("branch").agg(F.count("*").alias("new_commits"))
    branches = parse_release_log(release_lines).select("branch").distinct()
    tags = latest_release(release_tags).select("branch", F.col("tag").alias("latest_tag"))
    rows = (branches.join(F.broadcast(cutoffs.withColumnRenamed("cutoff_version", "last_version")), "branch", "left")
            .join(tags, "branch", "left").join(per_branch, "branch", "left")
            .select("branch", "last_version", "latest_tag", F.coalesce("new_commits", F.lit(0)).alias("new_commits")))
    rec = status_record(spark, run_ts, rows, added(advisory_stores(spark, root)[0], advisories_before).count(), first_day)
    history = BatchTable(spark, f"{root}/run_status", rec.schema, [])
    history.write_batch(rec, number)
    history.commit(number, 1)
    return history.read([number])


__all__ = ["history_cutoffs", "stored_commit_rows", "stored_advisory_rows", "new_commits", "seed_stores",
           "advisory_resume_dates", "status_record", "refresh_daily", "stored_advisories", "STATUS_COLUMNS"]
