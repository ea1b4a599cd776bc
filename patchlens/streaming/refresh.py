"""The refresh as a Structured Streaming job.

Release-log lines and advisory pages arrive as files in landing folders. Each
feed is a checkpointed file stream whose micro-batches are merged into the
stored tables by `foreachBatch`:

* A batch of log lines is reduced to one partial entry for each (branch, hash):
  its first position, and the version of its last listing. Partial entries merge
  by minimum and maximum, so batches can come in any order. Only hashes that are
  new get enriched; where a later batch lists a stored hash again, its new
  position and version are stored as a revision.
* A batch of pages adds what each usable fetch says. A URL's latest fetch counts,
  whichever batch brings it, also if it announces nothing any more.

The last write of a batch is its record in the feed's log, with the rows read and
stored. It makes all tables of the batch visible at once. A batch that is
replayed after a stop either has its record and is skipped, or is written anew in
place of its unfinished folders, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..plans import jobs
from ..plans.checkpoints import cut_lineage
from ..plans.store import BatchTable
from ..sources.advisories import extract_cve_fixes, parse_advisories, scan_advisories
from ..sources.release_log import merge_entries, partial_entries
from ..sources.tables import read_table

LINE_SCHEMA = "branch string, line_no bigint, line string"
PAGE_SCHEMA = "url string, fetched_at timestamp_ntz, http_status int, html string"
ENTRY_SCHEMA = "branch string, hash string, first_no bigint, last_no bigint, version string, description string"
FETCH_SCHEMA = ("source_url string, day date, msg_no bigint, fetched_at timestamp_ntz, cve_id string, description string, "
                "fixes array<struct<branch:string,fixed_version:string,fix_hash:string,link:string>>")
FEEDS = ["release_lines", "advisory_pages"]


def land_in_batches(df: DataFrame, folder: str, key: str, parts: int) -> None:
    """Split a table into `parts` landed files by a hash of a key column."""
    df.repartition(parts, F.col(key)).write.mode("overwrite").parquet(folder)


def stream_feed(spark: SparkSession, source: str, schema: str, checkpoint: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    """Hand every landed file to `on_batch(rows, batch id)` once, in micro-batches numbered from 1."""
    query = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
             .writeStream.foreachBatch(lambda rows, epoch: on_batch(rows, epoch + 1))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def merge_lines(spark: SparkSession, root: str, lines: DataFrame, batch: int, sources: jobs.Sources) -> None:
    """Merge one batch of release-log lines into the stored commit table."""
    commits, revisions = jobs.commit_store(spark, root), jobs.revision_store(spark, root)
    if batch in commits.committed():
        return
    partial = BatchTable(spark, f"{root}/log_entries", StructType.fromDDL(ENTRY_SCHEMA), [], commits)
    partial.write_batch(partial_entries(lines), batch)
    own = partial.read([batch]).select("branch", "hash")
    merged = merge_entries(partial.read([*commits.committed(), batch]).join(own, ["branch", "hash"], "left_semi"))
    stored = jobs.stored_commits(spark, root).select(
        "branch", "hash", F.col("seq").alias("_seq"), F.col("version").alias("_version"), F.lit(True).alias("_stored"))
    placed = cut_lineage(merged.join(stored, ["branch", "hash"], "left"))
    moved = placed.where("_stored and (seq <> _seq or version <> _version)")
    revisions.write_batch(moved.select("branch", "hash", "seq", "version"), batch)
    new = placed.where("_stored is null").select(merged.columns)
    commits.write_batch(jobs.enriched_rows(new, sources), batch)
    commits.commit(batch, commits.read([batch]).count(), lines.count())


def page_store(spark: SparkSession, root: str) -> BatchTable:
    """What each usable fetch of an announcement page says; `cve_id` is null if it announces nothing."""
    return BatchTable(spark, f"{root}/advisory_fetches", StructType.fromDDL(FETCH_SCHEMA), [])


def current_advisories(fetches: DataFrame) -> DataFrame:
    """One row per announcement, from the latest fetch of its page."""
    rest = [c for c in fetches.columns if c not in ("source_url", "fetched_at")]
    last = F.max(F.struct("fetched_at", *rest)).alias("last")
    return fetches.groupBy("source_url").agg(last).select("source_url", "last.*").where("cve_id is not null")


def merge_pages(spark: SparkSession, root: str, pages: DataFrame, batch: int) -> None:
    """Add one batch of landed advisory pages to the stored advisories."""
    store = page_store(spark, root)
    done = store.committed()
    if batch in done:
        return
    scanned = cut_lineage(scan_advisories(pages))
    parsed = cut_lineage(parse_advisories(scanned))
    fixes = extract_cve_fixes(parsed).groupBy("source_url").agg(
        F.array_sort(F.collect_list(F.struct("branch", "fixed_version", "fix_hash", "link"))).alias("fixes"))
    store.write_batch(scanned.select(F.col("url").alias("source_url"), "day", "msg_no", "fetched_at")
                      .join(parsed.select("source_url", "cve_id", "description"), "source_url", "left")
                      .join(fixes, "source_url", "left"), batch)
    own = store.read([batch]).select("source_url")
    # Later fetches can also take an advisory back, so what counts is the change among this batch's pages.
    before, after = (current_advisories(store.read(b).join(own, "source_url", "left_semi")).count() for b in (done, [*done, batch]))
    store.commit(batch, after - before, pages.count())


def refresh_from(spark: SparkSession, root: str, lines_folder: str, pages_folder: str, sources: jobs.Sources) -> None:
    """Take in everything that has landed in two folders since the last run with this root."""
    stream_feed(spark, lines_folder, LINE_SCHEMA, f"{root}/checkpoints/release_lines",
                lambda rows, batch: merge_lines(spark, root, rows, batch, sources))
    stream_feed(spark, pages_folder, PAGE_SCHEMA, f"{root}/checkpoints/advisory_pages",
                lambda rows, batch: merge_pages(spark, root, rows, batch))


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """One record for each feed and batch: `feed`, `batch`, `finished_at`, `rows_read` and `rows_stored`."""
    logs = [store.log().withColumn("feed", F.lit(feed)) for feed, store in zip(
        FEEDS, (jobs.commit_store(spark, root), page_store(spark, root)))]
    return logs[0].unionByName(logs[1]).select("feed", "batch", "finished_at", "rows_read", F.col("rows").alias("rows_stored"))


def run_totals(log: DataFrame) -> DataFrame:
    """Rows read and stored by each feed over all batches; 0 for a feed without any."""
    feeds = log.sparkSession.createDataFrame([(f,) for f in FEEDS], "feed string")
    totals = log.groupBy("feed").agg(F.sum("rows_read").alias("rows_read"), F.sum("rows_stored").alias("rows_stored"))
    return feeds.join(totals, "feed", "left").select(
        "feed", F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce("rows_stored", F.lit(0)).cast("bigint").alias("rows_stored"))


def run_refresh_stream(spark: SparkSession, folder: str, root: str, stable_addr: str, security_addr: str, parts: int = 4) -> None:
    """Land the release lines and pages of a table folder in several files, and stream them into the stores under `root`."""
    land_in_batches(read_table(spark, folder, "release_lines"), f"{root}/in/release_lines", "line_no", parts)
    pages = read_table(spark, folder, "advisory_pages").select(
        "url", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "http_status", "html")
    land_in_batches(pages, f"{root}/in/advisory_pages", "url", parts)
    sources = jobs.prepare_sources(spark, root, *(read_table(spark, folder, t) for t in ("commit_objects", "source_tree", "config_lines")),
                                   stable_addr, security_addr)
    refresh_from(spark, root, f"{root}/in/release_lines", f"{root}/in/advisory_pages", sources)


def stream_result(spark: SparkSession, root: str) -> DataFrame:
    """Per branch, the stored commits and the stored fix rows that name it."""
    c = jobs.stored_commits(spark, root).groupBy("branch").agg(F.count("*").alias("commits"))
    fixes = current_advisories(page_store(spark, root).read()).select(F.explode("fixes").alias("fix"))
    f = fixes.groupBy(F.col("fix.branch").alias("branch")).agg(F.count("*").alias("cve_fixes"))
    return c.join(f, "branch", "full").select(
        "branch", F.coalesce("commits", F.lit(0)).cast("bigint").alias("commits"),
        F.coalesce("cve_fixes", F.lit(0)).cast("bigint").alias("cve_fixes"))
