"""The daily refresh after a stop, and the streaming refresh for any split, order and restart."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from patchlens.plans import catalog, jobs, refresh
from patchlens.plans.checkpoints import fresh_dir
from patchlens.plans.store import BatchTable
from patchlens.streaming import refresh as stream

TABLES = ("release_lines", "commit_objects", "source_tree", "config_lines", "advisory_pages", "release_tags")


@pytest.fixture(scope="module")
def tables(spark, sf):
    return {t: spark.read.parquet(f"{sf}/{t}.parquet").cache() for t in TABLES}


def _rows(df):
    return sorted(map(str, df.collect()))


class _Stop(Exception):
    """Stands for a lost driver."""


def _stop_after(monkeypatch, writes):
    """Let only so many batch writes and batch records happen."""
    left = [writes]
    for name in ("write_batch", "commit"):
        def run(self, *args, done=getattr(BatchTable, name)):
            if not left[0]:
                raise _Stop
            left[0] -= 1
            return done(self, *args)
        monkeypatch.setattr(BatchTable, name, run)


def test_daily_refresh_stopped_after_any_write_leaves_the_record_of_a_clean_run(spark, sf, tables, monkeypatch):
    cutoffs = refresh.history_cutoffs(spark.read.parquet(f"{sf}/run_history_lines.parquet"))[0].cache()
    half = tables["release_lines"].where("line_no % 2 = 0")
    pages = tables["advisory_pages"].where("fetched_at < '2025-01-01'")

    def run(root, lines=tables["release_lines"], landed=tables["advisory_pages"]):
        t = tables
        return _rows(refresh.refresh_daily(spark, root, dt.datetime(2026, 1, 1), lines, t["commit_objects"], t["source_tree"],
                                           t["config_lines"], landed, t["release_tags"], catalog.STABLE_ADDR, catalog.SECURITY_ADDR, cutoffs))
    clean, stopped = fresh_dir(spark, "clean"), fresh_dir(spark, "stopped")
    run(clean, half, pages)
    shutil.copytree(clean, stopped)
    want = run(clean)
    assert "kernel_status='UPDATED'" in want[0] and "cve_status='UPDATED'" in want[0]
    # The run writes its start, the commits, the advisories with their fixes and the record, and commits each of the four.
    # Each number lets one attempt get that many writes and commits further.
    for writes in (1, 2, 1, 2, 1, 2, 3, 1):
        with monkeypatch.context() as m:
            _stop_after(m, writes)
            with pytest.raises(_Stop):
                run(stopped)
    assert run(stopped) == want
    assert _rows(jobs.stored_advisories(spark, stopped)) == _rows(jobs.stored_advisories(spark, clean))
    assert "UP-TO-DATE" in run(stopped)[0]


def test_stream_equals_the_batch_jobs_for_any_order_and_after_stops(spark, tables, monkeypatch):
    lines, pages = tables["release_lines"], tables["advisory_pages"]
    # Made up for the test: every fifth line is listed again at the end under another version, and some pages are fetched
    # again later, a few of them without an advisory.
    again = lines.where("line_no % 5 = 0").select(
        "branch", (F.col("line_no") + 1_000_000).alias("line_no"), F.regexp_replace("line", r"^\s*(\d+\.\d+)\.\d+", "$1.999").alias("line"))
    lines = lines.select("branch", "line_no", "line").union(again)
    later = pages.where("http_status = 200 and crc32(url) % 3 = 0").select(
        "url", (F.col("fetched_at") + F.expr("interval 90 days")).alias("fetched_at"), "http_status",
        F.when(F.crc32("url") % 2 == 0, F.lit("<pre>Subject: nothing here</pre>")).otherwise(F.col("html")).alias("html"))
    pages = pages.select(later.columns).union(later).withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    batch = fresh_dir(spark, "batch")
    static = tables["commit_objects"], tables["source_tree"], tables["config_lines"]
    jobs.enrich_release_commits(spark, batch, lines, *static)
    jobs.ingest_advisories(spark, batch, pages)
    want = _rows(jobs.commit_store(spark, batch).read())
    advisories = jobs.stored_advisories(spark, batch).select("source_url", "cve_id", F.size("fixes"))
    totals = {("release_lines", lines.count(), len(want)), ("advisory_pages", pages.count(), advisories.count())}

    root = fresh_dir(spark, "stream")
    sources = jobs.prepare_sources(spark, root, *static)
    # Later lines and pages land first.
    for name, table, order in (("lines", lines, F.desc("line_no")), ("pages", pages, F.desc("fetched_at"))):
        table.repartitionByRange(2, order).write.parquet(f"{root}/in/{name}")

    def run():
        stream.refresh_from(spark, root, f"{root}/in/lines", f"{root}/in/pages", sources)
    with monkeypatch.context() as m:
        _stop_after(m, 6)  # in the middle of the second batch of lines
        with pytest.raises(Exception):
            run()
    run()
    assert _rows(jobs.stored_commits(spark, root)) == want
    got = stream.current_advisories(stream.page_store(spark, root).read()).select("source_url", "cve_id", "fixes")
    assert {(r[0], r[1], len(r[2] or [])) for r in got.collect()} == {tuple(r) for r in advisories.collect()}
    log = stream.run_log(spark, root)
    assert log.count() == log.select("feed", "batch").distinct().count() == 4
    assert {tuple(r) for r in stream.run_totals(log).collect()} == totals
