"""Rerun safety of the incremental jobs."""

import pytest

from patchlens.plans import jobs
from patchlens.plans.checkpoints import fresh_dir


def _inputs(spark, sf):
    return [spark.read.parquet(f"{sf}/{t}.parquet")
            for t in ("release_lines", "commit_objects", "source_tree", "config_lines")]


def _keyed(df):
    return sorted((r["branch"], r["hash"], r["version"], r["severity"], r["applicability"]) for r in df.collect())


def test_stop_and_rerun_equals_one_run(spark, sf):
    clean = fresh_dir(spark, "clean")
    jobs.enrich_release_commits(spark, clean, *_inputs(spark, sf))
    want = jobs.commit_store(spark, clean).read()

    # A run stopped after writing part of its batch but before committing it.
    stopped = fresh_dir(spark, "stopped")
    store = jobs.commit_store(spark, stopped)
    store.write_batch(want.limit(40), store.next_batch())
    assert store.read().count() == 0
    jobs.enrich_release_commits(spark, stopped, *_inputs(spark, sf))
    got = store.read()
    assert _keyed(got) == _keyed(want)
    assert got.select("branch", "hash").distinct().count() == got.count()

    again = jobs.enrich_release_commits(spark, stopped, *_inputs(spark, sf))
    assert again.added == 0 and store.read().count() == got.count()


@pytest.mark.parametrize("step", ["write_batch", "commit"])
def test_advisories_after_a_stop_equal_one_run(spark, sf, monkeypatch, step):
    pages = spark.read.parquet(f"{sf}/advisory_pages.parquet")
    clean, stopped = fresh_dir(spark, "clean"), fresh_dir(spark, "stopped")
    jobs.ingest_advisories(spark, clean, pages)

    def stop_after(table, *args):
        done(table, *args)
        if step == "commit" or table.root.endswith("cve_fixes"):
            raise InterruptedError

    done = getattr(jobs.BatchTable, step)
    with monkeypatch.context() as m:
        m.setattr(jobs.BatchTable, step, stop_after)
        with pytest.raises(InterruptedError):
            jobs.ingest_advisories(spark, stopped, pages)
    jobs.ingest_advisories(spark, stopped, pages)
    for want, got in zip(jobs.advisory_stores(spark, clean), jobs.advisory_stores(spark, stopped)):
        assert want.read().count() > 0
        assert sorted(map(str, got.read().collect())) == sorted(map(str, want.read().collect()))
