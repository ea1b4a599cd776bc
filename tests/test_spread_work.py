"""Work over whole tables is spread over several tasks, with the same result."""

import pytest
from pyspark.sql import functions as F

from patchlens.operators import lineage
from patchlens.operators.enrich import enrich_commits
from patchlens.plans import catalog
from patchlens.plans.checkpoints import cut_lineage
from patchlens.sources import run_history


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_history_blocks_are_numbered_across_partitions(uncoalesced):
    lines = [(i, "=" * 20 if i % 7 == 3 else f"line {i}") for i in range(500)]
    got = run_history.number_blocks(uncoalesced.createDataFrame(lines[::-1], "line_no long, line string"))
    rows = got.withColumn("task", F.spark_partition_id()).collect()
    assert {r["line_no"]: r["block"] for r in rows} == {i: sum(x[1][0] == "=" for x in lines[:i]) for i in range(500)}
    assert len({r["task"] for r in rows}) > 1


def test_advisory_csv_is_written_in_parts(uncoalesced, sf):
    assert len(catalog.read_cve_csv(uncoalesced, sf).inputFiles()) > 1


def test_enriched_rows_are_not_moved_for_what_is_known_per_branch(spark, capsys):
    """The last joins of enrichment are on the hash alone. The commits are made up for the test."""
    a, b = "a" * 40, "b" * 40
    entries = spark.createDataFrame([("6.1.y", 1, a, "6.1.2"), ("5.10.y", 1, a, "5.10.3"), ("6.1.y", 2, b, "6.1.2")],
                                    "branch string, seq long, hash string, version string")
    commits = spark.createDataFrame([(a, None, None, "x: one", "x: one", ["x/a.c", "x/b.c"]), (b, None, None, "y: two", "y: two", ["gone.c"])],
                                    "hash string, author_ts timestamp_ntz, commit_ts timestamp_ntz, description string, message string, files array<string>")
    config = spark.createDataFrame([("x/a.c", None), ("x/b.c", "CONFIG_X")], "path string, symbol string")
    settings = spark.createDataFrame([("6.1.y", "CONFIG_X", "m")], "branch string, symbol string, value string")
    rows = enrich_commits(entries, commits, config, settings)
    rows.explain(True)
    joins = [x for x in capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].splitlines() if "Join " in x]
    assert "hash" in joins[0] and "branch" not in joins[0] and "branch" not in joins[1]
    assert {(r["branch"], r["hash"][0], *(r["configs"] or ()), r["config_note"], r["applicability"]) for r in rows.collect()} == {
        ("6.1.y", "a", "CONFIG_X", None, "m-applicable"), ("5.10.y", "a", "CONFIG_X", None, None), ("6.1.y", "b", "File not found", "Not applicable")}


def test_the_last_steps_of_long_chains_dont_move_all_references(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(lineage, "cut_lineage", lambda df: steps.append(df._jdf.queryExecution().executedPlan().toString()) or cut_lineage(df))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = spark.createDataFrame([(str(i), str(i + 1), i < 5) for i in range(6)], "hash string, target string, resolved boolean")
        keys = lineage.fix_chain_keys(spark.createDataFrame([("0",), ("3",)], "hash string"), edges).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted((r["root"], r["depth"], r["fix_hash"], r["resolved"]) for r in keys) == sorted(
        (str(a), n, str(a + n), a + n < 6) for a in (0, 3) for n in range(1, 7 - a))
    assert len(steps) == 6 and all("BroadcastHashJoin" in s and "hashpartitioning" not in s for s in steps[1:])
