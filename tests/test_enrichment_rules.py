"""Enrichment over whole tables, and cases where references, hash lists or exports could lose rows.

All commits, hashes and texts in the cases are made up for the tests.
"""

import os

from pyspark.sql import functions as F

from patchlens.functions.messages import severity
from patchlens.operators import cve, filters
from patchlens.operators.lineage import resolve_short_hashes
from patchlens.plans import catalog
from patchlens.plans.checkpoints import fresh_dir
from patchlens.plans.jobs import prepare_sources
from tests.conftest import data_folder

A, B, C = "abcdef1" + "1" * 33, "abcdef1" + "2" * 33, "9" * 40


def _commits(spark):
    return spark.createDataFrame([("6.1.y", A), ("6.1.y", B), ("6.1.y", C)], "branch string, hash string")


def test_reference_that_shares_only_its_first_digits_stays(spark):
    refs = spark.createDataFrame([(C, "ABCDEF11"), (A, "abcdef13"), (B, "abcdef1"), ("x", None)], "hash string, fixes_ref string")
    got = {r["hash"]: (r["target"], r["resolved"]) for r in resolve_short_hashes(refs, _commits(spark)).collect()}
    assert got == {C: (A, True), A: ("abcdef13", False), B: ("abcdef1", False)}


def test_hash_lists_match_either_way_at_any_length(spark):
    def found(hashes):
        return {r["hash"] for r in filters.filter_hash(_commits(spark), hashes).collect()}
    assert found(["ABCDEF12"]) == {B}
    assert found([C + "00"]) == {C}
    assert found([""]) == {A, B, C}
    assert found([]) == set()
    assert found([f"{i:040x}" for i in range(20_000)] + ["9"]) == {C}


def test_advisories_with_short_fix_hashes_are_found(spark):
    fixes = spark.createDataFrame([("6.1.y", "abcdef12", "CVE-1", 1), ("5.10.y", C, "CVE-2", 2)],
                                  "branch string, fix_key string, cve_id string, seq long")
    assert [r["hash"] for r in cve.cve_xref(_commits(spark), fixes).collect()] == [B]
    rows = cve.cve_annotate(_commits(spark), fixes).where("cves is not null").collect()
    assert [(r["hash"], r["cves"]) for r in rows] == [(B, ["CVE-1"])]


def test_enriched_rows(spark, sf):
    rows = catalog.enrich_release_commits(spark, sf).collect()
    entries = catalog.parse_release_log_query(spark, sf).collect()
    known = {r["hash"] for r in catalog.parse_commit_export_query(spark, sf).select("hash").collect()}
    assert len(rows) == len(entries) == len({(r["branch"], r["hash"]) for r in rows})
    for r in rows:
        if r["hash"] not in known:
            assert (r["description"], r["version"], r["severity"], r["fixes"]) == ("commit not found locally", None, "Unknown", [])
        assert r["link"].endswith(r["hash"])
        assert [f["depth"] for f in r["fixes"]] == list(range(1, len(r["fixes"]) + 1))


def test_odd_tables_run(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "..", "odd") if not os.path.isdir(
        data_folder("odd")) else data_folder("odd")
    rows = catalog.enrich_release_commits(spark, odd).collect()
    assert len(rows) == len({(r["branch"], r["hash"]) for r in rows})
    assert catalog.parse_commit_export_query(spark, odd).count() == \
        spark.read.parquet(f"{odd}/commit_objects.parquet").select("hash").distinct().count()
    assert catalog.enrich_release_commits(spark, odd).where(F.col("severity").isNull()).count() == 0


def test_severity_is_that_of_the_first_rule_found(spark):
    rules = [(f"L{i}", f"r{i}", rf"\bword{i}\b", i % 2 == 0) for i in range(40)] + [("Last", "part", "ing", False)]
    texts = {"word39 Word8 WORD7 word12": "r7", "WORD8 word30 word31": "r30", "sWORD1 word1s": None, "nothinG": "part", "word38\nword25": "r25",
             "": None}
    df = spark.createDataFrame([(t,) for t in texts], "message string")
    got = {r["message"]: r["s"]["severity_reason"] for r in df.select("message", severity("message", rules=rules).alias("s")).collect()}
    assert got == texts


def test_messages_are_read_before_commits_are_moved(spark):
    day = "2024-05-03 11:48:53 +0530"
    rows = [(A, [], day, day, "net: fix it", "net: fix it\n\nFixes: 99999999 (\"net: old\")", ["net/a.c"])] * 2 + [
        (C, [], day, day, "net: old", "net: old\n\nCc: stable@vger.kernel.org", ["net/a.c"])]
    export = spark.createDataFrame(rows, "hash string, parents array<string>, author_date string, commit_date string, "
                                         "subject string, message string, files array<string>")
    tree = spark.createDataFrame([("net/Makefile", "obj-$(CONFIG_A) += a.o"), ("net/a.c", None)], "path string, content string")
    config = spark.createDataFrame([("config-6.1.1", 1, "CONFIG_A=y")], "config_name string, line_no long, line string")
    found = prepare_sources(spark, fresh_dir(spark, "facts"), export, tree, config)
    assert "message" not in found.facts.columns
    got = {r["hash"]: (r["severity"], r["cc_stable"]) for r in found.facts.collect()}
    assert found.facts.count() == 2 and got == {A: ("High", False), C: ("Unknown", True)}
    assert [tuple(r) for r in found.edges.collect()] == [(A, C, True)]
