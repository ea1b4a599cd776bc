"""Reports on installed releases, on small tables made up for the tests."""

import datetime as dt

from patchlens.operators import exposure
from patchlens.operators.lineage import linked_commits

LOG = "branch string, seq long, hash string, version string"
FIX = "source_url string, cve_id string, branch string, fixed_version string, fix_key string"
A, B, C, D, M, N = (c * 40 for c in "abcdef")


def test_advisory_audit(spark):
    log = spark.createDataFrame([("6.1.y", 1, A, "6.1.2"), ("6.1.y", 2, "b1" + B[2:], "6.1.3"), ("6.1.y", 3, "b2" + B[2:], "6.1.3"),
                                 ("5.10.y", 1, C, "5.10.9")], LOG)
    fixes = spark.createDataFrame([
        ("u1", "1", "6.1.y", "6.1.02", A[:12]), ("u2", "2", "6.1.y", "6.1.4", A), ("u3", "3", "6.1.y", "6.1.3", "b"),
        ("u4", "4", "6.1.y", "5.10.9", C), ("u5", "5", "6.6.y", "6.6.1", A), ("u6", "6", "6.1.y", None, A[:20])], FIX)
    found = {r["source_url"]: (r["verdict"], r["logged_hash"]) for r in exposure.advisory_audit(fixes, log).collect()}
    assert found == {"u1": ("confirmed", A), "u2": ("other version", A), "u3": ("ambiguous", None), "u4": ("not logged", None),
                     "u6": ("other version", A)}


def _commits(spark):
    day = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([
        (M, "faulty", "faulty", day), (N, "mends", f"mends\n\nFixes: {M[:12]} (\"faulty\")", day),
        (A, "faulty", f"faulty\n\ncommit {M} upstream.", day + dt.timedelta(days=3)),
        (B, "mends", f"mends\n\ncommit {N} upstream.", day + dt.timedelta(days=8, hours=12))],
        "hash string, description string, message string, commit_ts timestamp_ntz")


def test_missing_fixes_and_lag(spark):
    log = spark.createDataFrame([("6.1.y", 1, A, "6.1.2"), ("6.1.y", 2, B, "6.1.3"), ("5.10.y", 7, A, "5.10.9")], LOG)
    commits = _commits(spark)
    assert [(r["branch"], r["fix_hash"], r["blamed_hash"], r["since_version"]) for r in
            exposure.missing_fixes(log, commits).collect()] == [("5.10.y", N, M, "5.10.9")]
    rows = log.join(commits, "hash").selectExpr("*", "'High' as severity")
    lag = {r["branch"]: (r["commits"], r["median_days"], r["p90_days"]) for r in exposure.backport_lag(rows, log, commits).collect()}
    assert lag == {"6.1.y": (2, 5.75, 8.5), "5.10.y": (1, 3.0, 3.0)}


def test_exclusions_report(spark):
    rows = spark.createDataFrame([
        ("x", A, ["lib/a.c", "docs/x/y", "one.c"]), ("x", B, ["docs", "tools/t/z"]), ("x", C, ["documents/a"]), ("x", D, ["tools/t/z"])],
        "branch string, hash string, files array<string>").selectExpr("*", "'1' as version", "'' as description", "null as applicability")
    entries = spark.createDataFrame([("file", "one.c", 9), ("dir", "docs/", 3), ("dir", "tools/t/", 4), ("dir", "tools/", 5)],
                                    "kind string, path string, line_no int")
    found = {r["hash"]: (r["kind"], r["entry"], r["path"]) for r in exposure.exclusions_report(rows, entries).collect()}
    assert found == {A: ("file", "one.c", "one.c"), B: ("dir", "docs/", "docs"), D: ("dir", "tools/t/", "tools/t/z")}


def test_security_patch_set(spark):
    log = spark.createDataFrame([("6.1.y", 1, A, "6.1.2"), ("6.1.y", 2, B, "6.1.3"), ("6.1.y", 3, C, "6.1.4")], LOG)
    exposed = spark.createDataFrame([("config-6.1.1", "6.1.y", "CVE-2", A), ("config-6.1.1", "6.1.y", "CVE-1", A), ("config-6.1.1", "6.1.y", "CVE-3", None)],
                                    "config_name string, branch string, cve_id string, hash string")
    rows = spark.createDataFrame([("6.1.y", A, []), ("6.1.y", B, [(M,)]), ("6.1.y", C, [(D,)])], "branch string, hash string, fixes array<struct<hash:string>>")
    found = [(r["position"], r["hash"], r["cves"], r["repairs"]) for r in
             exposure.security_patch_set(exposed, log, rows, _commits(spark)).orderBy("position").collect()]
    assert found == [(1, A, ["CVE-1", "CVE-2"], None), (2, B, None, [A])]
    # Messages can be read beforehand.
    linked = linked_commits(_commits(spark)).select("hash", "upstream_id")
    assert [(r["position"], r["hash"], r["cves"], r["repairs"]) for r in
            exposure.security_patch_set(exposed, log, rows, linked).orderBy("position").collect()] == found
