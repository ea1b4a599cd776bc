"""Hand-made cases for each rule, including odd rows. All text here is made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from patchlens.functions.messages import cc_line_mentions, fixes_ref, severity, subsystem
from patchlens.operators import buildopts, cve, filters, lineage
from patchlens.operators.enrich import fix_chains
from patchlens.sources import advisories, build_config, exclusions, release_log, run_history


def _one(spark, col, value):
    return spark.createDataFrame([(value,)], "v string").select(col(F.col("v")).alias("r")).first()["r"]


def test_severity_cases(spark):
    def sev(m):
        s = spark.createDataFrame([(m,)], "m string").select(severity("m").alias("s")).first()["s"]
        return s["severity"]
    assert sev("fix a use-after-free\n\nFixes: abcdef1 (\"x\")") == "High"
    assert sev("fix a use-after-free") == "Critical"
    assert sev("fix typo") == "Medium"
    assert sev("typo") == "Low"
    assert sev("avoid NULL pointer dereference") == "Unknown"
    assert sev("oops") == "Unknown"
    assert sev("Oops") == "High"
    assert sev(None) == "Unknown"


def test_subsystem_cases(spark):
    cases = {"net/sched: x y": "net/sched", "selftests/bpf: x y": "bpf", "tools: demo: x y": "demo",
             "tools: cleanup": "cleanup", 'Revert "mm: x"': None, "Linux 6.1.9": None}
    for subject, want in cases.items():
        assert _one(spark, subsystem, subject) == want, subject


def test_cc_and_fixes_cases(spark):
    assert _one(spark, lambda c: cc_line_mentions(c, "stable@vger.kernel.org"),
                "x\n CC : <stable@vger.kernel.org> # 6.1\n") is True
    assert _one(spark, lambda c: cc_line_mentions(c, "stable@vger.kernel.org"),
                "mail stable@vger.kernel.org please\n") is False
    assert _one(spark, fixes_ref, "a\nFixes: abcdef1234 (\"x\")\nFixes: 1234567 (\"y\")") == "abcdef1234"
    assert _one(spark, fixes_ref, "a\nFixes: abcdef (\"x\")") is None
    assert _one(spark, fixes_ref, "see Fixes: abcdef1234") is None


def test_release_log_parse(spark):
    lines = spark.createDataFrame(
        [("6.1.y", 1, "6.1.1 aa x"), ("6.1.y", 2, "6.1.1 bb"), ("6.1.y", 3, "oops"), ("6.1.y", 4, "# c"),
         ("6.1.y", 5, "6.1.2 aa  y  z"), ("6.1.y", 6, "   ")], "branch string, line_no bigint, line string")
    got = {r["hash"]: r for r in release_log.parse_release_log(lines).collect()}
    assert (got["aa"]["seq"], got["aa"]["version"], got["aa"]["description"]) == (1, "6.1.2", "y  z")
    assert got["bb"]["description"] is None
    assert [r["line"] for r in release_log.malformed_log_lines(lines).collect()] == ["oops"]


def test_build_config_parse(spark):
    lines = spark.createDataFrame(
        [("config-6.1.9", 1, "CONFIG_DEMO_FS=m"), ("config-6.1.9", 2, "CONFIG_DEMO_ACL=y"),
         ("config-6.1.9", 3, "# CONFIG_DEMO_DEBUG is not set"), ("config-6.1.9", 4, 'CONFIG_DEMO_NAME="a b"'),
         ("config-6.1.9", 5, 'CONFIG_DEMO_EMPTY=""'), ("config-6.1.9", 6, "CONFIG_DEMO_FS=Y"),
         ("config-6.1.10", 1, "CONFIG_X=y")], "config_name string, line_no int, line string")
    got = {(r["config_name"], r["symbol"]): r["value"] for r in build_config.parse_build_config(lines).collect()}
    assert got[("config-6.1.9", "CONFIG_DEMO_FS")] == "Y"
    assert got[("config-6.1.9", "CONFIG_DEMO_DEBUG")] == "n"
    assert got[("config-6.1.9", "CONFIG_DEMO_NAME")] == "a b"
    assert got[("config-6.1.9", "CONFIG_DEMO_EMPTY")] == ""
    latest = build_config.latest_config(build_config.parse_build_config(lines)).collect()
    assert {r["config_name"] for r in latest} == {"config-6.1.10"}


def test_exclusions(spark):
    lines = spark.createDataFrame(
        [("dir", 1, "tools//"), ("dir", 2, " tools"), ("dir", 3, "tools/"), ("dir", 4, "# x"),
         ("file", 1, "\ta/b.c "), ("file", 2, "")], "kind string, line_no int, line string")
    got = sorted(tuple(r) for r in exclusions.parse_exclusions(lines).collect())
    assert got == [("dir", "tools/"), ("file", "a/b.c")]


TREE = [
    ("fs/Makefile", "obj-y += open.o\nobj-$(CONFIG_DEMO_DIR) += demo/\n"),
    ("fs/demo/Makefile", "obj-$(CONFIG_DEMO_FS) += demo.o\ndemo-y := inode.o \\\n          sub/deep.o\n"
                         "demo-$(CONFIG_DEMO_ACL) += acl.o\nobj-y += always.o\nhostprogs += gen\n"
                         "a-objs := b.o\nb-objs := a.o\n"),
] + [(p, None) for p in ["fs/demo/acl.c", "fs/demo/acl.h", "fs/demo/inode.c", "fs/demo/sub/deep.c",
                         "fs/demo/always.c", "fs/demo/Kconfig", "fs/demo/gen.c", "fs/demo/a.c",
                         "fs/demo/unlisted.c", "fs/demo/only.h", "fs/demo/entry.S", "fs/open.c"]]


def test_build_tree(spark):
    tree = spark.createDataFrame(TREE, "path string, content string")
    got = {r["path"]: r["symbol"] for r in buildopts.build_file_config(tree).collect()}
    want = {"fs/demo/acl.c": "CONFIG_DEMO_ACL", "fs/demo/acl.h": "CONFIG_DEMO_ACL",
            "fs/demo/inode.c": "CONFIG_DEMO_FS", "fs/demo/sub/deep.c": "CONFIG_DEMO_FS",
            "fs/demo/always.c": "CONFIG_DEMO_DIR", "fs/demo/Kconfig": "CONFIG_DEMO_DIR",
            "fs/demo/gen.c": None, "fs/demo/a.c": None, "fs/demo/unlisted.c": None, "fs/demo/only.h": None,
            "fs/demo/entry.S": None, "fs/open.c": None}
    for p, s in want.items():
        assert got[p] == s, p


def test_commit_configs_and_applicability(spark):
    fc = spark.createDataFrame([("a.c", "CONFIG_A"), ("b.c", "CONFIG_B"), ("c.c", None)], "path string, symbol string")
    commits = spark.createDataFrame(
        [("h1", []), ("h2", ["x.c"]), ("h3", ["c.c", "x.c"]), ("h4", ["b.c", "a.c", "b.c"])],
        "hash string, files array<string>")
    got = {r["hash"]: (r["configs"], r["config_note"]) for r in buildopts.commit_configs(commits, fc).collect()}
    assert got == {"h1": ([], None), "h2": ([], "File not found"), "h3": ([], "No CONFIG_ found"),
                   "h4": (["CONFIG_B", "CONFIG_A"], None)}
    entries = spark.createDataFrame([("6.1.y", "h4"), ("6.1.y", "h1"), ("5.10.y", "h4")], "branch string, hash string")
    settings = spark.createDataFrame([("6.1.y", "CONFIG_A", "m"), ("6.1.y", "CONFIG_B", "Y")],
                                     "branch string, symbol string, value string")
    cfg = buildopts.commit_configs(commits, fc)
    app = {(r["branch"], r["hash"]): r["applicability"]
           for r in buildopts.config_applicability(entries, cfg, settings).collect()}
    assert app == {("6.1.y", "h4"): "y-applicable", ("6.1.y", "h1"): "Not applicable", ("5.10.y", "h4"): None}


def test_exclusions_applied(spark):
    ex = spark.createDataFrame([("dir", "arch/arm/"), ("file", "lib/x.c")], "kind string, path string")
    rows = spark.createDataFrame(
        [("6.1.y", "a", ["arch/arm/x.c"], "y-applicable"), ("6.1.y", "b", ["arch/arm"], None),
         ("6.1.y", "c", ["arch/arm64/x.c"], "m-applicable"), ("6.1.y", "d", ["lib/x.c"], None)],
        "branch string, hash string, files array<string>, applicability string")
    got = {r["hash"]: r["applicability"] for r in buildopts.apply_exclusions(rows, ex).collect()}
    assert got == {"a": "File in NO list", "b": "File in NO list", "c": "m-applicable", "d": "File in NO list"}


def _commit_rows(spark, rows):
    return spark.createDataFrame(
        [(h, [], None, None, h.upper(), m, []) for h, m in rows],
        "hash string, parents array<string>, author_ts timestamp_ntz, commit_ts timestamp_ntz, "
        "description string, message string, files array<string>")


def test_fix_chain_cases(spark):
    a, b, c, d, e = ("a" * 40, "b" * 40, "c" * 40, "d" * 40, "e" * 40)
    commits = _commit_rows(spark, [
        (a, f"x\nFixes: {b[:12]}"), (b, f"x\nFixes: {c[:7]}"), (c, "x"),
        (d, f"x\nFixes: {e[:12]}"), (e, f"x\nFixes: {d[:12]}"), ("f" * 40, "x\nFixes: " + "f" * 12),
        ("1" * 40, "x\nFixes: 9999999"),
    ])
    entries = spark.createDataFrame([("6.1.y", h) for h in (a, d, "f" * 40, "1" * 40)], "branch string, hash string")
    fc = spark.createDataFrame([], "path string, symbol string")
    got = {}
    for r in fix_chains(entries, commits, fc).collect():
        got.setdefault(r["hash"], []).append((r["depth"], r["fix_hash"], r["resolved"]))
    assert sorted(got[a]) == [(1, b, True), (2, c, True)]
    assert sorted(got[d]) == [(1, e, True)]
    assert "f" * 40 not in got
    assert got["1" * 40] == [(1, "9999999", False)]


def _enriched_rows(spark, rows):
    return spark.createDataFrame(rows, "branch string, seq bigint, hash string, version string, commit_ts timestamp_ntz, "
                                       "fixes array<struct<depth:int,commit_ts:timestamp_ntz>>")


def test_version_applicability_cases(spark):
    t = dt.datetime
    rows = _enriched_rows(spark, [
        ("6.1.y", 1, "r1", "6.1.5", t(2024, 3, 1), []),
        ("6.1.y", 2, "r2", "6.1.5", t(2024, 3, 2), [(1, t(2024, 3, 2)), (2, t(2024, 2, 1))]),
        ("6.1.y", 3, "r3", "6.1.6", t(2024, 3, 3), [(1, t(2024, 3, 1))]),
        ("6.1.y", 4, "r4", "6.1.6", t(2024, 3, 4), [(1, None)]),
    ])
    got = {r["hash"]: r["version_applicability"] for r in lineage.version_applicability(rows, "6.1.y", "6.1.5").collect()}
    assert got == {"r1": "No Fixes", "r2": "Applicable", "r3": "Not Applicable", "r4": "Unknown"}
    none = lineage.version_applicability(rows, "6.1.y", "6.1.99").collect()
    assert {r["version_applicability"] for r in none} == {"Unknown (version not found)"}


def test_cve_prefix_joins(spark):
    h = "0123456789ab" + "c" * 28
    commits = spark.createDataFrame([("6.1.y", h), ("6.1.y", "f" * 40), ("5.10.y", h)], "branch string, hash string")
    fixes = spark.createDataFrame(
        [(2, "CVE-A", "6.1.y", h), (1, "CVE-B", "6.1.y", h[:12]), (3, "CVE-C", "6.1.y", h[:12] + "0" * 28)],
        "seq bigint, cve_id string, branch string, fix_key string")
    ann = {(r["branch"], r["hash"]): r["cves"] for r in cve.cve_annotate(commits, fixes).collect()}
    assert ann[("6.1.y", h)] == ["CVE-B", "CVE-A"]
    assert ann[("6.1.y", "f" * 40)] is None and ann[("5.10.y", h)] is None
    xref = cve.cve_xref(commits, fixes).collect()
    assert [(r["branch"], r["hash"]) for r in xref] == [("6.1.y", h)]
    exact = {r["hash"]: r["cves"] for r in cve.cve_join_exact(commits, fixes, "6.1.y").collect()}
    assert exact == {h: "CVE-A", "f" * 40: None}
    assert cve.commits_for_cves(commits, fixes, ["cve-zzz"]).count() == 0


def test_filters(spark):
    t = dt.datetime
    rows = spark.createDataFrame(
        [("6.1.y", "a1", "6.1.9", t(2024, 1, 31, 0, 0, 0)), ("6.1.y", "a2", "6.1.10", t(2024, 1, 31, 0, 0, 1)),
         ("6.1.y", "a3", "6.1.100", None), ("6.1.y", "a4", "6.1", t(2024, 1, 1)), ("6.1.y", "a5", "v6.1.50", t(2024, 1, 1)),
         ("6.1.y", "a6", None, t(2024, 1, 1))], "branch string, hash string, version string, commit_ts timestamp_ntz")
    kept = {r["hash"] for r in filters.filter_version_range(rows, "6.1.9", "6.1.100").collect()}
    assert kept == {"a1", "a2", "a3"}
    kept = {r["hash"] for r in filters.filter_date_range(rows, None, "2024-01-31").collect()}
    assert kept == {"a1", "a4", "a5", "a6"}
    try:
        filters.filter_version_range(rows, "6.2", "6.1")
        raise AssertionError("bad bounds accepted")
    except ValueError:
        pass


def test_advisory_page(spark):
    html = ("<html><pre>Subject: CVE-2024-10001: demo: check a-&gt;len\n"
            "Issue introduced in 5.4 with commit 111111111111 and fixed in 6.1.5 with commit aaaaaaaaaaaa\n"
            "Issue introduced in 5.4 with commit 111111111111 and fixed in 6.1.9 with commit bbbbbbbbbbbb\n"
            "Issue introduced in 5.4 with commit 111111111111 and fixed in 6.8-rc1 with commit cccccccccccc\n"
            "Fixed in 5.10.7 with commit dddddddddddd</pre></html>")
    bare = ("<html><div>Subject: CVE-2024-10002: demo: odd &eacute;<br>\n"
            "Fixed in 5.10.7 with commit dddddddddddd<br></div></html>")
    pages = spark.createDataFrame(
        [("https://x.test/a/2024/01/02/1", dt.datetime(2024, 1, 2), 200, html),
         ("https://x.test/a/2024/01/02/2", dt.datetime(2024, 1, 2), 200, bare),
         ("https://x.test/a/2024/01/03/1", dt.datetime(2024, 1, 3), 404, "<h2>No such message</h2>")],
        "url string, fetched_at timestamp_ntz, http_status int, html string")
    scanned = advisories.scan_advisories(pages)
    assert [r["seq"] for r in scanned.orderBy("seq").collect()] == [1, 2]
    parsed = advisories.parse_advisories(scanned)
    desc = {r["cve_id"]: r["description"] for r in parsed.collect()}
    assert desc == {"CVE-2024-10001": "demo: check a->len", "CVE-2024-10002": "demo: odd é"}
    fixes = {(r["cve_id"], r["branch"]): (r["fixed_version"], r["fix_hash"])
             for r in advisories.extract_cve_fixes(parsed).collect()}
    assert fixes == {("CVE-2024-10001", "6.1.y"): ("6.1.9", "bbbbbbbbbbbb"),
                     ("CVE-2024-10002", "5.10.y"): ("5.10.7", "dddddddddddd")}


def test_run_history_block(spark):
    text = ["-" * 40, "=" * 39, "Last Run Time      : 2024-01-05 10:00:09", "Kernel Status      : UPDATED",
            "CVE Status         : UP-TO-DATE", "-" * 40,
            "6.1.y    : last=6.1.8      latest=v6.1.9       new_commits=12", "-" * 40,
            "CVE Start Date     : 2024-01-03", "New CVEs Added     : 0", "=" * 39, "-" * 40, "=" * 39,
            "Last Run Time      : 2024-01-06 10:00:00", "Kernel Status      : UP-TO-DATE"]
    lines = spark.createDataFrame(list(enumerate(text, 1)), "line_no bigint, line string")
    recs = run_history.parse_run_history(lines)
    rows = recs.orderBy("run_ts").collect()
    assert len(rows) == 2
    assert rows[0]["branches"][0]["new_commits"] == 12 and rows[0]["cve_start"] == dt.date(2024, 1, 3)
    assert run_history.runs_on_date(recs, "2024-01-03").count() == 1
    assert run_history.latest_run(recs).first()["kernel_status"] == "UP-TO-DATE"
