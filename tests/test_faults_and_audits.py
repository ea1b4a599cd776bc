"""Reports on shipped faults and checks of the records. All commits, logs and advisories here are made up for the tests."""

import datetime as dt
import random

from patchlens.operators import audits, cve, faults
from patchlens.operators.lineage import linked_commits

LOG = "branch string, seq long, hash string, version string"
SETTINGS = "config_name string, config_version string, series string, symbol string, value string"
DAY = dt.datetime(2024, 1, 1)


def _h(n: int) -> str:
    return f"{n:040x}"


def _key(version: str) -> tuple:
    return tuple(int(p) for p in version.split("."))


def test_each_prefix_is_matched_by_its_own_length(spark):
    r = random.Random(5)
    hashes = [f"{r.getrandbits(160):040X}"[:r.choice([40, 40, 40, 9])] for _ in range(300)]
    starts = [h[:r.choice([12, 12, 40, 7])].lower() for h in hashes[:60]] + ["a", "0f", hashes[0] + "ff", "", "zz"]
    commits = spark.createDataFrame([(("x", "y")[i % 2], h) for i, h in enumerate(hashes)], "branch string, hash string")
    fixes = spark.createDataFrame([("x", s, i, f"id{i}") for i, s in enumerate(starts)], "branch string, fix_key string, seq int, cve_id string")
    want = {h: [f"id{i}" for s, i in sorted((s, i) for i, s in enumerate(starts)) if h.lower().startswith(s)] for h in hashes[::2]}
    found = {x["hash"]: x["cves"] for x in cve.cve_annotate(commits, fixes).collect()}
    assert found == {h: want.get(h) for h in hashes}
    assert {x["hash"] for x in cve.cve_xref(commits, fixes).collect()} == want.keys()
    some = [s for s in starts if s]
    either = {h for h in hashes if any(h.lower().startswith(s.lower()) or s.lower().startswith(h.lower()) for s in some)}
    assert sorted(x["hash"] for x in cve.matching_hashes(commits, some).collect()) == sorted(either)


def test_shipped_regressions(spark):
    up, mend, a, b, c, d, e = (_h(n << 120) for n in (0xa1, 0xa2, 0xb1, 0xb2, 0xb3, 0xb4, 0xb5))
    commits = spark.createDataFrame([
        (up, "up", "up"), (mend, "mend", f"mend\n\nFixes: {up[:12]}"), (a, "taken", f"taken\n\ncommit {up} upstream."),
        (b, "repairs its origin", f"repairs\n\nFixes: {up[:12]}"), (c, "repairs it", f"repairs\n\nFixes: {a[:12]}"),
        (d, "same release", f"same\n\nFixes: {a}"), (e, "fixes nothing", "fixes nothing")], "hash string, description string, message string")
    log = spark.createDataFrame([("6.1.y", 1, a, "6.1.9"), ("6.1.y", 2, d, "6.1.9"), ("6.1.y", 3, b, "6.1.10"), ("6.1.y", 4, c, "6.1.11"),
                                 ("6.1.y", 5, e, "6.1.11"), ("5.10.y", 1, c, "5.10.7")], LOG)
    dates = spark.createDataFrame([("6.1.y", "6.1.9", DAY), ("6.1.y", "6.1.10", DAY + dt.timedelta(days=1, hours=6))],
                                  "branch string, version string, release_ts timestamp_ntz")
    found = faults.shipped_regressions(log, commits, dates).collect()
    # The second repair names the mainline commit only as what it repairs, so it isn't itself taken for its copy.
    assert sorted((r["hash"], r["repair_hash"], r["description"], r["repair_version"], r["days"]) for r in found) == [
        (a, b, "taken", "6.1.10", 1.25), (a, c, "taken", "6.1.11", None)]
    linked = linked_commits(commits)
    assert "message" not in linked.columns and sorted(map(tuple, faults.shipped_regressions(log, linked, dates).collect())) == sorted(map(tuple, found))


def test_upgrade_options_match_a_count(spark):
    r = random.Random(8)
    versions = [f"6.1.{i}" for i in (1, 2, 3, 5, 8, 9, 10, 11, 20)]
    log = [("6.1.y", i, _h(i), r.choice(versions)) for i in range(40)]
    settings = [(f"config-{v}", v, "6.1", s, "y") for v in ("6.1.2", "6.1.9", "6.1.30") for s in ("CONFIG_A", "CONFIG_B")]
    exposure = [(f"config-{v}", f"6.1.{r.randint(int(v[4:]) + 1, 24)}", r.choice(["y-applicable", "m-applicable", "Not applicable", None]))
                for v in ("6.1.2", "6.1.9") for _ in range(12)]
    broken = [("6.1.y", h, v, w) for _, _, h, v in log for w in r.sample(versions, 2) if _key(w) > _key(v)]
    want = {}
    for own in ("6.1.2", "6.1.9"):
        for t in {v for *_, v in log if _key(v) > _key(own)}:
            mine = [(f, a) for c, f, a in exposure if c == f"config-{own}"]
            left = [a for f, a in mine if _key(f) > _key(t)]
            taken = {h for *_, h, v in log if _key(own) < _key(v) <= _key(t)}
            want[f"config-{own}", t] = (len(taken), len(mine) - len(left), len(left), sum(a in ("y-applicable", "m-applicable") for a in left),
                                        len({h for _, h, _, w in broken if h in taken and _key(w) > _key(t)}))
    rows = faults.upgrade_options(
        spark.createDataFrame(settings, SETTINGS), spark.createDataFrame(log, LOG),
        spark.createDataFrame(exposure, "config_name string, fixed_in string, applicability string"),
        spark.createDataFrame(broken, "branch string, hash string, version string, repair_version string")).collect()
    assert len(rows) == len(want)
    assert {(x["config_name"], x["target"]): (x["commits"], x["fixed"], x["remaining"], x["remaining_built"], x["new_faults"]) for x in rows} == want


def test_backport_conflicts_match_a_search(spark):
    r = random.Random(2)
    main = {_h((i + 1) << 100): (r.choice([None] + [DAY + dt.timedelta(days=d) for d in range(12)]),
                                 r.choices(["MAINTAINERS", "a.c", "b.c", None], k=r.randint(0, 3))) for i in range(60)}
    taken = {"x": r.sample(list(main), 15), "y": r.sample(list(main), 15)}
    copies = [(b, f"{i:02x}{b}".ljust(40, "z"), h) for b, hs in taken.items() for i, h in enumerate(hs)]
    commits = spark.createDataFrame([(h, "m", t, f) for h, (t, f) in main.items()] + [(c, f"commit {h} upstream.", None, []) for _, c, h in copies],
                                    "hash string, message string, commit_ts timestamp_ntz, files array<string>")
    log = spark.createDataFrame([(b, i, c, "1.1.1") for i, (b, c, _) in enumerate(copies)], LOG)
    missing = [(b, f, r.choice(hs)) for b, hs in taken.items() for f in main if f not in hs]
    want = {}
    for b, f, blamed in missing:
        low, high = main[blamed][0], main[f][0]
        for path in set(main[f][1]) - {None}:
            between = [] if low is None or high is None else [
                (-(t - DAY).days, h) for h, (t, files) in main.items() if t and low < t < high and path in files and h not in taken[b]]
            want[b, f, path] = (None if low is None or high is None else len(between), min(between)[1] if between else None)
    rows = faults.backport_conflicts(spark.createDataFrame(missing, "branch string, fix_hash string, blamed_hash string"), log, commits).collect()
    assert len(rows) == len(want)
    assert {(x["branch"], x["fix_hash"], x["path"]): (x["lacking"], x["latest_hash"]) for x in rows} == want


def test_release_log_audit(spark):
    log = spark.createDataFrame([("6.1.y", i, h, v) for i, (h, v) in enumerate(
        [("same", "6.1.02"), ("moved", "6.1.3"), ("stray", "6.1.2"), ("early", "6.1.1"), ("late", "6.1.4")])], LOG)
    assigned = spark.createDataFrame([("6.1.y", "same", "6.1.2"), ("6.1.y", "moved", "6.1.2"), ("6.1.y", "lost", "6.1.3"), ("5.4.y", "x", "5.4.2")],
                                     "branch string, hash string, version string")
    tags = spark.createDataFrame([(t, "h", None) for t in ("v6.1.1", "v6.1.2", "v6.1.3", "v6.1.4-rc1", "v5.4.1", "v5.4.2")],
                                 "tag string, hash string, created_at timestamp")
    found = {r["hash"]: r["verdict"] for r in audits.release_log_audit(log, assigned, tags).collect()}
    assert found == {"same": "confirmed", "moved": "other version", "stray": "not in history", "lost": "not logged"}


def test_config_change_impact(spark):
    values = {"6.1.9": {"A": "y", "B": "m", "C": "n", "D": "64"}, "6.1.10": {"A": "Y", "C": "m", "D": "y"}, "6.1.11": {"A": "y", "C": "m", "D": "y"}}
    settings = spark.createDataFrame([(f"config-{v}", v, "6.1", s, x) for v, on in values.items() for s, x in on.items()], SETTINGS)
    rows = spark.createDataFrame([("6.1.y", "all", ["A", "B", "C"]), ("6.1.y", "gone", ["B"]), ("6.1.y", "both", ["D", "B", "C"]),
                                  ("6.1.y", "swap", ["C", "B"]), ("6.1.y", "none", []), ("5.10.y", "gone", ["B"])],
                                 "branch string, hash string, configs array<string>")
    found = {r["hash"]: (r["from_config"], r["to_config"], r["before"], r["after"], r["symbols"]) for r in
             audits.config_change_impact(settings, rows).collect()}
    step = ("config-6.1.9", "config-6.1.10")
    assert found == {"gone": (*step, "m-applicable", "Not applicable", ["B"]), "both": (*step, "m-applicable", "y-applicable", ["D", "B", "C"])}


def test_recover_origins(spark):
    h = "c" * 40
    commits = spark.createDataFrame([
        ("one", "fix a", " fix a", ["a.c", "b.c"]), ("m1", "", "fix a ", ["b.c", "z.c", "a.c"]), ("m2", "", "fix a", ["c.c"]), ("m3", "", "Fix a", ["a.c"]),
        ("two", "fix b", "fix b", ["a.c", None]), ("m4", "", "fix b", ["a.c"]), ("m5", "", "fix b", ["a.c"]), ("m6", "", "fix b", [None]),
        ("named", f"fix a\n\n[ Upstream  Commit {h} ]", "fix a", ["a.c"]), ("short", f"fix a\n\nupstream commit {h}c", "fix a", ["a.c"]),
        ("blank", "", " ", ["a.c"]), ("m7", "", " ", ["a.c"])],
        "hash string, message string, description string, files array<string>")
    log = spark.createDataFrame([("x", 1, "one", "1"), ("y", 1, "one", "1"), ("x", 2, "two", "1"), ("x", 3, "named", "1"), ("x", 4, "short", "1"),
                                 ("x", 5, "blank", "1"), ("x", 6, "unknown", "1")], LOG)
    found = {(r["branch"], r["hash"]): (r["origin"], r["candidates"]) for r in audits.recover_origins(log, commits).collect()}
    assert found == {("x", "one"): ("m1", 1), ("y", "one"): ("m1", 1), ("x", "two"): (None, 2), ("x", "short"): ("m1", 1)}
