"""Release assignment, containing tags and advisory annotation against plain-Python walks."""

import re

from patchlens.plans import catalog


def _vkey(v):
    return tuple(int(p) if p.isdigit() else 0 for p in v.split("."))


def _graph(spark, sf):
    commits = catalog.parse_commit_export_query(spark, sf).select("hash", "parents", "description").collect()
    parents = {r["hash"]: list(r["parents"]) for r in commits}
    return parents


def _reach(start, parents):
    out, todo = set(), [start]
    while todo:
        h = todo.pop()
        if h in out or h not in parents:
            continue
        out.add(h)
        todo.extend(parents[h])
    return out


def test_assign_releases_matches_walk(spark, sf):
    parents = _graph(spark, sf)
    tags = spark.read.parquet(f"{sf}/release_tags.parquet").collect()
    by_series = {}
    for t in tags:
        m = re.fullmatch(r"v(\d+)\.(\d+)\.(\d+)", t["tag"])
        if m:
            by_series.setdefault(f"{m.group(1)}.{m.group(2)}.y", []).append((_vkey(t["tag"][1:]), t["tag"][1:], t["hash"]))
    want = {}
    for branch, ts in by_series.items():
        ts.sort()
        for i in range(1, len(ts)):
            got = _reach(ts[i][2], parents) - _reach(ts[i - 1][2], parents)
            for h in got:
                want.setdefault((branch, h), ts[i][1])
    rows = catalog.assign_releases(spark, sf).collect()
    have = {(r["branch"], r["hash"]): r["version"] for r in rows}
    assert have == want


def _tag_key(tag):
    m = re.search(r"-rc(\d+)", tag)
    if m:
        base = re.sub(r"-rc\d+.*$", "", tag)
        return ([int(x) for x in re.findall(r"\d+", base)], 0, int(m.group(1)))
    return ([int(x) for x in re.findall(r"\d+", tag)], 1, 0)


def test_first_containing_tag_matches_walk(spark, sf):
    parents = _graph(spark, sf)
    tags = spark.read.parquet(f"{sf}/release_tags.parquet").collect()
    entries = catalog.parse_release_log_query(spark, sf).collect()
    logged = {}
    for e in sorted(entries, key=lambda e: e["seq"], reverse=True):
        logged[e["hash"]] = e["version"]
    best = {}
    for t in tags:
        for h in _reach(t["hash"], parents):
            if h not in best or _tag_key(t["tag"]) < _tag_key(best[h]):
                best[h] = t["tag"]
    want = {h: logged.get(h) or (best[h][1:] if h in best else None) for h in parents}
    have = {r["hash"]: r["version"] for r in catalog.first_containing_tag(spark, sf).collect()}
    assert have == want


def test_cve_annotate_matches_loop(spark, sf):
    fixes = catalog._fixes(spark, sf).collect()
    rows = catalog.enrich_release_commits(spark, sf).select("branch", "hash").collect()
    have = {(r["branch"], r["hash"]): r["cves"] for r in catalog.cve_annotate(spark, sf).collect()}
    for r in rows:
        m = [(f["fix_key"], f["seq"], f["cve_id"]) for f in fixes
             if f["branch"] == r["branch"] and r["hash"].lower().startswith(f["fix_key"])]
        want = [c for _, _, c in sorted(m)] or None
        assert have[(r["branch"], r["hash"])] == want, r


def test_on_odd_tables(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    test_assign_releases_matches_walk(spark, odd)
    test_first_containing_tag_matches_walk(spark, odd)
    test_cve_annotate_matches_loop(spark, odd)
