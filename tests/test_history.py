"""Releases and tags on histories with forks, merges and gaps. All commits here are made up for the tests."""

import random

from patchlens.operators import history
from patchlens.plans.lines import stored_history

COMMITS = "hash string, parents array<string>, description string"
TAGS = "tag string, hash string, created_at timestamp"


def _tables(spark, parents, tags):
    return (spark.createDataFrame([(h, p, h.upper()) for h, p in parents.items()], COMMITS),
            spark.createDataFrame([(t, h, None) for t, h in tags.items()], TAGS))


def _releases(spark, parents, tags):
    rows = history.assign_releases(*_tables(spark, parents, tags)).collect()
    seq = {(r["branch"], r["hash"]): r["seq"] for r in rows}
    assert len(seq) == len(rows)
    version = {(r["branch"], r["hash"]): r["version"] for r in rows}
    for (branch, h), s in seq.items():
        for p in parents[h]:
            assert version.get((branch, p)) != version[branch, h] or seq[branch, p] < s, (p, h)
    return version


def test_two_series_forked_off_one_commit(spark):
    parents = {"r": [], "a1": ["r"], "a2": ["a1"], "b1": ["r"], "b2": ["b1"], "b3": ["b2"]}
    tags = {"v1.0.1": "a1", "v1.0.2": "a2", "v2.0.1": "b1", "v2.0.3": "b3"}
    assert _releases(spark, parents, tags) == {("1.0.y", "a2"): "1.0.2", ("2.0.y", "b2"): "2.0.3", ("2.0.y", "b3"): "2.0.3"}


def test_a_merge_brings_in_its_side_branch(spark):
    parents = {"r": [], "t": ["r"], "s1": ["r"], "s2": ["s1"], "m": ["t", "s2"], "n": ["m", "gone"]}
    tags = {"v1.0.1": "t", "v1.0.2": "n", "v1.0.3": "unknown"}
    assert _releases(spark, parents, tags) == {("1.0.y", h): "1.0.2" for h in ("s1", "s2", "m", "n")}


def test_commits_that_no_tag_reaches_have_no_version(spark):
    parents = {"r": [], "a": ["r"], "b": ["r"], "m": ["a", "b"], "x": ["r"], "y": ["m"]}
    commits, tags = _tables(spark, parents, {"v1.1": "m", "v1.1-rc2": "b"})
    entries = spark.createDataFrame([("1.0.y", 1, "1.0.7", "x")], "branch string, seq long, version string, hash string")
    found = {r["hash"]: r["version"] for r in history.first_containing_tag(commits, tags, entries).collect()}
    assert found == {"r": "1.1-rc2", "b": "1.1-rc2", "a": "1.1", "m": "1.1", "x": "1.0.7", "y": None}


def test_random_histories_match_a_walk(spark):
    def reach(h):
        out, todo = set(), [h]
        while todo:
            if (h := todo.pop()) not in out:
                out.add(h)
                todo += parents[h]
        return out

    r = random.Random(4)
    names = [f"c{i:02}" for i in range(40)]
    parents = {h: r.sample(names[max(0, i - 6):i], min(i, r.choice([1, 1, 1, 2, 3]))) for i, h in enumerate(names)}
    tags = {f"v1.0.{i}": h for i, h in enumerate(r.sample(names, 6), 1)}
    want = {}
    for i in range(2, 7):
        for h in reach(tags[f"v1.0.{i}"]) - reach(tags[f"v1.0.{i - 1}"]):
            want.setdefault(("1.0.y", h), f"1.0.{i}")
    assert _releases(spark, parents, tags) == want


def _lowest_by_walk(parents, tags):
    """The plain walk: tags in order, each taking every ancestor that no lower one has taken."""
    found = {}
    for tag, start in tags.items():
        todo = [start]
        while todo:
            if (h := todo.pop()) in parents and h not in found:
                found[h] = tag.removeprefix("v")
                todo += parents[h]
    return found


def _merging_history(r, merges):
    """A trunk into which side branches, some of them merges themselves, are merged over and over."""
    parents, trunk, sides = {"t0": []}, ["t0"], []
    for i in range(1, merges + 1):
        base = r.choice(trunk[-30:] + sides[-5:])
        for j in range(r.randint(1, 3)):
            parents[f"s{i}-{j}"] = [base]
            base = f"s{i}-{j}"
        if sides and r.random() < 0.3:
            parents[f"n{i}"] = [base, r.choice(sides[-20:])]
            base = f"n{i}"
        sides.append(base)
        parents[f"t{i}"] = [trunk[-1], base]
        trunk.append(f"t{i}")
    return parents, trunk, sides


def test_lowest_tags_on_thousands_of_merges(spark, caplog):
    parents, trunk, sides = _merging_history(random.Random(9), 3000)
    tags = {f"v1.{i}": h for i, h in enumerate(random.Random(1).sample(trunk + sides, 40))}
    commits, tag_rows = _tables(spark, parents, tags)
    entries = spark.createDataFrame([], "branch string, seq long, version string, hash string")
    with caplog.at_level("INFO", "patchlens.operators.history"):
        rows = history.first_containing_tag(commits, tag_rows, entries).collect()
    want = _lowest_by_walk(parents, tags)
    assert {r["hash"]: r["version"] for r in rows} == {h: want.get(h) for h in parents}
    assert int(caplog.messages[-1].split()[-2]) < 100


def test_stored_history_places_only_new_commits(spark, tmp_path):
    r = random.Random(3)
    parents, trunk, sides = _merging_history(r, 60)
    tags = {f"v1.0.{i}": h for i, h in enumerate(trunk[5::9], 1)}
    order = r.sample(list(parents), len(parents))
    places = {}
    for upto in (len(order) // 2, len(order), len(order)):
        part = {h: parents[h] for h in order[:upto]}
        commits, tag_rows = _tables(spark, part, tags)
        index = stored_history(spark, str(tmp_path), commits)
        now = {x["hash"]: (x["line"], x["depth"]) for x in index.lines.collect()}
        assert now.keys() == part.keys() and places.items() <= now.items() and len(set(now.values())) == len(now)
        places = now
        entries = spark.createDataFrame([], "branch string, seq long, version string, hash string")
        found = {x["hash"]: x["version"] for x in history.first_containing_tag(commits, tag_rows, entries, index).collect()}
        want = _lowest_by_walk(part, tags)
        assert found == {h: want.get(h) for h in part}
