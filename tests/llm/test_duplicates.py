"""Near duplicates, repeated passages, fingerprints and exact search against brute force on made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from patchlens.llm import repeats
from patchlens.llm.components import connected_components
from patchlens.llm.fingerprints import compare
from patchlens.llm.neardup import near_duplicates
from patchlens.llm.repeats import remove_repeats
from patchlens.llm.topk import scaled_floor, top_products


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)

    def prose(n):
        return " ".join("".join(r.choices("abcdeéfg", k=r.randint(2, 7))) for _ in range(n))
    base = [prose(n) for n in (80, 120, 300, 30)]
    found = [*base, base[0], base[1].upper().replace("É", "é"), None, "", "one", "One", " \t\n"]
    for _ in range(60):
        words = r.choice(base).split()
        for _ in range(r.randint(0, 12)):
            words[r.randrange(len(words))] = prose(1)
        found.append(" ".join(words))
    found.append(prose(10) + base[2][100:400] + prose(10))
    return found


def test_links_equal_brute_force(spark, texts):
    def shingles(t):
        w = "".join(c.lower() if c.isascii() else c for c in t or "").split()
        return set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in near_duplicates(docs, words=2).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == {i: root(i) for i in range(len(texts))}
    assert all(r["kept"] == (root(i) == i) and r["n_shingles"] == len(sets[i]) for i, r in got.items())
    assert near_duplicates(docs.where("false")).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 91), (91, 90), (5, 5)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {90: 90, 91: 90}


@pytest.mark.parametrize("length, crowded", [(50, repeats.CROWDED), (80, repeats.CROWDED), (50, 100)])
def test_repeats_equal_brute_force(spark, texts, length, crowded, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rows = [*enumerate([*texts, "ab" * 700, "x" + "ab" * 600]), (None, texts[0]), (500, texts[2]), (500, texts[1]),
            (501, "q" * 90 + texts[0][:200]), (501, "v" * 200), (502, "w" * 9 + "v" * 120)]
    first, want = {}, {}
    for i, t in rows:
        data = (t or "").encode()
        if i is not None:
            for j in range(len(data) - length + 1):
                first.setdefault(data[j:j + length], i)
    for i, t in rows:
        data, gone = (t or "").encode(), set()
        if i is not None:
            for j in range(len(data) - length + 1):
                if first[data[j:j + length]] < i:
                    gone.update(range(j, j + length))
        want.setdefault(i, []).append(None if t is None else bytes(b for j, b in enumerate(data) if j not in gone).decode(errors="ignore"))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int")
    got = {}
    for r in remove_repeats(docs, length).collect():
        got.setdefault(r["doc_id"], []).append(r["text"])
    assert {i: sorted(t, key=str) for i, t in got.items()} == {i: sorted(t, key=str) for i, t in want.items()}


def test_passages_of_a_crowded_anchor_spread_over_tasks(spark, monkeypatch):
    r = random.Random(5)
    phrase = "".join(r.choices("defghijk", k=60))
    rows = [(i, "".join(r.choices("abc", k=60)) + phrase + "".join(r.choices("abc", k=60))) for i in range(40)]
    docs = repeats._with_versions(spark.createDataFrame(rows, "doc_id long, text string"))

    def tasks():
        return repeats._repeated_spans(docs, 50).select(F.spark_partition_id()).distinct().count()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        together = tasks()
        monkeypatch.setattr(repeats, "CROWDED", 100)
        assert tasks() > together
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_fingerprints_survive_shifts(spark, texts):
    t = texts[2]
    rows = spark.createDataFrame([(1, t, "moved " + t, texts[1]), (2, t, t, None), (3, None, "", t)],
                                 "doc_id long, text string, other string, far string")
    got = {r["doc_id"]: r for r in compare(rows, "text", {"other": "near", "far": "next"}).collect()}
    assert got[1]["near"] > 0.9 and got[1]["next"] < 0.2 and got[2]["near"] == 1 and got[3]["near"] == 1 and got[3]["next"] == 0
    assert got[1]["text_fingerprint"] == got[2]["other_fingerprint"] != got[1]["other_fingerprint"]


def test_top_products_equal_brute_force(spark):
    r = np.random.default_rng(1)
    data = r.normal(0, 0.2, (400, 12)).round(2)
    data[50:90] = data[7]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [None] * 12), (902, [float("nan")] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id long, e array<double>").select("vec_id", scaled_floor("e").alias("vector"))
    got = {}
    for x in top_products(vectors, vectors.where("vec_id % 20 = 0"), k=10, block=150, query_block=8).collect():
        got.setdefault(x["query_id"], []).append((x["rank"], x["vec_id"], x["score"]))
    whole = np.floor(1024 * data).astype(int)
    for q in range(0, 400, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:10]
        assert sorted(got[q]) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert len(got) == 20


def test_a_long_text_is_described_in_windows(monkeypatch):
    monkeypatch.setattr(repeats, "WINDOW_BYTES", 300)
    data = np.random.default_rng(5).integers(97, 123, 2_000).astype(np.uint8)
    given = data, np.array([0, len(data)]), np.array([4]), np.array([0])

    def passages(runs):
        return sorted((r["start"] + i, r["anchor"]) for r in runs for i in range(r["count"]))
    windows = list(repeats.windows_of(*given, 50))
    assert len(windows) == 7 and passages(np.concatenate(windows)) == passages(repeats.runs_of(*given, 50))


def test_equal_passages_of_a_crowded_anchor_meet_in_few_rows():
    r = np.random.default_rng(6)
    shared = r.integers(97, 123, 90)
    meet, stretches = [], 0
    for _ in range(2):
        data = np.concatenate([r.integers(65, 91, 70), shared, r.integers(65, 91, 70)]).astype(np.uint8)
        dealt = {}
        for run in repeats.runs_of(data, np.array([0, len(data)]), np.array([1]), np.array([0]), 50):
            part = data[run["start"]:run["start"] + run["count"] - 1 + 50]
            for to, a, b in repeats.shared_stretches(part, int(run["anchor"].view(np.int64)), 50):
                stretches += 1
                dealt |= {part[i:i + 50].tobytes(): to for i in range(a, b - 49)}
        assert len(dealt) == len(data) - 49
        meet.append(dealt)
    both = meet[0].keys() & meet[1].keys()
    assert len(both) == 41 and all(meet[0][p] == meet[1][p] for p in both)
    assert stretches < len(meet[0]) / 2


def test_texts_are_shuffled_once(spark, texts):
    docs = spark.createDataFrame([(i, t, "made up") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        plan = remove_repeats(repeats.stored(docs, "docs"), 50)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k in settings:
            spark.conf.unset(k)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(doc_id" in line and "_version" in line]
    assert len([line for line in shuffles if "Reused" not in line]) == 3  # the texts, their open runs and their spans
