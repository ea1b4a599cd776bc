"""Manifest, prefix trie and language-model scores against plain versions. All rows are made up for the tests."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from patchlens.llm.attention import CONTEXT, WINDOW, AttentionLM, Vocabulary
from patchlens.llm.manifest import check_manifest
from patchlens.llm.prefixes import Parentheses, prefix_nodes
from patchlens.llm.scoring import _PARTS, ROUNDS, _learned_texts, _words, score_texts
from patchlens.llm.tokens import library_ids, tokenizer_path


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


def test_manifest_finds_the_changed_rows(spark):
    sources = [None, "", "b", "é"]
    rows = [(i, f"Text {i}" if i % 7 else None, "en", sources[0 if i < 300 else i % 4], i) for i in range(340)]
    rows += [(5, "other text", None, "b", None), (5, "other text", None, "b", None), (None, "", None, "only", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumn("leaf", F.lit(1)).withColumn("_range", F.lit(2))

    def leaf(r):
        return _sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[3], r[2], r[4], r[1])))
    subroots = {s: _root([x for *_, x in sorted((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[3] == s)])
                for s in (None, "", "b", "only", "é")}
    root = _root(list(subroots.values()))
    got = check_manifest(docs, F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))).collect()
    assert sorted(r["leaf"] for r in got) == sorted(map(leaf, rows))
    assert {r["root"] for r in got} == {root} and {r["subroot"] for r in got} == set(subroots.values())
    changed = [r["doc_id"] for r in got if not r["verified"]]
    assert sorted(changed) == [r[0] for r in rows if r[0] is not None and r[0] % 3 == 0 and r[1]]
    assert all((r["folded_root"] == root) == r["verified"] for r in got)
    assert check_manifest(docs.where("false")).count() == 0
    alone = check_manifest(docs.where("doc_id = 1")).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] and alone["proof_sha256"] == _sha()


def test_subtrees_of_random_trees():
    r = random.Random(1)
    for n in (1, 2, 40, 3_000):
        depths = [0]
        for _ in range(n - 1):
            depths.append(r.randint(max(1, depths[-1] - r.choice([0, 0, 5, 90])), depths[-1] + 1))
        stop = [next((j for j in range(i + 1, n) if depths[j] <= depths[i]), n) for i in range(n)]
        tree = Parentheses(np.array(depths))
        assert tree.stop.tolist() == stop and tree.leaf.tolist() == [s == i + 1 for i, s in enumerate(stop)]


def test_prefixes_equal_a_plain_trie_for_any_number_of_shards(spark):
    r = random.Random(2)
    said = {i: [(r.choice(["user", None]), r.choice(["a", "bb", None])) for _ in range(r.choice([0, 1, 2, 3, 6]))] for i in range(150)}
    said |= {i: [("user", "same"), ("assistant", "same")] for i in range(150, 250)}
    members = {}
    for i, turns in said.items():
        turns = [(role or "", text or "") for role, text in turns]
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append((i, d == len(turns)))
    children = Counter(k[:-1] for k in members if k)
    want = []
    for k, own in members.items():
        below = [x for x in members if x[:len(k)] == k]
        want.append((own[0][0], len(k), members[k[:-1]][0][0] if k else None, len(own), children[k], sum(not children[x] for x in below),
                     sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), _sha(",".join(str(i) for i, end in own if end))))
    convs = spark.createDataFrame(list(said.items()) + [(None, [])], "conv_id long, turns array<struct<role:string,text:string>>")
    for rows in (1_000, 60, 9):
        assert sorted(map(str, map(tuple, prefix_nodes(convs, rows).collect()))) == sorted(map(str, want))
    assert prefix_nodes(convs.where("false")).count() == 0


def test_each_token_is_scored_once_and_sees_only_earlier_ones():
    r = np.random.default_rng(3)
    ids, model = r.integers(0, 50, 200), AttentionLM(Vocabulary(np.r_[np.arange(1, 50), 0, 0]))
    for k in ("classes", "members"):
        model.w[k] = r.standard_normal(model.w[k].shape).astype(np.float32)

    def score(n):
        return model.text_scores(np.append(50, ids[:n]), np.array([n + 1]))[0]
    # A text's score without its end is the same whatever follows.
    for n in (1, WINDOW - CONTEXT, 60):
        ends = [score(n + 1)] + [model.text_scores(np.r_[50, ids[:n], x], np.array([n + 2]))[0] for x in range(3)]
        assert len(set(np.round(ends, 4))) > 1
    both = model.text_scores(np.r_[50, ids[:70], 50, ids[70:75]], np.array([71, 6]))
    assert np.allclose(both, [score(70), model.text_scores(np.r_[50, ids[70:75]], np.array([6]))[0]], atol=1e-3)
    # Over all possible next tokens, the probabilities add up to one.
    tables, at = model._tables(), np.repeat(model.v.place[ids[None, :WINDOW]], model.v.size, axis=0)
    wanted = np.repeat(np.arange(model.v.size)[:, None], WINDOW - CONTEXT, axis=1)
    assert np.allclose(np.exp(model._log_probs(tables, at, wanted)).sum(axis=0), 1, atol=1e-3)


def test_scores_of_texts(spark):
    r = random.Random(6)
    texts = [" ".join(["sun", "moon", "sun", "star"] * r.randint(1, 30)) for _ in range(200)] + [None, "", " \t", "Moon  moon\nÉ é", "new <|endoftext|>"]
    docs = spark.createDataFrame([(i, t, i < 150) for i, t in enumerate(texts)], "doc_id long, text string, seen boolean")
    got = {r["doc_id"]: r for r in score_texts(docs, F.col("seen")).collect()}
    words = ["".join(c.lower() if c.isascii() else c for c in t or "").split() + [None] for t in texts]
    counts = Counter(w for own in words[:150] for w in own)
    total = sum(counts.values())
    for i, own in enumerate(words):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert abs(got[i]["base_score"] - base) < 1e-6 * max(1, -base) and got[i]["score"] < 0
    # Sun, moon, sun, star: what comes next follows from what came before, which single words can't tell.
    assert sum(got[i]["score"] for i in range(150, 200)) > 0.5 * sum(got[i]["base_score"] for i in range(150, 200))


def test_every_token_of_the_learned_texts_is_learned(spark):
    """All documents are learned once a pass, whatever the rounds, and each of their tokens is one window's target."""
    texts = [f"sun{i} moon" * (i % 5) for i in range(40)]
    learned = [i % 4 > 0 for i in range(40)]
    docs = spark.createDataFrame(list(zip(range(40), texts, learned)), "doc_id long, text string, learned boolean")
    model = AttentionLM(Vocabulary(np.ones(49_408)))
    ids, offsets = library_ids(tokenizer_path(None))(pa.array([w for t, own in zip(texts, learned) if own for w in t.split()]))
    want = Counter(ids.tolist()) + Counter({49_407: sum(learned)})
    parts = docs.repartition(3).mapInArrow(_words, _PARTS).toArrow().to_batches()
    for i in range(3):
        found = Counter()
        for start, stop, _ in ROUNDS:
            for own, lengths in _learned_texts(iter(parts), tokenizer_path(None), 49_407, start, stop, 1):
                for _, wanted, inside, _ in model._windows(own, lengths, 5, np.random.default_rng(i)):
                    found.update(wanted[inside].tolist())
        assert found == Counter({int(model.v.place[k]): n for k, n in want.items()})
