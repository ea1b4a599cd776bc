"""Packing and sharding of small made-up documents, with odd rows."""

import os
import random
import struct
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patchlens.llm.bpe import encode_documents
from patchlens.llm.packing import fill_up, first_fit_decreasing, pack
from patchlens.llm.sharding import best_fit_decreasing, shard

TEXTS = [None, "", "a", "It's <|endoftext|> İ. J̌ ΑΣ, 12,3!", "word " * 9000, "tie", "tie", "é" * 300, "漢字 👍🏽 a\x1cb"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(5, "tie", "clash"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_first_fit_takes_the_first_bin_with_room():
    assert first_fit_decreasing([4, 8, 1, 4, 2, 1], 10) == [[1, 4], [0, 3, 2, 5]]
    bins = fill_up([[(0, 0, 9)], [(1, 0, 7)], [(2, 0, 5)]], 10)
    assert [sum(n for _, _, n in b) for b in bins] == [10, 10, 1]


def test_every_id_is_packed_once(docs, tokenizer):
    pieces, places = defaultdict(list), defaultdict(list)
    for r in pack(docs, capacity=64, group_tokens=2000).collect():
        ids = struct.unpack(f"<{r['length']}I", r["ids"])
        pieces[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in places.values():
        assert [o for o, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:i]) for i in range(len(own))]
        total = sum(n for _, n in own)
        assert total == 64 or total & (total - 1) == 0
    for i, text in [*enumerate(TEXTS), (None, "no id")]:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        whole = sorted(x for _, ids, _ in pieces[i] for x in ids)
        assert whole == sorted(want * (2 if i == 5 else 1))
        assert {n for _, _, n in pieces[i]} == {len(want)}
        if i != 5:
            assert [x for _, ids, _ in sorted(pieces[i]) for x in ids] == want


def test_encoding_equals_the_library(docs, tokenizer):
    for r in encode_documents(docs).collect():
        text = "no id" if r["doc_id"] is None else TEXTS[r["doc_id"]] or ""
        assert r["ids"] == tokenizer.encode(text, add_special_tokens=False).ids
        assert r["decoded"] == tokenizer.decode(r["ids"], skip_special_tokens=False)


def test_best_fit_takes_the_tightest_bin():
    assert best_fit_decreasing([6, 5, 4, 3], 10) == ([0, 1, 0, 1], 2)
    dice = random.Random(1)
    for _ in range(200):
        capacity = dice.randint(1, 40)
        sizes = [dice.randint(1, 45) for _ in range(dice.randint(0, 30))]
        rooms, want = [], {}
        for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
            fits = [(room, b) for b, room in enumerate(rooms) if room >= sizes[i]]
            if not fits:
                rooms.append(max(capacity, sizes[i]))
            want[i] = min(fits)[1] if fits else len(rooms) - 1
            rooms[want[i]] -= sizes[i]
        assert best_fit_decreasing(sizes, capacity) == ([want[i] for i in range(len(sizes))], len(rooms))


def _fewest(sizes, capacity):
    """The fewest bins that hold all items, by trying every way."""
    def fits(left, rooms):
        return not left or any(fits(left[1:], rooms[:b] + (room - left[0],) + rooms[b + 1:])
                               for b, room in enumerate(rooms) if room >= left[0] and room not in rooms[:b])
    return next(n for n in range(len(sizes) + 1) if fits(sorted(sizes, reverse=True), (capacity,) * n))


@pytest.mark.parametrize("sizes", [[7, 5, 5, 3, 3, 3, 2, 2], [9, 8, 2, 1, 1, 4, 6, 5, 5], [10, 1]])
def test_small_tables_fill_the_fewest_shards_of_a_capacity(spark, sizes):
    rows = spark.createDataFrame(list(enumerate(sizes)), "shard long, size long")  # a name that the result uses too
    got = shard(rows.withColumn("id", F.col("shard")), "id", "size", ["id"], capacity=10).toPandas()
    assert got.groupby("shard")["size"].sum().max() <= 10
    assert sorted(got["shard"].unique()) == list(range(_fewest(sizes, 10)))


def test_many_cells_keep_the_capacity_and_leave_little_room(spark):
    rows = spark.range(20_000).select("id", (F.col("id") % 9_000).alias("g"), (F.col("id") % 97 + 1).alias("size"))
    rows = rows.union(spark.createDataFrame([(-1, None, 9_000), (-2, None, 5)], "id long, g long, size long"))
    got = shard(rows, "g", "size", ["id"], capacity=5_000).toPandas()
    assert len(got) == 20_002 and got.groupby("g", dropna=False)["shard"].nunique().max() == 1
    sums = got.groupby("shard")["size"].sum()
    assert sorted(sums)[-2] <= 5_000 and sums.max() == 9_005
    assert len(sums) <= 1.03 * (sums.sum() / 5_000)
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in got.groupby("shard"))


def test_shards_are_equal_and_keep_groups_together(spark):
    rows = spark.range(1, 3001).select("id", (F.col("id") % 700).cast("string").alias("g"), (F.col("id") % 90 + 1).alias("size"))
    rows = rows.union(spark.createDataFrame([(0, None, 5), (0, None, 5)], "id long, g string, size long"))
    got = shard(rows, "g", "size", ["id"], shards=4).toPandas()
    assert len(got) == 3002
    assert got.groupby("g", dropna=False)["shard"].nunique().max() == 1
    sums = got.groupby("shard")["size"].sum()
    assert len(sums) == 4 and sums.max() <= 1.02 * sums.min()
    for _, own in got.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert pack(none).count() == 0 and encode_documents(none).count() == 0
    assert shard(none.withColumn("size", F.lit(1)), "text", "size", ["doc_id"]).count() == 0
