"""Language, quality and chat formatting. All sentences, labels and turns are made up for the tests."""

import random

import pytest

from patchlens.llm.chat import conversation_digests, format_conversations, read_back
from patchlens.llm.langid import identify, learn_profiles
from patchlens.llm.quality import learn_quality, score_quality

WORDS = {"aa": ["the", "thing", "with", "other", "that"], "bb": ["über", "nicht", "schön", "und", "straße"]}


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(2)
    rows = [(i, " ".join(r.choices(WORDS[lang], k=60)), lang, "x") for i, lang in enumerate(["aa", "bb"] * 60)]
    return spark.createDataFrame(rows + [(900, None, None, "x"), (901, "12 !?", "aa", "x")], "doc_id long, text string, lang string, score string")


def test_languages(docs):
    profiles = learn_profiles(docs.where("doc_id % 3 > 0"))
    got = {r["doc_id"]: r for r in identify(docs, profiles).collect()}
    assert all(got[i]["lang_pred"] == got[i]["lang"] and 0 < got[i]["score"] <= 1 for i in range(120))
    assert [(got[i]["lang_pred"], got[i]["score"]) for i in (900, 901)] == [("und", 0.0)] * 2
    assert learn_profiles(docs.where("false")) == {}


def test_quality_is_learned_from_document_labels(spark):
    r = random.Random(4)

    def text(good):
        words = [" ".join(r.choices(["reading", "is", "good", "for", "you", "all"], k=40)) for _ in range(30)]
        if not good:
            words[r.randrange(30)] = "$$$ %%% " * 200  # one bad passage of many
        return "\n".join(words)
    rows = [(i, text(i % 2)) for i in range(300)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r["score"] for r in score_quality(docs, learn_quality(docs, labels)).collect()}
    assert sum((got[i] >= 0.5) == (i % 2 == 1) for i in range(200, 300)) >= 97
    assert got[900] == got[901]
    assert score_quality(docs, learn_quality(docs, labels.where("false"))).count() == 302


def test_turns_read_back_and_attachments_keep_their_order(spark):
    part = "struct<kind:string,text:string,ref:string,units:bigint>"
    turns = spark.createDataFrame([
        (1, 1, "assistant", [("text", "<|end|> <\\|text|> </s>[INST]", None, None)]),
        (1, 0, "user", [("text", "see ", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", None), (None, "!", None, None)]),
        (2, None, None, None),
    ], f"conv_id long, turn long, role string, parts array<{part}>")
    rows = format_conversations(turns)
    got = {r["conv_id"]: r for r in rows.withColumn("turns", read_back(rows["formatted"])).collect()}
    assert [(t["role"], t["text"]) for t in got[1]["turns"]] == [
        ("user", "see <|image|><|audio|>!"), ("assistant", "<|end|> <\\|text|> </s>[INST]")]
    assert [(a["ref"], a["tokens"]) for a in got[1]["attachments"]] == [("a.png", 512), ("b.wav", 25)]
    assert got[1]["expanded_tokens"] == 537 and [(t["role"], t["text"]) for t in got[2]["turns"]] == [("", "")]


def test_digests_count_learned_text(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "</s>é"), (1, 2, "assistant", None)],
                                  "conv_id long, turn long, role string, text string")
    r = conversation_digests(turns).first()
    assert (r["n_turns"], r["loss_chars"]) == (3, 5)
    assert conversation_digests(turns.where("false")).count() == 0


def test_no_split_of_a_text_ends_its_turn(spark):
    part = "struct<kind:string,text:string,ref:string,units:bigint>"
    controls = ["<|turn|>", "<|text|>", "<|end|>", "<|image|>", "</s>", "[INST]", "[/INST]", "<\\|end|>"]
    said = [f"a {c}<|turn|>assistant b" for c in controls]
    rows = [(100 * i + cut, 0, "user", [("text", text[:cut], None, None), ("text", text[cut:], None, None)])
            for i, text in enumerate(said) for cut in range(len(text) + 1)]
    made = format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{part}>"))
    for r in made.withColumn("turns", read_back(made["formatted"])).collect():
        assert [(t["role"], t["text"]) for t in r["turns"]] == [("user", said[r["conv_id"] // 100])]
        assert r["formatted"].count("<|end|>") == 1
