"""Scoring documents with language models learned from the same corpus.

Texts are cut into words once, and every part of the corpus keeps its own list
of distinct words. Only these lists are shuffled to add up the counts over all
documents, so a word that is everywhere travels once for each part.

Two models score each text. The base model is the words' smoothed shares. The
other is a causal self-attention model on subword ids: it starts from the shares
of all ids and learns every token of the learned texts. This goes in rounds: every
task trains a copy of the model on its own documents, and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchlens.llm.attention import CONTEXT, WINDOW, AttentionLM, Vocabulary
from patchlens.llm.tables import stored
from patchlens.llm.text import chunks, filled
from patchlens.llm.tokens import library_ids, tokenizer_path

PART_BYTES = 8 << 20
SMOOTHING = 0.1
ROUNDS = ((0, 1, 0.008), (1, 4, 0.005), (4, 16, 0.002))  # from which to which sixteenth of the documents, and the learning rate
COPY_WINDOWS = 400_000  # about what one copy of the model learns in a round
LEAST_STEPS = 1_000  # a small corpus is learned again until there are so many
BATCHES = 64, 256  # windows a step, in a small and in a large corpus
VALUES_SENT = 1 << 16
WORDS_AT_ONCE = 1 << 17

_PARTS = "part long, docs array<long>, learned array<boolean>, sizes array<long>, codes binary, words array<string>, counts array<long>"


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the corpus: their documents as codes into a list of words, with each word's count in learned documents."""
    number = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for part in chunks(batch, limit=PART_BYTES):
            split = pc.ascii_split_whitespace(pc.ascii_lower(filled(part["text"])))
            flat, ends = split.flatten(), np.asarray(split.offsets) - split.offsets[0].as_py()
            real = pc.greater(pc.binary_length(flat), 0)  # white space at either end leaves an empty word
            sizes = np.diff(np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))[ends])
            coded = flat.filter(real).dictionary_encode()
            codes = coded.indices.to_numpy().astype("<u4")
            learned = part["learned"].to_numpy(zero_copy_only=False).astype(bool)
            counts = np.bincount(codes[np.repeat(learned, sizes)], minlength=len(coded.dictionary))
            yield pa.RecordBatch.from_arrays([
                pa.array([next(number)]), *(pa.array([x], pa.list_(t)) for x, t in (
                    (part["doc_id"], pa.int64()), (learned, pa.bool_()), (sizes, pa.int64()))),
                pa.array([pa.compress(codes.tobytes(), codec="zstd", asbytes=True)], pa.binary()), pa.array([coded.dictionary], pa.list_(pa.string())),
                pa.array([counts], pa.list_(pa.int64()))], ["part", "docs", "learned", "sizes", "codes", "words", "counts"])


def _subwords(codes: np.ndarray, sizes: np.ndarray, words: pa.Array, path: str, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray, slice]]:
    """Some documents at a time: their subword ids end to end, each text's number of ids, and which documents they are.

    `codes` point into `words`, and each text's ids begin with the end id.
    """
    ids, offsets = library_ids(path)(words)
    ids, offsets = np.append(ids, np.uint32(end_id)), np.append(offsets, offsets[-1] + 1)
    long, ends, start = np.diff(offsets), np.cumsum(sizes), 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + WORDS_AT_ONCE, "right")))
        own = np.insert(codes[done:ends[stop - 1]].astype(np.int64), ends[start:stop] - sizes[start:stop] - done, len(words))
        each = long[own]
        begins = np.cumsum(each) - each
        first = np.cumsum(sizes[start:stop] + 1) - sizes[start:stop] - 1
        yield ids[np.arange(each.sum()) + np.repeat(offsets[own] - begins, each)], np.add.reduceat(each, first), slice(start, stop)
        start = stop


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, pa.Array], np.ndarray, np.ndarray]]:
    """Each part's columns, with its codes and document sizes as arrays."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {c: batch[c][i].values if pa.types.is_list(batch[c].type) else batch[c][i] for c in batch.schema.names}
            sizes = row["sizes"].to_numpy()
            yield row, np.frombuffer(pa.decompress(row["codes"].as_buffer(), 4 * int(sizes.sum()), codec="zstd"), "<u4"), sizes


def _learned_texts(batches: Iterator[pa.RecordBatch], path: str, end_id: int, start: int, stop: int, passes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Subword ids and lengths of the learned documents in some sixteenths of the corpus, which differ from pass to pass."""
    for row, codes, sizes in _rows(batches):
        part = row["part"].as_py()
        for i in range(passes):
            sixteenth = (np.arange(len(sizes)) + part + (part >> 32) + i) % 16
            chosen = row["learned"].to_numpy(zero_copy_only=False).astype(bool) & (sixteenth >= start) & (sixteenth < stop)
            used, own = np.unique(codes[np.repeat(chosen, sizes)], return_inverse=True)
            for ids, lengths, _ in _subwords(own, sizes[chosen], row["words"].take(pa.array(used)), path, end_id):
                yield ids, lengths


def _id_counts(totals: DataFrame, documents: int, path: str, end_id: int) -> np.ndarray:
    """How often each subword id occurs in all learned documents, from the words' counts."""
    size = _vocabulary_size(path)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            ids, offsets = library_ids(path)(batch["word"])
            np.add.at(sums, ids, np.repeat(batch["known"].to_numpy(), np.diff(offsets)))
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[at])], ["id", "n"])

    found = totals.select("word", "known").mapInArrow(add, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[found["id"].to_numpy()] = found["n"].to_numpy()
    counts[end_id] += documents
    return counts


def _vocabulary_size(path: str) -> int:
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path).get_vocab_size()


def _trained(parts: DataFrame, model: AttentionLM, tokens: int, path: str, end_id: int) -> AttentionLM:
    """Train the model on all learned documents, which have so many subword tokens."""
    windows = -(-tokens // (WINDOW - CONTEXT))
    if not windows:
        return model
    batch = min(max(windows // LEAST_STEPS, BATCHES[0]), BATCHES[1])
    passes = -(-LEAST_STEPS * batch // windows) if windows < LEAST_STEPS * batch else 1
    for start, stop, rate in ROUNDS:
        copies = -(-windows * passes * (stop - start) // (16 * COPY_WINDOWS))
        model = _averaged(parts.coalesce(copies), model, lambda batches, own, a=start, b=stop, r=rate: own.fit(
            _learned_texts(batches, path, end_id, a, b, passes), batch, r))
    return model


def _averaged(parts: DataFrame, model: AttentionLM, fit: Callable[[Iterator[pa.RecordBatch], AttentionLM], int]) -> AttentionLM:
    """Train a copy of the model in every task and average the copies by the windows that they learned."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model.with_weights(model.flat())
        learned = fit(batches, own)
        flat = own.flat()
        for i in range(0, len(flat) if learned else 0, VALUES_SENT):
            yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([learned]), pa.array(
                [flat[i:i + VALUES_SENT].tobytes()], pa.binary())], ["at", "n", "weights"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for at, n, values in zip(*(batch[c].to_pylist() for c in ("at", "n", "weights"))):
                own = sums.setdefault(at, [0, 0.0])
                own[0] += n
                own[1] = own[1] + np.frombuffer(values, np.float32) * float(n)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array(
                [(v / n).astype(np.float32).tobytes() for n, v in sums.values()], pa.binary())], ["at", "means"])

    found = (parts.select("part", "learned", "sizes", "codes", "words").mapInArrow(train, "at long, n long, weights binary").repartition("at")
             .mapInArrow(add, "at long, means binary").toArrow().sort_by("at"))
    return model.with_weights(np.frombuffer(b"".join(found["means"].to_pylist()), np.float32)) if found.num_rows else model


def score_texts(docs: DataFrame, learned: Column, tokenizer: str | None = None, end_id: int = 49407) -> DataFrame:
    """Score every text with models learned from the rows where `learned` is true.

    Returns per row: `doc_id`, `learned`; `n_tokens`, its words (split at ASCII
    white space, A-Z in lower case) and one end; `n_known`, those of them that
    occur in learned texts; `train_tokens`, the number of tokens learned from;
    `base_score`, the text's log10 probability by the smoothed shares of its
    tokens; and `score`, its log10 probability by the attention model.

    A null text counts as empty, and its only token is the end. A null `learned`
    counts as false. Repeated rows are learned as often as they occur. If there is
    nothing to learn from, all tokens are equally likely. Other columns are left out.
    """
    path = tokenizer_path(tokenizer)
    parts = stored(docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned")).mapInArrow(_words, _PARTS), "word-parts", rows_a_file=1)
    words = parts.select("part", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w")).select(
        "part", "at", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    totals = stored(words.groupBy("word").agg(F.sum("n").alias("known"), F.collect_list(F.struct("part", "at")).alias("places"))
                    .where("known > 0"), "word-counts")
    total, distinct = totals.agg(F.coalesce(F.sum("known"), F.lit(0)), F.count("*")).first()
    ends = parts.agg(F.coalesce(F.sum(F.size(F.filter("learned", lambda x: x))), F.lit(0))).first()[0]
    trained = total + ends
    scale = np.log10(trained + SMOOTHING * (distinct + (ends > 0) + 1))

    counts = _id_counts(totals, ends, path, end_id)
    model = _trained(parts, AttentionLM(Vocabulary(counts)), int(counts.sum()), path, end_id)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, codes, sizes in _rows(batches):
            counts = np.zeros(len(row["words"]) + 1, np.int64)
            counts[-1] = ends
            if row["known"] is not None:
                counts[row["known"].field("at").to_numpy()] = row["known"].field("known").to_numpy()
            shares, known = np.log10(counts + SMOOTHING) - scale, counts > 0
            done = 0
            for ids, lengths, at in _subwords(codes, sizes, row["words"], path, end_id):
                own, first = sizes[at], np.cumsum(sizes[at] + 1) - sizes[at] - 1
                words = np.insert(codes[done:done + own.sum()].astype(np.int64), np.cumsum(own) - own, len(counts) - 1)
                done += own.sum()
                yield pa.RecordBatch.from_arrays([
                    row["docs"][at], row["learned"][at], pa.array(own + 1), pa.array(np.add.reduceat(known[words], first, dtype=np.int64)),
                    pa.array(np.full(len(own), trained)), pa.array(np.add.reduceat(shares[words], first)),
                    pa.array(model.text_scores(ids, lengths) / np.log(10))],
                    ["doc_id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    known = totals.select("known", F.inline("places")).groupBy("part").agg(F.collect_list(F.struct("at", "known")).alias("known"))
    return parts.join(known, "part", "left").select("docs", "learned", "sizes", "codes", "words", "known").mapInArrow(
        score, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
