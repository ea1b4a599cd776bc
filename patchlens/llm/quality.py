"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label. Every
passage is encoded, a gated attention layer weighs the passages, and the
weighted mean of their encodings gives the document's score. All layers are
learned together from document labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patchlens.llm.text import as_bytes, chunks, word_hashes

PASSAGE_BYTES = 2_000
SAMPLE_DOCUMENTS = 6_000
_BYTES = 129  # one feature for each ASCII byte and one for all others
FEATURES = _BYTES + 5


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A feature row for each passage of the texts, and each text's first row (one more for the end).

    Features: shares of the byte values; mean word length, the share of distinct
    words (twice) and the number of words of the whole text; and how far the
    passage is long enough for its shares to be trusted. Texts are cut every
    PASSAGE_BYTES bytes; an empty text is one empty passage.
    """
    data, offsets = as_bytes(texts)
    lengths = np.diff(offsets)
    counts = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    first = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(lengths)), counts)
    begins = offsets[owner] + (np.arange(first[-1]) - first[owner]) * PASSAGE_BYTES
    sizes = np.minimum(begins + PASSAGE_BYTES, offsets[owner + 1]) - begins
    own = np.repeat(np.arange(first[-1]), sizes)
    rows = np.zeros((first[-1], FEATURES), np.float32)
    shares = np.bincount(own * _BYTES + np.minimum(data, _BYTES - 1), minlength=first[-1] * _BYTES).reshape(-1, _BYTES)
    rows[:, :_BYTES] = shares / np.maximum(1, sizes)[:, None]
    rows[:, -1] = sizes / (sizes + 60)
    words, begin = word_hashes(data, offsets)
    for i, (a, b) in enumerate(zip(begin[:-1].tolist(), begin[1:].tolist())):
        if b > a:
            at = slice(first[i], first[i + 1])
            once = len(np.unique(words[a:b])) / (b - a)
            rows[at, _BYTES] = np.log1p(lengths[i] / (b - a))
            rows[at, _BYTES + 1] = once
            rows[at, _BYTES + 2] = np.log(once)
            rows[at, _BYTES + 3] = np.log1p(b - a)
    return rows, first


class AttentionModel:
    """Passage encoder, gated attention and document classifier, with their training."""

    def __init__(self, inputs: int = FEATURES, width: int = 32, seed: int = 5):
        r = np.random.default_rng(seed)

        def layer(a: int, b: int) -> np.ndarray:
            return (r.standard_normal((a, b)) / np.sqrt(a)).astype(np.float32)

        self.mean, self.scale = np.zeros(inputs, np.float32), np.ones(inputs, np.float32)
        self.w = {"encode": layer(inputs, width), "bias": np.zeros((1, width), np.float32), "tanh": layer(width, width),
                  "gate": layer(width, width), "weigh": layer(width, 1), "score": layer(width, 1), "offset": np.zeros((1, 1), np.float32)}

    def _forward(self, x: np.ndarray, first: np.ndarray) -> tuple:
        w, starts, counts = self.w, first[:-1], np.diff(first)
        h = np.tanh(x @ w["encode"] + w["bias"])
        t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        raw = (t * g) @ w["weigh"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), counts, axis=0))
        a = raw / np.repeat(np.add.reduceat(raw, starts), counts, axis=0)
        z = np.add.reduceat(a * h, starts)
        return h, t, g, a, z, _sigmoid(z @ w["score"] + w["offset"])[:, 0]

    def _scaled(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) / self.scale * rows[:, -1:]

    def scores(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each document's score from 0 to 1."""
        return self._forward(self._scaled(rows), first)[-1] if len(first) > 1 else np.empty(0)

    def fit(self, rows: np.ndarray, first: np.ndarray, labels: np.ndarray, epochs: int = 60, batch: int = 256,
            rate: float = 0.003, seed: int = 6) -> AttentionModel:
        """Adam on the cross-entropy of the document labels (0 or 1)."""
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + np.float32(1e-3)
        x = self._scaled(rows)
        r, step = np.random.default_rng(seed), 0
        m, v = ({k: np.zeros_like(p) for k, p in self.w.items()} for _ in range(2))
        for _ in range(epochs):
            order = r.permutation(len(labels))
            for docs in (order[i:i + batch] for i in range(0, len(order), batch)):
                counts = np.diff(first)[docs]
                own = np.concatenate([[0], np.cumsum(counts)])
                at = np.arange(own[-1]) + np.repeat(first[docs] - own[:-1], counts)
                step += 1
                for k, grad in self._gradients(x[at], own, labels[docs]).items():
                    m[k] = 0.9 * m[k] + 0.1 * grad
                    v[k] = 0.999 * v[k] + 0.001 * grad ** 2
                    self.w[k] = self.w[k] - rate * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.999 ** step)) + 1e-8)
        return self

    def _gradients(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, starts, counts = self.w, first[:-1], np.diff(first)
        h, t, g, a, z, p = self._forward(x, first)
        error = ((p - labels) / len(labels))[:, None].astype(np.float32)
        dz = np.repeat(error @ w["score"].T, counts, axis=0)
        da = (dz * h).sum(axis=1, keepdims=True)
        draw = a * (da - np.repeat(np.add.reduceat(a * da, starts), counts, axis=0))
        dt, dg = draw @ w["weigh"].T * g * (1 - t ** 2), draw @ w["weigh"].T * t * g * (1 - g)
        dh = (a * dz + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - h ** 2)
        return {"encode": x.T @ dh, "bias": dh.sum(axis=0, keepdims=True), "tanh": h.T @ dt, "gate": h.T @ dg,
                "weigh": (t * g).T @ draw, "score": z.T @ error, "offset": error.sum(axis=0, keepdims=True)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> AttentionModel:
    """Train on documents (`doc_id`, `text`) whose label (`doc_id`, `quality` 0 or 1) is known.

    A random sample of at most `sample` labels is used, so training takes the
    same time on any corpus. Null labels and ids are left out. Without labels
    the model is untrained.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    taken = known.orderBy(F.xxhash64("doc_id"), "quality").limit(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                rows, first = passages(part["text"])
                yield pa.RecordBatch.from_arrays([part["quality"].cast(pa.int32()), pa.array(
                    [rows[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())], ["quality", "rows"])

    found = (docs.select("doc_id", "text").join(F.broadcast(taken), "doc_id").select("text", "quality")
             .mapInArrow(features, "quality int, rows binary").toArrow())
    if not found.num_rows:
        return AttentionModel()
    rows = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in found["rows"].to_pylist()]
    order = sorted(range(len(rows)), key=lambda i: rows[i].tobytes())  # the same model whatever order rows arrive in
    labels_of = found["quality"].to_numpy()[order].astype(np.float32)
    return AttentionModel().fit(np.concatenate([rows[i] for i in order]),
                                np.concatenate([[0], np.cumsum([len(rows[i]) for i in order])]), labels_of)


def score_quality(docs: DataFrame, model: AttentionModel, score: str = "score") -> DataFrame:
    """Add the column `score` (0 to 1, higher for label 1) to rows that have `text`, in place of any of that name.

    All passages of the whole text count; a null text is scored as an empty one.
    """
    docs = docs.drop(score)
    schema = StructType([*docs.schema.fields]).add(score, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                scores = model.scores(*passages(part["text"])).astype(np.float64)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, score])

    return docs.mapInArrow(run, schema)
