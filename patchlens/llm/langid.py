"""Language identification with rank-order n-gram profiles.

A profile lists a language's most frequent n-grams in order. A document's own
list is compared with each profile by the out-of-place distance: how many ranks
each of its n-grams lies from where the profile has it, and the greatest
distance for one that the profile lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patchlens.llm.text import chunks

PROFILE_SIZE = 300
SAMPLE_PER_LANGUAGE = 2_000
UNKNOWN = "und"

Profiles = dict[str, list[int]]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Every character's own code if it is a letter, else that of a blank."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], np.uint32)


def text_grams(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the codes of all its n-grams of 2 and 3 characters.

    Texts are read in lower case with every run of other characters as one
    blank, so blanks show where words begin and end. A code packs up to three
    21-bit characters. A text without letters has no n-grams.
    """
    for text in texts.to_pylist():
        chars = _letters()[np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)]
        blank = chars == 32
        chars = chars[~(blank & np.concatenate([[False], blank[:-1]]))].astype(np.int64)
        if len(chars) < 2:
            yield chars[:0]
            continue
        pairs = chars[:-1] << 21 | chars[1:]
        yield np.concatenate([pairs, pairs[:-1] << 21 | chars[2:]])


def ranked(grams: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent codes, most frequent first, ties by code."""
    codes, counts = np.unique(grams, return_counts=True)
    return codes[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> Profiles:
    """Profiles of all `lang` values from rows of `text` and `lang`.

    Each language is learned from a random sample of about `sample` of its
    texts (all, if there are fewer). Rows without text or lang are left out.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    taken = labelled.sampleBy("lang", {k: min(1.0, sample / n) for k, n in counts.items()}, seed=7)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                own: dict[str, list[np.ndarray]] = {}
                for lang, grams in zip(part["lang"].to_pylist(), text_grams(part["text"])):
                    own.setdefault(lang, []).append(grams)
                for lang, found in own.items():
                    codes, n = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(codes), pa.string()), "gram": codes, "n": n})

    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (taken.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= PROFILE_SIZE))
    profiles: Profiles = {}
    for r in top.orderBy("lang", "rank").collect():
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


class Identifier:
    """Compares texts with all profiles at once."""

    def __init__(self, profiles: Profiles):
        self._names = sorted(profiles)
        self._codes = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self._ranks = np.full((len(self._codes) + 1, len(self._names)), -1, np.int64)
        for i, name in enumerate(self._names):
            self._ranks[np.searchsorted(self._codes, profiles[name]), i] = np.arange(len(profiles[name]))

    def __call__(self, grams: np.ndarray) -> tuple[str, float]:
        """The nearest language (the first by name among equals) and its closeness from 0 to 1."""
        own = ranked(grams)
        if not len(own) or not self._names:
            return UNKNOWN, 0.0
        at = np.searchsorted(self._codes, own)
        at[at == len(self._codes)] = 0
        at[self._codes[at] != own] = len(self._codes)
        theirs = self._ranks[at]
        distance = np.where(theirs < 0, PROFILE_SIZE, np.abs(theirs - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(np.argmin(distance))
        return self._names[best], 1 - float(distance[best]) / (PROFILE_SIZE * len(own))


def identify(docs: DataFrame, profiles: Profiles, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the columns `language` and `score` (0 to 1) to rows that have `text`, in place of any of that name.

    The whole text counts. A null text or one without letters gives `und` and 0,
    and so does every text when there are no profiles.
    """
    docs = docs.drop(language, score)
    schema = StructType([*docs.schema.fields]).add(language, "string").add(score, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = Identifier(profiles)
        for batch in batches:
            for part in chunks(batch):
                found = [nearest(g) for g in text_grams(part["text"])]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                    [*part.schema.names, language, score])

    return docs.mapInArrow(run, schema)
