"""Byte-pair encoding of whole texts by backtracking over longest token matches, and its decoding.

The encoder never replays merges over a word. An Aho-Corasick automaton finds
the tokens that begin at each place of a word; the longest is taken, checked
against its left neighbour in a table of compatible pairs, and given up for a
shorter one when no continuation fits. A sequence whose neighbours are all
compatible is the one that merging by rank gives. Each place of a word is given
up at most once, so the time is linear in the word's length.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patchlens.llm.text import chunks
from patchlens.llm.tokens import LAST_SIMPLE, WordIds, symbols, tokenizer_path

_END = 1 << 16  # added to the code of a word's last character


class MergeTable:
    """Tokens, merges and pair compatibility of a BPE model with word-end tokens.

    Inside this class a word is a string in which the last character is shifted
    by `_END`, so tokens that close a word differ from those that don't.
    """

    def __init__(self, model: dict):
        self._suffix = model["end_of_word_suffix"]
        self.ids = {self._own(token): i for token, i in model["vocab"].items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self._ranks = {(self._own(a), self._own(b)): rank for rank, (a, b) in enumerate(pairs)}
        self._compatible: dict[tuple[str, str], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for token in self.ids:
            if self._merge(token) == [token]:  # others can't come out of merging
                self._automaton.add_word(token[::-1], token)
        self._automaton.make_automaton()

    def _own(self, token: str) -> str:
        if self._suffix and token.endswith(self._suffix) and token != self._suffix:
            token = token[:-len(self._suffix)]
            return token[:-1] + chr(ord(token[-1]) + _END)
        return token

    def _merge(self, text: str) -> list[str]:
        """The tokens of a short text by merging the lowest-ranked pair, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self._ranks.get(p, len(self._ranks)), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == len(self._ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging leaves these two neighbours as they are."""
        known = self._compatible.get((left, right))
        if known is None:
            known = self._merge(left + right) == [left, right]
            if len(self._compatible) < 1_000_000:
                self._compatible[left, right] = known
        return known

    def encode(self, word: str) -> list[int]:
        """Ids of one word, given as byte symbols."""
        if not word:
            return []
        word = word[:-1] + chr(ord(word[-1]) + _END)
        n = len(word)
        begins: list[list[str]] = [[] for _ in range(n)]  # tokens by start, shortest first
        for end, token in self._automaton.iter(word[::-1]):
            begins[n - 1 - end].append(token)
        for found in begins:
            found.sort(key=len)
        path: list[str] = []
        at, dead = 0, bytearray(n + 1)
        choices = begins[0]
        left = len(choices)
        stack: list[int] = []
        while at < n:
            while left:
                left -= 1
                token = choices[left]
                if not dead[at + len(token)] and (not path or self.compatible(path[-1], token)):
                    path.append(token)
                    stack.append(left)
                    at += len(token)
                    break
            else:
                if not path:
                    raise ValueError("the vocabulary lacks a symbol of the text")
                dead[at] = 1
                at -= len(path.pop())
                choices, left = begins[at], stack.pop()
                continue
            if at < n:
                choices = begins[at]
                left = len(choices)
        return [self.ids[t] for t in path]


class Strings:
    """Joins table entries by position in one pass: all strings in one byte array, found by their offsets."""

    def __init__(self, strings: list[str]):
        table = [s.encode() + b" " for s in strings]
        self._bytes = np.frombuffer(b"".join(table), np.uint8)
        self._offsets = np.concatenate([[0], np.cumsum([len(s) for s in table])])

    def join(self, positions: np.ndarray) -> bytes:
        """The strings at the given positions with a space between them."""
        begins = self._offsets[positions]
        sizes = self._offsets[positions + 1] - begins
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)
        return self._bytes[at][:-1].tobytes()


class Codec:
    """Encoding and decoding with one tokenizer file (byte-level BPE with word ends)."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        rules = Tokenizer.from_file(path)  # only its normaliser and word splitter are used
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        table = MergeTable(spec["model"])
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")

        def encode(word: str) -> list[int]:
            if word.isalpha() and word.islower() and max(word) <= LAST_SIMPLE:
                return table.encode(symbols(word))
            ids: list[int] = []
            for part in special.split(word) if added else [word]:
                if part in added:
                    ids.append(added[part])
                elif part:
                    for piece, _ in rules.pre_tokenizer.pre_tokenize_str(rules.normalizer.normalize_str(part)):
                        ids += table.encode(piece)
            return ids

        self.encode = WordIds(lambda words: [encode(w) for w in words])
        names = {i: t for t, i in (spec["model"]["vocab"] | added).items()}
        self.tokens = Strings([names.get(i, "") for i in range(max(names) + 1)])
        self.numbers = Strings([str(i) for i in range(max(names) + 1)])


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec for each file and worker process."""
    return Codec(path)


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every whole text and the text that they decode to.

    Adds to `doc_id`: `ids` (array<int>), `decoded` (tokens joined by spaces,
    as a tokenizer file without decoder gives them). A null text counts as
    empty and gives no ids. Repeated rows and null ids are kept as they are.
    """
    path = tokenizer_path(tokenizer)

    def run(batches):
        for batch in batches:
            for part in chunks(batch):
                ids, first = codec(path).encode(part.column(1))
                decoded = [codec(path).tokens.join(ids[a:b]) for a, b in zip(first[:-1], first[1:])]
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(decoded, pa.binary()).cast(pa.string())],
                                                 ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """`encode_documents` reduced where it runs: `n_tokens` and the SHA-256 of the ids (decimal, space-joined) and of the decoded text."""
    path = tokenizer_path(tokenizer)

    def run(batches):
        for batch in batches:
            for part in chunks(batch):
                own = codec(path)
                ids, first = own.encode(part.column(1))
                spans = list(zip(first[:-1], first[1:]))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(np.diff(first), pa.int64()),
                    pa.array([hashlib.sha256(own.numbers.join(ids[a:b])).hexdigest() for a, b in spans], pa.string()),
                    pa.array([hashlib.sha256(own.tokens.join(ids[a:b])).hexdigest() for a, b in spans], pa.string()),
                ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
