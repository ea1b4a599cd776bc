"""Fast tokenisation of whole texts with a tokenizer file of the `tokenizers` library.

A tokenizer that works word by word gives a text the ids of its words in
order, so each distinct word is encoded once per worker process and looked up
afterwards. White space must separate words and leave no ids of its own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patchlens.llm.text import filled

CACHED_WORDS = 300_000


def tokenizer_path(path: str | None, name: str = "word_bpe_49k.json") -> str:
    """The given tokenizer file, else `name` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordIds:
    """Ids of many texts through a table of known words.

    `encode` maps a list of words to a list of id sequences. Words are kept up
    to CACHED_WORDS; later rare words are encoded anew in each batch, so memory
    stays bounded whatever the vocabulary of the corpus.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self._encode = encode
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the offset at which each text's ids begin (one more for the end)."""
        words = pc.ascii_split_whitespace(filled(texts))
        first = np.asarray(words.offsets)
        first = first - first[0]
        coded = words.flatten().dictionary_encode()
        names = coded.dictionary.to_pylist()
        ids = [self._known.get(w) for w in names]
        missing = [i for i, x in enumerate(ids) if x is None]
        parts = {i: _parts(names[i]) for i in missing}
        table = {p: self._known.get(p) for own in parts.values() for p in own}
        new = [p for p, x in table.items() if x is None]
        table.update((p, np.array(x, np.uint32).tobytes()) for p, x in zip(new, self._encode(new)))
        for i, own in parts.items():
            ids[i] = b"".join(table[p] for p in own)
        room = CACHED_WORDS - len(self._known)
        if room > 0:
            self._known.update((p, table[p]) for p in new)
            self._known.update((names[i], ids[i]) for i in missing[:room])
        found = pa.array(ids, pa.large_binary()).take(coded.indices)
        _, offsets, data = found.buffers()
        ends = np.frombuffer(offsets, np.int64)[found.offset:found.offset + len(found) + 1] // 4
        return np.frombuffer(data or b"", np.uint32)[:ends[-1]], ends[first]


_SIMPLE = re.compile(r"([^\W_İ]+)([.,]?)")
LAST_SIMPLE = "\u024f"


def _parts(word: str) -> tuple[str, ...]:
    """A word as the parts to look up: letters in lower case, then a final stop or comma.

    Only for words whose letters change case one by one and leave nothing to
    compose (up to LAST_SIMPLE); any other word is its own only part.
    """
    simple = _SIMPLE.fullmatch(word)
    if not simple or max(word) > LAST_SIMPLE:
        return (word,)
    return (simple[1].lower(), simple[2]) if simple[2] else (simple[1].lower(),)


@lru_cache(maxsize=1)
def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def symbols(text: str) -> str:
    """The text's UTF-8 bytes as byte symbols."""
    table = byte_symbols()
    return "".join([table[b] for b in text.encode()])


@lru_cache(maxsize=2)
def library_ids(path: str) -> WordIds:
    """Word table over the `tokenizers` library for a lower-casing tokenizer file that drops white space."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def encode(words: list[str]) -> list[list[int]]:
        # A word of lower-case letters is one piece for the model; other words go through the whole tokenizer.
        simple = [w.isalpha() and w.islower() and max(w) <= LAST_SIMPLE for w in words]
        others = iter(tokenizer.encode_batch_fast([w for w, s in zip(words, simple) if not s], add_special_tokens=False))
        return [[t.id for t in model.tokenize(w if w.isascii() else symbols(w))] if s else next(others).ids
                for w, s in zip(words, simple)]

    return WordIds(encode)
