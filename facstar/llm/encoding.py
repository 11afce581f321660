"""Token ids of whole texts, from a cache of already encoded words in front of the tokenizer.

Tokenizers that drop white space never join characters across it, so a text's ids are the ids of
its white-space-separated words, one after another. Each distinct word is encoded once per
process; the rest is lookups. Only blanks, tabs and line ends separate words here: rarer white
space stays inside a word, where the tokenizer treats it as it always does.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np

# Distinct words kept per process; beyond it those that occurred only once are forgotten.
CACHE_WORDS = 900_000


class _Codes(dict):
    """Numbers words in order of first sight and remembers those still to be encoded."""

    def __init__(self) -> None:
        super().__init__({"": 0})
        self.new = [""]

    def __missing__(self, word: str) -> int:
        code = self[word] = len(self)
        self.new.append(word)
        return code


class WordEncoder:
    def __init__(self, tokenizer_json: str, cache_words: int = CACHE_WORDS) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one core per Spark task
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._separator = min(self._tokenizer.get_added_tokens_decoder().items(), default=None)
        self._cache_words = cache_words
        self._codes = _Codes()
        self._ids, self._ends = array("I"), array("q", [0])
        self._seen = np.zeros(0, dtype=np.int64)

    def _forget(self) -> None:
        """Keep the words that occurred most often, at most half of what the cache holds."""
        seen = self._seen.copy()
        seen[0] = np.iinfo(np.int64).max  # the empty word
        keep = np.flatnonzero(seen > 1)
        if len(keep) > self._cache_words // 2:
            keep = np.sort(np.argsort(-seen, kind="stable")[:self._cache_words // 2 + 1])
        words, ends, ids = list(self._codes), np.array(self._ends), np.array(self._ids, dtype=np.uint32)
        firsts, lengths = ends[keep], np.diff(ends)[keep]
        places = np.arange(lengths.sum()) + np.repeat(firsts - (np.cumsum(lengths) - lengths), lengths)
        self._codes = _Codes()
        self._codes.update({words[k]: i for i, k in enumerate(keep.tolist())})
        self._codes.new = []
        self._ids, self._ends = array("I", ids[places].tobytes()), array("q", np.append(0, np.cumsum(lengths)).tobytes())
        self._seen = np.zeros(len(keep), dtype=np.int64)

    def _lookup(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all words of all texts, and how many words each text has."""
        if len(self._codes) > self._cache_words:
            self._forget()
        codes, sizes = array("q"), []
        for text in texts:
            words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
            codes.extend(map(self._codes.__getitem__, words))
            sizes.append(len(words))
        new, self._codes.new = self._codes.new, []
        for i in range(0, len(new), 64):
            ids, lengths = self._encode_words(new[i:i + 64])
            self._ends.frombytes((self._ends[-1] + np.cumsum(lengths)).tobytes())
            self._ids.frombytes(ids.tobytes())
        codes = np.array(codes)
        seen = np.bincount(codes, minlength=len(self._codes))
        seen[:len(self._seen)] += self._seen
        self._seen = seen
        return codes, np.array(sizes)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and how many each has: encoded at once with a special token between them, where none has it."""
        if self._separator:
            number, token = self._separator
            joined = token.content.join(words)
            if joined.count(token.content) == len(words) - 1:
                found = self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids
                ids = np.array(found, dtype=np.uint32)
                between = np.flatnonzero(ids == number)
                lengths = np.diff(np.concatenate([[-1], between, [len(ids)]])) - 1
                return np.delete(ids, between), lengths.astype(np.int64)
        found = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([x for ids in found for x in ids], dtype=np.uint32), np.array([len(ids) for ids in found], dtype=np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each text."""
        if not texts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        codes, sizes = self._lookup(texts)
        ends = np.array(self._ends)
        firsts, lengths = ends[codes], np.diff(ends)[codes]
        before = np.cumsum(lengths) - lengths
        positions = np.arange(lengths.sum()) + np.repeat(firsts - before, lengths)
        return np.array(self._ids, dtype=np.uint32)[positions], _sums(lengths, sizes)

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of ids of each text."""
        if not texts:
            return np.zeros(0, np.int64)
        codes, sizes = self._lookup(texts)
        return _sums(np.diff(np.array(self._ends))[codes], sizes)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """This process's encoder, which keeps its words from one Spark task to the next."""
    return WordEncoder(tokenizer_json)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of `values`; every run has at least one value."""
    return np.add.reduceat(values, np.cumsum(sizes) - sizes)


def read_tokenizer(path: str) -> str:
    """A tokenizer file's content, so that tasks need no file of their own."""
    with open(path, encoding="utf-8") as file:
        return file.read()
