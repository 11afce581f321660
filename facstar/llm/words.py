"""Words, word hashes and word n-gram hashes of many texts at once, in numpy.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters; A-Z count as a-z. Hashes
depend only on the words, never on the process that computes them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Bytes that are hashed at a time.
PIECE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 ^ 0b110  # 3 modulo 4, so powers of it stay far apart


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.arange(256)
    upper = (codes >= 65) & (codes <= 90)
    lower = np.where(upper, codes + 32, codes).astype(np.uint8)
    is_word = (codes >= 128) | ((codes >= 48) & (codes <= 57)) | ((lower >= 97) & (lower <= 122))
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    return lower, is_word, values[lower]


LOWER, IS_WORD, BYTE_VALUES = _byte_tables()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_power_cache: dict[str, np.ndarray] = {"up": _powers(1, 1), "down": _powers(1, 1)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, at least `n` of each."""
    if len(_power_cache["up"]) < n:
        size = 1 << max(20, n.bit_length())
        _power_cache["up"] = _powers(_MULTIPLIER, size)
        _power_cache["down"] = _powers(pow(_MULTIPLIER, -1, 1 << 64), size)
    return _power_cache["up"], _power_cache["down"]


@dataclass
class Words:
    """Words of several texts: where they lie, what they hash to, and where each text's begin."""

    data: bytes  # all texts, UTF-8, separated by newlines
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray  # text i has words offsets[i] to offsets[i + 1]
    text_starts: np.ndarray  # text i starts at data[text_starts[i]]

    def text(self, first: int, count: int) -> bytes:
        """Lower-cased words first to first + count, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[i]:self.ends[i]].lower() for i in range(first, first + count)
        )

    def ngrams(self, n: int) -> np.ndarray:
        """Hash of the n words from each word on; only windows inside one text are meaningful."""
        return window_hashes(self.hashes, n)


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(_MULTIPLIER) + hashes[k:k + count]
    return mix(total)


def _find_in_piece(inside: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words in `raw`; `inside` tells which of its bytes belong to words."""
    edges = np.diff(inside.view(np.int8), prepend=np.int8(0), append=np.int8(0))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[raw] * up[:len(raw)], out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * down[starts])


def find_words(texts: list[str]) -> Words:
    """The words of `texts`. Long texts are hashed in pieces, so memory grows with their words only."""
    encoded = [t.encode("utf-8", "replace") for t in texts]
    data = b"\n".join([*encoded, b""])
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = IS_WORD[raw]
    parts, begin = [], 0
    while begin < len(raw):
        end = min(begin + PIECE_BYTES, len(raw))
        if end < len(raw):
            end += int(np.argmin(inside[end:]))  # up to the end of the word; the data end outside of words
        starts, ends, hashes = _find_in_piece(inside[begin:end], raw[begin:end])
        parts.append((starts + begin, ends + begin, hashes))
        begin = end
    none = np.zeros(0, dtype=np.int64)
    starts, ends, hashes = map(np.concatenate, zip(*parts)) if parts else (none, none, none.view(np.uint64))
    bounds = np.cumsum([0] + [len(e) + 1 for e in encoded])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds), bounds)
