"""Words between ASCII white space, unchanged, of many texts at once.

A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and carriage
return. Word hashes depend only on the word, never on the process, but long words with the same
beginning, end and length share one: equal hashes suggest equal words, and equal bytes prove them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from facstar.llm.words import mix


@dataclass
class PlainWords:
    """Texts with single blanks between their words: where words lie and which text has which."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # text i has words offsets[i] to offsets[i + 1]

    def joined(self, first: int, last: int) -> bytes:
        """Words first to last (exclusive) with single blanks between them."""
        return self.data[self.starts[first]:self.ends[last - 1]] if last > first else b""

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word from its first and last eight bytes and its length."""
        octets = np.ndarray((len(self.data) - 7,), dtype="<u8", buffer=self.data, strides=(1,))
        sizes = self.ends - self.starts
        unused = (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
        first = octets[self.starts] << unused
        last = octets[self.ends - 8] >> unused
        return mix(mix(first + sizes.astype(np.uint64)) + last)


def split_words(texts: list[str]) -> PlainWords:
    plain = [b" ".join(t.encode("utf-8", "replace").split()) for t in texts]
    # Eight blanks at either end let every word be read eight bytes at a time.
    data = b"".join([b" " * 8, b" ".join(plain), b" " * 8])
    blank = np.frombuffer(data, dtype=np.uint8) == 32
    edges = np.diff(blank.view(np.int8))
    starts, ends = np.flatnonzero(edges == -1) + 1, np.flatnonzero(edges == 1) + 1
    begins = 8 + np.cumsum([0] + [len(p) + 1 for p in plain])
    return PlainWords(data, starts, ends, np.searchsorted(starts, begins))
