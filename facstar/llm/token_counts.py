"""Token counts of byte-level BPE tokenizers, from finite-state transducers compiled from their file.

Two transducers work one after the other.

The splitter reads character classes and marks where the tokenizer's split pattern begins each
word. It has a dozen states, so a chunk of text maps every state to the state it leads to; these
maps compose, and a parallel prefix scan over all chunks gives each chunk's true first state.

The counter reads a word's bytes; each transition carries how many tokens the encoding of the
word so far gains (or loses, when merges rebuild it). It rests on a property of BPE: a sequence of
tokens is the encoding of its text exactly if every two neighbours are the encoding of theirs. So
the last token of a prefix follows from the last tokens of shorter prefixes, and a state needs only
those prefixes from which a vocabulary entry could still continue. States are compiled when a text
first reaches them.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facstar.llm.batches import text_chunks

# Character classes of the splitter; the first four are letters that can end a contraction.
STMD, RV, LETTER_L, LETTER_E, LETTER, NUMBER, OTHER, QUOTE, BLANK, SPACE, END = range(11)
LETTERS = (STMD, RV, LETTER_L, LETTER_E, LETTER)

# States: what the word that is being read is so far. ONE and MANY tell how long a run of white
# space is; its last character decides where the next word begins.
(FRESH, IN_LETTERS, IN_NUMBER, IN_OTHER, ONE_BLANK, MANY_BLANK, ONE_SPACE, MANY_SPACE,
 QUOTED, QUOTED_RV, QUOTED_L) = range(11)

# Unicode white space, as the split pattern's \\s has it.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)

# A word begins at the character just read, or at the one before it.
HERE, BEFORE = 1, 2

CHUNK = 64

# Compiled states and remembered words per process; beyond either, compilation starts anew.
MAX_STATES = 400_000
MAX_WORDS = 500_000


def _splitter_step(state: int, symbol: int) -> tuple[int, int]:
    """Next state and marks of the split pattern's transducer."""
    marks = 0
    if state == QUOTED and symbol == STMD or state == QUOTED_RV and symbol == LETTER_E \
            or state == QUOTED_L and symbol == LETTER_L:
        return FRESH, 0  # a contraction such as 's or 'll is complete
    if state == QUOTED and symbol in (RV, LETTER_L):
        return (QUOTED_RV if symbol == RV else QUOTED_L), 0
    if state in (QUOTED_RV, QUOTED_L):  # no contraction: the letters began after the quote
        marks, state = BEFORE, IN_LETTERS
    if state == QUOTED:
        state = IN_OTHER
    if symbol == END:
        return FRESH, marks | HERE
    if symbol in (BLANK, SPACE):
        if state >= ONE_BLANK:
            return (MANY_BLANK if symbol == BLANK else MANY_SPACE), marks
        return (ONE_BLANK if symbol == BLANK else ONE_SPACE), marks | HERE
    kind = IN_LETTERS if symbol in LETTERS else IN_NUMBER if symbol == NUMBER else IN_OTHER
    if state in (MANY_BLANK, MANY_SPACE):
        marks |= BEFORE
    if state in (ONE_BLANK, MANY_BLANK) or state == kind:  # one blank belongs to the word after it
        return kind, marks
    return (QUOTED if symbol == QUOTE else kind), marks | HERE


_STEPS = [[_splitter_step(s, c) for c in range(11)] for s in range(11)]
_NEXT = np.array([[s for s, _ in row] for row in _STEPS], dtype=np.uint8)
_MARKS = np.array([[m for _, m in row] for row in _STEPS], dtype=np.uint8)


def split_marks(symbols: np.ndarray) -> np.ndarray:
    """Positions at which words begin, given the class of every character."""
    n = len(symbols)
    chunks = np.full(-(-n // CHUNK) * CHUNK, END, dtype=np.uint8)
    chunks[:n] = symbols
    columns = np.ascontiguousarray(chunks.reshape(-1, CHUNK).T)
    maps = np.tile(np.arange(11, dtype=np.uint8), (columns.shape[1], 1))
    for symbol in columns:
        maps = _NEXT[maps, symbol[:, None]]
    distance = 1
    while distance < len(maps):  # maps[i] comes to cover all chunks up to i
        later = np.take_along_axis(maps[distance:], maps[:-distance], axis=1)
        maps = np.concatenate([maps[:distance], later])
        distance *= 2
    states = np.concatenate([[np.uint8(FRESH)], maps[:-1, FRESH]])
    marks = np.empty_like(columns)
    for k, symbol in enumerate(columns):
        marks[k] = _MARKS[states, symbol]
        states = _NEXT[states, symbol]
    marks = marks.T.ravel()[:n]
    begins = (marks & HERE).astype(bool)
    begins[:-1] |= (marks[1:] & BEFORE).astype(bool)
    return np.flatnonzero(begins)


def byte_alphabet() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write bytes."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Counts(dict):
    """Words already counted."""

    def __init__(self, count) -> None:
        super().__init__()
        self._count = count

    def __missing__(self, word: str) -> int:
        value = self[word] = self._count(word.encode("utf-8"))
        return value


class TokenCounter:
    """Counts tokens as the tokenizers library does for a byte-level BPE file."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        pre, model = spec["pre_tokenizer"], spec["model"]
        if spec["normalizer"] or pre["type"] != "ByteLevel" or pre["add_prefix_space"] or model["type"] != "BPE":
            raise ValueError("not a plain byte-level BPE tokenizer")
        self._special = [t["content"] for t in spec["added_tokens"]]
        vocab, merges = model["vocab"], model["merges"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self._rank = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(pairs)}
        made = {vocab[a + b]: (vocab[a], vocab[b], r) for r, (a, b) in enumerate(pairs)}
        alphabet = byte_alphabet()
        self._child: dict[int, int] = {}  # trie of the vocabulary: node * 256 + byte -> node
        self._token: list[int | None] = [None]
        self._inner = {0}
        for content, token in vocab.items():
            if content in self._special:
                continue
            node = 0
            for char in content:
                self._inner.add(node)
                edge = node << 8 | alphabet[char]
                if edge not in self._child:
                    self._child[edge] = len(self._token)
                    self._token.append(None)
                node = self._child[edge]
            self._token[node] = token
        self._made = made
        self._edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self._apart: dict[tuple[int, int], bool] = {}
        self._classes = np.full(0x110000, 255, dtype=np.uint8)
        self._reset()

    def _reset(self) -> None:
        # A state lists the prefixes that a vocabulary entry may continue: the entry's trie node so
        # far, the last token before it, and how many tokens the encoding has gained since.
        start = ((0, -1, 0),)
        self._states, self._numbers = [start], {start: 0}
        self._transitions: dict[int, tuple[int, int]] = {}
        self._counts = _Counts(self._walk)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Parts at one end of a token, largest first, each with the rank of the merge that ends it."""
        key = (token, side)
        if key not in self._edges:
            parts, until = [(token, float("inf"))], token
            while until in self._made:
                rank = self._made[until][2]
                until = self._made[until][side]
                parts.append((until, rank))
            self._edges[key] = parts
        return self._edges[key]

    def _stay_apart(self, left: int, right: int) -> bool:
        """True if no merge joins the two tokens' texts while BPE builds the tokens."""
        key = (left, right)
        if key not in self._apart:
            a, b = self._edge(left, 1), self._edge(right, 0)
            i, j, apart = len(a) - 1, len(b) - 1, True
            while apart and i >= 0 and j >= 0:
                (x, x_ends), (y, y_ends) = a[i], b[j]
                rank = self._rank.get((x, y))
                apart = rank is None or not (rank < x_ends and rank <= y_ends)
                if i == j == 0:
                    break
                if x_ends <= y_ends:
                    i -= 1
                else:
                    j -= 1
            self._apart[key] = apart
        return self._apart[key]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Next state and gain in tokens."""
        open_, last, gain = [], None, 0
        for node, before, gained in self._states[state]:
            child = self._child.get(node << 8 | byte)
            if child is None:
                continue
            token = self._token[child]
            if token is not None and (before < 0 or self._stay_apart(before, token)):
                last, gain = token, 1 - gained
            if child in self._inner:
                open_.append((child, before, gained))
        new = (*((node, before, gained + gain) for node, before, gained in open_), (0, last, 0))
        number = self._numbers.setdefault(new, len(self._states))
        if number == len(self._states):
            self._states.append(new)
        return number, gain

    def _walk(self, word: bytes) -> int:
        state = total = 0
        transitions = self._transitions
        for byte in word:
            edge = state << 8 | byte
            step = transitions.get(edge)
            if step is None:
                step = transitions[edge] = self._compile(state, byte)
            state, gain = step
            total += gain
        return total

    def _classify(self, codes: np.ndarray) -> np.ndarray:
        classes = self._classes[codes]
        if (classes == 255).any():
            for code in np.unique(codes[classes == 255]).tolist():
                char, kind = chr(code), unicodedata.category(chr(code))[0]
                self._classes[code] = (
                    QUOTE if char == "'" else BLANK if char == " " else SPACE if char in WHITE_SPACE
                    else STMD if char in "stmd" else RV if char in "rv" else LETTER_L if char == "l"
                    else LETTER_E if char == "e" else LETTER if kind == "L" else NUMBER if kind == "N" else OTHER
                )
            classes = self._classes[codes]
        return classes

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text; special tokens' strings count as one token each."""
        if len(self._states) > MAX_STATES or len(self._counts) > MAX_WORDS:
            self._reset()
        pieces, owners, extra = [], [], np.zeros(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            parts = [text]
            for special in self._special:
                parts = [p for part in parts for p in part.split(special)]
            pieces += parts
            owners += [i] * len(parts)
            extra[i] = len(parts) - 1
        joined = "\n".join([*pieces, ""])
        symbols = self._classify(np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32))
        ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
        symbols[ends] = END
        begins = split_marks(symbols)
        edges = [*begins.tolist(), len(joined)]
        counts = np.fromiter(
            (self._counts[joined[a:b]] for a, b in zip(edges, edges[1:])), np.int64, len(begins)
        )
        counts[symbols[begins] == END] = 0
        piece = np.searchsorted(ends, begins)
        return extra + np.bincount(np.array(owners)[piece], weights=counts, minlength=len(texts)).astype(np.int64)


@lru_cache(maxsize=1)
def token_counter(tokenizer_json: str) -> TokenCounter:
    """This process's counter, which keeps what it has compiled from one Spark task to the next."""
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 1024) -> DataFrame:
    """Size of every row of `docs` (doc_id, text): doc_id, n_bytes, n_tokens and over_limit.

    Null and empty texts have no bytes and no tokens. Special tokens are neither added nor hidden:
    where a text holds one's string, it is that token. Other columns are ignored.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer.value)
        for batch, texts in text_chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counter.count(texts))],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    sized = docs.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
