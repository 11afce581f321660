"""Passages that earlier documents already hold, by relative Lempel-Ziv parsing.

A document is parsed greedily against reference text: from each word on, the longest stretch found
in the reference is one factor, and factors of `WINDOW` words or more are repeated passages. Across
a factor's end, windows are looked up one by one, since the reference may hold them elsewhere.

The reference is all text of documents with smaller ids. It is cut into blocks by content. Every
window of WINDOW words has an anchor: among its short word sequences, the one with the smallest
hash. Neighbouring windows with the same anchor form a passage, and an anchor's passages, from all
documents, form its reference block. Wherever a window recurs it has the same anchor, so a document
whose passages are parsed against their anchors' blocks is parsed against the whole reference, while
each passage moves only once and no task needs more of the corpus than its own blocks.

Most anchors occur in one document only. A first look at the anchors alone marks those that recur in a
bitmap of fixed size, and the passages of the others stay where they are. Anchors that share a bit
only move needlessly, so results never depend on the bitmap; a corpus with many more anchors than bits
moves all its passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facstar.llm.batches import text_chunks
from facstar.llm.plain_words import PlainWords, split_words
from facstar.llm.words import mix, window_hashes

WINDOW = 13
ANCHOR_WORDS = 5

# Bits of the bitmap of recurring anchors, which every task gets: 32 MB.
ANCHOR_BITS = 1 << 28
# Bits in one piece of it, as Spark's bitmap functions build them.
PIECE_BITS = 1 << 15

# Windows looked at together; longer texts are handled piece by piece.
PIECE_WINDOWS = 1 << 20

PASSAGE_SCHEMA = "anchor long, doc_id long, text_key long, first int, passage string, n_words int"


def _anchored(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place and the hash of the anchor of each window of WINDOW words."""
    short = window_hashes(hashes, ANCHOR_WORDS)
    # Ordered by the upper half of the hash, then by place, so that equal windows choose alike.
    low = np.uint64(0xFFFFFFFF)
    least = (short & ~low) | np.arange(len(short), dtype=np.uint64)
    span, want = 1, WINDOW - ANCHOR_WORDS + 1
    while span < want:
        step = min(span, want - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    place = (least & low).astype(np.int64)
    return place, short[place]


def _passages(words: PlainWords, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows that share an anchor: text, first word, last word (exclusive), anchor."""
    parts = []
    for low in range(0, len(hashes) - WINDOW + 1, PIECE_WINDOWS):
        piece = hashes[low:low + PIECE_WINDOWS + WINDOW - 1]
        place, anchor = _anchored(piece)
        start = low + np.arange(len(place))
        text = np.searchsorted(words.offsets, start, "right") - 1
        inside = np.flatnonzero(start + WINDOW <= words.offsets[text + 1])
        if len(inside):
            text, place, start, anchor = text[inside], place[inside], start[inside], anchor[inside]
            new = np.flatnonzero(np.insert((place[1:] != place[:-1]) | (text[1:] != text[:-1]), 0, True))
            last = np.append(start[new[1:] - 1], start[-1]) + WINDOW
            parts.append((text[new], start[new], last, anchor[new]))
    if not parts:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    return tuple(np.concatenate(p) for p in zip(*parts))


def _copies(words: PlainWords, hashes: np.ndarray, doc_ids: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which passages (of doc_ids) equal a passage of a smaller doc_id in the same chunk of texts."""
    windows = window_hashes(hashes, WINDOW)
    key = mix(windows[first] + np.uint64(3) * windows[last - WINDOW]) + (last - first).astype(np.uint64)
    order = np.lexsort((doc_ids, key))
    head = np.maximum.accumulate(np.where(np.insert(key[order[1:]] != key[order[:-1]], 0, True), np.arange(len(order)), 0))
    least = order[head]
    copy = np.zeros(len(order), dtype=bool)
    for i, k in zip(*(x[doc_ids[order] > doc_ids[least]].tolist() for x in (order, least))):
        copy[i] = words.joined(first[i], last[i]) == words.joined(first[k], last[k])
    return copy


def _slots(anchors: np.ndarray) -> np.ndarray:
    return (anchors & np.uint64(ANCHOR_BITS - 1)).astype(np.int64)


def _anchor_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bits of all anchors of texts (doc_id, text)."""
    for batch, texts in text_chunks(batches):
        words = split_words(texts)
        text, _, _, anchor = _passages(words, words.hashes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(_slots(anchor).astype(np.int32)), batch.column("doc_id").take(pa.array(text))], ["slot", "doc_id"]
        )


def _recurring_anchors(known: DataFrame) -> np.ndarray:
    """Bitmap of the anchors that several documents have."""
    slots = known.select("doc_id", "text").mapInArrow(_anchor_slots, "slot int, doc_id long").groupBy("slot").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest")
    ).where("least < greatest")
    pieces = slots.groupBy(F.floor(F.col("slot") / PIECE_BITS).alias("piece")).agg(
        F.bitmap_construct_agg((F.col("slot") % PIECE_BITS).cast("long")).alias("bits")
    )
    bitmap = np.zeros((ANCHOR_BITS // PIECE_BITS, PIECE_BITS // 8), dtype=np.uint8)
    for piece, bits in pieces.toLocalIterator():
        bitmap[piece] = np.frombuffer(bits, dtype=np.uint8)
    return bitmap.ravel()


def _cut(batches: Iterator[pa.RecordBatch], recurring: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Passages of texts (doc_id, text_key, text) whose anchors recur.

    A passage that a smaller doc_id of the same chunk has too needs no reference block. It goes on
    without its text, so a passage that many documents share reaches its block once for each chunk.
    """
    for batch, texts in text_chunks(batches):
        words = split_words(texts)
        hashes = words.hashes()
        passages = _passages(words, hashes)
        slots = _slots(passages[3])
        recurs = np.flatnonzero(recurring[slots >> 3] >> (slots & 7).astype(np.uint8) & 1)
        if not len(recurs):
            continue
        text, first, last, anchor = (p[recurs] for p in passages)
        doc_ids = batch.column("doc_id").to_numpy()[text]
        copy = _copies(words, hashes, doc_ids, first, last)
        cuts = zip(copy.tolist(), words.starts[first].tolist(), words.ends[last - 1].tolist())
        contents = pa.array([None if c else words.data[a:b] for c, a, b in cuts], pa.binary()).cast(pa.string())
        anchor = np.where(copy, mix(anchor + doc_ids.astype(np.uint64)), anchor)
        yield pa.RecordBatch.from_arrays([
            pa.array(anchor.view(np.int64)), pa.array(doc_ids), batch.column("text_key").take(pa.array(text)),
            pa.array((first - words.offsets[text]).astype(np.int32)), contents, pa.array((last - first).astype(np.int32)),
        ], ["anchor", "doc_id", "text_key", "first", "passage", "n_words"])


class Reference:
    """Indexed passages of earlier documents, against which later ones are parsed."""

    def __init__(self) -> None:
        self._windows: dict[tuple[str, ...], tuple[tuple[str, ...], int]] = {}
        self._whole: set[str] = set()

    def add(self, passage: str) -> None:
        if passage not in self._whole:
            self._whole.add(passage)
            words = tuple(passage.split(" "))
            for i in range(len(words) - WINDOW + 1):
                self._windows.setdefault(words[i:i + WINDOW], (words, i))

    def factors(self, passage: str) -> list[tuple[int, int]]:
        """Stretches (first word, last word exclusive) of at least WINDOW words that the reference holds."""
        words = tuple(passage.split(" "))
        if passage in self._whole:
            return [(0, len(words))]
        found, i = [], 0
        while i + WINDOW <= len(words):
            source = self._windows.get(words[i:i + WINDOW])
            if source is None:
                i += 1
                continue
            text, at = source
            size = WINDOW
            while i + size < len(words) and at + size < len(text) and words[i + size] == text[at + size]:
                size += 1
            found.append((i, i + size))
            i += size - WINDOW + 1  # the next window reaches across the factor's end
        return found


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Factors of passages sorted by anchor and doc_id: doc_id, text_key, first and last word (exclusive)."""
    anchor = doc_id = None
    reference, waiting = Reference(), []
    for batch in batches:
        anchors, doc_ids = batch.column("anchor").to_numpy(), batch.column("doc_id").to_numpy()
        passages, firsts = batch.column("passage"), batch.column("first").to_numpy()
        # An anchor that only one document of this batch has, and that can't go on elsewhere, has nothing to parse.
        new = np.insert(anchors[1:] != anchors[:-1], 0, True)
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(anchors)) - 1
        needed = doc_ids[starts] != doc_ids[ends]
        needed[[0, -1]] = True
        rows = np.flatnonzero(np.repeat(needed, ends - starts + 1))
        whole = np.flatnonzero(passages.is_null().to_numpy(zero_copy_only=False))
        sizes = batch.column("n_words").to_numpy()
        found = [(i, 0, int(sizes[i])) for i in whole.tolist()]
        texts = passages.take(pa.array(rows)).to_pylist()
        for i, a, d, text in zip(rows.tolist(), anchors[rows].tolist(), doc_ids[rows].tolist(), texts):
            if text is None:
                continue
            if a != anchor:
                anchor, reference, waiting = a, Reference(), []
            elif d != doc_id:  # a document isn't its own reference
                for passage in waiting:
                    reference.add(passage)
                waiting = []
            doc_id = d
            found += [(i, first, last) for first, last in reference.factors(text)]
            waiting.append(text)
        if found:
            i, first, last = np.array(found, dtype=np.int64).T
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(i)), batch.column("text_key").take(pa.array(i)),
                pa.array((firsts[i] + first).astype(np.int32)), pa.array((firsts[i] + last).astype(np.int32)),
            ], ["doc_id", "text_key", "first", "last"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Stretches of `docs` (doc_id, text) that a document with a smaller doc_id also has.

    Returns doc_id, text_key (a hash of the text, which tells rows with one doc_id apart), first and
    last (exclusive), in words; stretches may overlap. Null and short texts have none, a row without
    a doc_id is neither compared nor a reference, and rows that share a doc_id don't repeat each other.
    """
    known = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text"
    )
    recurring = docs.sparkSession.sparkContext.broadcast(_recurring_anchors(known))
    passages = known.mapInArrow(lambda batches: _cut(batches, recurring.value), PASSAGE_SCHEMA)
    blocks = passages.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    return blocks.mapInArrow(_parse, "doc_id long, text_key long, first int, last int")


def _keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_chunks(batches):
        words = split_words(texts)
        counts = np.diff(words.offsets)
        stretches = batch.column("stretches")
        removed, kept = np.zeros(len(texts), dtype=np.int64), []
        for i, own in enumerate(stretches.to_pylist()):
            low, high = words.offsets[i], words.offsets[i + 1]
            if own:
                edges = np.zeros(high - low + 1, dtype=np.int64)
                np.add.at(edges, [s["first"] for s in own], 1)
                np.add.at(edges, [s["last"] for s in own], -1)
                stays = np.cumsum(edges[:-1]) == 0
                removed[i] = len(stays) - stays.sum()
                cuts = np.flatnonzero(np.diff(np.concatenate([[False], stays, [False]]).view(np.int8)))
                kept.append(b" ".join(words.joined(low + a, low + b) for a, b in cuts.reshape(-1, 2).tolist()))
            else:
                kept.append(words.joined(low, high))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed),
            pa.array(kept, pa.binary()).cast(pa.string()),
        ], ["doc_id", "n_words", "n_removed", "kept"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every row of `docs` (doc_id, text) without the words of its repeated passages.

    Returns doc_id, n_words, n_removed and kept: the remaining words with single blanks between them.
    Null and empty texts have no words. Passages are judged on the texts as given, not on what is
    left of them; see `repeated_passages` for rows without a doc_id or with the same one.
    """
    stretches = repeated_passages(docs).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("first", "last")).alias("stretches")
    )
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    return keyed.join(stretches, ["doc_id", "text_key"], "left").select("doc_id", "text", "stretches").mapInArrow(
        _keep_words, "doc_id long, n_words long, n_removed long, kept string"
    )


def repetition_report(docs: DataFrame) -> DataFrame:
    """How many words of every row of `docs` are repeated passages, and a digest of the rest."""
    return without_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
