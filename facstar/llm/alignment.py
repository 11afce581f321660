"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Both tokenizers cut a text into stretches of bytes. Wherever a token of either ends at the same byte,
a group ends, and all tokens of the one in a group are linked to all of the other in it. A pair of
ids that is linked in many documents is a good translation from one vocabulary to the other.

The links form an inverted index. Each pair of ids has a bitmap of the documents that hold it, and
further bitmaps, one per binary digit, for how many more links than one each document has. Bitmaps
cover blocks of documents: a task merges those of its own block, their bits are counted and summed
for the whole corpus, and then the postings carry each pair's score back to its documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facstar.llm.batches import text_chunks
from facstar.llm.token_counts import byte_alphabet
from facstar.session import fresh_dir

# Documents of a block, numbered in two bytes, and links after which a block ends early.
BLOCK_DOCS = 1 << 16
BLOCK_LINKS = 1 << 21

# A bitmap is a sorted list of document numbers, or, from this many on, one bit per document.
DENSE_DOCS = BLOCK_DOCS // 16

# Stretches of text whose tokens a process remembers; beyond it, those that occurred once are forgotten.
CACHE_STRETCHES = 200_000

# A pair of ids is one number: the first id, then the second in this many bits.
ID_BITS = 24

# Groups with more links than this are counted by distinct ids instead of one by one.
LARGE_GROUP = 1 << 14

# A blank after anything but white space: no token of either tokenizer reaches across it.
_CUT = re.compile(r"(?<=\S)(?= )")
_RUN = re.compile(r"\s ")


class ByteLevel:
    """A tokenizer that writes bytes as characters of its own; special tokens' strings are plain text."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one core per Spark task
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        alphabet = byte_alphabet()
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self.pieces = [b""] * (max(vocabulary.values()) + 1)
        for content, number in vocabulary.items():
            self.pieces[number] = bytes(alphabet[c] for c in content)

    def encode(self, stretches: list[str]) -> list[int]:
        # The library takes least time for texts of a few hundred characters.
        texts = ["".join(stretches[i:i + 64]) for i in range(0, len(stretches), 64)]
        return [x for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False) for x in e.ids]


class Pieces:
    """A sentencepiece model that puts a blank before each text and falls back to bytes."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=model)
        self.pieces = []
        for i in range(self._model.get_piece_size()):
            piece = self._model.id_to_piece(i)
            self.pieces.append(bytes([int(piece[1:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode())
        self._blank = self._model.piece_to_id("▁")
        if any(p.lstrip(b" ").count(b" ") for p in self.pieces):
            raise ValueError("pieces with a blank after other characters can't be aligned word by word")

    def encode(self, stretches: list[str]) -> list[int]:
        """Ids of the joined stretches, of which the first begins with a blank."""
        text = "".join(stretches)
        return self._model.encode(text[1:]) if len(text) > 1 else [self._blank]


class _Codes(dict):
    """Numbers stretches in order of first sight and remembers those still to be encoded."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, stretch: str) -> int:
        code = self[stretch] = len(self)
        self.new.append(stretch)
        return code


@dataclass
class Aligned:
    """Groups and links of several texts."""

    counts: np.ndarray  # tokens of the first, tokens of the second, groups, links: one row per text
    groups: list[str]
    pairs: np.ndarray  # first id << ID_BITS | second id
    times: np.ndarray
    offsets: np.ndarray  # text i has pairs offsets[i] to offsets[i + 1]


class Aligner:
    """Aligns texts stretch by stretch and remembers the stretches."""

    def __init__(self, first: ByteLevel, second: Pieces, cache: int = CACHE_STRETCHES) -> None:
        self._both, self._cache = (first, second), cache
        self._sizes = [np.array([len(p) for p in t.pieces], dtype=np.int64) for t in self._both]
        self._reset()

    def _reset(self) -> None:
        self._codes = _Codes()
        self._groups: list[str] = []
        self._parts: list[tuple] = []  # counts, pairs, times, number of pairs of each batch of stretches
        self._joined: tuple | None = None
        self._seen = np.zeros(0, dtype=np.int64)

    def _forget(self) -> None:
        """Keep the stretches that occurred most often, at most half of what the cache holds."""
        keep = np.flatnonzero(self._seen > 1)
        if len(keep) > self._cache // 2:
            keep = np.sort(np.argsort(-self._seen, kind="stable")[:self._cache // 2])
        stretches, groups = list(self._codes), self._groups
        counts, pairs, times, ends = self._tables()
        places, lengths = _spread(ends, keep)
        self._reset()
        self._codes.update({stretches[k]: i for i, k in enumerate(keep.tolist())})
        self._groups = [groups[k] for k in keep.tolist()]
        self._parts = [(counts[keep], pairs[places], times[places], lengths)]
        self._seen = np.zeros(len(keep), dtype=np.int64)

    def align(self, texts: list[str]) -> Aligned:
        """Align each text after a leading blank. Empty texts, and those that a tokenizer changes, have no tokens."""
        if len(self._codes) > self._cache:
            self._forget()
        codes, sizes = array("q"), []
        for text in texts:
            if not text:
                own = []
            elif _RUN.search(text) or text[0] == " ":
                own = _CUT.split(" " + text)
            else:
                own = [" " + w for w in text.split(" ")]
            codes.extend(map(self._codes.__getitem__, own))
            sizes.append(len(own))
        codes = np.array(codes, dtype=np.int64)
        new, self._codes.new = self._codes.new, []
        self._encode(new)
        counts, pairs, times, ends = self._tables()
        seen = np.bincount(codes, minlength=len(self._codes))
        seen[:len(self._seen)] += self._seen
        self._seen = seen
        bounds = np.cumsum([0] + sizes)
        summed = np.vstack([np.zeros((1, 5), np.int64), np.cumsum(counts[codes], axis=0)])
        totals = summed[bounds[1:]] - summed[bounds[:-1]]
        good = (totals[:, 4] == 0) & (np.array(sizes) > 0)
        chosen = codes[np.repeat(good, sizes)]
        places, lengths = _spread(ends, chosen)
        per_text = np.zeros(len(texts), dtype=np.int64)
        np.add.at(per_text, np.repeat(np.arange(len(texts)), sizes)[np.repeat(good, sizes)], lengths)
        groups = self._groups
        return Aligned(
            totals[:, :4] * good[:, None],
            [";".join(map(groups.__getitem__, codes[a:b].tolist())) if g else "" for g, a, b in zip(good, bounds, bounds[1:])],
            pairs[places], times[places], np.append(0, np.cumsum(per_text)),
        )

    def _tables(self) -> tuple:
        if self._joined is None or len(self._parts) > 1:
            counts, pairs, times, lengths = (np.concatenate(p) for p in zip(*self._parts)) if self._parts else (
                np.zeros((0, 5), np.int64), *(np.zeros(0, np.int64) for _ in range(3)))
            self._parts = [(counts, pairs, times, lengths)]
            self._joined = counts, pairs, times, np.append(0, np.cumsum(lengths))
        return self._joined

    def _encode(self, stretches: list[str]) -> None:
        """Encode stretches in bundles, since one long text takes far less time than many short ones."""
        bundle: list[str] = []
        for stretch in stretches:
            bundle.append(stretch)
            if len(bundle) == 512 or stretch[-1].isspace():  # white space could join the next stretch's
                self._encode_bundle(bundle)
                bundle = []
        if bundle:
            self._encode_bundle(bundle)

    def _encode_bundle(self, stretches: list[str]) -> None:
        text = "".join(stretches)
        ids = [np.array(t.encode(stretches), dtype=np.int64) for t in self._both]
        content = text.encode("utf-8", "replace")
        ends = np.cumsum([len(s.encode("utf-8", "replace")) for s in stretches])
        token_ends = [np.cumsum(size[own]) for size, own in zip(self._sizes, ids)]
        same = all(b"".join([t.pieces[i] for i in own.tolist()]) == content for t, own in zip(self._both, ids))
        if not (same and all(np.isin(ends, own).all() for own in token_ends)):
            if len(stretches) > 1:
                for stretch in stretches:
                    self._encode_bundle([stretch])
            else:
                self._groups.append("")
                none = np.zeros(0, np.int64)
                self._parts.append((np.array([[0, 0, 0, 0, 1]]), none, none, np.zeros(1, np.int64)))
            return
        common = np.intersect1d(*token_ends, assume_unique=True)
        group = [np.searchsorted(common, e) for e in token_ends]
        sizes = [np.bincount(g, minlength=len(common)) for g in group]
        stretch_of = np.searchsorted(ends, common)
        a, b = ([list(map(str, own.tolist())) for own in ids])
        cuts = [np.append(0, np.cumsum(s)).tolist() for s in sizes]
        written = [
            ",".join(a[i:j]) + "|" + ",".join(b[k:m])
            for i, j, k, m in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])
        ]
        bounds = np.searchsorted(stretch_of, np.arange(len(stretches) + 1)).tolist()
        self._groups += [";".join(written[i:j]) for i, j in zip(bounds, bounds[1:])]
        pairs, times, owners = _links(ids, cuts, sizes)
        per_group = sizes[0] * sizes[1]
        firsts = np.array(bounds[:-1])
        values = np.stack([*sizes, np.ones_like(per_group), per_group, np.zeros_like(per_group)], axis=1)
        counts = np.add.reduceat(values, firsts, axis=0)
        self._parts.append((counts, pairs, times, np.bincount(stretch_of[owners], minlength=len(stretches))))


def _spread(ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places ends[i] to ends[i + 1] of every chosen i, one after another, and how many each has."""
    lengths = ends[chosen + 1] - ends[chosen]
    return np.arange(lengths.sum()) + np.repeat(ends[chosen] - (np.cumsum(lengths) - lengths), lengths), lengths


def _links(ids: list[np.ndarray], cuts: list[list[int]], sizes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked pairs group by group, how often each is linked there, and its group."""
    n = sizes[0] * sizes[1]
    usual = np.where(n <= LARGE_GROUP, n, 0)
    owners = np.repeat(np.arange(len(n)), usual)
    place = np.arange(len(owners)) - np.repeat(np.cumsum(usual) - usual, usual)
    first = np.array(cuts[0])[owners] + place // sizes[1][owners]
    second = np.array(cuts[1])[owners] + place % sizes[1][owners]
    pairs, times = ids[0][first] << ID_BITS | ids[1][second], np.ones(len(owners), dtype=np.int64)
    large = np.flatnonzero(n > LARGE_GROUP).tolist()
    if large:
        parts = [(pairs, times, owners)]
        for g in large:
            (x, many_x), (y, many_y) = (
                np.unique(own[cut[g]:cut[g + 1]], return_counts=True) for own, cut in zip(ids, cuts)
            )
            parts.append(((x[:, None] << ID_BITS | y).ravel(), np.outer(many_x, many_y).ravel(), np.full(len(x) * len(y), g)))
        pairs, times, owners = (np.concatenate(p) for p in zip(*parts))
        order = np.argsort(owners, kind="stable")
        pairs, times, owners = pairs[order], times[order], owners[order]
    return pairs, times, owners


def to_bitmaps(docs: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One compressed bitmap for each run docs[offsets[i]:offsets[i + 1]] of ascending document numbers."""
    parts, sizes, done = [], 2 * np.diff(offsets), 0
    listed = docs.astype("<u2")
    for i in np.flatnonzero(np.diff(offsets) >= DENSE_DOCS).tolist():
        bits = np.zeros(BLOCK_DOCS, dtype=bool)
        bits[docs[offsets[i]:offsets[i + 1]]] = True
        parts += [listed[done:offsets[i]].tobytes(), np.packbits(bits, bitorder="little").tobytes()]
        done, sizes[i] = offsets[i + 1], BLOCK_DOCS // 8
    parts.append(listed[done:].tobytes())
    ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(b"".join(parts))])


def from_bitmaps(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Document numbers of all bitmaps, and which bitmap each is from."""
    contents = bitmaps.to_pylist()
    sizes = np.array([len(c) for c in contents], dtype=np.int64)
    dense = np.flatnonzero(sizes == BLOCK_DOCS // 8)
    docs = [np.frombuffer(b"".join([c for c in contents if len(c) != BLOCK_DOCS // 8]), dtype="<u2").astype(np.int64)]
    sizes[dense] = 0
    owners = [np.repeat(np.arange(len(sizes)), sizes // 2)]
    for i in dense.tolist():
        docs.append(np.flatnonzero(np.unpackbits(np.frombuffer(contents[i], dtype=np.uint8), bitorder="little")))
        owners.append(np.full(len(docs[-1]), i))
    return np.concatenate(docs), np.concatenate(owners)


DOCUMENT_TYPE = pa.struct([
    ("number", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()),
])
POSTING_TYPE = pa.struct([
    ("pair", pa.int64()), ("n_docs", pa.int64()), ("docs", pa.binary()), ("planes", pa.list_(pa.binary())),
])
STORED_SCHEMA = (
    "block long, document struct<number: int, doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, "
    "groups_sha256: string>, posting struct<pair: long, n_docs: long, docs: binary, planes: array<binary>>"
)


def _postings(pairs: np.ndarray, docs: np.ndarray, times: np.ndarray) -> pa.Array:
    """Bitmaps of each pair, from its links in a block's documents."""
    order = np.argsort(pairs << 16 | docs)
    pairs, docs, times = pairs[order], docs[order], times[order]
    first = np.flatnonzero(np.insert((pairs[1:] != pairs[:-1]) | (docs[1:] != docs[:-1]), 0, True))
    more = np.add.reduceat(times, first) - 1
    pairs, docs = pairs[first], docs[first]
    starts = np.flatnonzero(np.insert(pairs[1:] != pairs[:-1], 0, True))
    number = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(pairs)))
    # Digit k of how many more links than one: (pair, digit, document) in this order.
    digits = [np.flatnonzero(more >> k & 1) for k in range(int(more.max()).bit_length())]
    key = np.concatenate([np.zeros(0, np.int64), *(number[d] << 6 | k for k, d in enumerate(digits))])
    held = np.concatenate([np.zeros(0, np.int64), *(docs[d] for d in digits)])
    # Every pair has a bitmap, maybe an empty one, for each digit up to its highest.
    highest = np.zeros(len(starts), dtype=np.int64)
    np.maximum.at(highest, key >> 6, (key & 63) + 1)
    bases = np.append(0, np.cumsum(highest))
    plane = bases[key >> 6] + (key & 63)
    order = np.argsort(plane, kind="stable")
    offsets = np.searchsorted(plane[order], np.arange(bases[-1] + 1))
    planes = pa.ListArray.from_arrays(pa.array(bases, pa.int32()), to_bitmaps(held[order], offsets))
    bounds = np.append(starts, len(pairs))
    return pa.StructArray.from_arrays(
        [pa.array(pairs[starts]), pa.array(np.diff(bounds)), to_bitmaps(docs, bounds), planes],
        fields=list(POSTING_TYPE),
    )


_aligners: dict[str, Aligner] = {}


def _aligner(tokenizer_json: str, model: bytes) -> Aligner:
    """This process's aligner, which keeps its stretches from one Spark task to the next."""
    key = hashlib.sha256(tokenizer_json.encode() + model).hexdigest()
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(ByteLevel(tokenizer_json), Pieces(model))
    return _aligners[key]


def _index(batches: Iterator[pa.RecordBatch], aligner: Aligner) -> Iterator[pa.RecordBatch]:
    """Documents of this task, numbered within blocks, and each block's postings."""
    names = ["block", "document", "posting"]
    block, filled, waiting, links = TaskContext.get().partitionId() << 32, 0, [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        if links:
            postings = _postings(*(np.concatenate(p) for p in zip(*waiting)))
            for i in range(0, len(postings), 1 << 16):
                part = postings[i:i + (1 << 16)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), block)), pa.nulls(len(part), DOCUMENT_TYPE), part], names
                )

    for chunk, chunk_texts in text_chunks(batches):
        for start in range(0, len(chunk_texts), BLOCK_DOCS):
            texts, batch = chunk_texts[start:start + BLOCK_DOCS], chunk.slice(start, BLOCK_DOCS)
            if filled + len(texts) > BLOCK_DOCS or links > BLOCK_LINKS:
                yield from flush()
                block, filled, waiting, links = block + 1, 0, [], 0
            aligned = aligner.align(texts)
            numbers = filled + np.arange(len(texts))
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in aligned.groups]
            documents = pa.StructArray.from_arrays([
                pa.array(numbers.astype(np.int32)), batch.column("doc_id"), *map(pa.array, np.ascontiguousarray(aligned.counts.T)),
                pa.array(digests),
            ], fields=list(DOCUMENT_TYPE))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(texts), block)), documents, pa.nulls(len(texts), POSTING_TYPE)], names
            )
            waiting.append((aligned.pairs, np.repeat(numbers, np.diff(aligned.offsets)), aligned.times))
            filled, links = filled + len(texts), links + len(aligned.pairs)
    yield from flush()


def _return_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum what the postings of each block, sorted by block, give to its documents."""
    current, sums = None, np.zeros((2, BLOCK_DOCS), dtype=np.int64)

    def row() -> pa.RecordBatch:
        numbers = np.flatnonzero(sums[0])
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(numbers), current)), pa.array(numbers.astype(np.int32)), pa.array(sums[0][numbers]),
            pa.array(sums[1][numbers]),
        ], ["block", "number", "count_sum", "n_best"])

    for batch in batches:
        blocks = batch.column("block").to_numpy()
        edges = np.append(np.flatnonzero(np.insert(blocks[1:] != blocks[:-1], 0, True)), len(blocks)) if len(blocks) else [0]
        for a, b in zip(edges, edges[1:]):
            if blocks[a] != current:
                if current is not None:
                    yield row()
                current, sums = blocks[a], np.zeros((2, BLOCK_DOCS), dtype=np.int64)
            part = batch.slice(a, b - a)
            scores = np.stack([part.column("count").to_numpy(), part.column("best").to_numpy()])
            planes = part.column("planes")
            digits = np.concatenate([np.zeros(0, np.int64), *map(np.arange, planes.value_lengths().to_numpy())])
            owners = np.repeat(np.arange(b - a), planes.value_lengths().to_numpy())
            for bitmaps, owner, weight in (
                (part.column("docs"), np.arange(b - a), np.ones(b - a, np.int64)),
                (planes.flatten(), owners, 1 << digits.astype(np.int64)),
            ):
                docs, bitmap = from_bitmaps(bitmaps)
                for total, score in zip(sums, scores):
                    np.add.at(total, docs, (score[owner] * weight)[bitmap])
    if current is not None:
        yield row()


def align_tokens(docs: DataFrame, tokenizer_json: str, model: bytes) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of every row of `docs` (doc_id, text) and score the linked pairs.

    The first result has one row per row of `docs`: doc_id, n_a and n_b (tokens), n_groups, n_links,
    n_best (links whose pair is in the most documents of all pairs of its first id, ties included),
    count_sum (the number of documents that hold a link's pair, summed over links) and a digest of
    the groups. The second has one row per pair: a, b, the number of documents, and best.

    Null and empty texts, and texts that a tokenizer doesn't give back unchanged, have no tokens.
    Every row counts as a document, also repeated ones and those without a doc_id. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast((tokenizer_json, model))
    path = fresh_dir(spark, "alignment")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _index(batches, _aligner(*sent.value)), STORED_SCHEMA
    ).write.parquet(path)
    stored = spark.read.schema(STORED_SCHEMA).parquet(path)
    documents = stored.where("document is not null").select("block", "document.*")
    postings = stored.where("posting is not null").select("block", "posting.*")
    counted = postings.groupBy("pair").agg(F.sum("n_docs").alias("count"))
    first = F.shiftright("pair", ID_BITS)
    # One row per id of the first vocabulary, so never large.
    highest = F.broadcast(counted.groupBy(first.alias("a")).agg(F.max("count").alias("highest")))
    scored = counted.withColumn("a", first).join(highest, "a").select(
        "pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best")
    )
    returned = (
        postings.join(scored, "pair").select("block", "count", "best", "docs", "planes")
        .repartition("block").sortWithinPartitions("block")
        .mapInArrow(_return_scores, "block long, number int, count_sum long, n_best long")
    )
    totals = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    per_document = documents.join(returned, ["block", "number"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *totals, "groups_sha256"
    )
    pairs = scored.select(
        F.shiftright("pair", ID_BITS).cast("int").alias("a"), F.col("pair").bitwiseAND((1 << ID_BITS) - 1).cast("int").alias("b"),
        F.col("count").alias("n_docs"), (F.col("best") == 1).alias("best"),
    )
    return per_document, pairs
