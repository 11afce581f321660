"""Find and remove passages of evaluation benchmarks in training documents.

A benchmark item is normalised to words (see `facstar.llm.words`) and cut into windows of `WINDOW`
consecutive words; a shorter item is one window. Every task holds the windows' hashes, slides the
same windows over its documents and compares the words themselves wherever a hash is found.

The benchmark is sent to all tasks in slices of bounded size. One slice is the rule; a larger
benchmark takes one pass over the documents per slice, each stored before the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facstar.llm.batches import text_chunks
from facstar.llm.words import find_words
from facstar.session import checkpoint

WINDOW = 13

# Characters of benchmark text that one pass sends to every task.
SLICE_CHARS = 1 << 23

# Name of the column with a document's overlaps. Hits are ranges of words, and of UTF-8 bytes.
OVERLAP = "benchmark_overlap"
OVERLAP_TYPE = (
    "struct<n_words: long, hits: array<struct<first: long, last: long, start: long, end: long>>, "
    "items: array<string>>"
)
_HIT = pa.struct([(k, pa.int64()) for k in ("first", "last", "start", "end")])
_OVERLAP = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(_HIT)), ("items", pa.list_(pa.string()))])


class WindowIndex:
    """Windows of benchmark items, found by hash and confirmed word by word."""

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW) -> None:
        self.items = items
        self.words = find_words([text for _, text in items])
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        counts = np.diff(self.words.offsets)
        for length in sorted({min(window, int(n)) for n in counts if n}):
            hashes = self.words.ngrams(length)
            has = np.flatnonzero(counts >= window if length == window else counts == length)
            spans = [np.arange(self.words.offsets[i], self.words.offsets[i + 1] - length + 1) for i in has]
            places, owners = np.concatenate(spans), np.repeat(has, [len(s) for s in spans])
            order = np.argsort(hashes[places], kind="stable")
            seen = np.zeros(1 << 20, dtype=bool)  # lets most windows of a document go at once
            seen[hashes[places] & np.uint64(len(seen) - 1)] = True
            self.by_length[length] = (hashes[places][order], places[order], owners[order], seen)
        # Sets of items that share a window, each kept once, and the windows looked up so far.
        self.item_sets: dict[frozenset, frozenset] = {}
        self.known: dict[tuple[int, int], dict[bytes, frozenset]] = {}

    def _windows(self, length: int, lo: int, hi: int) -> dict[bytes, frozenset]:
        """Texts of the windows `lo` to `hi`, whose hashes are equal, and the items that hold each."""
        if (length, lo) not in self.known:
            _, places, owners, _ = self.by_length[length]
            holders: dict[bytes, set] = {}
            for place, owner in zip(places[lo:hi].tolist(), owners[lo:hi].tolist()):
                holders.setdefault(self.words.text(place, length), set()).add(self.items[owner][0])
            self.known[length, lo] = {
                text: self.item_sets.setdefault(frozenset(ids), frozenset(ids)) for text, ids in holders.items()
            }
        return self.known[length, lo]

    def overlaps(self, texts: list[str]) -> list[dict]:
        """Per text: its number of words, the ranges of words in any window, and those items."""
        words = find_words(texts)
        found: list[tuple[list[tuple[int, int]], set]] = [([], set()) for _ in texts]
        for length, (hashes, _, _, seen) in self.by_length.items():
            own = words.ngrams(length)
            near = np.flatnonzero(seen[own & np.uint64(len(seen) - 1)])
            left, right = np.searchsorted(hashes, own[near]), np.searchsorted(hashes, own[near], "right")
            hit = left < right
            near, left, right = near[hit], left[hit], right[hit]
            docs = np.searchsorted(words.offsets, near, "right") - 1
            whole = near + length <= words.offsets[docs + 1]
            for first, doc, lo, hi in zip(*(x[whole].tolist() for x in (near, docs, left, right))):
                holders = self._windows(length, lo, hi).get(words.text(first, length))
                if holders:
                    found[doc][0].append((first, first + length))
                    found[doc][1].add(holders)
        out = []
        for i, (ranges, item_sets) in enumerate(found):
            base = int(words.offsets[i])
            shift = int(words.text_starts[i])
            out.append({
                "n_words": int(words.offsets[i + 1]) - base,
                "hits": [
                    {"first": a - base, "last": b - base, "start": int(words.starts[a]) - shift,
                     "end": int(words.ends[b - 1]) - shift}
                    for a, b in merge_ranges(ranges)
                ],
                "items": sorted(x for x in frozenset().union(*item_sets) if x is not None),
            })
        return out


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join ranges that overlap or touch."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _merge(old: dict | None, new: dict) -> dict:
    """Overlaps with an earlier slice of the benchmark and with this one."""
    if not old or not old["hits"]:
        return new
    hits = old["hits"] + new["hits"]
    starts, ends = {h["first"]: h["start"] for h in hits}, {h["last"]: h["end"] for h in hits}
    merged = merge_ranges([(h["first"], h["last"]) for h in hits])
    return {
        "n_words": new["n_words"],
        "hits": [{"first": a, "last": b, "start": starts[a], "end": ends[b]} for a, b in merged],
        "items": sorted({*old["items"], *new["items"]}),
    }


def with_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slice_chars: int = SLICE_CHARS
) -> DataFrame:
    """Add column `benchmark_overlap` to `docs` (text, any other columns).

    `benchmark` has item_id and text. Rows that repeat an item_id count as one item, whichever of
    their texts occurs; an item without an id marks words but isn't listed. Null and empty texts
    have no words and no overlaps. With an empty benchmark nothing overlaps. A column of that name
    in `docs` is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    slices = -(-total // slice_chars) or 1
    result = docs.drop(OVERLAP).withColumn(OVERLAP, F.lit(None).cast(OVERLAP_TYPE))
    for k in range(slices):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k)
        sent = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in own.collect()])

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = WindowIndex(sent.value, window)
            for batch, texts in text_chunks(batches):
                place = batch.schema.get_field_index(OVERLAP)
                old = batch.column(place).to_pylist()
                new = [_merge(a, b) for a, b in zip(old, index.overlaps(texts))]
                yield batch.set_column(place, OVERLAP, pa.array(new, _OVERLAP))

        result = result.mapInArrow(scan, result.schema)
        if k + 1 < slices:
            result = checkpoint(result)
    return result


def hit_words() -> Column:
    """Number of words of a document inside any benchmark window."""
    return F.aggregate(f"{OVERLAP}.hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"])


def is_contaminated() -> Column:
    """True if at least a twentieth of the document's words, and one at least, are hit."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col(f"{OVERLAP}.n_words"))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): how much of it benchmark items cover, and which.

    items_sha256 is the digest of the ids of the items found, sorted as strings and joined by
    commas (of the empty string if there are none).
    """
    items = F.col(f"{OVERLAP}.items")
    return with_overlaps(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", F.col(f"{OVERLAP}.n_words").alias("n_words"), hit_words().alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def _with_document(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlaps of `docs` next to `text` and a struct of the other columns, whatever their names."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return with_overlaps(docs.select(others.alias("document"), "text"), benchmark)


def remove_contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without its contaminated documents."""
    return _with_document(docs, benchmark).where(~is_contaminated()).select(
        *[F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns]
    )


def remove_contaminated_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` with every benchmark passage cut out of its text; all documents stay."""
    cut = F.expr(f"""
        aggregate({OVERLAP}.hits, named_struct('kept', cast('' as binary), 'place', 0L),
            (a, h) -> named_struct(
                'kept', concat(a.kept, substring(cast(text as binary), int(a.place) + 1, int(h.start - a.place))),
                'place', h.end),
            a -> cast(concat(a.kept, substring(cast(text as binary), int(a.place) + 1)) as string))
    """)
    text = F.when(F.size(f"{OVERLAP}.hits") > 0, cut).otherwise(F.col("text")).alias("text")
    return _with_document(docs, benchmark).select(
        *[text if c == "text" else F.col("document")[c].alias(c) for c in docs.columns]
    )
