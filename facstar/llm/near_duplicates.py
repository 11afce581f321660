"""Groups of documents with nearly the same text.

Two texts are near duplicates if the sets of their five-word shingles have a Jaccard similarity of
0.8 or more; a group holds everything that such pairs connect. Equal texts are one to begin with.
Each distinct text gets a signature of darts (see `facstar.llm.darts`), cut into bands; texts with
an equal band are candidates.

A band shared by many texts would make a pair of every two of them. Instead each of its texts is
first compared with two others: the one that shares most bands with anyone, which is the text most
copies derive from, and one chosen by hash, another one for each band. That connects most groups.
Texts that share a band but are in different groups then are compared as `facstar.llm.crowds`
selects them, which leaves no similar pair apart. Every comparison is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facstar.llm.batches import text_chunks
from facstar.llm.crowds import pairs_between_classes
from facstar.llm.darts import dart_signatures
from facstar.llm.words import Words, find_words, mix, window_hashes
from facstar.operators.graph import connected_components
from facstar.session import bounded_broadcast, checkpoint

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# 25 bands of 4 coordinates: a pair at the limit of similarity shares none once in 500,000 times.
BANDS = 25
BAND_SIZE = 4


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (hashes, how often each occurs, offsets of the texts).

    A text of fewer words than a shingle has is one shingle; a text without words has none.
    """
    counts = np.diff(words.offsets)
    windows = words.ngrams(SHINGLE_WORDS)
    owners = np.repeat(np.arange(len(counts)), np.maximum(counts - SHINGLE_WORDS + 1, 0))
    firsts = np.arange(len(owners)) - np.searchsorted(owners, owners) + words.offsets[owners]
    hashes = windows[firsts]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        single = [window_hashes(words.hashes[words.offsets[i]:words.offsets[i + 1]], int(counts[i])) for i in short]
        owners, hashes = np.concatenate([owners, short]), np.concatenate([hashes, *single])
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (owners[1:] != owners[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    return hashes[first], np.diff(first, append=len(hashes)), np.searchsorted(owners[first], np.arange(len(counts) + 1))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, a digest of the text's words, its number of shingles, and a hash for each band of its signature."""
    for batch, texts in text_chunks(batches):
        words = find_words(texts)
        hashes, _, offsets = shingles(words)
        filled = np.flatnonzero(np.diff(offsets))
        signatures = dart_signatures(hashes, np.ones(len(hashes)), np.append(offsets[filled], len(hashes)), BANDS * BAND_SIZE)
        bands = np.zeros((len(filled), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for k in range(BAND_SIZE):
            bands = mix(bands + signatures[:, k::BAND_SIZE])
        digests = [
            hashlib.md5(words.hashes[words.offsets[i]:words.offsets[i + 1]].tobytes()).digest() for i in filled
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(filled)), pa.array(digests, pa.binary()),
             pa.array(np.diff(offsets)[filled], pa.int64()),
             pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))],
            ["doc_id", "text_key", "n_shingles", "bands"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id and the distinct shingles of its text."""
    for batch, texts in text_chunks(batches):
        hashes, _, offsets = shingles(find_words(texts))
        sets = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["doc_id", "shingles"])


def similarities(left: list[str], right: list[str]) -> np.ndarray:
    """Jaccard similarity of the shingle sets of each pair of texts."""
    a, _, a_at = shingles(find_words(left))
    b, _, b_at = shingles(find_words(right))
    out = np.zeros(len(left))
    for i in range(len(left)):
        x, y = a[a_at[i]:a_at[i + 1]], b[b_at[i]:b_at[i + 1]]
        common = len(np.intersect1d(x, y, assume_unique=True))
        out[i] = common / max(1, len(x) + len(y) - common)
    return out


def _similarity_of_pairs(left: pd.Series, right: pd.Series) -> pd.Series:
    parts = [
        similarities(left[i:i + 256].tolist(), right[i:i + 256].tolist()) for i in range(0, len(left), 256)
    ]
    return pd.Series(np.concatenate(parts) if parts else [])


def _shared_bands(texts: DataFrame) -> DataFrame:
    """(band, doc_id, n_shingles, texts) for every band that several of `texts` (doc_id, n_shingles, bands) have."""
    members = texts.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    return members.join(shared, "band")


def _first_pairs(crowded: DataFrame) -> DataFrame:
    """Pairs (left, right) of each text with two others of each band, from `_shared_bands`."""
    company = crowded.groupBy("doc_id").agg(F.sum("texts").alias("company"))
    centres = crowded.join(company, "doc_id").groupBy("band").agg(
        F.max(F.struct("company", (-F.col("doc_id")).alias("other"))).alias("central"),
        F.min(F.struct(F.xxhash64("doc_id", "band").alias("draw"), F.col("doc_id").alias("other"))).alias("drawn"),
    )
    partner = F.explode(F.array(-F.col("central.other"), F.col("drawn.other"))).alias("partner")
    return crowded.select("doc_id", "band").join(centres, "band").select("doc_id", partner).where(
        "doc_id != partner"
    ).select(F.least("doc_id", "partner").alias("left"), F.greatest("doc_id", "partner").alias("right")).distinct()


def _links(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (left, right), stored ones, whose texts are similar, as edges (src, dst)."""
    # Most texts are in no pair; they are left out before texts are shuffled.
    ids = pairs.select(F.explode(F.array("left", "right")).alias("doc_id")).distinct()
    docs = docs.join(bounded_broadcast(ids), "doc_id", "left_semi")
    left = docs.select(F.col("doc_id").alias("left"), F.col("text").alias("left_text"))
    right = docs.select(F.col("doc_id").alias("right"), F.col("text").alias("right_text"))
    similarity = F.pandas_udf(_similarity_of_pairs, "double")
    return pairs.join(left, "left").join(right, "right").where(
        similarity("left_text", "right_text") >= SIMILARITY
    ).select(F.col("left").alias("src"), F.col("right").alias("dst"))


def _classes(links: DataFrame) -> DataFrame:
    """(doc_id, class_id) of every document with a link."""
    linked = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    return connected_components(linked, links).select(F.col("node").alias("doc_id"), F.col("component").alias("class_id"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of every row of `docs` (doc_id, text): the smallest doc_id of its group.

    A document without near duplicates is a class of its own, and so is every text without words,
    nulls included. Rows that repeat a doc_id are the same document and share its class. A row
    without a doc_id isn't compared and has a null class. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = docs.where("doc_id is not null")
    sketched = checkpoint(known.mapInArrow(_sketch, "doc_id long, text_key binary, n_shingles long, bands array<long>"))
    texts = sketched.groupBy("text_key").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
    texts = checkpoint(texts.select("text_key", "first.*"))
    crowded = checkpoint(_shared_bands(texts))
    pairs = checkpoint(_first_pairs(crowded))
    links = _links(pairs, known)
    # Copies of a text hang on the one document that stood for it.
    copies = sketched.join(texts.select("text_key", F.col("doc_id").alias("dst")), "text_key").select(
        F.col("doc_id").alias("src"), "dst"
    ).where("src != dst")
    links = checkpoint(links.unionByName(copies))
    classes = _classes(links)
    class_id = F.coalesce("class_id", "doc_id").alias("class_id")
    groups = crowded.join(classes, "doc_id", "left").select(
        F.col("band").alias("group"), "doc_id", class_id, "n_shingles"
    ).distinct()
    rest = pairs_between_classes(groups, lambda ids: known.join(ids, "doc_id", "left_semi").mapInArrow(
        _shingle_sets, "doc_id long, shingles array<long>"
    ))
    late = checkpoint(_links(checkpoint(rest.join(pairs, ["left", "right"], "left_anti")), known))
    if not late.isEmpty():
        classes = _classes(late.union(classes.where("doc_id != class_id")))
    return docs.select("doc_id").join(classes, "doc_id", "left").select("doc_id", class_id)


def _keep_one_row_of_each_class(docs: DataFrame) -> DataFrame:
    """Like `keep_one_of_each_class`, telling rows apart by their place instead of their doc_id."""
    document = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    rows = checkpoint(docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", document))
    own_id = F.struct(F.col("document.doc_id").isNull().alias("missing"), "document.doc_id", F.col("doc_id").alias("row"))
    kept = near_duplicate_classes(rows).join(rows.select("doc_id", own_id.alias("own")), "doc_id").groupBy("class_id").agg(
        F.min("own")["row"].alias("doc_id")
    )
    return rows.join(kept, "doc_id", "left_semi").select("document.*")


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """`docs` with one row, the one with the smallest doc_id, of each class of near duplicates.

    That holds for rows that repeat a doc_id, as in a table loaded twice, and for rows without one, too.
    Every text without words, nulls included, stays.
    """
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if rows != ids:
        return _keep_one_row_of_each_class(docs)
    classes = near_duplicate_classes(docs)
    extra = classes.where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
