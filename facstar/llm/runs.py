"""Periodic runs: stretches of words that repeat themselves with a fixed period.

A run is a stretch whose words recur `period` words later, over at least `MIN_PERIODS` periods and
`MIN_WORDS` words, and which no neighbouring word extends. Menus, tables and stuck generators are
full of them. They come from maximal pairs: two places of a text that agree over some words, but
neither in the word before nor in the word after. If two places agree over at least twice their
distance, the text between them repeats itself, and the pair is a run from its first to its last word.

Maximal pairs are read off the tree of LCP intervals of a text's suffix array, from the deepest
interval up. An interval lists its places in text order, each with the class of its left word. When
two intervals merge, a place of the shorter list looks up its neighbours in the longer one: a run's
second period begins at the next place where the same words stand, so nearer places are enough. Where
all places share one left word, no pair can be maximal and nothing is looked up.

Every run agrees with itself over `SHARED` words at least, so texts without a repeated stretch of
that length are settled by hashes, and in the others only deeper intervals are built.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facstar.llm.batches import text_chunks
from facstar.llm.plain_words import PlainWords, split_words
from facstar.llm.words import mix, window_hashes

MIN_WORDS = 24
MIN_PERIODS = 3

# Words over which the two places of a run's pair agree at the least: two of three periods.
SHARED = MIN_WORDS * (MIN_PERIODS - 1) // MIN_PERIODS


def _repeating_texts(words: PlainWords) -> np.ndarray:
    """Texts in which some stretch of SHARED words recurs after different words."""
    counts = np.diff(words.offsets)
    owners = np.repeat(np.arange(len(counts)), counts)
    hashes = words.hashes()
    own = mix(hashes + owners.astype(np.uint64))  # places of different texts never agree
    windows = window_hashes(own, SHARED)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    order = order[np.append(same, False) | np.insert(same, 0, False)]
    if not len(order):
        return order
    left = np.where(np.isin(order, words.offsets), np.uint64(0), hashes[order - 1])
    groups = np.flatnonzero(np.insert(windows[order[1:]] != windows[order[:-1]], 0, True))
    several = np.minimum.reduceat(left, groups) != np.maximum.reduceat(left, groups)
    return np.unique(owners[order[groups[several]]])


def suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next `depth` words recur, in suffix order, and the number of each place's group.

    `text` holds small integers and ends with one that occurs nowhere else. Ranks are refined by
    doubling, each time only among places that still agree with another.
    """
    order = np.argsort(text, kind="stable")
    new = np.insert(text[order[1:]] != text[order[:-1]], 0, True)
    rank = np.empty(len(text), dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))
    active = order[~(new & np.append(new[1:], True))]
    length, deep, group = 1, None, None
    while True:
        if deep is None and length >= depth:
            deep, group = active, rank.copy()
        if not len(active):
            break
        step = length if deep is not None else min(length, depth - length)
        key = rank[active] * len(text) + rank[active + step]
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        old = rank[active]
        place = np.arange(len(active))
        first = np.maximum.accumulate(np.where(np.insert(old[1:] != old[:-1], 0, True), place, 0))
        new = np.insert(key[1:] != key[:-1], 0, True)
        rank[active] = old + np.maximum.accumulate(np.where(new, place, 0)) - first
        active = active[~(new & np.append(new[1:], True))]
        length += step
    if deep is None:
        return active, active
    deep = deep[np.argsort(rank[deep])]
    return deep, group[deep]


def common_lengths(text: np.ndarray, places: np.ndarray, before: np.ndarray) -> np.ndarray:
    """How many words each of `places` has in common with the place `before` it in suffix order.

    Where both follow the same word, the common part is one shorter than that of the places before
    them, so only pairs after different words are compared, word by word.
    """
    order = np.argsort(places)
    x, y = places[order], before[order]
    heads = text[x - 1] != text[y - 1]
    a, b = x[heads], y[heads]
    found = np.zeros(len(a), dtype=np.int64)
    open_, size, last = np.arange(len(a)), 16, len(text) - 1
    while len(open_):
        # A bounded number of words at once; texts end in words of their own, so every pair differs.
        rows = max(1, (1 << 20) // size)
        still = []
        for i in range(0, len(open_), rows):
            part = open_[i:i + rows]
            ahead = found[part][:, None] + np.arange(size)
            differs = text[np.minimum(a[part][:, None] + ahead, last)] != text[np.minimum(b[part][:, None] + ahead, last)]
            any_ = differs.any(axis=1)
            found[part] += np.where(any_, differs.argmax(axis=1), size)
            still.append(part[~any_])
        open_, size = np.concatenate(still), min(size * 2, 1 << 16)
    head = np.maximum.accumulate(np.where(heads, np.arange(len(x)), 0))
    whole = np.zeros(len(x), dtype=np.int64)
    whole[heads] = found
    out = np.empty(len(x), dtype=np.int64)
    out[order] = whole[head] - (x - x[head])
    return out


def _close_pairs(places: list[int], common: list[int], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs (place, distance, common words) of one interval that are close enough for a run.

    `places` are in suffix order, common[i] is what places i - 1 and i share, and left[i] the class
    of place i's left word. Intervals merge from the longest common part to the shortest.
    """
    # (first, last, places in text order, their left words, the only left word or None)
    at_start = {i: (i, i, [p], {p: w}, w) for i, (p, w) in enumerate(zip(places, left))}
    at_end = dict(at_start)
    for i in sorted(range(1, len(places)), key=lambda k: -common[k]):
        one, two = at_end.pop(i - 1), at_start.pop(i)
        first, last = one[0], two[1]
        small, large = (one, two) if len(one[2]) < len(two[2]) else (two, one)
        only = small[4] if small[4] == large[4] else None
        listed, classes = large[2], large[3]
        if only is None:
            for place in small[2]:
                at = bisect_left(listed, place)
                for other in listed[max(at - 1, 0):at + 1]:
                    distance = abs(place - other)
                    if classes[other] != small[3][place] and common[i] >= max(
                        (MIN_PERIODS - 1) * distance, MIN_WORDS - distance
                    ):
                        yield min(place, other), distance, common[i]
        if len(small[2]) * 16 < len(listed):
            for place in small[2]:
                insort(listed, place)
        else:
            listed += small[2]
            listed.sort()
        classes.update(small[3])
        at_start[first] = at_end[last] = (first, last, listed, classes, only)


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Runs (start, length, period) of each text, given as words, in the order of start, then period."""
    codes: dict[bytes, int] = {}
    numbers, begins = [-1], []
    for k, words in enumerate(texts):
        begins.append(len(numbers))
        numbers += [codes.setdefault(w, len(codes)) for w in words]
        numbers.append(-2 - k)
    begins = np.array(begins, dtype=np.int64)
    text = np.array(numbers, dtype=np.int64) + len(texts) + 1  # no code is negative
    owner = np.searchsorted(begins, np.arange(len(text)), "right") - 1
    # Equal words of different texts count as different, so that no interval spans two texts.
    text = np.unique(np.maximum(owner, 0) * (int(text.max()) + 1) + text, return_inverse=True)[1]
    found: list[dict[tuple[int, int], int]] = [{} for _ in texts]
    places, groups = suffix_order(text, SHARED)
    if len(places):
        inner = np.flatnonzero(groups[1:] == groups[:-1]) + 1
        common = np.zeros(len(places), dtype=np.int64)
        common[inner] = common_lengths(text, places[inner], places[inner - 1])
        left = text[places - 1]
        edges = np.append(np.flatnonzero(np.insert(groups[1:] != groups[:-1], 0, True)), len(places))
        mixed = np.minimum.reduceat(left, edges[:-1]) != np.maximum.reduceat(left, edges[:-1])
        for a, b in zip(edges[:-1][mixed].tolist(), edges[1:][mixed].tolist()):
            for place, period, shared in _close_pairs(
                places[a:b].tolist(), common[a:b].tolist(), left[a:b].tolist()
            ):
                k = int(owner[place])
                run = (place - int(begins[k]), shared + period)
                found[k][run] = min(period, found[k].get(run, period))
    return [sorted((start, length, period) for (start, length), period in runs.items()) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words with every run cut down to its first period, joined by single blanks."""
    if not runs:
        return b" ".join(words)
    dropped = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return b" ".join([w for w, d in zip(words, np.cumsum(dropped).tolist()) if not d])


def with_runs(docs: DataFrame) -> DataFrame:
    """Runs of every row of `docs` (doc_id, text): doc_id, n_words, runs and collapsed text.

    `runs` lists (start, length, period) in words, ordered by start, then period; `collapsed` is the
    text with each run cut down to its first period and single blanks between words. Null and empty
    texts have no words and no runs. Every row is judged by itself, also repeated ones and those
    without a doc_id; other columns are ignored.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string()),
    ])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            words = split_words(texts)
            collapsed = [words.joined(a, b) for a, b in zip(words.offsets, words.offsets[1:])]
            runs: list[list] = [[] for _ in texts]
            some = _repeating_texts(words).tolist()
            split = [collapsed[i].split(b" ") for i in some]
            for i, own, found in zip(some, split, find_runs(split) if some else []):
                runs[i] = [dict(zip(("start", "length", "period"), r)) for r in found]
                collapsed[i] = collapse(own, found)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(words.offsets), pa.int64()), pa.array(runs, pa.list_(run)),
                pa.array(collapsed, pa.binary()).cast(pa.string()),
            ], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_report(docs: DataFrame) -> DataFrame:
    """The number of runs of every row of `docs` (doc_id, text), its most repeated run, and digests.

    The most repeated run has the greatest length for its period; of equal ones the first, then the
    one with the shortest period. Without runs its columns are null. `runs_sha256` covers one line
    "start,length,period" for each run, `collapsed_sha256` the collapsed text.
    """
    best = F.expr("""
        aggregate(runs, cast(null as struct<start: long, length: long, period: long>),
            (a, r) -> if(a is null or r.length * a.period > a.length * r.period, r, a))
    """)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return with_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )
