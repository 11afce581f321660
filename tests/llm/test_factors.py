"""Repeated passages, compared with a search over all windows of all documents."""

import hashlib
import random
import re

from facstar.llm import factors
from facstar.llm.factors import Reference, repetition_report, without_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_kept(rows, window=13):
    """Remaining words of each row, from the smallest doc_id of every window."""
    split = [(doc_id, WORD.findall(text or "")) for doc_id, text in rows]
    first = {}
    for doc_id, words in split:
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(doc_id, first.get(key, doc_id))
    out = []
    for doc_id, words in split:
        removed = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < doc_id:
                removed.update(range(i, i + window))
        out.append((doc_id, len(words), len(removed), " ".join(w for i, w in enumerate(words) if i not in removed)))
    return sorted(out)


def made_up_rows(rng, n):
    """Texts of few words, with passages of ten to forty words that several of them share."""
    passages = [[rng.choice("abcdefgh") * rng.randrange(1, 12) for _ in range(rng.randrange(10, 40))] for _ in range(12)]
    rows = []
    for doc_id in rng.sample(range(10 * n), n):
        words = []
        for _ in range(rng.randrange(6)):
            words += rng.choice(passages)[rng.randrange(8):] if rng.random() < 0.7 else [
                rng.choice("abcdefgh") for _ in range(rng.randrange(30))
            ]
        rows.append((doc_id, rng.choice([" ", "\n", "\t  "]).join(words)))
    return rows


def test_kept_words_equal_those_of_a_plain_search(spark, monkeypatch):
    rows = made_up_rows(random.Random(3), 300)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = sorted(tuple(r) for r in without_repeated_passages(docs).collect())
    want = plain_kept(rows)
    assert got == want and sum(r[2] for r in want) > 1000


def test_long_texts_are_cut_piece_by_piece(monkeypatch):
    text = " ".join(map(str, range(500)))
    words = factors.split_words([text, text])
    whole = factors._passages(words, words.hashes())
    monkeypatch.setattr(factors, "PIECE_WINDOWS", 37)
    pieces = factors._passages(words, words.hashes())
    assert len(pieces[0]) > len(whole[0])
    for passages in (whole, pieces):
        windows = {(t, i) for t, a, b, _ in zip(*map(list, passages)) for i in range(a, b - 12)}
        assert len(windows) == 2 * (500 - 12)


def test_factors_are_checked_across_their_ends():
    reference = Reference()
    reference.add(" ".join(map(str, range(20))))
    reference.add(" ".join(map(str, range(12, 40))))
    # Both passages hold the text's words, each only a part of them; 7 to 19 is in the first alone.
    assert reference.factors(" ".join(map(str, range(5, 35)))) == [(0, 15), (7, 30)]
    assert reference.factors("a b c") == []


def test_report_of_odd_documents(odd_docs, no_docs, spark):
    rows = [tuple(r) for r in repetition_report(odd_docs).collect()]
    assert len(rows) == odd_docs.count()
    empty = hashlib.sha256(b"").hexdigest()
    assert {(1, 0, 0, empty), (2, 0, 0, empty), (3, 0, 0, empty), (None, 0, 0, empty)} <= set(rows)
    by_id = {r[0]: r for r in rows if r[0] is not None}
    assert by_id[5][2] == 0 and by_id[6][1] == by_id[6][2] and by_id[9][1] == by_id[9][2] > 0
    assert by_id[12][1] == by_id[12][2] and max(r[2] for r in rows if r[0] is None) == 0
    assert repetition_report(no_docs).count() == 0


def test_a_passage_shared_by_many_documents_moves_once_a_chunk(spark):
    shared = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(i, f"own{i} {shared} end{i}") for i in range(2000)], "doc_id long, text string")
    everything = factors.np.full(factors.ANCHOR_BITS // 8, 255, dtype="uint8")
    moved = docs.coalesce(1).selectExpr("doc_id", "1L text_key", "text").mapInArrow(
        lambda batches: factors._cut(batches, everything), factors.PASSAGE_SCHEMA
    )
    inner = moved.where("passage is not null and passage not like '%own%' and passage not like '%end%'")
    assert inner.groupBy("passage").count().agg({"count": "max"}).first()[0] == 1
    assert repetition_report(docs).where("doc_id > 0 and n_removed != 40").count() == 0
