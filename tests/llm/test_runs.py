"""Runs of repeated words, compared with a search over all starts and periods."""

import hashlib
import random

from facstar.llm.runs import collapse, find_runs, run_report, with_runs


def plain_runs(words):
    """Every start, length and smallest period, by trying all periods at all places."""
    out = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                out.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in out.items())


def made_up_words(rng):
    """Random words of a small alphabet with repeated, nested and damaged stretches."""
    words = [rng.choice("abcde") for _ in range(rng.randrange(60))]
    for _ in range(rng.randrange(4)):
        unit = [rng.choice("ab") for _ in range(rng.randrange(1, 12))]
        unit = unit * rng.randrange(1, 4) + [rng.choice("abc")] * rng.randrange(3)
        words += (unit * rng.randrange(2, 9))[:rng.randrange(20, 90)]
        words += [rng.choice("abcde") for _ in range(rng.randrange(6))]
    return [w.encode() for w in words]


def test_runs_equal_those_of_a_plain_search():
    rng = random.Random(5)
    texts = [made_up_words(rng) for _ in range(400)] + [[b"a"] * 5000, [b"a"] * 23, [b"a"] * 24, []]
    found = find_runs(texts)
    assert sum(map(len, found)) > 300
    for words, runs in zip(texts, found):
        assert runs == plain_runs(words)


def test_texts_repeating_one_passage_often_take_no_pairs():
    passage = [str(i).encode() for i in range(20)]
    words = [w for k in range(20_000) for w in [*passage, b"x%d" % k, b"y%d" % (k * k)]]
    assert find_runs([words]) == [[]]


def test_report_of_odd_documents(odd_docs, no_docs):
    rows = {(r.doc_id, r.n_words): r for r in run_report(odd_docs).collect()}
    assert sum(1 for _ in run_report(odd_docs).collect()) == odd_docs.count()
    empty = hashlib.sha256(b"").hexdigest()
    for key in ((1, 0), (2, 0), (3, 0), (None, 0)):
        assert rows[key].n_runs == 0 and rows[key].start is None and rows[key].collapsed_sha256 == empty
    repeated = next(r for r in rows.values() if r.doc_id == 9)
    period = repeated.n_words // 300
    assert (repeated.n_runs, repeated.start, repeated.length) == (1, 0, repeated.n_words)
    assert (repeated.period, repeated.exponent_milli) == (period, 300_000)
    assert repeated.runs_sha256 == hashlib.sha256(f"0,{repeated.length},{period}\n".encode()).hexdigest()
    assert run_report(no_docs).count() == 0


def test_collapsed_text_keeps_the_first_period(spark):
    text = "start " + "one two\tthree\n" * 10 + "end"
    row = with_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(1, 30, 3)]
    assert row.collapsed == "start one two three end"
    assert collapse([b"a"] * 30, [(0, 30, 1)]) == b"a"
