import random
from itertools import combinations

import numpy as np
import pytest

from facstar.llm import crowds, licenses, revisits
from facstar.llm.darts import dart_signatures
from facstar.llm.near_duplicates import keep_one_of_each_class, near_duplicate_classes, similarities
from facstar.llm.words import mix
from tests.llm.conftest import DOC_SCHEMA, ODD_TEXTS, document_rows


def test_dart_signatures_agree_as_often_as_sets_do():
    elements = mix(np.arange(300, dtype=np.uint64))
    rng = np.random.default_rng(0)
    a, b = rng.uniform(0.2, 5, 300), rng.uniform(0.2, 5, 300)
    a[:50] = 0
    ins = [(elements[w > 0], w[w > 0]) for w in (a, b, a * 100)]
    signatures = dart_signatures(
        np.concatenate([e for e, _ in ins]), np.concatenate([w for _, w in ins]), np.cumsum([0] + [len(e) for e, _ in ins]), 4000
    )
    want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((signatures[0] == signatures[1]).mean() - want) < 0.03
    assert (signatures[0] == signatures[2]).mean() < 0.05  # the same elements, a hundred times as heavy
    alone = dart_signatures(*ins[1], np.array([0, len(ins[1][0])]), 4000)
    assert (alone[0] == signatures[1]).all()  # a set's signature doesn't depend on its neighbours


def test_signatures_of_small_and_large_sets():
    elements = mix(np.arange(20_003, dtype=np.uint64))
    signatures = dart_signatures(elements, np.ones(20_003), np.array([0, 1, 3, 20_003]), 100)
    assert len(set(signatures[0].tolist())) == 100 and (signatures != 0).all()
    assert dart_signatures(elements[:0], np.ones(0), np.array([0]), 100).shape == (0, 100)


def edited_texts():
    """Made-up texts: one with many edited copies, chains of copies of copies, and unrelated ones."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(3000)]
    base = [rng.choice(vocabulary) for _ in range(150)]

    def edit(text, n):
        text = list(text)
        for i in rng.sample(range(len(text)), n):
            text[i] = rng.choice(vocabulary)
        return text

    texts = [edit(base, rng.choice([0, 1, 2, 3, 5, 8])) for _ in range(250)]
    for _ in range(8):
        text = [rng.choice(vocabulary) for _ in range(150)]
        for _ in range(6):
            texts.append(text)
            text = edit(text, 2)
    texts += [[rng.choice(vocabulary) for _ in range(rng.randint(1, 80))] for _ in range(60)]
    return [" ".join(t) for t in texts]


def expected_classes(texts):
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    shingles = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (t.lower().split() for t in texts)]
    for i, j in combinations(range(len(texts)), 2):
        a, b = shingles[i], shingles[j]
        if len(a & b) >= 0.8 * len(a | b):
            low, high = sorted((root(i), root(j)))
            parent[high] = low
    return [root(i) for i in range(len(texts))]


def test_near_duplicates_equal_brute_force(spark):
    texts = edited_texts()
    want = expected_classes(texts)
    docs = spark.createDataFrame(document_rows(list(enumerate(texts))), DOC_SCHEMA)
    assert dict(tuple(r) for r in near_duplicate_classes(docs).collect()) == dict(enumerate(want))


@pytest.mark.parametrize("task_texts", [crowds.TASK_TEXTS, 0])
def test_near_duplicates_inside_a_family_of_templated_texts(spark, task_texts, monkeypatch):
    """Made-up pages: a long common part and an own end, which a few pairs share in part."""
    common = [f"c{i}" for i in range(200)]
    ends = [[f"e{i}x{k}" for k in range(28)] for i in range(300)]
    for i in range(0, 80, 2):
        ends[i + 1][:6] = ends[i][:6]
    texts = [" ".join(common + end) for end in ends]
    monkeypatch.setattr(crowds, "TASK_TEXTS", task_texts)
    want = expected_classes(texts)
    assert len(set(want)) == 260
    docs = spark.createDataFrame(document_rows(list(enumerate(texts))), DOC_SCHEMA)
    assert dict(tuple(r) for r in near_duplicate_classes(docs).collect()) == dict(enumerate(want))


def test_near_duplicates_of_odd_documents(odd_docs, no_docs):
    got = sorted((str(r["doc_id"]), r["class_id"]) for r in near_duplicate_classes(odd_docs).collect())
    same = {5, 6, 7, 9, 12}  # 9 repeats the text of 5, so it has nearly the same shingles
    assert got == sorted((str(i), 5 if i in same else i) for i, _ in ODD_TEXTS)
    kept = keep_one_of_each_class(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(str(i) for i, t in ODD_TEXTS if i not in same - {5} and (i or not t))
    assert near_duplicate_classes(no_docs).collect() == []


def test_similarity_of_short_texts():
    assert similarities(["a b", "a b", "", "x"], ["A, b!", "a b c", "", ""]).tolist() == [1, 0, 0, 0]


CAPTURE = "record_id string, url string, captured_at timestamp, http_status int, headers map<string,string>, payload_digest string, payload string, slice int"


def captures(spark, rows):
    """Made-up captures from (record_id, url, minute, status, headers)."""
    out = [
        (i, u, f"2026-01-01 {m // 60:02}:{m % 60:02}:00" if m is not None else None, s, h, f"d-{i}" if s == 200 else None, f"p-{i}" if s == 200 else None)
        for i, u, m, s, h in rows
    ]
    frame = spark.createDataFrame(out, "record_id string, url string, at string, http_status int, headers map<string,string>, payload_digest string, payload string")
    return frame.selectExpr("record_id", "url", "timestamp(at) captured_at", "http_status", "headers", "payload_digest", "payload", "1 slice")


def test_revisits_find_the_latest_earlier_response(spark):
    rng = random.Random(3)
    rows = [
        (f"r{i}", rng.choice(["http://a.com/x", "https://WWW.a.com/x/#f", "http://b.com/?b=1&a=2", "b.com/?a=2&utm_source=z&b=1"]),
         rng.randint(0, 1300), rng.choice([200, 304, 304, 404]), {"etag": rng.choice(["1", 'W/1', "2"])})
        for i in range(600)
    ]
    got = {r["record_id"]: r for r in revisits.resolve_revisits(captures(spark, rows)).collect()}
    assert set(got) == {r[0] for r in rows if r[3] == 304}
    for i, url, minute, status, headers in rows:
        if status == 304:
            site = "a.com" in url.lower()
            earlier = [(m, j, h) for j, u, m, s, h in rows if s == 200 and m < minute and ("a.com" in u.lower()) == site]
            best = max(earlier, key=lambda x: x[:2], default=None)
            agree = best and best[2]["etag"].removeprefix("W/") == headers["etag"].removeprefix("W/")
            assert got[i]["outcome"] == ("missing" if not best else "resolved" if agree else "changed")
            assert got[i]["response_id"] == (best[1] if agree else None)


def test_revisit_headers_payloads_and_odd_rows(spark):
    rows = [
        ("full", "http://a.com/", 1, 200, {"etag": "1", "content-length": "9", "date": "old"}),
        ("again", "http://a.com", 2, 304, {"etag": "1", "content-length": "0", "date": "new"}),
        ("again", "http://a.com", 2, 304, {"etag": "1", "content-length": "0", "date": "new"}),
        ("bare", "http://a.com", 3, 304, None), ("no url", None, 3, 304, None), ("no time", "http://a.com", None, 304, {}),
        (None, None, None, None, None), ("same moment", "http://a.com", 1, 304, {}),
    ]
    table = captures(spark, rows)
    resolved = revisits.resolve_revisits(table)
    got = sorted((r["record_id"], r["outcome"], r["payload"]) for r in revisits.with_payloads(resolved, table).collect())
    assert got == [
        ("again", "resolved", "p-full"), ("again", "resolved", "p-full"), ("bare", "resolved", "p-full"),
        ("no time", "missing", None), ("no url", "missing", None), ("same moment", "missing", None),
    ]
    headers = resolved.where("record_id = 'again'").first()["headers"]
    assert headers == {"etag": "1", "content-length": "9", "date": "new"}
    assert revisits.resolve_revisits(table.limit(0)).collect() == []


def test_licenses_of_files(spark):
    apache, mit, gpl = (dict(licenses.TEMPLATES[2:])[k] if k != "MIT" else licenses.TEMPLATES[0][1] for k in ("Apache-2.0", "MIT", "GPL-3.0"))
    rows = [
        (1, "r", "LICENSE", mit), (2, "r", "a.py", "import the works"), (3, "r", "lib/COPYING.txt", gpl),
        (4, "r", "lib/deep/down/b.py", None), (5, "r", "lib/c.py", f"# {apache}\nof the people, by the people"), (6, "q", "x/y.py", ""),
        (7, None, "LICENSE", mit), (8, None, "a.py", "x"), (9, "r", None, "x"), (2, "r", "a.py", "import the works"),
        (10, "r", "libs/d.py", "a licence to work under the sea"), (11, "r", "lib/long.txt", "the same words over and over\n" * 2000),
    ]
    files = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, repo string, path string, text string, notice string")
    got = sorted((r["doc_id"], r["license"], r["basis"]) for r in licenses.scan_licenses(files).collect())
    assert got == sorted([
        (1, "MIT", "own"), (2, "MIT", "directory"), (2, "MIT", "directory"), (3, "GPL-3.0", "own"), (4, "GPL-3.0", "directory"),
        (5, "Apache-2.0", "own"), (6, None, "none"), (7, "MIT", "own"), (8, None, "none"), (9, None, "none"),
        (10, "MIT", "directory"), (11, "GPL-3.0", "directory"),
    ])
    assert licenses.scan_licenses(files.limit(0)).collect() == []


def test_a_notice_that_most_files_carry_is_found(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    rows = [(i, "r", f"{i}.py", f"# {notice}\nx = {i}" if i % 3 else f"x = {i}") for i in range(60)]
    files = spark.createDataFrame(rows, "doc_id long, repo string, path string, text string")
    got = {r["doc_id"]: r["license"] for r in licenses.scan_licenses(files).collect()}
    assert got == {i: "Apache-2.0" if i % 3 else None for i in range(60)}


GNU_HEADER = """/* Copyright (C) 2020 A. Writer (made up for the test)
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {} as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
 */
int main() {{ return 0; }}
"""


def test_notices_over_several_lines(spark):
    title = "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.\n"
    rows = [
        (1, "a.c", GNU_HEADER.format("General Public License", "3"), "GPL-3.0"),
        (2, "b.c", GNU_HEADER.format("General Public License", "2"), "GPL-2.0"),
        (3, "c.c", GNU_HEADER.format("Lesser General Public License", "3"), "LGPL-3.0"),
        (4, "lib/COPYING", title + "the terms of this text go on\n" * 500, "GPL-3.0"), (5, "lib/d.c", "int x;", "GPL-3.0"),
        (6, "e.c", "int y;", None),
    ]
    files = spark.createDataFrame([(i, "r", p, t) for i, p, t, _ in rows], "doc_id long, repo string, path string, text string")
    got = {r["doc_id"]: r["license"] for r in licenses.scan_licenses(files).collect()}
    assert got == {i: x for i, _, _, x in rows}


@pytest.mark.parametrize("docs", ["odd_docs", "no_docs"])
def test_pipeline_stages_keep_the_columns(spark, docs, request, data_dir):
    import corpus_pipeline

    table = request.getfixturevalue(docs)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, table, f"{data_dir}/sf0.001")
        assert result.count() <= table.count(), name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == table.columns, name


def test_pipeline_packs_what_its_stages_keep(spark, data_dir):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001").collect()
    kept = [p["doc_id"] for s in packed for p in s["pieces"] if p["start"] == 0]
    assert len(kept) == len(set(kept)) and 50 < len(kept) < 200


def test_one_row_stays_of_documents_that_are_loaded_twice(spark):
    """Made-up texts; ids repeat or are missing, and one column is named like a helper's."""
    mill = "an old stone mill stands by the river and grinds the grain of the whole valley every autumn"
    rows = [(1, mill, "a"), (2, f"{mill} again", "b"), (None, mill, "c"), (3, "something else entirely, and short", "d"), (4, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, document string")
    kept = keep_one_of_each_class(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(str(r.text)[:9] for r in kept.collect()) == ["None", "None", "an old st", "something"]
