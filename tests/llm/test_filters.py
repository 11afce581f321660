import hashlib
import re
import tracemalloc
from collections import Counter

import pytest

from facstar.llm import contamination, language, quality
from facstar.llm import words as word_tables
from facstar.llm.url_rules import judge_urls
from tests.llm.conftest import DOC_SCHEMA, ODD_TEXTS, PROSE, document_rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def overlap(text, items):
    """Words, words inside any benchmark window, and the items found, by looking at every place."""
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        size = min(13, len(w))
        windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item_id)
    return len(own), len(hit), sorted(str(x) for x in found if x is not None)


ITEMS = [
    (1, PROSE[200:]), (1, "niño 漢字"), (2, "Word."), (30, None), (4, ""), (None, "an old stone mill"), (5, "not in any text"),
    (6, PROSE[200:]),
]


@pytest.mark.parametrize("slice_chars", [1 << 20, 200])
def test_contamination_report(spark, odd_docs, slice_chars, monkeypatch):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = contamination.with_overlaps(odd_docs, benchmark, slice_chars=slice_chars)
    assert found.columns[-1] == contamination.OVERLAP and found.count() == len(ODD_TEXTS)
    got = found.select("text", "benchmark_overlap.n_words", contamination.hit_words(), "benchmark_overlap.items").collect()
    for text, n_words, n_hit, items in got:
        assert (n_words, n_hit, items) == overlap(text, ITEMS)


def test_contamination_of_sample(spark, sample_docs, data_dir):
    benchmark = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    items = [(r["item_id"], r["text"]) for r in benchmark.collect()]
    texts = {r["doc_id"]: r["text"] for r in sample_docs.collect()}
    rows = contamination.contamination_report(sample_docs, benchmark).collect()
    assert len(rows) == len(texts) and any(r["contaminated"] for r in rows)
    for r in rows:
        n, hit, found = overlap(texts[r["doc_id"]], items)
        assert (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) == (n, hit, len(found), hit > 0 and 20 * hit >= n)
        assert r["items_sha256"] == hashlib.sha256(",".join(found).encode()).hexdigest()


def test_removing_contamination(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(1, "an old stone mill"), (2, "漢字")], "item_id long, text string")
    kept = contamination.remove_contaminated_documents(odd_docs, benchmark.where("item_id = 2"))
    assert kept.columns == odd_docs.columns
    assert kept.count() == len(ODD_TEXTS) - 1 and kept.where("doc_id = 8").count() == 0
    cut = {r["doc_id"]: r["text"] for r in contamination.remove_contaminated_spans(odd_docs, benchmark).collect()}
    assert cut[5] == PROSE.replace("an old stone mill", "")
    assert cut[8] == dict(ODD_TEXTS)[8].replace("漢字", "") and cut[1] is None and cut[3] == " \n\t "
    assert contamination.contamination_report(no_docs, benchmark).collect() == []
    assert contamination.contamination_report(odd_docs, benchmark.limit(0)).where("n_hit > 0 or contaminated").count() == 0


def measures(text):
    text = text or ""
    own = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
        len(own) < 50 or 100 * len(repeated) > 50 * len(own),
    )


def test_quality_measures(odd_docs, sample_docs):
    for docs in (odd_docs, sample_docs):
        own = docs.select("doc_id", "text").orderBy("doc_id", "text").collect()
        joined = quality.with_measures(docs.select("doc_id", "text")).select(
            "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", quality.base_failed()
        ).collect()
        assert len(joined) == len(own)
        for text, *got in joined:
            assert tuple(got) == measures(text)


def test_quality_verdicts(spark, odd_docs, no_docs):
    junk = PROSE.replace(" ", "### ")  # made up: prose with every word spoilt by symbols
    docs = spark.createDataFrame(document_rows([(1, PROSE), (2, junk), (3, "too short"), (4, None)]), DOC_SCHEMA)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.collect()] == [1]
    report = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality.quality_report(docs).collect()}
    assert report == {1: (False, True), 2: (False, False), 3: (True, False), 4: (True, False)}
    assert quality.quality_report(no_docs).collect() == []
    assert quality.quality_report(odd_docs).count() == len(ODD_TEXTS)


def test_quality_runs_without_python(sample_docs):
    plan = quality.quality_report(sample_docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Exchange" not in plan and "Arrow" not in plan


def test_held_out_language_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    report = language.language_report(docs).join(docs.select("doc_id", "lang"), "doc_id")
    held_out = report.where("held_out and lang_pred != 'und'")
    assert held_out.count() > 150
    assert held_out.where("lang_pred = lang").count() > 0.97 * held_out.count()
    assert report.where("score not between 0 and 1").count() == 0


def test_language_of_odd_documents(spark, odd_docs, no_docs):
    german = "der Fluss läuft an der alten Mühle vorbei und dreht ihr Rad für die Leute der kleinen Stadt"
    labelled = spark.createDataFrame(
        [(i, t, x) for i in range(40) for t, x in ((PROSE, "en"), (german, "de"), (None, "fr"), (PROSE, None))],
        "doc_id long, text string, lang string",
    )
    network = language.learn_languages(labelled)
    assert network.languages == ["de", "en", language.UNKNOWN]
    found = [(r["text"], r["language"]["lang"]) for r in language.with_language(odd_docs, network).collect()]
    assert len(found) == len(ODD_TEXTS)
    for text, lang in found:
        assert (lang == "und") == (not re.search(r"[^\W\d_]", text or ""))
    assert dict(found)[PROSE] == "en"
    kept = language.keep_known_languages(odd_docs, network)
    # The text in several scripts is in no language, though it has letters.
    mixed = next(t for t, _ in found if t and "漢字" in t)
    assert kept.columns == odd_docs.columns
    assert sorted(r["text"] for r in kept.collect()) == sorted(t for t, x in found if x != "und" and t != mixed)
    assert {r["lang_pred"] for r in language.language_report(odd_docs.withColumn("lang", odd_docs["lang"].substr(9, 0))).collect()} >= {"und"}
    assert language.language_report(no_docs).collect() == []


RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es", "block"),
    ("net", "/es", "allow"), ("bad.org", "", "block"), (None, "/", "block"), ("x.org", None, "block"),
]
URLS = [
    "https://WWW.Example.com/en/1?x#y", "http://a.example.com/en/", "http://a.example.com/fr/", "http://example.com",
    "http://x.net/espresso", "http://x.net/e", "ftp://sub.bad.org?q=/", "http://notbad.org/", "no scheme", "", None,
    "http://", "http:///en/", "a\nb://c.com/d", "http://.com/", "http://" + "a." * 300 + "com/" + "b/" * 300,
]


def verdict(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fitting = [
        (len(h + p), len(h), v, h + p) for h, p, v in RULES
        if h and p is not None and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fitting, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_url_verdicts(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = [(i, u, "x", "y") for i, u in enumerate(URLS)] + [(0, URLS[0], "x", "y"), (None, URLS[1], None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, verdict string")
    got = sorted((str(r[0]), *map(str, r[1:])) for r in judge_urls(pages, rules).collect())
    assert got == sorted((str(i), *map(str, verdict(u))) for i, u, *_ in rows)
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert judge_urls(pages, rules.limit(0)).where("verdict != 'allow'").count() == 0


def test_url_rules_run_without_python(spark):
    pages = spark.range(5).selectExpr("id page_id", "'http://a.com/' url")
    rules = spark.sql("select 'com' host, '/' path, 'block' verdict")
    assert "Python" not in judge_urls(pages, rules)._jdf.queryExecution().toString()


def test_equal_hashes_of_different_windows_are_no_repeats(odd_docs, sample_docs, monkeypatch):
    docs = sample_docs.select("doc_id", "text").where("length(text) < 3000").union(odd_docs.where("length(text) < 3000").select("doc_id", "text"))
    want = sorted(map(str, quality.quality_report(docs).collect()))
    monkeypatch.setattr(quality, "WINDOW_HASH", "length(quality_words[i]) % 2")
    assert sorted(map(str, quality.quality_report(docs).collect())) == want


def test_texts_in_no_learned_language_are_dropped(spark, sample_docs):
    network = language.learn_from_documents(sample_docs)
    # Opening words of the Universal Declaration of Human Rights, and random letters.
    foreign = [
        "Все люди рождаются свободными и равными в своем достоинстве и правах. " * 4,
        "すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である。" * 4,
        language.invented_texts(2)[1], None, "", "123 !",
    ]
    rows = spark.createDataFrame(list(enumerate(foreign)), "doc_id long, text string")
    assert language.keep_known_languages(rows, network).count() == 0
    labelled = sample_docs.where("lang is not null and length(text) > 100")
    assert language.keep_known_languages(labelled, network).count() >= 0.99 * labelled.count()


def test_items_that_share_a_passage_are_compared_once(monkeypatch):
    shared = "the quick brown fox jumps over the lazy dog while seven old mice sleep in the barn"
    items = [(str(i), f"{shared} item{i} asks a question of its own") for i in range(400)]
    index = contamination.WindowIndex(items)
    index.overlaps([shared])
    compared = []
    monkeypatch.setattr(type(index.words), "text", lambda own, first, count, text=type(index.words).text: compared.append(1) or text(own, first, count))
    found = index.overlaps([f"{shared} and "] * 50)
    assert all(len(x["items"]) == 400 and x["hits"][0]["last"] == 17 for x in found)
    assert len(compared) == 50 * 5  # the windows of the documents, not those of the items


def test_long_urls_make_few_expressions(spark):
    """Made-up addresses of thousands of dots and slashes; 300 of them would not fit if each prefix had a row."""
    rules = spark.sql("select * from values ('com', '/', 'allow'), ('a.com', '/x/', 'block') as t(host, path, verdict)")
    pages = spark.range(300).selectExpr("id page_id", "concat('http://', repeat('b.', 5000), 'a.com/', repeat('x/', 10000)) url")
    got = judge_urls(pages, rules)
    assert got.groupBy("rule", "verdict").count().collect() == [("a.com/x/", "block", 300)]


@pytest.mark.parametrize("piece", [1, 7, 64])
def test_words_are_the_same_in_pieces_of_any_size(monkeypatch, piece):
    texts = ["", "one", *[t or "" for _, t in ODD_TEXTS if len(t or "") < 5000], "x" * 300, " a  b "]
    want = word_tables.find_words(texts)
    monkeypatch.setattr(word_tables, "PIECE_BYTES", piece)
    got = word_tables.find_words(texts)
    for name in ("starts", "ends", "hashes", "offsets", "text_starts"):
        assert getattr(got, name).tolist() == getattr(want, name).tolist()


def test_memory_for_a_long_text_is_bounded():
    text = "some ordinary words of prose " * 700_000
    word_tables.find_words(["warm up " * 200_000])
    tracemalloc.start()
    word_tables.find_words([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * len(text)
