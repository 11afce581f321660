import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from facstar.llm.encoding import WordEncoder
from facstar.llm.packing import CAPACITIES, pack, pack_documents
from facstar.llm.token_counts import TokenCounter, count_tokens
from facstar.llm.token_planes import (
    crc_before, from_planes, read_document_index, read_tokens, to_planes, write_tokens,
)

PIECES = [
    "'", "s", "t", "'re", "'ve", "'ll", "l", "r", "v", "e", " ", "  ", "\n", "\t", "\r", "a", "B", "é", "漢", "1", "23",
    "²", "!", "...", "'d", "\x1c", "\xa0", " ", "<|endoftext|>", "x" * 30, "́", "🎉", "the", "ing",
]


def random_texts(n):
    rng = random.Random(1)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 25))) for _ in range(n)]


def expected_ids(tokenizer, texts):
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_word_encoder_gives_the_tokenizers_ids(tokenizer_json):
    content = tokenizer_json("word_bpe_49k.json")
    encoder, texts = WordEncoder(content, cache_words=500), random_texts(3000)
    want = expected_ids(Tokenizer.from_str(content), texts)
    for start in range(0, 3000, 1000):  # the cache forgets words between batches
        ids, lengths = encoder.encode(texts[start:start + 1000])
        got = [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])]
        assert got == want[start:start + 1000]
        assert encoder.count(texts[start:start + 1000]).tolist() == lengths.tolist()


def test_token_counter_equals_the_tokenizer(tokenizer_json):
    content = tokenizer_json("byte_bpe_50k.json")
    texts = random_texts(5000)
    want = [len(x) for x in expected_ids(Tokenizer.from_str(content), texts)]
    assert TokenCounter(content).count(texts).tolist() == want


def test_count_tokens_of_documents(spark, odd_docs, no_docs, sample_docs, tokenizer_json):
    content = tokenizer_json("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(content)
    for docs in (odd_docs, sample_docs):
        want = sorted(
            (str(r["doc_id"]), len((r["text"] or "").encode()), n, n > 1024)
            for r in docs.collect() for n in [len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids)]
        )
        assert sorted((str(r[0]), *r[1:]) for r in count_tokens(docs, content).collect()) == want
    assert count_tokens(no_docs, content).collect() == []


def test_planes_round_trip():
    for n in (1, 7, 8, 1000):
        ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
        for bits in (False, True):
            assert (from_planes(to_planes(ids, bits), n) == ids).all()


def test_checksums_of_pieces_combine():
    data = bytes(range(256)) * 5
    for cut in (0, 1, 700, 1280):
        assert zlib.crc32(data) == crc_before(zlib.crc32(data[:cut]), len(data) - cut) ^ zlib.crc32(data[cut:])


def test_stored_tokens_round_trip(spark, odd_docs, tokenizer_json, tmp_path):
    content = tokenizer_json("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(content)
    rows = sorted(odd_docs.select("doc_id", "text").collect(), key=lambda r: (r[0] is not None, r[0] or 0))
    for bits in (False, True):
        path = str(tmp_path / str(bits))
        write_tokens(odd_docs, path, content, end_id=2, block_ids=1000, bits=bits)
        index = read_document_index(spark, path).orderBy("start").collect()
        assert [r["doc_id"] for r in index] == [r["doc_id"] for r in rows]
        blocks = read_tokens(spark, path).orderBy("shard", "block").collect()
        stored = np.array([i for b in blocks for i in b["ids"]], dtype="<u4")
        at = 0
        for r in index:
            own = stored[at:at + r["n_tokens"]]
            assert r["start"] == at and own[-1] == 2 and zlib.crc32(own.tobytes()) == r["ids_crc32"]
            at += r["n_tokens"]
        assert at == len(stored)
        ends = np.flatnonzero([r["doc_id"] == 8 for r in index])
        text = next(r["text"] for r in rows if r["doc_id"] == 8)
        own = index[ends[0]]
        assert stored[own["start"]:own["start"] + own["n_tokens"] - 1].tolist() == tokenizer.encode(text).ids


def test_storing_no_documents(spark, no_docs, tokenizer_json, tmp_path):
    write_tokens(no_docs, str(tmp_path / "none"), tokenizer_json("word_bpe_49k.json"), end_id=2)
    assert read_document_index(spark, str(tmp_path / "none")).collect() == []


def test_packing_fills_sequences_well():
    lengths = np.random.default_rng(0).integers(1, 3000, 5000)
    packed = pack(lengths)
    assert sorted(i for _, pieces in packed for i in pieces) == list(range(5000))
    assert all(sum(lengths[i] for i in pieces) <= capacity for capacity, pieces in packed)
    assert sum(capacity for capacity, _ in packed) < 1.02 * lengths.sum()


def test_packing_uses_the_cheapest_permitted_length():
    assert pack([10], (16, 64)) == [(16, [0])]
    assert pack([60, 3], (16, 64)) == [(64, [0, 1])]
    assert sorted(c for c, _ in pack([64, 2], (16, 64))) == [16, 64]
    assert pack([], (16, 64)) == []


def test_pack_documents_keeps_every_token(odd_docs, no_docs, tokenizer_json):
    content = tokenizer_json("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(content)
    sequences = pack_documents(odd_docs, content).collect()
    pieces = [p for s in sequences for p in s["pieces"]]
    want = sum(len(tokenizer.encode(r["text"] or "").ids) + 1 for r in odd_docs.collect())
    assert sum(p["n_tokens"] for p in pieces) == want
    assert len({s["sequence"] for s in sequences}) == len(sequences)
    for s in sequences:
        assert s["n_tokens"] == sum(p["n_tokens"] for p in s["pieces"]) <= s["capacity"] and s["capacity"] in CAPACITIES
    assert {p["doc_id"] for p in pieces} == {r["doc_id"] for r in odd_docs.collect()}
    assert pack_documents(no_docs, content).collect() == []
