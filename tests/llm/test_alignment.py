"""Token alignment, compared with whole texts encoded by the libraries and links counted one by one."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from facstar.llm import alignment
from facstar.llm.alignment import Aligner, ByteLevel, Pieces, align_tokens, from_bitmaps, to_bitmaps
from facstar.llm.token_counts import byte_alphabet


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def plain_groups(text, tokenizer, pieces):
    """Groups of (first ids, second ids) of a whole text, or none."""
    if not text:
        return []
    alphabet, whole = byte_alphabet(), (" " + text).encode()
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    bytes_a = [bytes(alphabet[c] for c in tokenizer.id_to_token(i)) for i in a]
    bytes_b = [
        bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in b
    ]
    if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
        return []
    groups, i, j = [], 0, 0
    while i < len(a):
        first, second, end_a, end_b = i, j, len(bytes_a[i]), len(bytes_b[j])
        i, j = i + 1, j + 1
        while end_a != end_b:
            if end_a < end_b:
                end_a, i = end_a + len(bytes_a[i]), i + 1
            else:
                end_b, j = end_b + len(bytes_b[j]), j + 1
        groups.append((a[first:i], b[second:j]))
    return groups


def plain_report(rows, tokenizer_json, model):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizer, pieces = Tokenizer.from_str(tokenizer_json), SentencePieceProcessor(model_proto=model)
    tokenizer.encode_special_tokens = True
    found = [(doc_id, plain_groups(text, tokenizer, pieces)) for doc_id, text in rows]
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for _, groups in found]
    docs = Counter(pair for own in links for pair in own)
    highest = Counter()
    for (x, _), n in docs.items():
        highest[x] = max(highest[x], n)
    out = []
    for (doc_id, groups), own in zip(found, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((
            doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), own.total(),
            sum(n for pair, n in own.items() if docs[pair] == highest[pair[0]]),
            sum(n * docs[pair] for pair, n in own.items()),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        ))
    return out


# Made up to hold every kind of white space and characters that the tokenizers cut differently.
ODD = [
    "a  b   c", " leading", "trailing ", "tab\t x\n  y\n\n z", "\n", " ", "  ", "x \n", "x  y  z", "▁ marks▁ ",
    "<|endoftext|> <s> </s> <unk> <0x41>", "漢字かな交じり文 とテスト", "🎉🎉 👩‍👩‍👧", "it's we'll I'D", "a\x00b \x1c c", "ﬁ ① é é",
    "=" * 3000 + " " + "ab" * 3000, "don't" * 5, "1234567 3.14159,265", "\r\n\r\n  \r\n x",
]


def test_alignment_equals_that_of_whole_texts(spark, sample_docs, odd_docs, tokenizer_json, model):
    odd = odd_docs.select("doc_id", "text")
    rows = [tuple(r) for r in sample_docs.select("doc_id", "text").union(odd).collect()]
    rows += [(10_000 + i, text) for i, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got, pairs = align_tokens(docs, tokenizer_json("byte_bpe_50k.json"), model)
    def key(r):
        return (r[0] is not None, *map(str, r))
    want = plain_report(rows, tokenizer_json("byte_bpe_50k.json"), model)
    for a, b in zip(sorted(map(tuple, got.collect()), key=key), sorted(want, key=key), strict=True):
        assert a == b
    assert pairs.where("best").count() >= pairs.select("a").distinct().count()


def test_empty_table(no_docs, tokenizer_json, model):
    assert align_tokens(no_docs, tokenizer_json("byte_bpe_50k.json"), model)[0].count() == 0


def test_forgetting_stretches_changes_nothing(sample_docs, tokenizer_json, model, monkeypatch):
    texts = [r.text for r in sample_docs.select("text").limit(60).collect()]
    both = ByteLevel(tokenizer_json("byte_bpe_50k.json")), Pieces(model)
    large, small = Aligner(*both), Aligner(*both, cache=50)
    monkeypatch.setattr(alignment, "LARGE_GROUP", 3)
    for text in texts:
        one, two = large.align([text, None]), small.align([text, None])
        assert one.groups == two.groups and (one.counts == two.counts).all()
        assert one.times.sum() == one.counts[0, 3] and one.offsets.tolist() == [0, len(one.pairs), len(one.pairs)]


def test_bitmaps_hold_what_they_were_given():
    rng = np.random.default_rng(1)
    runs = [np.sort(rng.choice(1 << 16, n, replace=False)) for n in (0, 1, 5, 4095, 4096, 65_536, 3, 30_000, 0)]
    bitmaps = to_bitmaps(np.concatenate(runs), np.cumsum([0] + [len(r) for r in runs]))
    docs, owners = from_bitmaps(bitmaps)
    for i, run in enumerate(runs):
        assert (np.sort(docs[owners == i]) == run).all() and (owners == i).sum() == len(run)
    assert max(len(b) for b in bitmaps.to_pylist()) == 8192
