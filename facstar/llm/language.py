"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8 bytes; each filter's
strongest response in a window goes into a softmax over the languages. The network is trained in
numpy on a bounded sample of labelled texts and then applied to every window of every text.

Beside the languages it learns one more class from invented texts: random letters of random
alphabets. It takes what no language explains, so that a text in an unlearned language need not pass
for the learned one that is least unlike it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from facstar.llm.batches import CHUNK_CHARS

WINDOW_BYTES = 128
WIDTHS = (2, 3, 4)
FILTERS = 16

# The training sample: whole texts are cut into stretches of this many characters, and each of
# `SAMPLE_PARTS` parts of them gives this many per language.
STRETCH_CHARS = 512
SAMPLE_PARTS = 64
SAMPLE_PER_PART = 8

UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Filters as one table per byte place: (width, place) -> response of each byte value."""

    languages: list[str]
    tables: dict[tuple[int, int], np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], seed: int = 0) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        tables = {
            (w, k): rng.normal(0, 0.1, (256, FILTERS)).astype(np.float32) for w in WIDTHS for k in range(w)
        }
        n = FILTERS * len(WIDTHS)
        weights = rng.normal(0, 0.1, (n, len(languages))).astype(np.float32)
        return cls(languages, tables, np.zeros(n, np.float32), weights, np.zeros(len(languages), np.float32))

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response per window, and where it was."""
        values, places = [], []
        for width in WIDTHS:
            last = windows.shape[1] - width + 1
            response = self.tables[width, 0][windows[:, :last]]
            for k in range(1, width):
                response += self.tables[width, k][windows[:, k:k + last]]
            place = response.argmax(axis=1)
            places.append(place)
            values.append(np.take_along_axis(response, place[:, None], axis=1)[:, 0])
        return np.concatenate(values, axis=1) + self.bias, np.concatenate(places, axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(np.maximum(self.pooled(windows)[0], 0) @ self.weights + self.offset)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def byte_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, zero-padded; the text each belongs to; how many bytes it holds."""
    encoded = [t.encode("utf-8", "replace") for t in texts]
    counts = np.array([max(1, -(-len(e) // WINDOW_BYTES)) for e in encoded], dtype=np.int64)
    data = b"".join(e.ljust(n * WINDOW_BYTES, b"\0") for e, n in zip(encoded, counts.tolist()))
    windows = np.frombuffer(data, dtype=np.uint8).reshape(-1, WINDOW_BYTES)
    owners = np.repeat(np.arange(len(texts)), counts)
    return windows, owners, np.maximum((windows != 0).sum(axis=1), 1)


def train(texts: list[str], languages: list[str], epochs: int = 12, batch: int = 128, rate: float = 0.01) -> ByteNetwork:
    """Fit a network by Adam on the windows of labelled texts."""
    names = sorted(set(languages))
    network = ByteNetwork.untrained(names)
    if not texts:
        return network
    windows, owners, _ = byte_windows(texts)
    labels = np.array([names.index(x) for x in languages])[owners]
    parameters = {**network.tables, "bias": network.bias, "weights": network.weights, "offset": network.offset}
    first = {k: np.zeros_like(v) for k, v in parameters.items()}
    second = {k: np.zeros_like(v) for k, v in parameters.items()}
    rng, step = np.random.default_rng(0), 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for chosen in np.array_split(order, -(-len(order) // batch)):
            step += 1
            for k, gradient in _gradients(network, windows[chosen], labels[chosen]).items():
                first[k] += 0.1 * (gradient - first[k])
                second[k] += 0.001 * (gradient**2 - second[k])
                scale = np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8
                parameters[k] -= (rate * first[k] / (1 - 0.9**step) / scale).astype(np.float32)
    return network


def _gradients(network: ByteNetwork, windows: np.ndarray, labels: np.ndarray) -> dict:
    pooled, places = network.pooled(windows)
    active = np.maximum(pooled, 0)
    error = _softmax(active @ network.weights + network.offset)
    error[np.arange(len(labels)), labels] -= 1
    error /= len(labels)
    back = (error @ network.weights.T) * (pooled > 0)
    out = {"weights": active.T @ error, "offset": error.sum(axis=0), "bias": back.sum(axis=0)}
    rows, filters = np.arange(len(windows))[:, None], np.arange(FILTERS)[None, :]
    for i, width in enumerate(WIDTHS):
        own = slice(i * FILTERS, (i + 1) * FILTERS)
        for k in range(width):
            table = np.zeros((256, FILTERS), np.float32)
            np.add.at(table, (windows[rows, places[:, own] + k], filters), back[:, own])
            out[width, k] = table
    return out


def invented_texts(n: int) -> list[str]:
    """Words of random letters, half of them of a to z and half of any one alphabet."""
    rng = np.random.default_rng(1)
    latin = [chr(c) for c in range(ord("a"), ord("z") + 1)]
    alphabets = [[chr(c) for c in range(first, first + 128) if chr(c).isalpha()] for first in range(0x180, 0xD780, 128)]
    alphabets = [a for a in alphabets if len(a) > 20]
    out = []
    for i in range(n):
        letters = latin if i % 2 else alphabets[rng.integers(len(alphabets))]
        sizes = rng.integers(1, 12, STRETCH_CHARS // 6)
        out.append(" ".join("".join(rng.choice(letters, size)) for size in sizes))
    return out


def learn_languages(labelled: DataFrame) -> ByteNetwork:
    """Train on a bounded sample of `labelled` (doc_id, text, lang) and on invented texts.

    The sample's rows are stretches of STRETCH_CHARS characters from anywhere in the texts, at most
    SAMPLE_PARTS * SAMPLE_PER_PART per language, chosen by a hash. Rows without a text or a language
    are left out.
    """
    stretches = F.regexp_extract_all("text", F.lit("(?s).{1,%d}" % STRETCH_CHARS), F.lit(0))
    sample = labelled.where("text is not null and lang is not null and text != ''").select(
        "doc_id", "lang", F.posexplode(stretches).alias("place", "text")
    ).select("lang", "text", F.xxhash64("doc_id", "place").alias("key"))
    rank = F.row_number().over(Window.partitionBy("lang", F.pmod("key", F.lit(SAMPLE_PARTS))).orderBy("key", "text"))
    rows = sample.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_PER_PART).select("lang", "text", "key").collect()
    rows.sort(key=lambda r: (r["key"], r["text"]))
    texts, languages = [r["text"] for r in rows], [r["lang"] for r in rows]
    invented = invented_texts(len(rows) // max(1, len(set(languages))))
    capitals = [t.upper() for t in texts[::8]]  # whole texts in capitals are rare, but no other language
    return train(texts + capitals + invented, languages + languages[::8] + [UNKNOWN] * len(invented))


def with_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add column `language` (lang, score, unlike) to `docs` (text, any other columns).

    The language is the one with the highest mean probability over all windows of the whole text,
    the score its share among the languages, and `unlike` the probability that the text is in none
    of them. Null texts and texts without a letter get `und`, 0 and 1, and so does every text if the
    network has learned no language. A column of that name is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang string, score double, unlike double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield predict_languages(sent.value, texts.fillna("").tolist())

    if not set(network.languages) - {UNKNOWN}:
        found = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(1.0).alias("unlike"))
        return docs.withColumn("language", found)
    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return docs.withColumn("language", predict(lettered))


def predict_languages(network: ByteNetwork, texts: list[str]) -> pd.DataFrame:
    """Language and score of each text; an empty text is unknown."""
    means = np.zeros((len(texts), len(network.languages)))
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end]) <= CHUNK_CHARS):
            size += len(texts[end])
            end += 1
        windows, owners, sizes = byte_windows(texts[start:end])
        shares = sizes / np.bincount(owners, weights=sizes)[owners]
        for i in range(0, len(windows), 1024):
            found = network.probabilities(windows[i:i + 1024]) * shares[i:i + 1024, None]
            np.add.at(means, start + owners[i:i + 1024], found)
        start = end
    learned = np.array([x != UNKNOWN for x in network.languages])
    unlike = means[:, ~learned].sum(axis=1)
    means = means[:, learned] / np.maximum(means[:, learned].sum(axis=1), 1e-12)[:, None]
    known = np.array([bool(t) for t in texts], dtype=bool)
    return pd.DataFrame({
        "lang": np.where(known, np.array(network.languages, dtype=object)[learned][means.argmax(axis=1)], UNKNOWN),
        "score": np.where(known, np.clip(means.max(axis=1), 0, 1), 0.0),
        "unlike": np.where(known, np.clip(unlike, 0, 1), 1.0),
    })


def is_held_out() -> Column:
    """A quarter of all documents, by the CRC-32 of their id, that languages are not learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_from_documents(docs: DataFrame) -> ByteNetwork:
    """Train on the documents that aren't held out."""
    return learn_languages(docs.select("doc_id", "text", "lang").where(~is_held_out()))


def language_report(docs: DataFrame) -> DataFrame:
    """Learn from `docs` (doc_id, text, lang) and predict every row: doc_id, held_out, lang_pred, score."""
    network = learn_from_documents(docs)
    return with_language(docs.select("doc_id", "text"), network).select(
        "doc_id", is_held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )


def keep_known_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """The rows of `docs` in a language that the network has learned, and the columns they came with.

    Null texts, texts without a letter and texts that are more likely in none of the languages go.
    Repeated rows are judged alike.
    """
    judged = with_language(docs.select(F.struct("*").alias("document"), "text"), network)
    return judged.where((F.col("language.lang") != UNKNOWN) & (F.col("language.unlike") < 0.5)).select("document.*")
