"""Token ids of a corpus stored as compressed byte or bit planes, with an index of chunks.

Documents are encoded in ascending id order into one long sequence of 32-bit ids. Each Spark task
writes one shard of it, cut into blocks of a fixed number of ids. Inside a block the ids are
transposed: all lowest bytes first, then all second bytes, and so on (or the same bit by bit), and
each plane is compressed with zstandard by itself, since the upper planes are nearly constant.

A stored corpus is a Parquet folder with one row per block: its shard, its number and first id
within the shard (the chunk index, which Parquet's statistics make searchable), the compressed
planes, and the documents that have ids in the block. Spark writes it, so it works on any file
system and a lost executor leaves no partial shard behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facstar.llm.batches import text_chunks
from facstar.llm.encoding import word_encoder

BLOCK_IDS = 1 << 16

BLOCK_SCHEMA = (
    "shard int, block int, first_id long, n_ids int, planes array<binary>, "
    "doc_ids array<long>, doc_starts array<long>, doc_lengths array<long>"
)


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Transpose ids into 4 byte planes or 32 bit planes, lowest first, and compress each."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    rows = np.packbits(np.unpackbits(octets, axis=1, bitorder="little").T, axis=1) if bits else octets.T
    compress = zstandard.ZstdCompressor(level=3).compress
    return [compress(np.ascontiguousarray(row).tobytes()) for row in rows]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that `to_planes` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    rows = np.stack([np.frombuffer(expand(p), dtype=np.uint8) for p in planes])
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n_ids).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


class _Shard:
    """Cuts a stream of documents into blocks of `block_ids` ids."""

    def __init__(self, shard: int, block_ids: int, bits: bool) -> None:
        self.shard, self.block_ids, self.bits = shard, block_ids, bits
        self.block = self.total = self.filled = 0
        self.parts: list[np.ndarray] = []
        self.docs: list[tuple[int | None, int, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[dict]:
        doc = (doc_id, self.total, len(ids))
        while len(ids):
            part = ids[:self.block_ids - self.filled]
            self.parts.append(part)
            self.docs.append(doc)
            self.filled += len(part)
            self.total += len(part)
            ids = ids[len(part):]
            if self.filled == self.block_ids:
                yield self.flush()

    def flush(self) -> dict:
        names = ("doc_ids", "doc_starts", "doc_lengths")
        row = {
            "shard": self.shard, "block": self.block, "first_id": self.total - self.filled,
            "n_ids": self.filled, "planes": to_planes(np.concatenate(self.parts), self.bits),
            **{name: list(values) for name, values in zip(names, zip(*self.docs))},
        }
        self.block, self.filled, self.parts, self.docs = self.block + 1, 0, [], []
        return row


def write_tokens(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int,
    block_ids: int = BLOCK_IDS, bits: bool = False,
) -> None:
    """Encode `docs` (doc_id, text) and store the ids under `path`, in ascending doc_id order.

    `end_id` follows each document, so a null or empty text is that id alone. A null doc_id comes
    first. Rows that share a doc_id are all kept, next to each other, in the order of a hash of
    their text. Other columns are ignored. An empty table gives a folder without blocks.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)
    schema = pa.schema([
        ("shard", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int32()),
        ("planes", pa.list_(pa.binary())), ("doc_ids", pa.list_(pa.int64())),
        ("doc_starts", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
    ])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer.value)
        shard = _Shard(TaskContext.get().partitionId(), block_ids, bits)
        for batch, texts in text_chunks(batches):
            ids, lengths = encoder.encode(texts)
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            ends = np.cumsum(lengths + 1)
            for doc_id, start, end in zip(batch.column("doc_id").to_pylist(), ends - lengths - 1, ends):
                for row in shard.add(doc_id, ids[start:end]):
                    yield pa.RecordBatch.from_pylist([row], schema=schema)
        if shard.filled:
            yield pa.RecordBatch.from_pylist([shard.flush()], schema=schema)

    ordered = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    ordered = ordered.repartitionByRange("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "none").parquet(path)


_CRC_POLYNOMIAL = 0xEDB88320


def _crc_product(a: int, b: int) -> int:
    """Product of two polynomials modulo the CRC-32 polynomial, highest power in the lowest bit."""
    total = 0
    for bit in range(31, -1, -1):
        if a >> bit & 1:
            total ^= b
        b = b >> 1 ^ (_CRC_POLYNOMIAL if b & 1 else 0)
    return total


def crc_before(crc: int, n_bytes: int) -> int:
    """What a piece's CRC-32 adds, by exclusive or, to that of data with `n_bytes` after the piece."""
    power = 1 << 23  # x to the power of 8: one byte
    while n_bytes:
        if n_bytes & 1:
            crc = _crc_product(power, crc)
        power = _crc_product(power, power)
        n_bytes >>= 1
    return crc


def read_document_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode a stored corpus: one row per document with its place and a checksum of its ids.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the end id) and
    ids_crc32 (unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers). A document
    that spans blocks is checked piece by piece; the pieces' checksums combine in any order.
    """
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    schema = pa.schema([
        ("shard", pa.int32()), ("doc_id", pa.int64()), ("local_start", pa.int64()),
        ("n_tokens", pa.int64()), ("part", pa.int64()),
    ])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                data = memoryview(from_planes(block["planes"], block["n_ids"]).astype("<u4").tobytes())
                first, last = block["first_id"], block["first_id"] + block["n_ids"]
                parts = []
                for start, length in zip(block["doc_starts"], block["doc_lengths"]):
                    end = min(start + length, last)
                    crc = zlib.crc32(data[4 * (max(start, first) - first):4 * (end - first)])
                    parts.append(crc_before(crc, 4 * (start + length - end)))
                n = len(parts)
                yield pa.RecordBatch.from_arrays([
                    pa.array([block["shard"]] * n, pa.int32()), pa.array(block["doc_ids"], pa.int64()),
                    pa.array(block["doc_starts"], pa.int64()), pa.array(block["doc_lengths"], pa.int64()),
                    pa.array(parts, pa.int64()),
                ], schema=schema)

    docs = (
        stored.mapInArrow(pieces, "shard int, doc_id long, local_start long, n_tokens long, part long")
        .groupBy("shard", "local_start", "doc_id", "n_tokens").agg(F.bit_xor("part").alias("ids_crc32"))
    )
    # One row per shard, that is per task that wrote: few enough to number in one place.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("size")).select(
        "shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start")
    )
    return docs.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The ids themselves: one row per block, in the order of (shard, block), as array<long>."""
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path).select("shard", "block", "n_ids", "planes")

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                values = from_planes(b["planes"], b["n_ids"]).astype(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {"shard": pa.array([b["shard"]], pa.int32()), "block": pa.array([b["block"]], pa.int32()),
                     "ids": pa.array([values], pa.list_(pa.int64()))}
                )

    return stored.mapInArrow(ids, "shard int, block int, ids array<long>")
