"""Training sequences of several permitted lengths, filled with whole documents by best fit.

A document longer than the longest sequence is cut into full sequences and a remainder. The
remaining pieces are placed longest first, each into the open sequence with the least room that
holds it. If none does, a new sequence opens with the permitted length that costs least per token
it can expect to hold: the piece itself plus whatever shorter pieces are still to come. When all
pieces are placed, each sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from facstar.llm.batches import text_chunks
from facstar.llm.encoding import word_encoder

CAPACITIES = (1024, 2048, 4096, 8192)

# Pieces packed together. A task's memory depends on it, not on its share of the corpus; the few
# half-filled sequences that each group of pieces ends with don't matter at this size.
GROUP_PIECES = 100_000


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on one sequence: linear layers plus attention over its length."""
    return capacity * (1 + capacity / 32_768)


def pack(
    lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES,
    cost: Callable[[int], float] = sequence_cost,
) -> list[tuple[int, list[int]]]:
    """Pack pieces of 1 to max(capacities) tokens; gives (capacity, piece numbers) per sequence."""
    sizes = sorted(capacities)
    lengths = np.asarray(lengths, dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    # volume[r]: tokens in pieces of at most r tokens that are not placed yet.
    volume = np.cumsum(np.bincount(lengths, minlength=sizes[-1] + 1) * np.arange(sizes[-1] + 1))
    rooms: dict[int, list[int]] = {}  # room -> open sequences with exactly that room
    open_rooms = 0  # bit r is set if rooms[r] has a sequence
    contents: list[list[int]] = []
    used: list[int] = []
    placed = 0  # tokens of pieces of the current length that are already placed
    previous = -1
    for piece in order.tolist():
        length = int(lengths[piece])
        placed = placed if length == previous else 0
        previous = length
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            def unit_cost(capacity: int) -> float:
                rest = capacity - length
                to_come = int(volume[min(rest, length)]) - (placed + length if rest >= length else 0)
                return cost(capacity) / (length + min(rest, to_come))

            room = min((s for s in sizes if s >= length), key=unit_cost)
            number = len(contents)
            contents.append([])
            used.append(0)
        contents[number].append(piece)
        used[number] += length
        placed += length
        if room > length:
            rooms.setdefault(room - length, []).append(number)
            open_rooms |= 1 << room - length
    return [(next(s for s in sizes if s >= u), c) for u, c in zip(used, contents)]


PACKED_SCHEMA = (
    "sequence string, capacity int, n_tokens int, "
    "pieces array<struct<doc_id: long, start: long, n_tokens: int>>"
)


def pack_documents(
    docs: DataFrame, tokenizer_json: str, capacities: Sequence[int] = CAPACITIES,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Pack `docs` (doc_id, text) into sequences; one row per sequence.

    `sequence` is unique, `capacity` the permitted length chosen, `n_tokens` what is filled, and
    `pieces` lists each document piece with its first token's place in the document. One end token
    per document is counted, so null and empty texts take up one token each. Every row of `docs`
    is packed, also repeated ones and those with a null doc_id; other columns are ignored. Packing
    needs no shuffle: each task packs its own documents.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    capacities = sorted(capacities)
    longest = capacities[-1]
    piece_type = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int32())])
    schema = pa.schema([
        ("sequence", pa.string()), ("capacity", pa.int32()), ("n_tokens", pa.int32()),
        ("pieces", pa.list_(piece_type)),
    ])

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer.value)
        task, done = TaskContext.get().partitionId(), 0
        waiting: list[tuple[int | None, int, int]] = []

        def rows(packed: list[tuple[int, list[tuple]]]) -> pa.RecordBatch:
            nonlocal done
            out = [
                {"sequence": f"{task}-{done + i}", "capacity": capacity, "n_tokens": sum(p[2] for p in pieces),
                 "pieces": [dict(zip(("doc_id", "start", "n_tokens"), p)) for p in pieces]}
                for i, (capacity, pieces) in enumerate(packed)
            ]
            done += len(out)
            return pa.RecordBatch.from_pylist(out, schema=schema)

        def pack_waiting() -> pa.RecordBatch:
            packed = pack([p[2] for p in waiting], capacities)
            return rows([(capacity, [waiting[i] for i in pieces]) for capacity, pieces in packed])

        for batch, texts in text_chunks(batches):
            full = []
            for doc_id, length in zip(batch.column("doc_id").to_pylist(), (encoder.count(texts) + 1).tolist()):
                cut = length - length % longest
                full += [(longest, [(doc_id, start, longest)]) for start in range(0, cut, longest)]
                if cut < length:
                    waiting.append((doc_id, cut, length - cut))
            if full:
                yield rows(full)
            if len(waiting) >= group_pieces:
                yield pack_waiting()
                waiting.clear()
        if waiting:
            yield pack_waiting()

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(sequences, PACKED_SCHEMA)
