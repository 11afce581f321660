"""Helpers for functions that Spark runs over Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# Characters of text handled at once inside a task. Bounds a task's memory whatever the number of
# rows in an Arrow batch; a single longer text is handled alone.
CHUNK_CHARS = 1 << 21


def text_chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_CHARS
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Split batches into runs of rows with at most `limit` characters; null texts become ''."""
    for batch in batches:
        texts = [t or "" for t in batch.column(column).to_pylist()]
        start = size = 0
        for i, text in enumerate(texts):
            if i > start and size + len(text) > limit:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(text)
        if len(texts) > start:
            yield batch.slice(start), texts[start:]
