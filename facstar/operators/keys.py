"""Ordered, gap-free surrogate keys at any data size.

A dimension key is the dense rank of its natural-key tuple: 1 for the smallest tuple, no gaps,
nulls first and equal to each other, strings in binary order. `dense_rank()` over a window
without a partition would send every row to one task, so instead:

1. take the distinct tuples (partial aggregation before the shuffle);
2. range-partition them on the tuple and sort each partition, so partition i holds a
   contiguous run of the global order;
3. tag every row with its partition and its position inside the partition, and checkpoint,
   which freezes the sampled range bounds against recomputation;
4. count rows per partition (one small row per partition), turn the counts into offsets,
   and add each row's position to its partition's offset.

Only the per-partition counts reach the driver, and there are as many of them as partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facstar.session import BROADCAST_BYTE_LIMIT, checkpoint, maybe_broadcast, row_bytes

# monotonically_increasing_id() puts the partition index in the upper 31 bits and the row's
# position inside the partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


@dataclass
class KeyedTuples:
    """Distinct tuples with their key, their number, and their size in bytes (for join planning)."""

    df: DataFrame
    rows: int
    size: int


def ascending(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def dense_keys(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    num_partitions: int | None = None,
) -> KeyedTuples:
    """Number the distinct `columns` tuples of `df` 1..n in ascending order.

    The result has `key` first, then `columns`; it is range-partitioned and sorted within each
    partition, so reading its partitions in order gives ascending keys.
    """
    spark = df.sparkSession
    columns = list(columns)
    order = ascending(columns)
    tuples = df.select(*columns).distinct()
    if num_partitions:
        ranged = tuples.repartitionByRange(num_partitions, *order)
    else:
        ranged = tuples.repartitionByRange(*order)
    tagged = (
        ranged.sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK)))
    )
    tagged = checkpoint(tagged)
    counts = sorted(
        tuple(r) for r in tagged.groupBy("_part").agg(
            F.count(F.lit(1)), F.sum(row_bytes(tagged))
        ).collect()
    )
    offsets, total = [], 0
    for part, n, _ in counts:
        offsets.append((part, total))
        total += n
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    keyed = tagged.join(F.broadcast(offset_df), "_part").select(
        (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("int").alias(key), *columns
    )
    return KeyedTuples(keyed, total, sum(size for _, _, size in counts))


def attach_key(
    df: DataFrame,
    keyed: KeyedTuples,
    columns: Sequence[str],
    key: str,
    broadcast_limit: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Append `key` to every row of `df` by matching its tuple, nulls equal to nulls.

    A dimension of checked small size is broadcast; a larger one is joined by shuffle, where
    adaptive execution splits a hot tuple's partition.
    """
    columns = list(columns)
    renamed = keyed.df.select(
        F.col(key).alias(f"__{key}"), *[F.col(c).alias(f"__k_{c}") for c in columns]
    )
    right = maybe_broadcast(renamed, keyed.size, broadcast_limit)
    cond = reduce(
        lambda a, b: a & b, [df[c].eqNullSafe(right[f"__k_{c}"]) for c in columns]
    )
    joined = df.join(right, cond, "inner")
    return joined.select(*[df[c] for c in df.columns], F.col(f"__{key}").alias(key))
