"""Session-level helpers: where to keep durable intermediate data and when to broadcast."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest measured size, in bytes, of a join side that is broadcast to every executor.
BROADCAST_BYTE_LIMIT = 256 * 2**20
# Inputs with fewer partitions than this may be dealt anew to use all cores.
SPREAD_PARTITIONS = 64
# Whole records that one task sorts, which takes some 200 MB.
RECORDS_PER_TASK = 2**17


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Checkpoints cut lineage so that a lost executor never forces a recomputation that could
    renumber keys. On a cluster the folder must be visible to every executor, so it is never
    invented there; a local session without one gets a fresh scratch folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="facstar-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for this library's own stored outputs, inside the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark).rstrip("/"), "facstar", *parts)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under `work_dir`, for outputs of one run."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def row_bytes(df: DataFrame) -> Column:
    """About how much memory a row takes: 16 bytes a value, and its text."""
    text = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, T.StringType)]
    return sum(text, F.lit(16 * len(df.columns)))


def maybe_broadcast(df: DataFrame, size: int, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast `df` only when its measured size is within `limit` bytes.

    Beyond the limit the join falls back to a shuffle join, where adaptive execution splits
    skewed partitions.
    """
    return F.broadcast(df) if size <= limit else df


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Measure a reference table and broadcast it if it is within `limit` bytes."""
    return maybe_broadcast(df, df.agg(F.sum(row_bytes(df))).first()[0] or 0, limit)


def spread(df: DataFrame) -> DataFrame:
    """Give a small input at least one partition per core, up to SPREAD_PARTITIONS.

    A few-megabyte file is read as one partition, which would run cleaning and the
    fan-out of the explodes in a single task. Inputs of that many partitions or more are returned
    unchanged on any cluster, so no large table is shuffled.
    """
    target = min(df.sparkSession.sparkContext.defaultParallelism, SPREAD_PARTITIONS)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def record_partitions(records: DataFrame) -> int:
    """Partitions for a shuffle of whole records: one for every core, and never too many records in one."""
    return max(records.sparkSession.sparkContext.defaultParallelism, -(-records.count() // RECORDS_PER_TASK))
