"""Structured Streaming jobs over folders of arriving Parquet files.

Every job keeps its progress in a checkpoint location, so a stopped job restarts where it left
off, and writes each micro-batch exactly once: Spark's file sink records the files of every
committed batch, and the current-state table is merged idempotently, so a batch replayed after
a failure neither adds rows twice nor needs anything deleted. `run_available` processes what
has arrived and stops.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from facstar.functions.text import fold
from facstar.functions.time import utc_date
from facstar.operators.html import extract_fields
from facstar.operators.validation import with_reasons
from facstar.plans.maintenance import SnapshotTable
from facstar.plans.pages import RECORD_RULES
from facstar.schema import RAW_SCHEMA, RUN_COLUMN
from facstar.session import bounded_broadcast
from facstar.sources.tables import PAGE_COLUMNS

PAGE_SCHEMA = "page_id bigint, url string, fetched_at timestamp, http_status int, html string"


def _arriving(spark: SparkSession, schema: T.StructType | str, folder: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def record_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw records arriving as Parquet files in `folder`, oldest file first.

    A batch takes all files that have arrived, or at most `files_per_batch`.
    """
    return _arriving(spark, RAW_SCHEMA, folder, files_per_batch)


def page_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return _arriving(spark, PAGE_SCHEMA, folder, files_per_batch).select(*PAGE_COLUMNS)


def run_available(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Process everything that has arrived, then stop the queries."""
    queries = queries if isinstance(queries, list) else [queries]
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def stream_page_extraction(
    spark: SparkSession, pages_folder: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Extract the 56-field record of each arriving page into a Parquet file sink."""
    records = extract_fields(page_stream(spark, pages_folder, files_per_batch), RECORD_RULES)
    return (records.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).outputMode("append").start())


def stream_latest_state(
    spark: SparkSession, records_folder: str, table_root: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Upsert arriving records into a per-facility current-state table.

    Each batch is merged by keeping, per code, the latest row of table and batch together, so
    a late row never replaces a newer one and a replayed batch changes nothing.
    """
    table = SnapshotTable(spark, table_root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    return (record_stream(spark, records_folder, files_per_batch).writeStream.foreachBatch(upsert)
            .option("checkpointLocation", checkpoint).start())


def stream_daily_counts(
    spark: SparkSession, records_folder: str, gazetteer: DataFrame, sink: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each arriving row's (UTC day, gazetteer state, code) to a Parquet file sink.

    Nothing is dropped for arriving late: the counts are taken when reading, over everything
    the sink holds, so distinct facilities are counted across batches.
    """
    states = bounded_broadcast(gazetteer.groupBy(fold("state").alias("__k")).agg(F.min("state").alias("__s")))
    stream = record_stream(spark, records_folder, files_per_batch)
    keyed = stream.join(states, fold(stream["state"]) == states["__k"], "left").select(
        utc_date(RUN_COLUMN).alias("day"), F.col("__s").alias("state"), "facility_code"
    )
    return (keyed.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).outputMode("append").start())


def read_daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Rows and distinct facilities per (day, state) over everything streamed so far."""
    return spark.read.parquet(sink).groupBy("day", "state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("facility_code").alias("facilities"),
    )


def stream_quarantine(
    spark: SparkSession, records_folder: str, gazetteer: DataFrame, clean_sink: str,
    quarantine_sink: str, checkpoint: str, files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Validate arriving records; passing rows go to one file sink, failing rows with their
    reasons to another. Each sink is its own query with its own progress, and Spark's file
    sink writes every batch exactly once."""
    checked = with_reasons(record_stream(spark, records_folder, files_per_batch), gazetteer)
    clean = checked.where(~F.col("quarantined")).drop("reasons", "quarantined")
    bad = checked.where(F.col("quarantined"))
    return [
        clean.writeStream.format("parquet").option("path", clean_sink)
        .option("checkpointLocation", os.path.join(checkpoint, "clean")).outputMode("append").start(),
        bad.writeStream.format("parquet").option("path", quarantine_sink)
        .option("checkpointLocation", os.path.join(checkpoint, "quarantine")).outputMode("append").start(),
    ]


def read_quarantine_outcome(spark: SparkSession, clean_sink: str, quarantine_sink: str) -> DataFrame:
    """Every streamed row once, with its reasons: passing rows have none."""
    clean = spark.read.schema(RAW_SCHEMA).parquet(clean_sink).select(
        "facility_code", RUN_COLUMN, F.array().cast("array<string>").alias("reasons"),
        F.lit(False).alias("quarantined"),
    )
    bad = spark.read.parquet(quarantine_sink).select(
        "facility_code", RUN_COLUMN, "reasons", "quarantined"
    )
    return clean.unionByName(bad)
