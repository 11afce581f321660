"""Keeping stored data current: CSV exchange, batch union, incremental star refresh,
snapshot merge and key remapping between loads.

These jobs take DataFrames or folders chosen by the caller; they never delete anything they
did not write in the same run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facstar.operators.cleaning import clean_records
from facstar.operators.snapshot import latest_per_code
from facstar.operators.star import RECORD_ID
from facstar.plans.warehouse import (
    CLEANED_TABLE,
    counts_frame,
    load_star,
    read_raw_text,
)
from facstar.schema import INSTITUTION, RAW_COLUMNS, RAW_SCHEMA, RUN_COLUMN
from facstar.session import bounded_broadcast, fresh_dir
from facstar.sources.csv import read_csv, write_csv
from facstar.sources.warehouse import WarehouseStore, fingerprint


# -- CSV exchange --------------------------------------------------------------------------

def csv_write_records(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the raw records as one headed CSV dataset and return them read back.

    The dataset goes to `output_dir` (which must not exist yet) or a new folder of this run.
    """
    path = output_dir or fresh_dir(spark, "exchange")
    write_csv(read_raw_text(spark, source_dir), path)
    return read_csv(spark, path, RAW_SCHEMA)


def read_records_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw records from a headed CSV dataset, all fields as text, no type inference."""
    return read_csv(spark, path, RAW_SCHEMA)


# -- batches -------------------------------------------------------------------------------

def union_batches(batches: Mapping[str, DataFrame], label: str = "batch") -> DataFrame:
    """Append batches by column name, keeping every row, each tagged with its batch label."""
    frames = [df.withColumn(label, F.lit(name)) for name, df in batches.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def read_batches(spark: SparkSession, paths: Mapping[str, str], label: str = "batch") -> DataFrame:
    """Read stored Parquet batches (label -> folder) into one record set."""
    return union_batches(
        {name: spark.read.schema(RAW_SCHEMA).parquet(p) for name, p in paths.items()}, label
    )


# -- incremental star refresh --------------------------------------------------------------

def refresh_warehouse(spark: SparkSession, warehouse_dir: str, batch: DataFrame) -> DataFrame:
    """Add a batch of raw records to the current load; the result equals a full load of both.

    Dense keys shift when tuples are added, so every key is re-ranked; only the new batch is
    cleaned, because each load stores its cleaned records. The batch fingerprint is kept
    with the load, so applying the same batch again changes nothing. A refresh that stops
    part-way publishes nothing, and re-running it starts again from the last committed load.
    """
    store = WarehouseStore(spark, warehouse_dir)
    current = store.current()
    batch_id = fingerprint(batch)
    if current is not None and batch_id in current.source.split(";"):
        return counts_frame(spark, current.row_counts)
    fresh = clean_records(batch.select(*RAW_COLUMNS, RUN_COLUMN))
    if current is None:
        cleaned, lineage = fresh, batch_id
    else:
        stored = store.read(CLEANED_TABLE, current.load_id).drop(RECORD_ID)
        cleaned = stored.unionByName(fresh)
        lineage = f"{current.source};{batch_id}"
    _, counts = load_star(spark, cleaned, warehouse_dir, lineage)
    return counts_frame(spark, counts)


def load_records(spark: SparkSession, warehouse_dir: str, raw: DataFrame) -> DataFrame:
    """A full load of the given raw records into `warehouse_dir`."""
    _, counts = load_star(spark, clean_records(raw.select(*RAW_COLUMNS, RUN_COLUMN)), warehouse_dir,
                          fingerprint(raw))
    return counts_frame(spark, counts)


def stored_table(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    return WarehouseStore(spark, warehouse_dir).read(table)


# -- per-facility snapshot table -----------------------------------------------------------

class SnapshotTable:
    """A stored latest-row-per-facility table, replaced as a whole by each merge.

    Versions are written side by side and published by a commit record, like warehouse
    loads, so a reader never sees a half-written merge.
    """

    TABLE = "snapshot"

    def __init__(self, spark: SparkSession, root: str):
        self.store = WarehouseStore(spark, root)

    def read(self) -> DataFrame:
        return self.store.read(self.TABLE)

    def replace(self, rows: DataFrame) -> None:
        load_id = self.store.new_load_id()
        self.store.write(load_id, self.TABLE, rows)
        count = self.store.read_uncommitted(load_id, self.TABLE).count()
        self.store.commit(load_id, {self.TABLE: count})

    def merge(self, batch: DataFrame) -> DataFrame:
        """Upsert a batch: per code keep the latest row from either side; idempotent.

        Only codes present in the batch are decided again; stored rows of other codes are
        copied through an anti join (broadcast when the batch's code set is small enough),
        so the stored table is scanned once rather than re-aggregated.
        """
        incoming = batch.select(*RAW_COLUMNS, RUN_COLUMN).where(F.col("facility_code").isNotNull())
        if self.store.current() is None:
            self.replace(latest_per_code(incoming))
            return self.read()
        stored = self.read()
        codes = bounded_broadcast(incoming.select("facility_code").distinct())
        untouched = stored.join(codes, "facility_code", "left_anti")
        touched = latest_per_code(
            stored.join(codes, "facility_code", "left_semi").unionByName(incoming)
        )
        self.replace(untouched.unionByName(touched))
        return self.read()


# -- key remapping -------------------------------------------------------------------------

def key_remap(old_institutions: DataFrame, new_institutions: DataFrame) -> DataFrame:
    """Map each institution tuple's key in an earlier load to its key in a later load."""
    attrs = list(INSTITUTION.stored_columns)
    old = old_institutions.select(
        F.col(INSTITUTION.key).alias("old_key"), *[F.col(c).alias(f"__o_{c}") for c in attrs]
    )
    new = new_institutions.select(F.col(INSTITUTION.key).alias("new_key"), *attrs)
    cond = None
    for c in attrs:
        eq = new[c].eqNullSafe(old[f"__o_{c}"])
        cond = eq if cond is None else cond & eq
    joined = new.join(old, cond, "left")
    return joined.select(
        "facility_code", "facility_name", "old_key", "new_key",
        (F.col("old_key").isNull() | (F.col("old_key") != F.col("new_key"))).alias("changed"),
    )

