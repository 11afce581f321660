"""Warehouse jobs: load raw records into the star, and read the stored star back.

Query functions take `(spark, source_dir)`, where `source_dir` holds the registry's Parquet
tables, and return a DataFrame. Jobs that store tables write under the session's shared
checkpoint folder unless a `warehouse_dir` is given.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facstar.operators.cleaning import clean_records
from facstar.operators.keys import dense_keys
from facstar.operators.model import (
    conform,
    dense_key_ranges,
    model_columns,
    null_key_counts,
    orphan_counts,
    register_views,
)
from facstar.operators.normalize import flatten
from facstar.operators.star import RECORD_ID, Star, join_fact_to_institutions
from facstar.schema import (
    COMMON_SERVICES,
    CONTACTS,
    DIMENSIONS,
    DOCTORS_TABLE,
    FACT_TABLE,
    INSTITUTION,
    LOCATION,
    MEASURE_COLUMNS,
    MODEL_TABLES,
    OPERATIONAL_DAY,
    RAW_SCHEMA,
    SPECIALIZED_SERVICES,
    STORED_TABLES,
)
from facstar.session import checkpoint, spread, work_dir
from facstar.sources.tables import RECORDS, table_path
from facstar.sources.warehouse import WarehouseStore, file_fingerprint

COUNTS_SCHEMA = "table_name string, row_count bigint"
# Typed records of a load, kept beside its star tables.
CLEANED_TABLE = "cleanedRecords"


def read_raw_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw records read with an explicit all-text schema (plus the run stamp)."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(source_dir, RECORDS))


def default_warehouse_dir(spark: SparkSession, source_dir: str) -> str:
    address = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    digest = hashlib.sha1(address.encode()).hexdigest()[:12]
    return work_dir(spark, "warehouse", digest)


class LoadCheckError(RuntimeError):
    pass


def load_star(
    spark: SparkSession, cleaned: DataFrame, warehouse_dir: str, source: str = "",
    beside: Callable[[dict[str, int]], dict[str, DataFrame]] | None = None,
) -> tuple[str, dict[str, int]]:
    """Store the eight tables of one load, check them, and publish them together.

    `beside` gives further tables to publish with them, from the stored row counts.

    The cleaned records are stored first, inside the load, with a record id, so the six
    dimensions and the keyed rows read them back with column pruning instead of re-cleaning
    the raw text, and large dimensions can be matched on narrow projections.
    """
    store = WarehouseStore(spark, warehouse_dir)
    load_id = store.new_load_id()
    cleaned = cleaned.drop(RECORD_ID).withColumn(RECORD_ID, F.monotonically_increasing_id())
    store.write(load_id, CLEANED_TABLE, cleaned)
    star = Star(store.read_uncommitted(load_id, CLEANED_TABLE))
    try:
        star.prepare()
        star.keyed_records.count()
        with ThreadPoolExecutor(max_workers=len(STORED_TABLES)) as pool:
            list(pool.map(lambda t: store.write(load_id, t, star.table(t)), STORED_TABLES))
    finally:
        star.release()
    stored = {t: store.read_uncommitted(load_id, t) for t in STORED_TABLES}
    counts = verify_load(stored)
    for table, rows in (beside(counts) if beside else {}).items():
        store.write(load_id, table, rows)
    store.commit(load_id, counts, source)
    return load_id, counts


def verify_load(stored: dict[str, DataFrame]) -> dict[str, int]:
    """Refuse to publish a load whose keys break the model; return the stored row counts.

    Every dimension's keys must be exactly 1..n (which rules out null, repeated and missing
    keys), and every fact key must be non-null and within its dimension's range. The same
    checks yield the dimensions' row counts; the fact and the extract are counted from their
    Parquet metadata.
    """
    dims = {d.key: stored[d.table] for d in DIMENSIONS}
    ranges = dense_key_ranges(dims)
    broken = sorted(k for k, n in ranges.items() if n is None)
    if broken:
        raise LoadCheckError(f"dimension keys are not 1..n without gaps or repeats: {broken}")
    bad = [r for r in orphan_counts(stored[FACT_TABLE], dims, ranges).collect() if r["orphans"]]
    if bad:
        raise LoadCheckError(f"fact rows with missing or null keys: {bad}")
    counts = {d.table: ranges[d.key] for d in DIMENSIONS}
    counts[FACT_TABLE] = stored[FACT_TABLE].count()
    counts[DOCTORS_TABLE] = stored[DOCTORS_TABLE].count()
    return counts


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(t, int(counts[t])) for t in STORED_TABLES], COUNTS_SCHEMA)


def registry_warehouse_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean, flatten and key every raw record; store the star and the doctors extract.

    Returns one row per stored table with its stored row count.
    """
    raw = read_raw_text(spark, source_dir)
    root = warehouse_dir or default_warehouse_dir(spark, source_dir)
    source = file_fingerprint(spark, table_path(source_dir, RECORDS))
    _, counts = load_star(spark, clean_records(spread(raw)), root, source)
    return counts_frame(spark, counts)


def ensure_loaded(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> WarehouseStore:
    """The store holding a load of `source_dir`; loads only if the current one is stale."""
    raw = read_raw_text(spark, source_dir)
    root = warehouse_dir or default_warehouse_dir(spark, source_dir)
    store = WarehouseStore(spark, root)
    current = store.current()
    source = file_fingerprint(spark, table_path(source_dir, RECORDS))
    # A refresh adds its batches after the source that was loaded first, and keeps it.
    if current is None or source not in current.source.split(";"):
        load_star(spark, clean_records(spread(raw)), root, source)
    return store


def stored_tables(store: WarehouseStore) -> dict[str, DataFrame]:
    load_id = store.current().load_id
    return {t: store.read(t, load_id) for t in STORED_TABLES}


def model_tables(store: WarehouseStore) -> dict[str, DataFrame]:
    return conform({t: df for t, df in stored_tables(store).items()})


# -- queries over the stored warehouse -------------------------------------------------

def warehouse_table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the seven stored tables, register them under their model names, count them."""
    tables = model_tables(ensure_loaded(spark, source_dir))
    register_views(tables)
    parts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count",
                F.lit(len(columns)).alias("n_columns"))
        for _, name, columns in MODEL_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def doctor_facilities_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each facility with a doctor, by key and name, read from the stored warehouse.

    The key is unique in the dimension, so each facility is emitted once. Staffed keys are made
    distinct where the fact is read, so that only one row per facility is shuffled and sorted.
    """
    tables = model_tables(ensure_loaded(spark, source_dir))
    staffed = tables["fact_personnel"].where(F.col("Number_of_Doctors") > 0).select("Facility_Key").distinct()
    return (
        tables["dim_institutions"].select("Facility_Key", "Facility_Name")
        .join(staffed, "Facility_Key", "left_semi")
        .orderBy("Facility_Key")
    )


def conform_to_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model names and types of the seven stored tables, one row per column."""
    return model_columns(spark, model_tables(ensure_loaded(spark, source_dir)))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan fact rows per foreign key of the stored star (all 0 for a correct load)."""
    tables = stored_tables(ensure_loaded(spark, source_dir))
    return orphan_counts(tables[FACT_TABLE], {d.key: tables[d.table] for d in DIMENSIONS})


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null cells in the twelve NOT NULL key columns of the stored star."""
    return null_key_counts(stored_tables(ensure_loaded(spark, source_dir)))


# -- the star computed in memory --------------------------------------------------------

def cleaned_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed records, one per raw record, before any explode."""
    return clean_records(spread(read_raw_text(spark, source_dir)))


def _cleaned_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned records with a record id, checkpointed, for jobs that read them several times."""
    cleaned = cleaned_records(spark, source_dir).withColumn(RECORD_ID, F.monotonically_increasing_id())
    return checkpoint(cleaned)


def first_normal_form_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per record, operating day, service category and service name."""
    return flatten(cleaned_records(spark, source_dir))


def dense_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct location tuples numbered 1..n in ascending order, nulls first."""
    kt = dense_keys(cleaned_records(spark, source_dir), LOCATION.natural_key, LOCATION.key)
    return kt.df


def _star(spark: SparkSession, source_dir: str) -> Star:
    return Star(_cleaned_once(spark, source_dir))


def assign_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every flat row with its six dimension keys."""
    return _star(spark, source_dir).keyed_flat()


def doctor_row_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed flat rows with a positive doctor count (keys assigned before the filter).

    This is the doctors extract of the current load.
    """
    return stored_tables(ensure_loaded(spark, source_dir))[DOCTORS_TABLE]


def fact_personnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staffing fact of the current load (loaded first if the records changed)."""
    return stored_tables(ensure_loaded(spark, source_dir))[FACT_TABLE]


def _dimension(dim):
    def query(spark: SparkSession, source_dir: str) -> DataFrame:
        return stored_tables(ensure_loaded(spark, source_dir))[dim.table]

    query.__name__ = dim.table
    query.__doc__ = (
        f"The {dim.table} dimension of the current load: one row per key with the tuple it "
        "stands for."
    )
    return query


dim_institutions = _dimension(INSTITUTION)
dim_location = _dimension(LOCATION)
dim_contacts = _dimension(CONTACTS)
dim_operational_day = _dimension(OPERATIONAL_DAY)
dim_common_services = _dimension(COMMON_SERVICES)
dim_specialized_services = _dimension(SPECIALIZED_SERVICES)


def fact_dimension_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with the facility name and code of their institution key."""
    tables = stored_tables(ensure_loaded(spark, source_dir))
    return join_fact_to_institutions(tables[FACT_TABLE], tables[INSTITUTION.table])


def facility_grain_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact collapsed to one row per institution: largest count of each measure."""
    fact = fact_personnel(spark, source_dir)
    return fact.groupBy(INSTITUTION.key).agg(
        *[F.max(c).alias(c) for c in MEASURE_COLUMNS], F.count(F.lit(1)).alias("fact_rows")
    )


def doctors_parquet_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The doctors extract, stored by the load as one unpartitioned Parquet dataset, read back."""
    return doctor_row_filter(spark, source_dir)

