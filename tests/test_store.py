"""Stored data: CSV round trips, all-or-nothing loads, and incremental refresh."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from facstar.plans.maintenance import SnapshotTable, load_records, refresh_warehouse, stored_table
from facstar.plans.warehouse import ensure_loaded, read_raw_text, registry_warehouse_load
from facstar.schema import RAW_COLUMNS, RAW_SCHEMA, STORED_TABLES
from facstar.sources.csv import read_csv, write_csv
from facstar.sources.warehouse import WarehouseStore


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_awkward_values(spark):
    awkward = ["a,b", 'say "hi"', "line1\nline2", "  padded  ", "", None, "0801", "['x', 'y']", "é – ü"]
    rows = []
    for i, v in enumerate(awkward):
        row = [None] * len(RAW_COLUMNS)
        row[0] = f"F{i}"
        row[3] = v
        row[19] = v
        rows.append(tuple(row) + (dt.datetime(2025, 1, 6, 1, 2, 3, 456789),))
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    path = os.path.join(scratch(), "csv")
    write_csv(df, path)
    back = read_csv(spark, path, RAW_SCHEMA)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_unfinished_load_is_never_current(spark, data_dir):
    root = scratch()
    raw = read_raw_text(spark, os.path.join(data_dir, "sf0.001"))
    load_records(spark, root, raw)
    store = WarehouseStore(spark, root)
    first = store.current()
    # A second load that writes tables but stops before its commit record.
    stopped = store.new_load_id()
    store.write(stopped, "factPersonnel", store.read("factPersonnel").limit(1))
    assert store.current().load_id == first.load_id
    assert store.read("factPersonnel").count() == first.row_counts["factPersonnel"]


def test_refresh_equals_full_load_and_is_idempotent(spark, data_dir):
    raw = read_raw_text(spark, os.path.join(data_dir, "sf0.001"))
    cutoff = F.lit(dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc))
    older, newer = raw.where(F.col("scraped_at") < cutoff), raw.where(F.col("scraped_at") >= cutoff)
    full_root, inc_root = scratch(), scratch()
    load_records(spark, full_root, raw)
    load_records(spark, inc_root, older)
    first = {r.table_name: r.row_count for r in refresh_warehouse(spark, inc_root, newer).collect()}
    again = {r.table_name: r.row_count for r in refresh_warehouse(spark, inc_root, newer).collect()}
    assert first == again
    for table in STORED_TABLES:
        a, b = stored_table(spark, full_root, table), stored_table(spark, inc_root, table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_snapshot_merge_ignores_older_rows(spark):
    def rec(code, when, name):
        row = [None] * len(RAW_COLUMNS)
        row[0], row[3] = code, name
        return tuple(row) + (when,)

    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    table = SnapshotTable(spark, scratch())
    table.merge(spark.createDataFrame([rec("A", t2, "new"), rec("B", t1, "b")], RAW_SCHEMA))
    merged = table.merge(spark.createDataFrame([rec("A", t1, "old"), rec("C", t1, "c"), rec(None, t2, "x")], RAW_SCHEMA))
    assert sorted((r.facility_code, r.facility_name) for r in merged.collect()) == [("A", "new"), ("B", "b"), ("C", "c")]


def test_csv_inference_is_an_explicit_option(spark):
    path = os.path.join(scratch(), "inferred")
    spark.createDataFrame([("08031234567", "3")], "phone string, n string").write.option("header", True).csv(path)
    typed = read_csv(spark, path, None)
    assert dict(typed.dtypes)["n"] == "int"


def test_two_loads_of_the_same_records_agree(spark, data_dir):
    raw = read_raw_text(spark, os.path.join(data_dir, "sf0.001"))
    first, second = scratch(), scratch()
    load_records(spark, first, raw.repartition(3))
    load_records(spark, second, raw.repartition(5))
    for table in STORED_TABLES:
        a, b = stored_table(spark, first, table), stored_table(spark, second, table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_queries_keep_what_a_refresh_added(spark, data_dir):
    source, root = os.path.join(data_dir, "sf0.001"), scratch()
    registry_warehouse_load(spark, source, root)
    raw = read_raw_text(spark, source)
    batch = raw.limit(40).withColumn("facility_code", F.concat("facility_code", F.lit("/new")))
    paths = [os.path.join(scratch(), "batch") for _ in range(2)]
    batch.write.parquet(paths[0])
    spark.read.parquet(paths[0]).write.parquet(paths[1])
    refresh_warehouse(spark, root, spark.read.parquet(paths[0]))
    refreshed = WarehouseStore(spark, root).current()
    # The same rows from another folder are the same batch, and a later query reloads nothing.
    refresh_warehouse(spark, root, spark.read.parquet(paths[1]))
    assert ensure_loaded(spark, source, root).current() == refreshed
