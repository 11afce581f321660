"""Physical-plan checks: cleaning stays in the JVM, keys never go through one partition, and
scans read only what a job needs."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from facstar.operators.cleaning import clean_records
from facstar.operators.keys import dense_keys
from facstar.plans.warehouse import read_raw_text
from facstar.schema import LOCATION


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_python(spark, data_dir):
    plan = plan_text(clean_records(read_raw_text(spark, os.path.join(data_dir, "sf0.001"))))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert python_node not in plan


def test_keys_avoid_a_single_partition(spark, data_dir):
    cleaned = clean_records(read_raw_text(spark, os.path.join(data_dir, "sf0.001")))
    order = [F.col(c).asc_nulls_first() for c in LOCATION.natural_key]
    tuples = cleaned.select(*LOCATION.natural_key).distinct()
    # The plain window this replaces would gather every tuple in one partition.
    window_plan = plan_text(tuples.select(F.dense_rank().over(Window.orderBy(*order))))
    assert "SinglePartition" in window_plan
    keyed = dense_keys(cleaned, LOCATION.natural_key, LOCATION.key)
    assert "SinglePartition" not in plan_text(keyed.df)


def test_scan_is_pruned_and_filtered(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001", "facility_records.parquet")
    df = spark.read.parquet(path).where(F.col("state") == "x").select("facility_code")
    plan = plan_text(df)
    assert "ReadSchema: struct<facility_code:string,state:string>" in plan
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,x)]" in plan
