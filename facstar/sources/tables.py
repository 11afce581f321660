"""Readers for the registry's Parquet tables.

Each reader selects columns by name, so Spark prunes the scan to what a job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facstar.schema import RAW_COLUMNS, RUN_COLUMN

RECORDS = "facility_records"
PAGES = "facility_pages"
RECORD_PAGES = "record_pages"
GAZETTEER = "lga_gazetteer"

PAGE_COLUMNS = ["page_id", "url", "fetched_at", "http_status", "html"]
GAZETTEER_COLUMNS = [
    "lga_id", "state", "state_code", "lga", "ward_count", "centroid_lon", "centroid_lat",
    "population_est",
]


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw scraped records: the 56 text fields in page order, then the run stamp."""
    df = spark.read.parquet(table_path(source_dir, RECORDS))
    return df.select(*[F.col(c).cast("string") for c in RAW_COLUMNS], F.col(RUN_COLUMN))


def read_pages(spark: SparkSession, source_dir: str, table: str = PAGES) -> DataFrame:
    """Fetched detail pages."""
    return spark.read.parquet(table_path(source_dir, table)).select(*PAGE_COLUMNS)


def read_gazetteer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The list of states and local government areas."""
    return spark.read.parquet(table_path(source_dir, GAZETTEER)).select(*GAZETTEER_COLUMNS)
