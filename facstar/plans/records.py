"""Record-level jobs: each cleaning step on its own, the cleaned records, and the explodes.

Every function takes `(spark, source_dir)` and returns one row per raw record (or per
exploded item), computed by projections only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facstar.functions.clean import format_phone, lenient_int, null_sentinels
from facstar.functions.lists import parse_multivalue
from facstar.functions.text import null_if_empty_list
from facstar.operators.cleaning import (
    clean_records,
    null_empty_lists,
    null_empty_strings,
    parse_multivalue_columns,
    with_service_map,
)
from facstar.operators.normalize import (
    explode_days,
    explode_service_categories,
    explode_service_names,
)
from facstar.schema import (
    DAYS_COLUMN,
    RUN_COLUMN,
    SENTINEL_VALUES,
    RAW_SCHEMA,
    SERVICE_COLUMNS,
)
from facstar.session import spread
from facstar.sources.tables import RECORDS, table_path


def raw_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw records with an explicit all-text schema, spread over the cluster's cores."""
    return spread(spark.read.schema(RAW_SCHEMA).parquet(table_path(source_dir, RECORDS)))


def phone_number_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each record's main phone number dashed as 4-3-rest (kept if it already has a dash)."""
    raw = raw_records(spark, source_dir)
    return raw.select(
        "facility_code", F.col("phone_number").alias("raw_phone"),
        format_phone("phone_number").alias("phone_number"),
    )


def sentinel_nulling(spark: SparkSession, source_dir: str) -> DataFrame:
    """The site's junk placeholders become null in the state id and postal address."""
    raw = raw_records(spark, source_dir)
    return raw.select(
        "facility_code",
        null_sentinels("state_unique_id", SENTINEL_VALUES).alias("state_unique_id"),
        null_sentinels("postal_address", SENTINEL_VALUES).alias("postal_address"),
    )


def empty_list_nulling(spark: SparkSession, source_dir: str) -> DataFrame:
    """The literal text `[]` becomes null in every text column."""
    return null_empty_lists(raw_records(spark, source_dir))


def empty_string_nulling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Empty strings become null in every text column."""
    return null_empty_strings(raw_records(spark, source_dir))


def state_id_lenient_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The state's facility number as a 32-bit int, fractional part dropped."""
    raw = raw_records(spark, source_dir)
    return raw.select(
        "facility_code", F.col("state_unique_id").alias("raw_state_id"),
        lenient_int(null_sentinels("state_unique_id", SENTINEL_VALUES)).alias("state_id"),
    )


def list_literal_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six service columns parsed to arrays of names (missing -> empty array)."""
    raw = raw_records(spark, source_dir)
    return raw.select(
        "facility_code",
        *[parse_multivalue(null_if_empty_list(c)).alias(c) for c in SERVICE_COLUMNS],
    )


def delimited_days_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Operating days split on commas into trimmed day names (missing -> empty array)."""
    raw = raw_records(spark, source_dir)
    return raw.select(
        "facility_code", parse_multivalue(null_if_empty_list(DAYS_COLUMN)).alias("days")
    )


def multivalue_default_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """All seven multi-valued columns as arrays; everything else passes through as text."""
    return parse_multivalue_columns(raw_records(spark, source_dir))


def records_cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw record cleaned and typed, before any explode."""
    return clean_records(raw_records(spark, source_dir))


def service_map_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six service arrays of each record as one map from category label to names."""
    parsed = parse_multivalue_columns(raw_records(spark, source_dir))
    return with_service_map(parsed).select("facility_code", RUN_COLUMN, "services")


def operating_day_explode(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per record and day item; a record with no day keeps one null-day row."""
    parsed = parse_multivalue_columns(raw_records(spark, source_dir), [DAYS_COLUMN])
    return explode_days(parsed, ["facility_code", RUN_COLUMN])


def service_category_explode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six rows per record, one per service category, with that category's names."""
    mapped = service_map_build(spark, source_dir)
    return explode_service_categories(mapped, ["facility_code", RUN_COLUMN])


def service_name_explode(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per record, category and name; an empty category keeps one null-name row."""
    by_type = service_category_explode(spark, source_dir)
    return explode_service_names(by_type, ["facility_code", RUN_COLUMN])
