"""First normal form: one row per record, operating day, service category and service name.

Outer explodes never drop a record: an empty day list keeps one row with a null day, and an
empty category keeps one row with a null service name. A record therefore yields
max(1, days) x sum over the six categories of max(1, names) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facstar.functions.text import null_if_empty
from facstar.operators.cleaning import with_service_map
from facstar.schema import DAYS_COLUMN, SCALAR_COLUMNS, SERVICE_COLUMNS


def explode_days(df: DataFrame, carry: Sequence[str], days: str = DAYS_COLUMN) -> DataFrame:
    """One row per day item; empty items give a null day."""
    carry = list(carry)
    exploded = df.select(*carry, F.explode_outer(days).alias("day"))
    return exploded.select(*carry, null_if_empty("day").alias("day"))


def explode_service_categories(df: DataFrame, carry: Sequence[str], services: str = "services") -> DataFrame:
    """One row per map entry, as (service_type, service_names)."""
    return df.select(*carry, F.explode_outer(services).alias("service_type", "service_names"))


def explode_service_names(df: DataFrame, carry: Sequence[str]) -> DataFrame:
    """One row per service name; an empty category keeps one row with a null name."""
    carry = list(carry)
    exploded = df.select(*carry, "service_type", F.explode_outer("service_names").alias("service_name"))
    return exploded.select(*carry, "service_type", null_if_empty("service_name").alias("service_name"))


def flatten(cleaned: DataFrame, carry: Sequence[str] = SCALAR_COLUMNS) -> DataFrame:
    """Cleaned records -> flat rows carrying `carry`, then day, service_type, service_name.

    The multi-valued columns and the map are dropped; string cells equal to '' become null.
    """
    carry = list(carry)
    with_map = with_service_map(cleaned).select(*carry, DAYS_COLUMN, "services")
    by_day = with_map.select(*carry, F.explode_outer(DAYS_COLUMN).alias("day"), "services")
    by_type = by_day.select(
        *carry, "day", F.explode_outer("services").alias("service_type", "service_names")
    )
    flat = by_type.select(
        *carry, "day", "service_type", F.explode_outer("service_names").alias("service_name")
    )
    return flat.select(
        *carry, null_if_empty("day").alias("day"), "service_type",
        null_if_empty("service_name").alias("service_name"),
    )


def _distinct_items(*columns: str) -> Column:
    """The distinct values of a record's multi-valued columns; an empty one holds a null."""
    def items(column: str) -> Column:
        return F.when(F.size(column) > 0, F.transform(column, null_if_empty)).otherwise(
            F.array(F.lit(None).cast("string"))
        )

    return F.array_distinct(F.flatten(F.array(*[items(c) for c in columns])))


def distinct_days(cleaned: DataFrame, carry: Sequence[str]) -> DataFrame:
    """The distinct (carry, day) of each record, with the record's distinct service names as `names`."""
    return cleaned.select(
        *carry, F.explode(_distinct_items(DAYS_COLUMN)).alias("day"),
        _distinct_items(*SERVICE_COLUMNS).alias("names"),
    )


def distinct_day_services(cleaned: DataFrame, carry: Sequence[str]) -> DataFrame:
    """The distinct (carry, day, service_name) of each record's flat rows.

    Repeated days and names, also names listed in several categories, are dropped inside the
    record, before they multiply each other.
    """
    return distinct_days(cleaned, carry).select(*carry, "day", F.explode("names").alias("service_name"))


def count_day_services(cleaned: DataFrame) -> int:
    """How many rows `distinct_day_services` has, counted without making them."""
    per_record = F.size(_distinct_items(DAYS_COLUMN)).cast("long") * F.size(_distinct_items(*SERVICE_COLUMNS))
    return cleaned.agg(F.sum(per_record)).first()[0] or 0


def service_pairs(cleaned: DataFrame) -> DataFrame:
    """(service_type, service_name) of every flat row, without the other columns."""
    return explode_service_names(
        explode_service_categories(with_service_map(cleaned).select("services"), []), []
    )


def day_values(cleaned: DataFrame) -> DataFrame:
    """The day of every flat row's record-day, without the other columns."""
    return explode_days(cleaned.select(DAYS_COLUMN), [])

