"""Exports of the registry for other health systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facstar.functions.text import strip_ws
from facstar.plans.facilities import located
from facstar.plans.reports import facilities
from facstar.session import fresh_dir

# A FHIR R4 Location, as far as the registry can fill it.
LOCATION_SCHEMA = """
    resourceType string, identifier array<struct<use: string, value: string>>, name string, alias array<string>,
    status string, telecom array<struct<system: string, value: string>>,
    address struct<text: string, district: string, state: string>, position struct<longitude: double, latitude: double>
"""


def _text(c: str) -> Column:
    """A stripped text; one without a letter or digit is missing."""
    text = strip_ws(c)
    return F.when(text.rlike(r"[\p{L}\p{Nd}]"), text)


def _filled(*items: Column) -> Column:
    """The items that are not null, or null without any."""
    kept = F.array_compact(F.array(*items))
    return F.when(F.size(kept) > 0, kept)


def _coded(kind: str, **columns: str) -> Column:
    """{`kind`: code, value: text} of each column that has a text; `columns` maps columns to codes."""
    return _filled(*[
        F.when(_text(c).isNotNull(), F.struct(F.lit(code).alias(kind), _text(c).alias("value")))
        for c, code in columns.items()
    ])


def fhir_locations(facilities: DataFrame) -> DataFrame:
    """One FHIR Location for each row of `facilities` (cleaned records); whatever is missing is null."""
    status = F.lower(_text("operation_status"))
    address = {"text": "physical_location", "district": "lga", "state": "state"}
    return located(facilities, keep_others=True).select(
        F.lit("Location").alias("resourceType"),
        _coded("use", facility_code="official", registration_no="secondary").alias("identifier"),
        _text("facility_name").alias("name"),
        _filled(_text("alternate_name")).alias("alias"),
        F.when(status == "operational", "active").when(status == "suspended", "suspended")
        .when(status.isNotNull(), "inactive").alias("status"),
        _coded("system", phone_number="phone", alternate_number="phone", email_address="email", website="url").alias("telecom"),
        F.when(F.coalesce(*map(_text, address.values())).isNotNull(), F.struct(
            *[_text(c).alias(name) for name, c in address.items()]
        )).alias("address"),
        F.when(F.col("longitude").isNotNull(), F.struct("longitude", "latitude")).alias("position"),
    )


def fhir_location_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the current facilities as FHIR Locations, one JSON resource per line, and read them back.

    The files go to `output_dir` (which must not exist yet) or a new folder of this run. They hold no
    nulls and no empty arrays or objects, which FHIR forbids.
    """
    path = output_dir or fresh_dir(spark, "fhir")
    fhir_locations(facilities(spark, source_dir)).write.option("ignoreNullFields", True).json(path)
    return spark.read.schema(LOCATION_SCHEMA).json(path)
