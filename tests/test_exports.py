"""FHIR files hold what the registry knows, and nothing empty."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from facstar.plans.exports import fhir_location_export
from facstar.plans.reports import latest_facility_snapshot
from facstar.schema import RAW_COLUMNS, RAW_SCHEMA


def has_empty(value) -> bool:
    if isinstance(value, (dict, list)):
        items = value.values() if isinstance(value, dict) else value
        return not value or any(map(has_empty, items))
    return value is None


def test_resources_have_only_known_members(spark):
    """Made-up facilities, one with little more than a code."""
    def record(**values):
        return (*((dict.fromkeys(RAW_COLUMNS) | values)[c] for c in RAW_COLUMNS), dt.datetime(2025, 1, 6))

    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([
        record(facility_code="A/1", facility_name=" Grace\nClinic ", alternate_name="--", operation_status=" OPERATIONAL",
               phone_number="08031234567", website="n.example", lga="Ikeja", longitude="3.5", latitude="6.25"),
        record(facility_code="A/2", phone_number="", operation_status="Closed", longitude="0", latitude="0"),
        record(facility_name="No code"),
    ], RAW_SCHEMA).write.parquet(os.path.join(source, "facility_records.parquet"))
    out = os.path.join(source, "fhir")
    read_back = fhir_location_export(spark, source, out)
    resources = sorted((json.loads(r.value) for r in spark.read.text(out).collect()), key=lambda r: r["identifier"][0]["value"])
    assert resources == [
        {"resourceType": "Location", "identifier": [{"use": "official", "value": "A/1"}], "name": "Grace\nClinic",
         "status": "active", "telecom": [{"system": "phone", "value": "0803-123-4567"}, {"system": "url", "value": "n.example"}],
         "address": {"district": "Ikeja"}, "position": {"longitude": 3.5, "latitude": 6.25}},
        {"resourceType": "Location", "identifier": [{"use": "official", "value": "A/2"}], "status": "inactive"},
    ]
    assert {r.identifier[0].value: r.position and r.position.latitude for r in read_back.collect()} == {"A/1": 6.25, "A/2": None}


def test_every_facility_is_exported(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "fhir")
    count = fhir_location_export(spark, source, out).count()
    lines = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert len(lines) == count == latest_facility_snapshot(spark, source).count()
    assert not any(map(has_empty, lines))
