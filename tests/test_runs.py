"""Regular runs that stop or repeat, and comparisons of stored warehouses."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from facstar.plans.comparison import compare_warehouses
from facstar.plans.maintenance import load_records
from facstar.schema import RAW_COLUMNS, RAW_SCHEMA


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def record(code, **values):
    row = dict.fromkeys(RAW_COLUMNS) | {"facility_code": code, "facility_name": f"name {code}", "number_of_doctors": "1"} | values
    return (*(row[c] for c in RAW_COLUMNS), dt.datetime(2025, 1, 6))


def test_facilities_are_compared_by_content(spark):
    """Rows made up so that every code but the first changes in one way."""
    old, new = scratch(), scratch()
    same = record("same", days_of_operation="Monday, Tuesday", medical_services="['Scan']")
    load_records(spark, old, spark.createDataFrame([
        same, record("gone"), record("staff"), record("moved", ward="Ward 1"), record("day", days_of_operation="Monday"),
        record("blank", website="x"), record(None),
    ], RAW_SCHEMA))
    load_records(spark, new, spark.createDataFrame([
        record("a new one"), same, same, record("staff", number_of_doctors="2"), record("moved", ward="Ward 2"),
        record("day", days_of_operation="Monday, Friday"), record("blank"), record(None, ward="Ward 3"),
    ], RAW_SCHEMA))
    got = {r.facility_code: (r.change, r.changed_tables) for r in compare_warehouses(spark, old, new).collect()}
    assert got == {
        "same": ("same", []), "gone": ("removed", []), "a new one": ("added", []), "staff": ("changed", ["factPersonnel"]),
        "moved": ("changed", ["dimLocation"]), "day": ("changed", ["dimOperationalDay"]), "blank": ("changed", ["dimContacts"]),
    }
    assert {r.change for r in compare_warehouses(spark, new, new).collect()} == {"same"}
