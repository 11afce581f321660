"""Merged facilities, doctors within reach and links to other lists, against plain searches."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from facstar.plans.facilities import doctor_access_by_area, doctors_within_reach, link_outside_list, master_facility_list
from facstar.schema import RAW_COLUMNS, RAW_SCHEMA


def record(code, day=6, **values):
    row = dict.fromkeys(RAW_COLUMNS) | {"facility_code": code, "state": "Lagos", "lga": "Ikeja"} | values
    return (*(row[c] for c in RAW_COLUMNS), dt.datetime(2025, 1, day))


def km(lon1, lat1, lon2, lat2):
    lon1, lat1, lon2, lat2 = map(math.radians, (lon1, lat1, lon2, lat2))
    a = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(a))


def test_codes_of_one_facility_are_merged_field_by_field(spark):
    """Made-up facilities: B and A stand 0.5 km apart, C half a kilometre further on, D far away."""
    name = "St Mary General Hospital Ikeja"
    here = {"facility_name": name, "longitude": "3.3"}
    rows = [
        record("B", 6, latitude="6.5", number_of_doctors="4", website="old", ward="Ward 2", **here),
        record("B", 7, latitude="6.5", number_of_doctors="-1", medical_services="[]", **here),
        record("A", 7, latitude="6.5045", website="new", ward="Ward 9", medical_services="['X-ray', 'Scan']", **here),
        record("A", 7, latitude="6.5045", website="new", ward="Ward 1", medical_services="['Scan']", **here),
        record("C", 5, latitude="6.509", alternate_name="Mary", website="older", **here),
        record("D", 8, latitude="6.6", **here), record("E", 8, facility_name=name), record(None, 9, **here),
    ]
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows + rows[:3], RAW_SCHEMA).write.parquet(os.path.join(source, "facility_records.parquet"))
    got = {r.master_code: r for r in master_facility_list(spark, source).collect()}
    assert {k: r.codes for k, r in got.items()} == {"A": ["A", "B", "C"], "D": ["D"], "E": ["E"]}
    a = got["A"]
    assert (a.number_of_doctors, a.website, a.ward, a.alternate_name, a.medical_services) == (4, "new", "Ward 1", "Mary", ["Scan"])
    assert a.latitude == 6.5 and a.dental_services is None and a.last_seen == dt.datetime(2025, 1, 7)


def test_every_code_is_in_one_facility(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    codes = master_facility_list(spark, source).select("master_code", F.explode("codes").alias("code"))
    known = spark.read.parquet(os.path.join(source, "facility_records.parquet")).select("facility_code").dropna().distinct()
    assert codes.count() == codes.select("code").distinct().count() == known.count()
    assert codes.where("code = master_code").count() == codes.select("master_code").distinct().count()


def test_doctors_are_shared_as_in_a_plain_search(spark):
    rng = random.Random(4)
    staffed = [(f"F{i}", rng.randrange(1, 9), rng.uniform(3, 4), rng.uniform(6, 7)) for i in range(300)] + [("far", 5, 40.0, 80.0)]
    areas = [(i, rng.randrange(1000, 9000), rng.uniform(3, 4), rng.uniform(6, 7)) for i in range(40)] + [(40, 10, -170.0, 89.9)]
    got = {r[0]: r[1:] for r in doctors_within_reach(
        spark.createDataFrame(staffed, "facility_code string, number_of_doctors int, longitude double, latitude double"),
        spark.createDataFrame(areas, "lga_id long, population_est long, centroid_lon double, centroid_lat double"),
    ).collect()}
    near = {f[0]: [a for a in areas if km(*f[2:], *a[2:]) <= 25] for f in staffed}
    for area in areas:
        own = [f for f in staffed if area in near[f[0]]]
        rate = sum(f[1] / sum(a[1] for a in near[f[0]]) for f in own)
        assert got[area[0]] == (len(own), pytest.approx(10_000 * rate))


def test_doctors_of_all_areas_add_up(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    areas = spark.read.parquet(os.path.join(source, "lga_gazetteer.parquet"))
    access = doctor_access_by_area(spark, source)
    assert access.count() == areas.count()
    total = access.join(areas, "lga_id").agg(F.sum(F.col("population_est") * F.col("doctors_per_10000") / 10_000)).first()[0]
    assert total > 100 and abs(total - round(total)) < 1e-6


def test_links_need_values_that_single_out_a_facility(spark):
    """Made-up facilities, of which two can't be told apart, and list entries with one wrong value."""
    place = {"longitude": "3.351", "latitude": "6.601"}
    registry = spark.createDataFrame([
        record("1", facility_name="Grace Clinic Ikeja", phone_number="0803-123-4567", **place),
        record("2", facility_name="Grace  clinic Yaba", phone_number="08031234567", lga="Yaba", **place),
        record("3", facility_name="Twin Clinic North", phone_number="0700", **place),
        record("4", facility_name="Twin Clinic South", phone_number="0700", **place),
        record("5", facility_name="Alone"),
    ], RAW_SCHEMA)
    rows = [
        ("a", "GRACE CLINIC", "LAGOS ", "ikeja", "08031234567", 3.35, 6.6), ("b", "GRACE CLINIC", "Lagos", "Yaba", "08031234567", 3.35, 6.6),
        ("c", "TWIN CLINIC", "Lagos", "Ikeja", "0700", 3.35, 6.6), ("d", "ALONE", "Lagos", "Ikeja", None, None, None),
        ("e", "GRACE CLINIC", "Lagos", "Ikeja", "0999", 3.35, 6.6), ("f", "NOWHERE", "Kano", "Dala", "1", 1.0, 1.0),
        ("g", None, None, None, None, None, None),
    ]
    listed = spark.createDataFrame(rows, "list_id string, name string, state string, lga string, phone string, longitude double, latitude double")
    got = dict(map(tuple, link_outside_list(listed, registry).collect()))
    assert got == {"a": "1", "b": "2", "c": None, "d": "5", "e": "1", "f": None, "g": None}
