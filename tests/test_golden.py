"""A four-record registry run through cleaning, flattening and keying, with known results.

The records are made up for the test; D is the all-null record a failed page leaves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from facstar.operators.cleaning import clean_records
from facstar.operators import star as star_module
from facstar.operators.normalize import count_day_services, distinct_day_services, flatten
from facstar.operators.star import RECORD_LEVEL, Star, fact_partitions, join_fact_to_institutions
from facstar.schema import RAW_COLUMNS, RAW_SCHEMA, SERVICE_COLUMNS

RECORDS = {
    "A": {"facility_code": "F1", "facility_name": "Alpha Clinic", "state_unique_id": "101",
          "postal_address": "PMB 1", "phone_number": "08031234567",
          "days_of_operation": "Monday, Tuesday", "medical_services": "['Cardiology', 'Scan']",
          "surgical_services": "['Scan']", "number_of_doctors": "2"},
    "B": {"facility_code": "F2", "facility_name": "Beta Post", "state_unique_id": "LAGOS",
          "postal_address": "+23401", "phone_number": "0701-111-2222", "number_of_doctors": "0"},
    "C": {"facility_code": "F3", "facility_name": "Gamma Centre", "state_unique_id": "12.7",
          "phone_number": "123", "days_of_operation": "Monday,", "dental_services": "['Scaling']",
          "number_of_doctors": "1"},
    "D": {},
}


def raw_frame(spark):
    rows = []
    for name, rec in RECORDS.items():
        row = []
        for c in RAW_COLUMNS:
            default = "[]" if (c in SERVICE_COLUMNS and name != "D") else None
            row.append(rec.get(c, default))
        rows.append(tuple(row) + (dt.datetime(2025, 1, 6),))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_golden_star(spark):
    cleaned = clean_records(raw_frame(spark))
    assert flatten(cleaned).count() == 38
    star = Star(cleaned)
    try:
        keyed = star.keyed_flat()
        by_code = {
            r.facility_code: (r.institution_key, r.loc_key, r.contacts_key, r.CS_key)
            for r in keyed.select("facility_code", "institution_key", "loc_key", "contacts_key", "CS_key").distinct().collect()
        }
        assert by_code == {"F1": (2, 3, 3, 1), "F2": (3, 1, 2, 1), "F3": (4, 2, 4, 1), None: (1, 1, 1, 1)}
        assert star.doctors().count() == 26
        assert star.fact().count() == 12
        days = [tuple(r) for r in star.dimension_table(star_dim("DO_key")).collect()]
        assert days == [(1, None), (2, "Monday"), (3, "Tuesday")]
        services = sorted(tuple(r) for r in star.dimension_table(star_dim("SS_key")).collect())
        assert services == [(1, None, "Dental"), (2, "Cardiology", "Medical"),
                            (3, "Scaling", "Dental"), (4, "Scan", "Medical")]
        fact = star.fact()
        inst = star.dimension_table(star_dim("institution_key"))
        report = (inst.join(fact.where(F.col("number_of_doctors") > 0).select("institution_key"),
                            "institution_key", "left_semi")
                  .select("institution_key", "facility_name").orderBy("institution_key").collect())
        assert [tuple(r) for r in report] == [(2, "Alpha Clinic"), (4, "Gamma Centre")]
        # fact rows come back sorted by institution key
        keys = [r.institution_key for r in fact.collect()]
        assert keys == sorted(keys)
    finally:
        star.release()


def star_dim(key):
    from facstar.schema import DIMENSIONS

    return next(d for d in DIMENSIONS if d.key == key)


def test_narrow_key_path_matches_broadcast_path(spark):
    from facstar.session import checkpoint

    cleaned = checkpoint(clean_records(raw_frame(spark)).withColumn("record_id", F.monotonically_increasing_id()))
    wide = Star(cleaned)
    narrow = Star(cleaned, broadcast_limit=0)  # every dimension joined by shuffle
    try:
        a, b = wide.keyed_flat(), narrow.keyed_flat()
        assert a.count() == 38
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
        assert "record_id" not in a.columns
    finally:
        wide.release()
        narrow.release()


def test_dimensions_looked_up_by_one_task_are_small_together(spark):
    from facstar.session import checkpoint

    cleaned = checkpoint(clean_records(raw_frame(spark)).withColumn("record_id", F.monotonically_increasing_id()))
    wide = Star(cleaned)
    sizes = {d.key: wide.keyed(d).size for d in RECORD_LEVEL}
    # Each dimension is within the limit, but not all of them together.
    tight = Star(cleaned, broadcast_limit=max(sizes.values()))
    try:
        assert sum(sizes[d.key] for d in tight.lookups()[0]) <= tight.broadcast_limit < sum(sizes.values())
        a, b = wide.keyed_flat(), tight.keyed_flat()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        wide.release()
        tight.release()


def test_fact_partitions_grow_with_its_rows(spark, monkeypatch):
    assert [fact_partitions(n, 4) for n in (0, 2**16, 2**18, 2**21, 2**24 + 1)] == [1, 1, 4, 4, 33]
    monkeypatch.setattr(star_module, "FACT_ROWS_PER_TASK", 2)
    cleaned = clean_records(raw_frame(spark))
    assert count_day_services(cleaned) == distinct_day_services(cleaned, []).count() == 12
    star = Star(cleaned)
    try:
        fact = star.fact()
        assert (fact.rdd.getNumPartitions(), fact.count()) == (6, 12)
    finally:
        star.release()


def test_fact_shuffles_records_before_their_services_are_exploded(spark, monkeypatch):
    monkeypatch.setattr(star_module, "FACT_ROWS_PER_TASK", 2)
    few_names = Star(clean_records(raw_frame(spark)))
    many_names = Star(clean_records(raw_frame(spark)), broadcast_limit=0)
    try:
        a, b = few_names.fact(), many_names.fact()
        plan = a._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
        shuffles = [x for x in plan.splitlines() if " Exchange " in x]
        assert len(shuffles) == 1 and "rangepartitioning(institution_key" in shuffles[0] and "SS_key" not in shuffles[0]
        rows = [tuple(r) for r in a.collect()]
        assert len(rows) == 12 and sorted(rows, key=str) == sorted((tuple(r) for r in b.collect()), key=str)
        for keys in ([r[0] for r in rows], [r.institution_key for r in b.collect()]):
            assert keys == sorted(keys)
    finally:
        few_names.release()
        many_names.release()


def test_fact_is_joined_without_sorting_it(spark):
    star = Star(clean_records(raw_frame(spark)))
    try:
        joined = join_fact_to_institutions(star.fact(), star.institution.df, broadcast_limit=0)
        names = {(r.institution_key, r.facility_name) for r in joined.collect()}
        assert names == {(1, None), (2, "Alpha Clinic"), (3, "Beta Post"), (4, "Gamma Centre")}
        assert "SortMergeJoin" not in joined._jdf.queryExecution().toString()
    finally:
        star.release()
