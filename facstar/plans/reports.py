"""Reporting jobs over the raw records and the current per-facility snapshot.

"Facilities" below are the rows of `latest_facility_snapshot`: one row per facility code, its
most recent scrape, cleaned and typed like every record. Each function takes
`(spark, source_dir)` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facstar.functions.clean import lenient_int, parse_decimal
from facstar.functions.text import fold_collapsed, is_blank
from facstar.operators.areas import (
    haversine_km,
    with_gazetteer_area,
    with_gazetteer_state,
)
from facstar.operators.cleaning import clean_records
from facstar.operators.snapshot import (
    changed_fields,
    drops_to_zero,
    latest_per_code,
    one_row_per_run,
    status_history,
)
from facstar.plans.records import raw_records
from facstar.schema import (
    RAW_COLUMNS,
    RUN_COLUMN,
    SENTINEL_VALUES,
    SERVICE_LABELS,
    STAFF_COLUMNS,
    WEEKDAYS,
)
from facstar.operators.validation import split_by_reasons, with_reasons
from facstar.session import bounded_broadcast, fresh_dir
from facstar.sources.tables import read_gazetteer

# Buckets a state's facilities are split into before a per-state top-k, so that one very
# large state is ranked by many tasks and only their local winners meet in one place.
TOP_K_SALT_BUCKETS = 64


def latest_facility_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each facility's most recently scraped raw record (ties: the smallest row)."""
    return latest_per_code(raw_records(spark, source_dir))


def facilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The snapshot, cleaned and typed, with its run stamp."""
    return clean_records(latest_facility_snapshot(spark, source_dir))


def _facilities_in_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_gazetteer_state(facilities(spark, source_dir), read_gazetteer(spark, source_dir))


def staff_totals_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Beds and staff per state, counting each facility once (its latest scrape)."""
    df = _facilities_in_states(spark, source_dir)
    sums = {
        "beds": "total_number_of_beds", "doctors": "number_of_doctors",
        "nurses": "number_of_nurses", "midwives": "number_of_midwifes",
    }
    return df.groupBy(F.col("gaz_state").alias("state")).agg(
        F.count(F.lit(1)).alias("facilities"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in sums.items()],
    )


def facility_counts_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facility counts by state, level and ownership, with every subtotal and a grand total."""
    df = _facilities_in_states(spark, source_dir).select(
        F.col("gaz_state").alias("state"), "facility_level", "ownership"
    )
    rolled = df.rollup("state", "facility_level", "ownership").agg(
        F.count(F.lit(1)).alias("facilities"),
        (F.grouping("state") + F.grouping("facility_level") + F.grouping("ownership"))
        .cast("int").alias("grouping_level"),
    )
    return rolled.select("state", "facility_level", "ownership", "grouping_level", "facilities")


def _top_k(df: DataFrame, group: str, order: list, k: int, rank_name: str) -> DataFrame:
    """Top `k` rows per `group` by `order`, ranked 1..k, safe against one huge group.

    Each group is first split into salt buckets and ranked inside them; only each bucket's
    top k rows reach the final ranking.
    """
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*df.columns), F.lit(TOP_K_SALT_BUCKETS)))
    local = salted.withColumn(
        "__r", F.row_number().over(Window.partitionBy(group, "__salt").orderBy(*order))
    ).where(F.col("__r") <= k).drop("__r", "__salt")
    ranked = local.withColumn(
        rank_name, F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int")
    )
    return ranked.where(F.col(rank_name) <= k)


def top_lgas_by_beds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five areas with most beds in each state (areas matched to the gazetteer)."""
    df = with_gazetteer_area(
        facilities(spark, source_dir), read_gazetteer(spark, source_dir), how="inner"
    )
    per_area = df.groupBy(F.col("gaz_state").alias("state"), F.col("gaz_lga").alias("lga")).agg(
        F.coalesce(F.sum("total_number_of_beds"), F.lit(0)).cast("bigint").alias("beds")
    )
    return _top_k(per_area, "state", [F.desc("beds"), F.asc("lga")], 5, "rank_in_state").select(
        "state", "lga", "beds", "rank_in_state"
    )


def service_availability_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facilities offering each service category, per state, with their share of the state."""
    df = _facilities_in_states(spark, source_dir)
    offers = [
        F.sum(F.exists(column, lambda x: x != F.lit("")).cast("int")).alias(f"__{i}")
        for i, (column, _) in enumerate(SERVICE_LABELS)
    ]
    per_state = df.groupBy(F.col("gaz_state").alias("state")).agg(
        F.count(F.lit(1)).alias("__total"), *offers
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(label).alias("service_type"), F.col(f"__{i}").alias("facilities"))
        for i, (_, label) in enumerate(SERVICE_LABELS)
    ])).alias("r")
    return per_state.select("state", "__total", rows).select(
        "state", "r.service_type", F.col("r.facilities").cast("bigint").alias("facilities"),
        (F.col("r.facilities") / F.col("__total")).alias("share"),
    )


def operating_day_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facilities open on each weekday, per state; items that are not weekdays are ignored."""
    df = _facilities_in_states(spark, source_dir)
    def is_day(day: str):
        return lambda x: F.lower(x) == F.lit(day.lower())

    opens = [
        F.sum(F.exists("days_of_operation", is_day(day)).cast("int")).alias(f"__{i}")
        for i, day in enumerate(WEEKDAYS)
    ]
    per_state = df.groupBy(F.col("gaz_state").alias("state")).agg(*opens)
    rows = F.explode(F.array(*[
        F.struct(F.lit(day).alias("weekday"), F.lit(i + 1).alias("day_no"),
                 F.col(f"__{i}").alias("facilities"))
        for i, day in enumerate(WEEKDAYS)
    ])).alias("r")
    return per_state.select("state", rows).select(
        "state", "r.weekday", "r.day_no", F.col("r.facilities").cast("bigint").alias("facilities")
    )


def staff_mix_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average doctors and nurses per facility level, and nurses per doctor."""
    df = facilities(spark, source_dir)
    both = F.col("number_of_doctors").isNotNull() & F.col("number_of_nurses").isNotNull()
    doctor_sum = F.sum(F.when(both, F.col("number_of_doctors")))
    nurse_sum = F.sum(F.when(both, F.col("number_of_nurses")))
    return df.groupBy("facility_level").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.avg("number_of_doctors").alias("avg_doctors"),
        F.avg("number_of_nurses").alias("avg_nurses"),
        F.when(doctor_sum != 0, nurse_sum / doctor_sum).alias("nurse_doctor_ratio"),
    )


def top_staffed_facilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten facilities with the most staff in each known state."""
    df = _facilities_in_states(spark, source_dir).where(F.col("gaz_state").isNotNull())
    total = sum((F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in STAFF_COLUMNS), F.lit(0))
    scored = df.select(
        F.col("gaz_state").alias("state"), "facility_code", "facility_name",
        total.cast("bigint").alias("total_staff"),
    )
    order = [F.desc("total_staff"), F.asc("facility_code")]
    return _top_k(scored, "state", order, 10, "rank_in_state").select(
        "state", "facility_code", "facility_name", "total_staff", "rank_in_state"
    )


def data_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw column: nulls, blanks, `[]` cells, junk placeholders and distinct values.

    Cells are unpivoted to (column, value) and counted per distinct pair with map-side
    partial aggregation, instead of one distinct count per column.
    """
    raw = raw_records(spark, source_dir)
    cells = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in RAW_COLUMNS
    ])).alias("cell")).select("cell.column_name", "cell.value")
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(is_blank(v), F.col("n"))), F.lit(0)).alias("blanks"),
        F.coalesce(F.sum(F.when(v == F.lit("[]"), F.col("n"))), F.lit(0)).alias("list_empty"),
        F.coalesce(F.sum(F.when(v.isin(SENTINEL_VALUES), F.col("n"))), F.lit(0)).alias("sentinels"),
        F.count(v).alias("distinct_values"),
    )
    return profile.select(*[F.col(c).cast("bigint").alias(c) if c != "column_name" else F.col(c)
                            for c in ["column_name", "rows", "nulls", "blanks", "list_empty",
                                      "sentinels", "distinct_values"]])


def gazetteer_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw records whose state or area is set, with how (state, lga) matches the gazetteer."""
    gaz = read_gazetteer(spark, source_dir)
    raw = raw_records(spark, source_dir).where(
        F.col("state").isNotNull() | F.col("lga").isNotNull()
    ).select("facility_code", RUN_COLUMN, "state", "lga")
    pairs = with_gazetteer_area(raw, gaz, collapse=True)
    states = bounded_broadcast(gaz.select(fold_collapsed("state").alias("__s")).distinct())
    lgas = bounded_broadcast(gaz.select(fold_collapsed("lga").alias("__l")).distinct())
    flagged = (
        pairs.join(states, fold_collapsed("state") == states["__s"], "left")
        .join(lgas, fold_collapsed("lga") == lgas["__l"], "left")
    )
    match = (
        F.when(F.col("gaz_lga").isNotNull(), "ok")
        .when(F.col("__l").isNotNull(), "lga_other_state")
        .when(F.col("__s").isNotNull(), "unknown_lga")
        .otherwise("unknown_state")
    )
    return flagged.select(
        "facility_code", RUN_COLUMN, "state", "lga", match.alias("match"),
        F.when(F.col("gaz_lga").isNotNull(), F.col("lga_id")).cast("int").alias("lga_id"),
    )


def coordinate_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each matched facility's coordinates parse and lie within 50 km of its area."""
    snap = latest_facility_snapshot(spark, source_dir)
    df = with_gazetteer_area(snap, read_gazetteer(spark, source_dir), collapse=True, how="inner")
    lon, lat = parse_decimal("longitude"), parse_decimal("latitude")
    df = df.select("facility_code", lon.alias("lon"), lat.alias("lat"), "centroid_lon", "centroid_lat")
    km = haversine_km(F.col("lon"), F.col("lat"), F.col("centroid_lon"), F.col("centroid_lat"))
    swapped = haversine_km(F.col("lat"), F.col("lon"), F.col("centroid_lon"), F.col("centroid_lat"))
    verdict = (
        F.when(F.col("lon").isNull() | F.col("lat").isNull(), "missing")
        .when((km > 50) & (swapped <= 50), "swapped")
        .when(km > 50, "far")
        .otherwise("ok")
    )
    return df.select("facility_code", "lon", "lat", km.alias("km_from_centroid"), verdict.alias("verdict"))


def duplicate_record_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per scrape run with repeats: rows, distinct rows, repeats and all-null rows."""
    raw = raw_records(spark, source_dir)
    per_row = raw.groupBy(*RAW_COLUMNS, RUN_COLUMN).agg(F.count(F.lit(1)).alias("__n")).select(
        RUN_COLUMN, "__n", F.least(*[F.col(c).isNull().cast("int") for c in RAW_COLUMNS]).alias("__blank")
    )
    per_run = per_row.groupBy(RUN_COLUMN).agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("__blank") == 1, F.col("__n"))), F.lit(0)).cast("bigint")
        .alias("all_null_rows"),
    )
    return per_run.select(
        RUN_COLUMN, "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeats"),
        "all_null_rows",
    ).where(F.col("repeats") > 0)


def conflicting_rescrapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facilities scraped as several distinct rows, with the fields that changed."""
    return changed_fields(raw_records(spark, source_dir))


def facility_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of each facility's operation, registration and license status."""
    per_run = one_row_per_run(raw_records(spark, source_dir))
    return status_history(per_run, ["operation_status", "registration_status", "license_status"])


def staffing_drop_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facilities whose doctor count fell to zero between consecutive scrapes."""
    per_run = one_row_per_run(raw_records(spark, source_dir)).select(
        "facility_code", RUN_COLUMN, lenient_int("number_of_doctors").alias("doctors")
    )
    return drops_to_zero(per_run, "doctors").select(
        "facility_code", "previous_at", F.col("previous_count").alias("previous_doctors"),
        F.col(RUN_COLUMN).alias("alert_at"), "doctors",
    )


# A facility counts once for each day it lists; counts below zero are unknown.
WEEKDAY_DOCTORS_SQL = """
WITH open_days AS (
  SELECT DISTINCT facility_code, state, number_of_doctors, nullif(day, '') AS day
  FROM {facilities} LATERAL VIEW OUTER explode(days_of_operation) AS day
)
SELECT state, day, count(*) AS facilities,
       coalesce(sum(number_of_doctors) FILTER (WHERE number_of_doctors > 0), 0) AS doctors
FROM open_days GROUP BY state, day
"""


def weekday_doctors_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open facilities and their doctors per state and weekday, each facility as last recorded.

    Facilities that name no day are counted under a null day.
    """
    return spark.sql(WEEKDAY_DOCTORS_SQL, facilities=facilities(spark, source_dir))


def facility_density_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facilities and beds per 0.1-degree cell of valid coordinates."""
    df = facilities(spark, source_dir)
    valid = (
        F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)
        & ~((F.col("longitude") == 0) & (F.col("latitude") == 0))
    )
    return df.where(valid).groupBy(
        F.floor(F.col("longitude") * 10).cast("int").alias("cell_lon"),
        F.floor(F.col("latitude") * 10).cast("int").alias("cell_lat"),
    ).agg(
        F.count(F.lit(1)).alias("facilities"),
        F.coalesce(F.sum("total_number_of_beds"), F.lit(0)).cast("bigint").alias("beds"),
    )


def scrape_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per scrape run: rows, failed pages, distinct codes and codes seen for the first time."""
    raw = raw_records(spark, source_dir)
    blank = F.least(*[F.col(c).isNull().cast("int") for c in RAW_COLUMNS]) == 1
    per_run = raw.groupBy(RUN_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(blank).alias("failed"),
        F.count_distinct("facility_code").alias("distinct_codes"),
    )
    first_runs = raw.where(F.col("facility_code").isNotNull()).groupBy("facility_code").agg(
        F.min(RUN_COLUMN).alias(RUN_COLUMN)
    ).groupBy(RUN_COLUMN).agg(F.count(F.lit(1)).alias("new_codes"))
    return per_run.join(first_runs, RUN_COLUMN, "left").select(
        RUN_COLUMN, F.col("rows").cast("bigint"), F.col("failed").cast("bigint"),
        F.col("distinct_codes").cast("bigint"),
        F.coalesce("new_codes", F.lit(0)).cast("bigint").alias("new_codes"),
    )


def approx_distinct_facilities_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct facility codes per state (HyperLogLog++, 1% relative error)."""
    raw = with_gazetteer_state(
        raw_records(spark, source_dir).select("facility_code", "state"),
        read_gazetteer(spark, source_dir),
    )
    return raw.groupBy(F.col("gaz_state").alias("state")).agg(
        F.approx_count_distinct("facility_code", rsd=0.01).cast("double").alias("approx_facilities")
    )


def approx_staff_quantiles_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of doctors and nurses per facility level."""
    df = facilities(spark, source_dir)
    qs = [0.5, 0.9, 0.99]
    agg = df.groupBy("facility_level").agg(
        F.percentile_approx("number_of_doctors", qs, 10000).alias("doctors"),
        F.percentile_approx("number_of_nurses", qs, 10000).alias("nurses"),
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("q")) for m in ("doctors", "nurses")
    ])).alias("r")
    return agg.select("facility_level", rows).select(
        "facility_level", "r.measure",
        *[F.col("r.q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def record_validation_quarantine(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check every raw record; store passing rows and, separately, failing rows with reasons.

    The two tables go into `output_dir` (which must not exist yet) or a new folder of this
    run. Returns one row per record with its reasons and whether it was quarantined.
    """
    root = output_dir or fresh_dir(spark, "validation")
    checked = with_reasons(raw_records(spark, source_dir), read_gazetteer(spark, source_dir))
    clean, bad = split_by_reasons(checked)
    clean.write.parquet(os.path.join(root, "clean"))
    bad.write.parquet(os.path.join(root, "quarantine"))
    stored_clean = spark.read.parquet(os.path.join(root, "clean")).select(
        "facility_code", RUN_COLUMN, F.array().cast("array<string>").alias("reasons"),
        F.lit(False).alias("quarantined"),
    )
    stored_bad = spark.read.parquet(os.path.join(root, "quarantine")).select(
        "facility_code", RUN_COLUMN, "reasons", "quarantined"
    )
    return stored_clean.unionByName(stored_bad)


def lga_facility_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facilities and beds per 100,000 people in every gazetteer area, including areas with none.

    Facilities are matched to areas as in the conformance check (trimmed, white space
    collapsed, case-folded state and area names); the per-person rates use the gazetteer's
    population estimate and are null when it is 0.
    """
    gaz = read_gazetteer(spark, source_dir)
    matched = with_gazetteer_area(facilities(spark, source_dir), gaz, collapse=True, how="inner")
    per_area = matched.groupBy("lga_id").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.coalesce(F.sum("total_number_of_beds"), F.lit(0)).cast("bigint").alias("beds"),
    )
    areas = gaz.select("lga_id", "state", "lga", "population_est")
    out = areas.join(per_area, "lga_id", "left").select(
        "lga_id", "state", "lga", "population_est",
        F.coalesce("facilities", F.lit(0)).cast("bigint").alias("facilities"),
        F.coalesce("beds", F.lit(0)).cast("bigint").alias("beds"),
    )
    def per_100k(c: str):
        return F.when(F.col("population_est") > 0, F.col(c) * 100000.0 / F.col("population_est"))

    return out.select(
        "*", per_100k("facilities").alias("facilities_per_100k"), per_100k("beds").alias("beds_per_100k")
    )
