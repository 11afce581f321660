"""Facilities as they are on the ground: one row for each, doctors within reach, and links to other lists."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facstar.functions.clean import parse_decimal
from facstar.functions.text import fold_collapsed
from facstar.operators.areas import EARTH_RADIUS_KM, haversine_km
from facstar.operators.cleaning import clean_records
from facstar.operators.graph import connected_components
from facstar.operators.spatial import unit_vector
from facstar.plans.matching import near_duplicate_facility_names
from facstar.plans.records import raw_records
from facstar.plans.reports import facilities
from facstar.schema import COUNT_COLUMNS, MULTI_VALUED_COLUMNS, RAW_COLUMNS, RUN_COLUMN
from facstar.session import bounded_broadcast, checkpoint, record_partitions
from facstar.sources.tables import read_gazetteer

# Two codes with nearly the same name are one facility up to this distance.
SAME_PLACE_KM = 1.0
# People reach a doctor up to this distance.
REACH_KM = 25.0


def located(df: DataFrame, keep_others: bool = False) -> DataFrame:
    """Rows with usable coordinates; with `keep_others` also the rest, with null coordinates."""
    usable = (
        F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)
        & ~((F.col("longitude") == 0) & (F.col("latitude") == 0))
    )
    if keep_others:
        return df.withColumns({c: F.when(usable, F.col(c)) for c in ("longitude", "latitude")})
    return df.where(usable)


def duplicate_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """(facility_code, master_code) of every code that shares its facility with another one."""
    places = located(facilities(spark, source_dir)).select("facility_code", "longitude", "latitude")
    a, b = (places.select(*[F.col(c).alias(f"{c}_{x}") for c in places.columns]) for x in "ab")
    pairs = near_duplicate_facility_names(spark, source_dir).select(
        F.col("code_a").alias("facility_code_a"), F.col("code_b").alias("facility_code_b")
    )
    km = haversine_km(*[F.col(c) for c in ("longitude_a", "latitude_a", "longitude_b", "latitude_b")])
    edges = checkpoint(pairs.join(a, "facility_code_a").join(b, "facility_code_b").where(km <= SAME_PLACE_KM).select(
        F.col("facility_code_a").alias("src"), F.col("facility_code_b").alias("dst")
    ))
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    return connected_components(nodes, edges).select(
        F.col("node").alias("facility_code"), F.col("component").alias("master_code")
    )


def master_facility_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per real facility: its codes, and each field's latest known value from any of them.

    Codes with nearly the same name at most a kilometre apart are one facility, and so is what such
    pairs connect. Nulls, empty lists and negative counts are unknown; between values of the same run
    the smallest counts. A field that was never known is null.
    """
    fields = [c for c in RAW_COLUMNS if c != "facility_code"]
    records = clean_records(raw_records(spark, source_dir).where("facility_code is not null"))

    def known(c: str) -> Column:
        value = F.col(c)
        return F.size(value) > 0 if c in MULTI_VALUED_COLUMNS else value >= 0 if c in COUNT_COLUMNS else value.isNotNull()

    age = (-F.unix_micros(RUN_COLUMN)).alias("age")
    # Spark sorts whole records to find the smallest of such values, so they are dealt out in parts of bounded size.
    partitions = record_partitions(records)
    # First within each code, so that only one row per code meets its master code.
    per_code = records.repartition(partitions, "facility_code").groupBy("facility_code").agg(
        *[F.min(F.when(known(c), F.struct(age, F.col(c).alias("value")))).alias(c) for c in fields],
        F.max(RUN_COLUMN).alias("last_seen"),
    )
    mastered = per_code.join(duplicate_codes(spark, source_dir), "facility_code", "left").withColumn(
        "master_code", F.coalesce("master_code", "facility_code")
    )
    merged = mastered.repartition(partitions, "master_code").groupBy("master_code").agg(
        F.array_sort(F.collect_set("facility_code")).alias("codes"), *[F.min(c).alias(c) for c in fields],
        F.max("last_seen").alias("last_seen"),
    )
    return merged.select("master_code", "codes", *[F.col(c)["value"].alias(c) for c in fields], "last_seen")


def doctors_within_reach(staffed: DataFrame, areas: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """Doctors per 10,000 people of each area, shared with all people whom their facility can serve.

    `staffed` has facility_code, number_of_doctors, longitude and latitude; `areas` a gazetteer's
    columns. A facility serves the areas whose centre is within `reach_km`, and each of its doctors is
    divided among all their people. Returns lga_id, facilities_near and doctors_per_10000 for every area.
    """
    # Places within reach of each other lie in the same or in neighbouring cells of a grid in space.
    size = 2 * math.sin(reach_km / EARTH_RADIUS_KM / 2) * (1 + 1e-9)

    def cell(lon: str, lat: str) -> list[Column]:
        return [F.floor(x / size) for x in unit_vector(F.col(lon), F.col(lat))]

    around = F.explode(F.array(*[F.array(*map(F.lit, o)) for o in itertools.product((-1, 0, 1), repeat=3)])).alias("o")
    cells = areas.select("lga_id", "population_est", "centroid_lon", "centroid_lat", around).select(
        "*", *[(x + F.col("o")[i]).alias(f"cell_{i}") for i, x in enumerate(cell("centroid_lon", "centroid_lat"))]
    ).drop("o")
    located = staffed.select("*", *[x.alias(f"cell_{i}") for i, x in enumerate(cell("longitude", "latitude"))])
    km = haversine_km(*[F.col(c) for c in ("longitude", "latitude", "centroid_lon", "centroid_lat")])
    served = located.join(bounded_broadcast(cells), [f"cell_{i}" for i in range(3)]).where(km <= reach_km).groupBy(
        "facility_code", "number_of_doctors"
    ).agg(F.sum("population_est").alias("people"), F.collect_list("lga_id").alias("lga_ids"))
    near = served.select(
        F.explode("lga_ids").alias("lga_id"), F.try_divide("number_of_doctors", "people").alias("rate")
    ).groupBy("lga_id").agg(F.count(F.lit(1)).alias("facilities_near"), F.sum("rate").alias("rate"))
    return areas.select("lga_id").join(near, "lga_id", "left").select(
        "lga_id", F.coalesce("facilities_near", F.lit(0)).cast("bigint").alias("facilities_near"),
        (10_000 * F.coalesce("rate", F.lit(0.0))).alias("doctors_per_10000"),
    )


def staffed_facilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current facilities with a doctor and usable coordinates."""
    return located(facilities(spark, source_dir)).where("number_of_doctors > 0")


def doctor_access_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many doctors the people of each area can reach, across area borders."""
    return doctors_within_reach(staffed_facilities(spark, source_dir), read_gazetteer(spark, source_dir))


# What a facility is recognised by, each as one comparable text.
EVIDENCE = ("name", "state", "lga", "phone", "place")
# Values that must be known where one of them disagrees.
LEAST_EVIDENCE = 3


def _evidence(name: Column, state: Column, lga: Column, phone: Column, lon: Column, lat: Column) -> list[Column]:
    place = F.concat_ws(" ", *[F.round(x, 2).try_cast("decimal(9,2)") for x in (lon, lat)])
    values = (*map(fold_collapsed, (name, state, lga)), F.regexp_replace(phone, "[^0-9]", ""), place)
    return [F.nullif(v, F.lit("")).alias(n) for n, v in zip(EVIDENCE, values)]


def _signatures() -> Column:
    """All values together, and all but one: (number of the one left out, digest)."""
    out = []
    for i in range(len(EVIDENCE) + 1):
        kept = [F.col(c) for k, c in enumerate(EVIDENCE) if k != i - 1]
        digest = F.sha2(F.to_json(F.struct(*kept), {"ignoreNullFields": "false"}), 256)
        enough = F.lit(True) if i == 0 else sum(c.isNotNull().cast("int") for c in kept) >= LEAST_EVIDENCE
        out.append(F.when(enough, F.struct(F.lit(i).alias("left_out"), digest.alias("digest"))))
    return F.explode(F.array_compact(F.array(*out))).alias("s")


def link_outside_list(listed: DataFrame, registry: DataFrame) -> DataFrame:
    """The registry code of each facility of another system's list, or null where none is certain.

    `listed` has list_id, name, state, lga, phone, longitude and latitude (in degrees); its names lack
    the last word of the registry's. `registry` holds raw records, one per code. Case and white space
    don't matter. A link needs all values to fit one facility only; failing that, all values but one,
    as long as every way of leaving one out that fits a single facility leads to the same.

    Only values that single out one facility are joined, so common names and shared phone numbers
    never meet as pairs.
    """
    words = F.split(F.trim(fold_collapsed("facility_name")), " ")
    short = F.when(F.size(words) > 1, F.array_join(F.slice(words, F.lit(1), F.size(words) - 1), " ")).otherwise(F.col("facility_name"))
    known = registry.select("facility_code", *_evidence(
        short, F.col("state"), F.col("lga"), F.col("phone_number"), parse_decimal("longitude"), parse_decimal("latitude")
    ))
    unique = known.select("facility_code", _signatures()).groupBy("s.left_out", "s.digest").agg(
        F.count(F.lit(1)).alias("codes"), F.min("facility_code").alias("code")
    ).where("codes = 1")
    outside = listed.select("list_id", *_evidence(*[F.col(c) for c in ("name", "state", "lga", "phone", "longitude", "latitude")]))
    found = outside.select("list_id", _signatures()).select("list_id", "s.*").join(unique, ["left_out", "digest"]).groupBy("list_id").agg(
        F.max(F.when(F.col("left_out") == 0, F.col("code"))).alias("whole"), F.min("code").alias("least"), F.max("code").alias("greatest")
    )
    code = F.coalesce("whole", F.when(F.col("least") == F.col("greatest"), F.col("least")))
    return listed.select("list_id").join(found, "list_id", "left").select("list_id", code.alias("facility_code"))
