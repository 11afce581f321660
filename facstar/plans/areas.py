"""Areas of records, and areas that need a facility most."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facstar.functions.text import fold_collapsed
from facstar.operators.areas import EARTH_RADIUS_KM
from facstar.operators.spatial import nearest_in_group
from facstar.operators.spelling import nearest_areas
from facstar.plans.facilities import staffed_facilities
from facstar.plans.records import raw_records
from facstar.schema import RUN_COLUMN
from facstar.session import bounded_broadcast, checkpoint
from facstar.sources.tables import read_gazetteer

# Way to a doctor where there is none: halfway around the earth.
NO_DOCTOR_KM = 20_015.0
# Most areas whose distances to each other are compared in memory (8 bytes a pair).
MAX_AREAS = 10_000


def misspelt_area_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record with the gazetteer area it means, even if its state or area is misspelt.

    A record matches the area nearest in spelling, at most two edits away; it matches none if two areas
    are equally near, or if its state or area is null.
    """
    records = raw_records(spark, source_dir).select("facility_code", RUN_COLUMN, "state", "lga")
    areas = bounded_broadcast(checkpoint(nearest_areas(records, read_gazetteer(spark, source_dir))))
    same = (fold_collapsed("state") == F.col("state_key")) & (fold_collapsed("lga") == F.col("lga_key"))
    return records.join(areas, same, "left").select(
        *records.columns, F.col("lga_id").cast("bigint").alias("lga_id"), "matched_state", "matched_lga", "edits"
    )


def choose_sites(people: np.ndarray, way: np.ndarray, km: np.ndarray, sites: int) -> tuple[list[int], np.ndarray]:
    """The places where new facilities save most, and what each of them saves beside the others.

    `people` live at each place, `way` km from a facility, and `km` holds the distances between places.
    Places are taken one by one, each the best addition; then single places are exchanged as long as
    that saves more, so no exchange of one place is left that would.
    """
    def costs(base: np.ndarray) -> np.ndarray:
        """Person-kilometres left after adding each place."""
        return people @ np.minimum(base[:, None], km)

    def ways(chosen: list[int]) -> np.ndarray:
        return np.minimum(way, km[:, chosen].min(axis=1)) if chosen else way

    chosen: list[int] = []
    for _ in range(min(sites, len(people))):
        left = costs(ways(chosen))
        left[chosen] = np.inf
        chosen.append(int(np.argmin(left)))
    improved = len(chosen) < len(people)
    while improved:
        improved = False
        for place in list(chosen):
            others = [c for c in chosen if c != place]
            left = costs(ways(others))
            left[others] = np.inf
            best = int(np.argmin(left))
            if left[best] < left[place] * (1 - 1e-12):
                chosen, improved = [*others, best], True
    total = people @ ways(chosen) if chosen else 0.0
    return chosen, np.array([people @ ways([c for c in chosen if c != place]) - total for place in chosen])


def new_facility_sites(spark: SparkSession, source_dir: str, sites: int = 20) -> DataFrame:
    """Areas where a new facility with a doctor would shorten people's ways most, and by how much.

    People live at the centre of their area and go to the nearest facility with a doctor. The facilities
    are searched by Spark; what remains is one distance for each area of the gazetteer, a reference list
    of at most `MAX_AREAS` areas.
    """
    areas = read_gazetteer(spark, source_dir).dropDuplicates(["lga_id"]).select(
        F.col("lga_id").cast("bigint").alias("id"), F.lit(0).alias("grp"),
        F.col("centroid_lon").alias("lon"), F.col("centroid_lat").alias("lat"), "population_est",
    )
    staffed = staffed_facilities(spark, source_dir).select(
        F.col("facility_code").alias("id"), F.lit(0).alias("grp"), F.col("longitude").alias("lon"), F.col("latitude").alias("lat")
    )
    ways = nearest_in_group(areas.drop("population_est"), staffed).select("id", F.coalesce("km", F.lit(NO_DOCTOR_KM)).alias("km"))
    rows = areas.join(ways, "id").orderBy("id").limit(MAX_AREAS + 1).collect()
    if len(rows) > MAX_AREAS:
        raise ValueError(f"the gazetteer has more than {MAX_AREAS} areas")
    lon, lat = (np.radians([r[c] for r in rows]) for c in ("lon", "lat"))
    half = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    km = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(half, 1)))
    people, way = (np.array([r[c] for r in rows], dtype=float) for c in ("population_est", "km"))
    chosen, saved = choose_sites(people, way, km, sites)
    return spark.createDataFrame(
        [(rows[i].id, float(s)) for i, s in zip(chosen, saved)], "lga_id bigint, saved_person_km double"
    )
