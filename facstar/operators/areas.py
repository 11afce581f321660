"""Matching typed-in state and area names against the gazetteer of local government areas.

The gazetteer is a fixed reference list (one row per area, a few hundred rows), so its lookups
are broadcast after their size is counted; records stream past them without a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facstar.functions.text import fold, fold_collapsed
from facstar.session import bounded_broadcast

EARTH_RADIUS_KM = 6371.0


def state_lookup(gazetteer: DataFrame, collapse: bool = False) -> DataFrame:
    """(state_key, gazetteer state spelling), one row per state."""
    key = fold_collapsed("state") if collapse else fold("state")
    return bounded_broadcast(
        gazetteer.groupBy(key.alias("__state_key")).agg(F.min("state").alias("__gaz_state"))
    )


def area_lookup(gazetteer: DataFrame, collapse: bool = False) -> DataFrame:
    """(state_key, lga_key) -> gazetteer spellings, id and centroid, one row per area."""
    k = fold_collapsed if collapse else fold
    return bounded_broadcast(gazetteer.select(
        k("state").alias("__state_key"), k("lga").alias("__lga_key"),
        F.col("state").alias("__gaz_state"), F.col("lga").alias("__gaz_lga"),
        F.col("lga_id").alias("__lga_id"),
        F.col("centroid_lon").alias("__centroid_lon"), F.col("centroid_lat").alias("__centroid_lat"),
    ))


def with_gazetteer_state(df: DataFrame, gazetteer: DataFrame, name: str = "gaz_state") -> DataFrame:
    """Add the gazetteer spelling of each row's state (null when it matches none)."""
    lookup = state_lookup(gazetteer)
    joined = df.join(lookup, fold("state") == lookup["__state_key"], "left")
    return joined.select(*[df[c] for c in df.columns], F.col("__gaz_state").alias(name))


def with_gazetteer_area(df: DataFrame, gazetteer: DataFrame, collapse: bool = False, how: str = "left") -> DataFrame:
    """Add the matched area's spellings, id and centroid when (state, lga) is a gazetteer pair."""
    k = fold_collapsed if collapse else fold
    lookup = area_lookup(gazetteer, collapse)
    cond = (k("state") == lookup["__state_key"]) & (k("lga") == lookup["__lga_key"])
    joined = df.join(lookup, cond, how)
    return joined.select(
        *[df[c] for c in df.columns],
        F.col("__gaz_state").alias("gaz_state"), F.col("__gaz_lga").alias("gaz_lga"),
        F.col("__lga_id").alias("lga_id"),
        F.col("__centroid_lon").alias("centroid_lon"), F.col("__centroid_lat").alias("centroid_lat"),
    )


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    rad = math.pi / 180.0
    dlat = (lat2 - lat1) * rad / 2
    dlon = (lon2 - lon1) * rad / 2
    a = F.sin(dlat) ** 2 + F.cos(lat1 * rad) * F.cos(lat2 * rad) * F.sin(dlon) ** 2
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
