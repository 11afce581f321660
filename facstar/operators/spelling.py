"""Matching misspelt names to a list, without comparing every name with every entry.

Two texts at most `k` edits apart become equal once up to `k` characters are deleted from each. So both
sides are expanded into the texts that such deletions leave, and only names that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facstar.functions.text import fold_collapsed
from facstar.session import bounded_broadcast, checkpoint

# Most edits between a misspelt area and its right name.
MAX_EDITS = 2


def _without(text: Column, i: Column) -> Column:
    """`text` without its character number `i`."""
    return F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))


def deletions(text: Column) -> Column:
    """Hashes of `text` and of all that is left of it after deleting one or two characters."""
    length = F.length(text)
    once = F.transform(F.sequence(F.lit(1), length), lambda i: _without(text, i))
    # The second deletion is never before the first; past the end it deletes nothing.
    twice = F.flatten(F.transform(F.sequence(F.lit(1), length), lambda i: F.transform(
        F.sequence(i, F.greatest(i, length - 1)), lambda j: _without(_without(text, i), j)
    )))
    return F.transform(F.concat(F.array(text), once, twice), lambda x: F.xxhash64(x))


def nearest_areas(names: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The area of each distinct (state, lga) in `names` that is nearest in spelling, if only one is.

    The distance is the edits between the states plus those between the areas, ignoring case and outer
    or repeated white space. Returns state_key, lga_key (the folded names), lga_id, matched_state,
    matched_lga and edits for names within `MAX_EDITS` of exactly one nearest area; names with a null
    match nothing. Rows that repeat a gazetteer id are one area.
    """
    keys = [fold_collapsed("state").alias("state_key"), fold_collapsed("lga").alias("lga_key")]
    # The line end keeps the two apart: it can't occur in folded names.
    whole = F.concat("state_key", F.lit("\n"), "lga_key")
    areas = gazetteer.select(
        "lga_id", F.col("state").alias("matched_state"), F.col("lga").alias("matched_lga"), *keys
    ).dropna()
    longest = areas.agg(F.coalesce(F.max(F.length(whole)), F.lit(0))).first()[0]
    typed = names.select(*keys).dropna().distinct().where(F.length(whole) <= longest + MAX_EDITS)
    listed = areas.withColumnsRenamed({"state_key": "area_state", "lga_key": "area_lga"}).join(
        areas.select("lga_id", F.explode(F.array_distinct(deletions(whole))).alias("rest")).distinct(), "lga_id"
    )
    edits = F.levenshtein("state_key", "area_state") + F.levenshtein("lga_key", "area_lga")
    near = typed.select("*", F.explode(deletions(whole)).alias("rest")).join(
        bounded_broadcast(checkpoint(listed)), "rest"
    ).select("state_key", "lga_key", "lga_id", "matched_state", "matched_lga", edits.alias("edits"))
    area = F.min(F.struct("lga_id", "matched_state", "matched_lga")).alias("area")
    best = near.where(F.col("edits") <= MAX_EDITS).groupBy("state_key", "lga_key", "edits").agg(
        area, F.count_distinct("lga_id").alias("areas")
    ).groupBy("state_key", "lga_key").agg(F.min(F.struct("edits", "areas", "area")).alias("best"))
    return best.where("best.areas = 1").select("state_key", "lga_key", "best.area.*", "best.edits")
