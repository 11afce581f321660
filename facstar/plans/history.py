"""What changed in the registry from scrape to scrape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facstar.functions.time import utc_date
from facstar.operators.areas import with_gazetteer_state
from facstar.operators.cleaning import clean_records
from facstar.operators.snapshot import one_row_per_run
from facstar.plans.records import raw_records
from facstar.schema import RAW_COLUMNS, RUN_COLUMN, STAFF_COLUMNS
from facstar.session import checkpoint
from facstar.sources.tables import read_gazetteer


def registry_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of every facility field: when it was seen, the old text and the new one.

    A facility's first scrape is compared with nulls, so replaying the feed from its start rebuilds the
    current snapshot. Texts are compared as they are: case and white space count.
    """
    earlier = Window.partitionBy("facility_code").orderBy(RUN_COLUMN)
    scrapes = one_row_per_run(raw_records(spark, source_dir)).withColumn(
        "before", F.lag(F.struct(*RAW_COLUMNS)).over(earlier)
    )
    fields = F.array(*[
        F.struct(F.lit(c).alias("field"), F.col("before")[c].alias("old_value"), F.col(c).alias("new_value"))
        for c in RAW_COLUMNS
    ])
    changed = F.filter(fields, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return scrapes.select("facility_code", RUN_COLUMN, F.explode(changed).alias("c")).select(
        "facility_code", RUN_COLUMN, "c.*"
    )


def staffing_trend_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staff of each state at every quarter's end, and how it came about since the quarter before.

    A facility counts with its latest known number, in the state of its latest scrape. `newly_known` is
    the staff of facilities that had no known number before; `gained` and `lost` are the rises and falls
    of all others. Quarters are UTC; all that have records are listed for every state.
    """
    raw = raw_records(spark, source_dir)
    quarter = F.trunc(utc_date(RUN_COLUMN), "quarter")
    quarters = [r[0] for r in raw.select(quarter).distinct().collect()]  # as many as the calendar has

    records = clean_records(one_row_per_run(raw))
    by_code = Window.partitionBy("facility_code")
    before = by_code.orderBy("quarter_start").rowsBetween(Window.unboundedPreceding, -1)
    counts = records.groupBy("facility_code", quarter.alias("quarter_start")).agg(
        F.max(F.struct(RUN_COLUMN, "state")).alias("last"),
        *[F.max(F.when(F.col(c) >= 0, F.struct(RUN_COLUMN, c)))[c].cast("bigint").alias(c) for c in STAFF_COLUMNS],
    ).select(
        "quarter_start", F.max("last").over(by_code)["state"].alias("state"), *STAFF_COLUMNS,
        *[F.last(c, ignorenulls=True).over(before).alias(f"{c}_before") for c in STAFF_COLUMNS],
    )
    sums = []
    for c in STAFF_COLUMNS:
        rise = F.col(c) - F.col(f"{c}_before")
        sums.append(F.struct(
            F.lit(c).alias("staff_column"),
            F.sum(F.when(F.col(f"{c}_before").isNull(), F.col(c))).alias("newly_known"),
            F.sum(F.when(rise > 0, rise)).alias("gained"), F.sum(F.when(rise < 0, -rise)).alias("lost"),
        ))
    changes = checkpoint(
        with_gazetteer_state(counts, read_gazetteer(spark, source_dir)).groupBy("gaz_state", "quarter_start")
        .agg(F.array(*sums).alias("sums")).select(F.col("gaz_state").alias("state"), "quarter_start", F.inline("sums"))
    )
    # A quarter without any scrape of a state's facilities changes nothing there, but is listed.
    every = changes.select("state", "staff_column").distinct().select(
        "state", F.explode(F.array(*map(F.lit, quarters)).cast("array<date>")).alias("quarter_start"), "staff_column"
    )
    parts = ["newly_known", "gained", "lost"]
    listed = changes.unionByName(every, allowMissingColumns=True).groupBy("state", "quarter_start", "staff_column").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in parts]
    )
    so_far = Window.partitionBy("state", "staff_column").orderBy("quarter_start")
    staff = F.sum(F.col("newly_known") + F.col("gained") - F.col("lost")).over(so_far).alias("staff")
    return listed.select("state", "quarter_start", "staff_column", staff, *parts)
