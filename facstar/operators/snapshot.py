"""Per-facility views over repeated scrapes: latest row, change history, drops, conflicts.

A facility appears once per scrape run. Choosing a row per facility is done with an
aggregate of a struct (partial aggregation on the map side, so a facility scraped very often
never lands whole in one task); histories use windows over at most one row per run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facstar.schema import RAW_COLUMNS, RUN_COLUMN


def _latest_first(columns: Sequence[str]) -> Column:
    """A struct whose minimum is the latest run, ties broken by the smallest row."""
    return F.struct(
        (-F.unix_micros(RUN_COLUMN)).alias("__neg_run"), *[F.col(c) for c in columns],
        F.col(RUN_COLUMN),
    )


def latest_per_code(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """One row per non-null facility_code: its most recent scrape.

    Exact repeats collapse; distinct rows sharing the latest run keep the one that is
    smallest column by column (nulls first, binary string order).
    """
    columns = list(columns)
    best = (
        raw.where(F.col("facility_code").isNotNull())
        .groupBy("facility_code")
        .agg(F.min(_latest_first(columns)).alias("__best"))
    )
    return best.select(*[F.col(f"__best.{c}").alias(c) for c in [*columns, RUN_COLUMN]])


def one_row_per_run(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """One row per (facility_code, run): the smallest of that run's distinct rows."""
    columns = [c for c in columns if c != "facility_code"]
    best = (
        raw.where(F.col("facility_code").isNotNull())
        .groupBy("facility_code", RUN_COLUMN)
        .agg(F.min(F.struct(*[F.col(c) for c in columns])).alias("__best"))
    )
    return best.select("facility_code", *[F.col(f"__best.{c}").alias(c) for c in columns], RUN_COLUMN)


def changed_fields(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Per facility scraped as two or more distinct rows: which fields took several values.

    A field changed when it has two distinct non-null values (min differs from max) or when
    it is null in some rows and not in others. Only O(1) aggregates per field are needed.
    """
    fields = [c for c in columns if c != "facility_code"]
    aggs = []
    for c in fields:
        aggs += [
            F.min(c).alias(f"__min_{c}"), F.max(c).alias(f"__max_{c}"),
            F.count(c).alias(f"__n_{c}"),
        ]
    grouped = (
        raw.where(F.col("facility_code").isNotNull())
        .groupBy("facility_code")
        .agg(
            F.count(F.lit(1)).alias("__rows"),
            F.count_distinct(RUN_COLUMN).alias("scrapes"),
            F.min(RUN_COLUMN).alias("first_seen"),
            F.max(RUN_COLUMN).alias("last_seen"),
            *aggs,
        )
    )
    flags = [
        F.when(
            (F.col(f"__min_{c}") != F.col(f"__max_{c}"))
            | ((F.col(f"__n_{c}") > 0) & (F.col(f"__n_{c}") < F.col("__rows"))),
            F.lit(c),
        )
        for c in fields
    ]
    changed = F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
    out = grouped.select(
        "facility_code", "scrapes", changed.alias("changed_fields"), "first_seen", "last_seen"
    )
    # Two or more distinct rows: some field changed, or the same content was scraped twice.
    return out.where((F.size("changed_fields") > 0) | (F.col("first_seen") != F.col("last_seen")))


def status_history(per_run: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """Type-2 history: one validity interval per run of unchanged `tracked` values."""
    tracked = list(tracked)
    by_code = Window.partitionBy("facility_code").orderBy(RUN_COLUMN)
    same = None
    for c in tracked:
        eq = F.col(c).eqNullSafe(F.lag(c).over(by_code))
        same = eq if same is None else (same & eq)
    starts = per_run.select(
        "facility_code", RUN_COLUMN, *tracked,
        F.when(F.lag(RUN_COLUMN).over(by_code).isNull(), 1)
        .when(same, 0).otherwise(1).alias("__new"),
    )
    versioned = starts.withColumn(
        "version",
        F.sum("__new").over(by_code.rowsBetween(Window.unboundedPreceding, 0)).cast("int"),
    ).where(F.col("__new") == 1)
    next_start = F.lead(RUN_COLUMN).over(Window.partitionBy("facility_code").orderBy("version"))
    return versioned.select(
        "facility_code", "version", *tracked,
        F.col(RUN_COLUMN).alias("valid_from"),
        next_start.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def drops_to_zero(per_run: DataFrame, count_column: str) -> DataFrame:
    """Rows whose count is 0 while the previous non-null count of the facility was positive."""
    known = per_run.where(F.col(count_column).isNotNull()).select(
        "facility_code", RUN_COLUMN, count_column
    )
    w = Window.partitionBy("facility_code").orderBy(RUN_COLUMN)
    with_prev = known.select(
        "facility_code", RUN_COLUMN, count_column,
        F.lag(RUN_COLUMN).over(w).alias("previous_at"),
        F.lag(count_column).over(w).alias("previous_count"),
    )
    return with_prev.where((F.col(count_column) == 0) & (F.col("previous_count") > 0))
