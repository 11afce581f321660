"""The entity-relationship model's rules applied to stored star tables.

`conform` renames and retypes the tables to the model's names; the two checks count the
violations of the model's foreign keys and NOT NULL key columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facstar.schema import DIMENSIONS, FACT_TABLE, KEY_COLUMNS, MODEL_TABLES, stored_columns


def model_type(model_column: str) -> T.DataType:
    """Keys and measures are int, coordinates double, the start date a timestamp, else text."""
    name = model_column.lower()
    if name.endswith("_key") or name.startswith("number_of_") or name in (
        "total_number_of_beds", "him_officers", "state_unique_id",
    ):
        return T.IntegerType()
    if name in ("longitude", "latitude"):
        return T.DoubleType()
    if name == "start_date":
        return T.TimestampNTZType()
    return T.StringType()


def conform(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Stored tables (by loaded name) -> model tables (by model name), columns by position."""
    out = {}
    for loaded, model, columns in MODEL_TABLES:
        df = tables[loaded]
        source = stored_columns(loaded)
        out[model] = df.select(*[
            F.col(f"`{s}`").cast(model_type(m)).alias(m) for s, m in zip(source, columns)
        ])
    return out


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Expose tables to SQL under their names (session-scoped temporary views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def model_columns(spark: SparkSession, model_tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per model table and column: its 1-based position and Spark type name."""
    rows = [
        (table, i + 1, f.name, f.dataType.simpleString())
        for table, df in model_tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string"
    )


def dense_key_range(dim: DataFrame, key: str) -> int | None:
    """n when the dimension's keys are exactly 1..n (no nulls, gaps or repeats), else None."""
    r = dim.agg(
        F.count(F.lit(1)).alias("rows"), F.count(key).alias("keys"),
        F.count_distinct(key).alias("distinct"), F.min(key).alias("lo"), F.max(key).alias("hi"),
    ).first()
    if r["rows"] == 0:
        return 0
    dense = r["rows"] == r["keys"] == r["distinct"] == r["hi"] and r["lo"] == 1
    return int(r["hi"]) if dense else None


def dense_key_ranges(dimensions: Mapping[str, DataFrame]) -> dict[str, int | None]:
    """`dense_key_range` of every dimension, computed as concurrent jobs."""
    keys = list(dimensions)
    with ThreadPoolExecutor(max_workers=len(keys)) as pool:
        found = pool.map(lambda k: dense_key_range(dimensions[k], k), keys)
    return dict(zip(keys, found))


def orphan_counts(
    fact: DataFrame,
    dimensions: Mapping[str, DataFrame],
    ranges: Mapping[str, int | None] | None = None,
) -> DataFrame:
    """Per foreign key: fact rows whose key is null or missing from the dimension.

    `dimensions` maps each key column to the dimension holding it. For a dimension whose keys
    are exactly 1..n, a key is present iff it lies in that range, so all such keys are checked
    in one aggregate pass over the fact; any other dimension is checked with an anti join.
    """
    if ranges is None:
        ranges = dense_key_ranges(dimensions)
    dense = [k for k in dimensions if ranges[k] is not None]
    parts = []
    if dense:
        outside = fact.agg(*[
            F.count_if(F.col(k).isNull() | (F.col(k) < 1) | (F.col(k) > ranges[k])).alias(k)
            for k in dense
        ])
        parts.append(outside.select(F.explode(F.array(*[
            F.struct(F.lit(k).alias("fk"), F.col(k).cast("bigint").alias("orphans")) for k in dense
        ])).alias("r")).select("r.fk", "r.orphans"))
    for key in dimensions:
        if ranges[key] is not None:
            continue
        dim_keys = dimensions[key].select(key).distinct()
        parts.append(
            fact.select(key).join(dim_keys, key, "left_anti")
            .agg(F.count(F.lit(1)).alias("orphans"))
            .select(F.lit(key).alias("fk"), "orphans")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_key_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null cells in each key column declared NOT NULL: the fact's six and each dimension's."""
    parts = []
    fact = tables[FACT_TABLE]
    parts.append(
        fact.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in KEY_COLUMNS])
        .select(F.explode(F.array(*[
            F.struct(F.lit(FACT_TABLE).alias("table_name"), F.lit(k).alias("column_name"),
                     F.col(k).alias("nulls"))
            for k in KEY_COLUMNS
        ])).alias("r")).select("r.*")
    )
    for dim in DIMENSIONS:
        parts.append(
            tables[dim.table].agg(F.count_if(F.col(dim.key).isNull()).alias("nulls"))
            .select(F.lit(dim.table).alias("table_name"), F.lit(dim.key).alias("column_name"),
                    "nulls")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
