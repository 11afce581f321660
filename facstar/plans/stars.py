"""Stars of other tables than the registry's, built from their descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facstar.operators.star_spec import StarSpec, store_star
from facstar.schema import Dimension
from facstar.session import fresh_dir
from facstar.sources.tables import table_path


def _dimension(name: str, *columns: str) -> Dimension:
    return Dimension(name, f"{name}_key", columns, columns)


ORDER_LINES = StarSpec(
    "order_lines",
    (
        _dimension("line", "l_orderkey", "l_linenumber"),
        _dimension("part", "l_partkey"),
        _dimension("supplier", "l_suppkey"),
        _dimension("status", "l_returnflag", "l_linestatus"),
        _dimension("shipdate", "l_shipdate"),
    ),
    ("l_quantity", "l_extendedprice", "l_discount", "l_tax"),
)


def star_from_spec(
    spark: SparkSession, source_dir: str, table: str = "lineitem", spec: StarSpec = ORDER_LINES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Store the star that `spec` describes, by default of purchase order lines; returns its fact.

    It goes to `warehouse_dir` or a new folder of this run.
    """
    source = spark.read.parquet(table_path(source_dir, table))
    return store_star(source, spec, warehouse_dir or fresh_dir(spark, "stars")).read(spec.fact)


_KEYS = ", ".join(
    f"dense_rank() OVER (ORDER BY {', '.join(f'{c} NULLS FIRST' for c in d.natural_key)})::INT AS {d.key}"
    for d in ORDER_LINES.dimensions
)
# The fact of the order lines' star, for DuckDB.
STAR_FROM_SPEC_SQL = f"SELECT DISTINCT {_KEYS}, {', '.join(ORDER_LINES.measures)} FROM lineitem"
