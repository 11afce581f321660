"""Star tables to and from a relational database over JDBC.

Each table is replaced with an overwrite write; the seven writes are separate statements, so a
failure part-way leaves tables from two loads in the database (the Parquet store in
`facstar.sources.warehouse` publishes loads atomically instead). String columns keep Spark's
default database type; `batchsize` and `num_partitions` bound each write's round trips and
concurrent connections.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_tables(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str],
    batchsize: int = 10_000,
    num_partitions: int = 8,
) -> None:
    """Replace each named table in the database with the DataFrame's rows."""
    for name, df in tables.items():
        (df.write.mode("overwrite")
         .option("batchsize", str(batchsize))
         .option("numPartitions", str(num_partitions))
         .jdbc(url, f'"{name}"', properties=dict(properties)))


def read_table(spark: SparkSession, url: str, name: str, properties: Mapping[str, str]) -> DataFrame:
    return spark.read.jdbc(url, f'"{name}"', properties=dict(properties))


def table_counts(spark: SparkSession, url: str, names, properties: Mapping[str, str]) -> DataFrame:
    """(table_name, row_count) read back from the database."""
    parts = [
        read_table(spark, url, n, properties).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
