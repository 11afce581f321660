"""Stored star tables with all-or-nothing replacement.

A load writes its eight tables into a folder of its own, `<root>/loads/<load_id>/<table>`, and
only then writes a one-row commit record to `<root>/commits/<load_id>`. Readers open the newest
committed load, so a load that stops part-way is never seen and the tables a reader gets always
come from one run. Earlier loads stay on disk until the owner of the folder removes them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("row_counts", T.MapType(T.StringType(), T.LongType())),
])


@dataclass(frozen=True)
class Commit:
    load_id: str
    source: str
    row_counts: dict[str, int]


class WarehouseStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _load_path(self, load_id: str, table: str = "") -> str:
        return os.path.join(self.root, "loads", load_id, table)

    def _commit_path(self, load_id: str = "") -> str:
        return os.path.join(self.root, "commits", load_id)

    @staticmethod
    def new_load_id() -> str:
        now = dt.datetime.now(dt.timezone.utc)
        return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def write(self, load_id: str, table: str, df: DataFrame) -> None:
        """Store one table of an uncommitted load as Parquet, in the load's own new folder."""
        df.write.mode("errorifexists").parquet(self._load_path(load_id, table))

    def read_uncommitted(self, load_id: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self._load_path(load_id, table))

    def commit(self, load_id: str, row_counts: dict[str, int], source: str = "") -> None:
        """Publish a load; from now on readers see its tables."""
        record = [(load_id, dt.datetime.now(dt.timezone.utc), source, row_counts)]
        (self.spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1)
         .write.mode("errorifexists").json(self._commit_path(load_id)))

    def commits(self) -> list[Commit]:
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).json(self._commit_path("*")).collect()
        except AnalysisException:
            return []
        # In the order in which loads finished, not in which they began.
        rows.sort(key=lambda r: (r[1], r.load_id))
        return [Commit(r.load_id, r.source or "", dict(r.row_counts or {})) for r in rows]

    def current(self) -> Commit | None:
        """The newest committed load, or None."""
        commits = self.commits()
        return commits[-1] if commits else None

    def read(self, table: str, load_id: str | None = None) -> DataFrame:
        """A stored table of the given load (default: the current one)."""
        if load_id is None:
            current = self.current()
            if current is None:
                raise FileNotFoundError(f"no committed load under {self.root}")
            load_id = current.load_id
        return self.spark.read.parquet(self._load_path(load_id, table))


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """A fingerprint of the files under `path` from their names, sizes and modification times.

    The binary-file source lists files without reading their content when the content column
    is not selected, so this costs a listing, not a pass over the data.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .load(path).select("path", "length", "modificationTime")
    )
    row = files.select(
        F.count(F.lit(1)).alias("n"), F.sum("length").alias("bytes"),
        F.max("modificationTime").alias("newest"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"{path}|{row['n']}|{row['bytes']}|{row['newest']}|{row['h']}"


def fingerprint(df: DataFrame) -> str:
    """A content fingerprint of a DataFrame, wherever it is stored: row count and a row-hash sum.

    This reads every row; for a table stored as files prefer `file_fingerprint`.
    """
    row = df.select(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"{row['n']}|{row['h']}"


__all__ = ["Commit", "WarehouseStore", "file_fingerprint", "fingerprint"]
