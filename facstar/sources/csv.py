"""Headed CSV datasets that read back exactly.

Writing keeps null and the empty string apart (an empty unquoted field versus `""`), doubles inner
quotes, and quotes every value with a comma, a quote, a line end or outer white space.

A quoted value can hold line ends, so a line needn't be a record, and Spark's own reader gives such a
file to one task. Reading here splits files of any size: a line end is the end of a record exactly if
an even number of quotes comes before it. Tasks first count the quotes of their part of a file; the
few sums tell every part whether it begins inside a quoted value. The parts are then cut into records
in parallel, and only records that cross from one part into the next are put together by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

# What empty unquoted fields count as while a record is parsed: characters that Unicode keeps out of text.
NULL_MARK = "\uffff\ufffe"

RECORD_SCHEMA = "file string, part long, place int, whole boolean, record string"


def csv_value(name: str, kind: T.DataType) -> Column:
    """A column's values as they stand in a CSV file; null is nothing at all."""
    value = F.col(f"`{name}`")
    if isinstance(kind, T.TimestampType):
        value = F.date_format(value, TIMESTAMP_FORMAT)
    value = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = value.rlike(r'(?U)^$|^\s|\s$|[",\r\n]')
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(value), F.lit(""))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write `df` as a headed CSV dataset at `path` (by default a folder that does not exist yet).

    Every task writes one file, and each file begins with the header. An empty table has no header.
    """
    line = F.concat_ws(",", *[csv_value(f.name, f.dataType) for f in df.schema])
    header = ",".join(f'"{c}"' if "," in c or '"' in c else c for c in df.columns)
    # The lower 33 bits of this id number the rows of a partition, and so those of its file.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    lines = df.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value"))
    lines.write.mode(mode).option("lineSep", "\n").text(path)


def _cut_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of lines (value, quotes, file, part, inside), in the order of the file.

    A record that begins or ends in another part of the file comes out as a piece: place 0 goes on
    from an earlier part, place 1 begins here. The record that begins a file is its header.
    """
    key, waiting, inside, place, first = None, [], False, 1, False

    def piece(whole: bool) -> tuple:
        return (*key, place, whole, "\n".join(waiting))

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found)
        types = (pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["file", "part", "place", "whole", "record"]
        )

    for batch in batches:
        found = []
        for value, quotes, file, part, begins_inside in zip(*(c.to_pylist() for c in batch.columns)):
            if (file, part) != key:
                if waiting:
                    found.append(piece(False))
                key, waiting, inside = (file, part), [], begins_inside
                place, first = int(not inside), part == 0
            waiting.append(value)
            inside ^= bool(quotes % 2)
            if not inside:
                if not first:
                    found.append(piece(place == 1))
                waiting, place, first = [], 1, False
        if found:
            yield rows(found)
    if waiting:
        yield rows([piece(False)])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of headed CSV files as text, one per row, whatever tasks read the files."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
    )
    # One row per part of a file, of about 128 MB each.
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "part").agg(F.sum("quotes").alias("quotes")).select(
        "file", "part", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside")
    )
    cut = lines.join(F.broadcast(parts), ["file", "part"]).select("value", "quotes", "file", "part", "inside").mapInArrow(
        _cut_records, RECORD_SCHEMA
    )
    begun = Window.partitionBy("file").orderBy("part", "place")
    crossing = cut.where("not whole").withColumn("number", F.sum("place").over(begun)).groupBy("file", "number").agg(
        F.array_sort(F.collect_list(F.struct("part", "place", "record"))).alias("pieces")
    ).select(F.array_join("pieces.record", "\n").alias("record"))
    return cut.where("whole").select("record").unionByName(crossing).select(
        F.regexp_replace("record", "\r$", "").alias("record")
    ).where("record != ''")


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None, multi_line: bool = True
) -> DataFrame:
    """Read a headed CSV dataset with a fixed schema.

    Unquoted empty fields are null and quoted empty fields are empty strings. Files are read by many
    tasks even where quoted values hold line ends. `multi_line=False` saves a pass over files known
    to hold none. With `schema=None` column types are inferred, which costs an extra pass, reads each
    file in one task and turns digit-only text such as phone numbers into numbers (losing leading zeros).
    """
    if schema is not None and multi_line:
        options = {**{k: v for k, v in READ_OPTIONS.items() if k != "header"}, "nullValue": NULL_MARK}
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        return read_records(spark, path).select(F.from_csv("record", columns, options).alias("r")).select("r.*")
    reader = spark.read.options(**READ_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    if not multi_line:
        reader = reader.option("multiLine", "false")
    return reader.option("nullValue", None).csv(path)
