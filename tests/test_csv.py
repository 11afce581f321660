"""CSV files: what is quoted, and files split anywhere between tasks."""

from __future__ import annotations

import os
import random
import tempfile

from facstar.sources.csv import read_csv, read_records, write_csv

SCHEMA = "id string, a string, `b/c` string"
AWKWARD = ["", None, " ", " lead", "trail\t", "a,b", 'say "hi"', '"', '""', "line\nline", "\n", "x\r\ny", "é ", "plain", "'q'"]


def folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "csv")


def test_values_are_quoted_only_where_needed(spark):
    path = folder()
    rows = [("1", "a b", None), ("2", " a", ""), ("3", "a,b", 'c"d'), ("4", "a\nb", "é ")]
    write_csv(spark.createDataFrame(rows, SCHEMA).coalesce(1), path)
    (name,) = (f for f in os.listdir(path) if f.startswith("part-"))
    with open(os.path.join(path, name), encoding="utf-8", newline="") as file:
        assert file.read() == 'id,a,b/c\n1,a b,\n2," a",""\n3,"a,b","c""d"\n4,"a\nb","é "\n'


def test_many_tasks_read_one_file_as_one_task_does(spark):
    """One file of made-up values with quoted line ends, cut at places that fall inside them too."""
    rng = random.Random(2)
    rows = [(str(i), rng.choice(AWKWARD), "\n".join(rng.choice('ab",') * rng.randrange(9) for _ in range(rng.randrange(30))))
            for i in range(3000)]
    path = folder()
    write_csv(spark.createDataFrame(rows, SCHEMA).coalesce(1), path)
    limit = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(limit)
    schema = spark.createDataFrame([], SCHEMA).schema
    try:
        for size in (usual, "1500", "20011"):
            spark.conf.set(limit, size)
            got = read_csv(spark, path, schema)
            assert sorted(map(tuple, got.collect()), key=lambda r: int(r[0])) == rows
            tasks = spark.read.text(path).rdd.getNumPartitions()
            assert tasks == 1 if size == usual else tasks > 8
    finally:
        spark.conf.set(limit, usual)


def test_files_of_other_writers(spark):
    path = folder()
    os.mkdir(path)
    for name, content in (("a.csv", b'id,a,b/c\r\n1,x,"y\r\nz"\r\n\r\n2,,""\r\n'), ("b.csv", b"id,a,b/c\n3,u,v"), ("c.csv", b"")):
        with open(os.path.join(path, name), "wb") as file:
            file.write(content)
    got = read_csv(spark, path, spark.createDataFrame([], SCHEMA).schema)
    assert sorted(map(tuple, got.collect())) == [("1", "x", "y\r\nz"), ("2", None, ""), ("3", "u", "v")]
    assert read_records(spark, path).count() == 3
