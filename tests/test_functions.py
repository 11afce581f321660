"""Unit cases for the column-level cleaning and list functions."""

from __future__ import annotations

from pyspark.sql import functions as F

from facstar.functions.clean import format_phone, lenient_int, parse_date_time, parse_decimal
from facstar.functions.lists import parse_multivalue
from facstar.functions.text import fold, null_if_empty_list


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_format_phone(spark):
    got = one_column(spark, ["08031234567", "0701-1112222", "+2348031234567", "123", None, ""], format_phone)
    assert got == ["0803-123-4567", "0701-1112222", "+234-803-1234567", "123--", None, "--"]


def test_lenient_int(spark):
    values = ["007", "12.7", "-3.9", " 45 ", " 45", "LA/12", "1e2", "N/A", ".5", "99999999999", None]
    assert one_column(spark, values, lenient_int) == [7, 12, -3, 45, 45, None, None, None, None, None, None]


def test_parse_decimal(spark):
    values = [" 3.5 ", "-1e2", ".5", "5.", "3,5", "N/A", "NaN", None]
    assert one_column(spark, values, parse_decimal) == [3.5, -100.0, 0.5, 5.0, None, None, None, None]


def test_parse_date_time(spark):
    got = one_column(spark, ["2020-02-29", "2021-02-29", "0000-00-00", "15/01/2020", "2020",
                             "2020-01-02 03:04:05", "2020-01-02T03:04:05"], parse_date_time)
    assert [g.isoformat() if g else None for g in got] == [
        "2020-02-29T00:00:00", None, None, None, None, "2020-01-02T03:04:05", None,
    ]


def test_parse_multivalue(spark):
    values = [
        "['A', 'B, C']",
        "[\"Women's Care\", 'B']",
        "[x]",
        "Monday, Tuesday,",
        " Sunday , Monday",
        "Monday , Friday",
        "[]",
        None,
    ]
    got = one_column(spark, values, lambda c: parse_multivalue(null_if_empty_list(c)))
    assert got == [
        ["A", "B, C"],
        ["Women's Care\", 'B"],
        [""],
        ["Monday", "Tuesday", ""],
        ["Sunday", "Monday"],
        ["Monday", "Friday"],
        [],
        [],
    ]


def test_dates_and_folding_take_whole_values(spark):
    df = spark.createDataFrame([("2020-01-01\n", " Straße"), ("2020-01-01", "STRASSE ")], "d string, n string")
    rows = df.select(parse_date_time(F.col("d")), fold("n")).collect()
    assert rows[0][0] is None and rows[1][0] is not None
    assert rows[0][1] == rows[1][1] == "strasse"
