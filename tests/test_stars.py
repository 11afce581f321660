"""Stars from descriptions, on the order lines and on rows built here."""

from __future__ import annotations

import os
import tempfile

from facstar.operators.star_spec import StarSpec, store_star
from facstar.plans import stars
from facstar.schema import Dimension
from tests.conftest import duckdb_rows, rows_of


def test_order_lines_match_reference_sql(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    got = rows_of(stars.star_from_spec(spark, source).collect())
    assert got == rows_of(duckdb_rows(stars.STAR_FROM_SPEC_SQL, source, ["lineitem"]))


def test_nulls_repeats_and_carried_columns(spark):
    rows = [("b", 1, "y", 5), ("b", 1, "x", 5), (None, 1, "z", 7), (None, 1, None, 7), ("a", None, "w", None)]
    source = spark.createDataFrame(rows, "name string, size int, label string, n int")
    spec = StarSpec("facts", (
        Dimension("names", "name_key", ("name",), ("name", "label")),
        Dimension("sizes", "size_key", ("size",), ("size",)),
    ), ("n",))
    store = store_star(source, spec, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert rows_of(store.read("names").collect()) == [(1, None, "z"), (2, "a", "w"), (3, "b", "x")]
    assert rows_of(store.read("sizes").collect()) == [(1, None), (2, 1)]
    assert rows_of(store.read("facts").collect()) == [(1, 2, 7), (2, 1, None), (3, 2, 5)]
