"""Every query that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from facstar.plans import areas, history, maintenance, records, reports, warehouse
from facstar.plans.reference_sql import REFERENCE_SQL
from tests.conftest import duckdb_rows, rows_of

QUERIES = {
    name: getattr(module, name)
    for module in (records, reports, warehouse, maintenance, history, areas)
    for name in dir(module)
    if name in REFERENCE_SQL
}


def test_every_reference_has_a_query():
    assert set(REFERENCE_SQL) == set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, data_dir, folder, name):
    source = os.path.join(data_dir, folder)
    got = rows_of(QUERIES[name](spark, source).collect())
    want = rows_of(duckdb_rows(REFERENCE_SQL[name], source))
    assert len(got) == len(want)
    assert got == want
