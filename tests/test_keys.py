"""Dense keys equal a global dense_rank (nulls first) however the data is partitioned."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from facstar.operators.keys import attach_key, dense_keys


@pytest.fixture(scope="module")
def tuples(spark):
    rng = random.Random(7)
    words = [None, "", "a", "A", "b", "é", " a", "Zz"]
    rows = [
        (rng.choice(words), rng.choice([None, 1, 2, -5, 10]), rng.choice([None, 0.0, 1.5, -2.25]))
        for _ in range(3000)
    ]
    return spark.createDataFrame(rows, "s string, i int, d double")


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_keys_match_dense_rank(spark, tuples, parts):
    cols = ["s", "i", "d"]
    got = dense_keys(tuples.repartition(parts), cols, "k", num_partitions=parts)
    order = [F.col(c).asc_nulls_first() for c in cols]
    want = tuples.select(*cols).distinct().select(F.dense_rank().over(Window.orderBy(*order)).alias("k"), *cols)
    assert got.rows == want.count()
    assert sorted(map(tuple, got.df.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_attach_key_keeps_every_row(spark, tuples):
    cols = ["s", "i", "d"]
    keyed = dense_keys(tuples, cols, "k")
    for limit in (0, 10**6):  # shuffle join, then broadcast join
        joined = attach_key(tuples, keyed, cols, "k", broadcast_limit=limit)
        assert joined.count() == tuples.count()
        assert joined.where(F.col("k").isNull()).count() == 0


def test_orphan_counts_both_paths(spark):
    from facstar.operators.model import orphan_counts
    from facstar.schema import KEY_COLUMNS

    fact = spark.createDataFrame(
        [(1, 1, 1, 1, 1, 1), (2, 2, 2, 2, 2, 2), (None, 3, 3, 3, 3, 9)], ",".join(f"{k} int" for k in KEY_COLUMNS)
    )
    dense = {k: spark.createDataFrame([(1,), (2,), (3,)], f"{k} int") for k in KEY_COLUMNS}
    # A dimension with a gap is checked by anti join instead of by range.
    dense["SS_key"] = spark.createDataFrame([(1,), (2,), (4,)], "SS_key int")
    got = {r.fk: r.orphans for r in orphan_counts(fact, dense).collect()}
    assert got == {"institution_key": 1, "loc_key": 0, "contacts_key": 0, "DO_key": 0, "CS_key": 0, "SS_key": 1}


def test_verify_load_rejects_broken_keys(spark):
    from facstar.plans.warehouse import LoadCheckError, verify_load
    from facstar.schema import DIMENSIONS, DOCTORS_TABLE, FACT_TABLE, KEY_COLUMNS

    def tables(dim_keys, fact_rows):
        out = {d.table: spark.createDataFrame([(k,) for k in dim_keys], f"{d.key} int") for d in DIMENSIONS}
        out[FACT_TABLE] = spark.createDataFrame(fact_rows, ",".join(f"{k} int" for k in KEY_COLUMNS))
        out[DOCTORS_TABLE] = spark.createDataFrame([(1,)], "x int")
        return out

    good = verify_load(tables([1, 2], [(1, 1, 1, 1, 1, 1), (2, 2, 2, 2, 2, 2)]))
    assert good[FACT_TABLE] == 2 and good[DIMENSIONS[0].table] == 2
    with pytest.raises(LoadCheckError):
        verify_load(tables([1, 2, 2], [(1, 1, 1, 1, 1, 1)]))  # a repeated dimension key
    with pytest.raises(LoadCheckError):
        verify_load(tables([1, 2], [(1, 1, 1, 1, 1, 3)]))  # a fact key missing from its dimension
