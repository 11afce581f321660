"""Session helpers and the command line."""

from __future__ import annotations

import facstar.session as session
from facstar.session import record_partitions, spread


def test_spread_leaves_split_inputs_alone(spark):
    wide = spark.range(100).repartition(spark.sparkContext.defaultParallelism)
    assert spread(wide) is wide
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread(narrow).count() == 100


def test_shuffles_of_records_grow_with_them(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    assert record_partitions(spark.range(100)) == cores
    monkeypatch.setattr(session, "RECORDS_PER_TASK", 3)
    assert record_partitions(spark.range(100)) == max(cores, 34)


def test_command_line_finds_jobs():
    import pytest

    from facstar.__main__ import find_job

    assert find_job("staff_totals_by_state").__name__ == "staff_totals_by_state"
    with pytest.raises(SystemExit):
        find_job("no_such_job")
