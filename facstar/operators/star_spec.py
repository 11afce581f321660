"""A star schema from any table, given a description of its dimensions and measures."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facstar.operators.keys import attach_key, dense_keys
from facstar.operators.model import dense_key_ranges, orphan_counts
from facstar.schema import Dimension
from facstar.sources.warehouse import WarehouseStore


class MissingKeysError(RuntimeError):
    pass


@dataclass(frozen=True)
class StarSpec:
    """The fact's table name, its dimensions in key order, and the measures it keeps unchanged."""

    fact: str
    dimensions: Sequence[Dimension]
    measures: Sequence[str]

    @property
    def keys(self) -> list[str]:
        return [d.key for d in self.dimensions]


def _dimension_rows(keyed: DataFrame, source: DataFrame, dim: Dimension) -> DataFrame:
    """The key and stored columns; a column outside the natural key takes its smallest value."""
    carried = [c for c in dim.stored_columns if c not in dim.natural_key]
    if carried:
        smallest = source.groupBy(*[F.col(c).alias(f"__{c}") for c in dim.natural_key]).agg(
            *[F.min(c).alias(c) for c in carried]
        )
        same = F.lit(True)
        for c in dim.natural_key:
            same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
        keyed = keyed.join(smallest, same)
    return keyed.select(dim.key, *dim.stored_columns)


def store_star(source: DataFrame, spec: StarSpec, folder: str) -> WarehouseStore:
    """Build the star of `source` and store it under `folder`, each dimension as its own table.

    A dimension has one row per distinct natural key, nulls equal, numbered 1..n in ascending
    order. The fact holds the distinct rows of all keys and the measures. The tables are published
    together, once every key of the fact is found in its dimension.
    """
    store = WarehouseStore(source.sparkSession, folder)
    load_id = store.new_load_id()
    fact = source
    for dim in spec.dimensions:
        keyed = dense_keys(source, dim.natural_key, dim.key)
        store.write(load_id, dim.table, _dimension_rows(keyed.df, source, dim))
        fact = attach_key(fact, keyed, dim.natural_key, dim.key)
    store.write(load_id, spec.fact, fact.select(*spec.keys, *spec.measures).distinct())

    stored = store.read_uncommitted(load_id, spec.fact)
    dims = {d.key: store.read_uncommitted(load_id, d.table) for d in spec.dimensions}
    ranges = dense_key_ranges(dims)
    missing = [r["fk"] for r in orphan_counts(stored, dims, ranges).collect() if r["orphans"]]
    if missing:
        raise MissingKeysError(f"keys of the fact without a dimension row: {missing}")
    counts = {d.table: ranges[d.key] or dims[d.key].count() for d in spec.dimensions}
    store.commit(load_id, {**counts, spec.fact: stored.count()})
    return store
