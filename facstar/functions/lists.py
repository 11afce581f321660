"""Multi-valued registry cells as Spark arrays and maps.

The scraper stores a list either as a Python-style literal (`['A', 'B']`) or as comma-separated
text (`Monday, Tuesday`). Parsing is decided per value, not per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from facstar.functions.text import col_of, strip_ws


def parse_list_literal(c: Column | str) -> Column:
    """Drop two characters at each end and split on the exact separator `', '`.

    Items are neither trimmed nor unescaped, so an item written in double quotes fuses with
    its neighbour; that is how the registry's own loader reads these cells.
    """
    c = col_of(c)
    body = F.when(F.length(c) > 4, c.substr(F.lit(3), F.length(c) - 4)).otherwise(F.lit(""))
    return F.split(body, "', '", -1)


def split_delimited(c: Column | str) -> Column:
    """Split on every comma and strip white space from each item; empty items are kept."""
    return F.transform(F.split(col_of(c), ",", -1), lambda item: strip_ws(item))


def parse_multivalue(c: Column | str) -> Column:
    """Parse one multi-valued cell to an array; a missing cell becomes an empty array.

    Callers null the literal `[]` first, so it also ends as an empty array.
    """
    c = col_of(c)
    parsed = F.when(c.contains("["), parse_list_literal(c)).otherwise(split_delimited(c))
    return F.coalesce(parsed, F.array().cast("array<string>"))


def label_as_map(label: str, c: Column | str) -> Column:
    """A one-entry map from `label` to the column's value."""
    return F.create_map(F.lit(label), col_of(c))


def merge_maps(maps: Sequence[Column]) -> Column:
    """Merge maps into one; a label present twice is an error, never silently dropped."""
    return F.map_concat(*maps)


def service_map(columns_and_labels: Sequence[tuple[str, str]]) -> Column:
    """One map from category label to that category's array of service names."""
    return merge_maps([label_as_map(label, column) for column, label in columns_and_labels])
