"""Record-level cleaning: DataFrame -> DataFrame steps over raw registry records.

All steps are projections, so Spark fuses them into one pass over the scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facstar.functions.clean import (
    format_phone,
    lenient_int,
    null_sentinels,
    parse_date_time,
    parse_decimal,
)
from facstar.functions.lists import parse_multivalue, service_map
from facstar.functions.text import null_if_empty, null_if_empty_list
from facstar.schema import (
    COUNT_COLUMNS,
    DOUBLE_COLUMNS,
    MULTI_VALUED_COLUMNS,
    RAW_COLUMNS,
    RUN_COLUMN,
    SENTINEL_COLUMNS,
    SENTINEL_VALUES,
    SERVICE_LABELS,
    TIMESTAMP_COLUMNS,
)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def map_string_columns(df: DataFrame, fn, columns: Sequence[str] | None = None) -> DataFrame:
    """Apply `fn` to the given (default: every) string column in one projection."""
    targets = set(string_columns(df) if columns is None else columns)
    return df.select(*[fn(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns])


def null_empty_lists(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cells whose whole text is `[]` become null, in every text column."""
    return map_string_columns(df, null_if_empty_list, columns)


def null_empty_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cells equal to the empty string become null, in every text column."""
    return map_string_columns(df, null_if_empty, columns)


def null_sentinel_values(
    df: DataFrame,
    columns: Sequence[str] = SENTINEL_COLUMNS,
    sentinels: Sequence[str] = SENTINEL_VALUES,
) -> DataFrame:
    """Placeholder values become null in the named columns (all values in all columns)."""
    return map_string_columns(df, lambda c: null_sentinels(c, sentinels), columns)


def _multivalue(c: str) -> Column:
    return parse_multivalue(null_if_empty_list(F.col(c)))


def parse_multivalue_columns(df: DataFrame, columns: Sequence[str] = MULTI_VALUED_COLUMNS) -> DataFrame:
    """Every multi-valued cell becomes an array; missing and `[]` cells an empty array."""
    targets = set(columns)
    return df.select(*[_multivalue(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def _cleaned_scalar(c: str) -> Column:
    """The cleaning rules for one scalar column, applied in the registry's order:
    phone format, sentinels, `[]`, integer cast, then empty strings."""
    v = F.col(c)
    if c == "phone_number":
        v = format_phone(v)
    if c in SENTINEL_COLUMNS:
        v = null_sentinels(v, SENTINEL_VALUES)
    v = null_if_empty_list(v)
    if c == "state_unique_id" or c in COUNT_COLUMNS:
        return lenient_int(v)
    v = null_if_empty(v)
    if c in DOUBLE_COLUMNS:
        return parse_decimal(v)
    if c in TIMESTAMP_COLUMNS:
        return parse_date_time(v)
    return v


def clean_records(raw: DataFrame, keep_run: bool = True) -> DataFrame:
    """Raw text records -> typed records, one row per input row, before any explode.

    Ints, doubles and the start date are parsed; the seven multi-valued columns become arrays
    (columns that already hold arrays are kept, with missing lists made empty); other text
    keeps its case and white space.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}

    def cleaned(c: str) -> Column:
        if c not in MULTI_VALUED_COLUMNS:
            return _cleaned_scalar(c)
        if isinstance(types[c], T.ArrayType):
            # Lists taken straight from page markup need no text parsing.
            return F.coalesce(F.col(c), F.array().cast("array<string>"))
        return _multivalue(c)

    cols = [cleaned(c).alias(c) for c in RAW_COLUMNS]
    if keep_run:
        cols.append(F.col(RUN_COLUMN))
    return raw.select(*cols)


def with_service_map(df: DataFrame, name: str = "services") -> DataFrame:
    """Gather the six service arrays into one map from category label to names."""
    return df.withColumn(name, service_map(SERVICE_LABELS))
