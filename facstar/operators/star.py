"""The registry star: six dimensions, the staffing fact and the doctors extract.

Keys of the four record-level dimensions (institution, location, contacts, common services) are
assigned on cleaned records before anything is exploded, because outer explodes keep every
record and leave those columns unchanged. Only the narrow day and service-name values are
exploded to build their two dimensions, and the wide flat rows exist only as a lazy plan that
each output prunes to the columns it needs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facstar.operators.keys import KeyedTuples, ascending, attach_key, dense_keys
from facstar.operators.normalize import (
    count_day_services, day_values, distinct_days, flatten, service_pairs,
)
from facstar.schema import (
    COMMON_SERVICES,
    CONTACTS,
    DAYS_COLUMN,
    DIMENSIONS,
    DOCTORS_TABLE,
    FACT_COLUMNS,
    FACT_TABLE,
    INSTITUTION,
    KEYED_COLUMNS,
    LOCATION,
    MEASURE_COLUMNS,
    OPERATIONAL_DAY,
    SCALAR_COLUMNS,
    SERVICE_COLUMNS,
    SERVICE_LABELS,
    SPECIALIZED_SERVICES,
    Dimension,
)
from facstar.session import BROADCAST_BYTE_LIMIT, bounded_broadcast, record_partitions

RECORD_LEVEL = [INSTITUTION, LOCATION, CONTACTS, COMMON_SERVICES]
# A stable per-record id stored with cleaned records; it lets large dimensions be matched on
# narrow projections and joined back to the wide rows once.
RECORD_ID = "record_id"
# Largest measured size, in bytes, of all dimensions together that a task looks its records up in. Every
# task holds them whole, in two to three times as much memory.
LOOKUP_BYTE_LIMIT = 64 * 2**20
# Fact rows that one task makes distinct and sorts, which takes some 400 MB. Shuffled keys and counts
# shrink to a few bytes a row, so their size in a shuffle doesn't tell how much memory they need.
FACT_ROWS_PER_TASK = 2**19
# Fewer rows than this are not worth a task of their own.
LEAST_ROWS_PER_TASK = 2**16


class Star:
    """Builds the star from cleaned records; every piece is computed once, on first use."""

    def __init__(self, cleaned: DataFrame, broadcast_limit: int = LOOKUP_BYTE_LIMIT):
        self.has_record_id = RECORD_ID in cleaned.columns
        extra = [RECORD_ID] if self.has_record_id else []
        self.cleaned = cleaned.select(*SCALAR_COLUMNS, DAYS_COLUMN, *SERVICE_COLUMNS, *extra)
        self.broadcast_limit = broadcast_limit
        self._persisted: list[DataFrame] = []

    # -- dimensions --------------------------------------------------------------------
    def prepare(self, dims: list[Dimension] = DIMENSIONS) -> None:
        """Key the given dimensions as concurrent Spark jobs (they share no data)."""
        with ThreadPoolExecutor(max_workers=len(dims)) as pool:
            list(pool.map(self.keyed, dims))

    def keyed(self, dim: Dimension) -> KeyedTuples:
        return {
            INSTITUTION.key: lambda: self.institution,
            LOCATION.key: lambda: self.location,
            CONTACTS.key: lambda: self.contacts,
            COMMON_SERVICES.key: lambda: self.common_services,
            OPERATIONAL_DAY.key: lambda: self.operational_day,
            SPECIALIZED_SERVICES.key: lambda: self.specialized_services,
        }[dim.key]()

    @cached_property
    def institution(self) -> KeyedTuples:
        return dense_keys(self.cleaned, INSTITUTION.natural_key, INSTITUTION.key)

    @cached_property
    def location(self) -> KeyedTuples:
        return dense_keys(self.cleaned, LOCATION.natural_key, LOCATION.key)

    @cached_property
    def contacts(self) -> KeyedTuples:
        return dense_keys(self.cleaned, CONTACTS.natural_key, CONTACTS.key)

    @cached_property
    def common_services(self) -> KeyedTuples:
        return dense_keys(self.cleaned, COMMON_SERVICES.natural_key, COMMON_SERVICES.key)

    @cached_property
    def operational_day(self) -> KeyedTuples:
        return dense_keys(day_values(self.cleaned), ["day"], OPERATIONAL_DAY.key)

    @cached_property
    def specialized_services(self) -> KeyedTuples:
        return dense_keys(service_pairs(self.cleaned), ["service_name"], SPECIALIZED_SERVICES.key)

    @cached_property
    def service_types(self) -> DataFrame:
        """The smallest category label seen with each service name (null name included)."""
        # By their order, because Spark sorts all rows to find the smallest text of a group.
        labels = F.array(*[F.lit(label) for label in sorted(label for _, label in SERVICE_LABELS)])
        return service_pairs(self.cleaned).groupBy("service_name").agg(
            F.min(F.array_position(labels, F.col("service_type")).cast("int")).alias("__first")
        ).select("service_name", F.element_at(labels, F.col("__first")).alias("Service_Type"))

    def dimension_table(self, dim: Dimension) -> DataFrame:
        """A stored dimension: key then its stored columns, in key order (except services)."""
        kt = self.keyed(dim)
        if dim is SPECIALIZED_SERVICES:
            types = self.service_types
            return kt.df.join(
                types.withColumnRenamed("service_name", "__name"),
                kt.df["service_name"].eqNullSafe(F.col("__name")),
                "left",
            ).select(dim.key, "service_name", "Service_Type")
        return kt.df.select(dim.key, *dim.stored_columns).sortWithinPartitions(dim.key)

    # -- keyed rows --------------------------------------------------------------------
    def lookups(self) -> tuple[list[Dimension], list[Dimension]]:
        """The record-level dimensions that fit the broadcast limit together, smallest first, and the others."""
        small, large, room = [], [], self.broadcast_limit
        for dim in sorted(RECORD_LEVEL, key=lambda d: self.keyed(d).size):
            room -= self.keyed(dim).size
            (small if room >= 0 else large).append(dim)
        return small, large

    @cached_property
    def keyed_records(self) -> DataFrame:
        """Cleaned records with the four record-level keys, kept for the outputs that share it.

        Dimensions that are within the broadcast limit together are joined by broadcast, without a
        shuffle. The others are matched on narrow (record_id, natural key) projections, one at a
        time, and their keys are joined back to the wide rows in a single shuffle on record_id,
        instead of one shuffle of the wide rows per dimension. So a task's memory stays the same
        however large the dimensions are.
        """
        self.prepare()
        small, large = self.lookups()
        df = self.cleaned
        if large and self.has_record_id:
            partitions = record_partitions(df)
            keys = None
            for dim in large:
                narrow = attach_key(
                    self.cleaned.select(RECORD_ID, *dim.natural_key), self.keyed(dim),
                    dim.natural_key, dim.key, self.broadcast_limit,
                ).select(RECORD_ID, dim.key).repartition(partitions, RECORD_ID)
                keys = narrow if keys is None else keys.join(narrow, RECORD_ID)
            df = df.repartition(partitions, RECORD_ID).join(keys, RECORD_ID)
            large = []
        for dim in small + large:
            df = attach_key(df, self.keyed(dim), dim.natural_key, dim.key, self.broadcast_limit)
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def keyed_flat(self) -> DataFrame:
        """Flat rows with all six keys, in the stored column order."""
        carry = [*SCALAR_COLUMNS, *[d.key for d in RECORD_LEVEL]]
        return self._with_multivalued_keys(flatten(self.keyed_records, carry)).select(*KEYED_COLUMNS)

    def _with_multivalued_keys(self, flat: DataFrame) -> DataFrame:
        flat = attach_key(flat, self.operational_day, ["day"], OPERATIONAL_DAY.key,
                          self.broadcast_limit)
        return attach_key(flat, self.specialized_services, ["service_name"],
                          SPECIALIZED_SERVICES.key, self.broadcast_limit)

    # -- outputs -----------------------------------------------------------------------
    def fact(self) -> DataFrame:
        """Distinct (six keys, seventeen measures), sorted by institution_key.

        Each record's repeated days and service names go before it is exploded.
        One range shuffle serves both steps: equal rows land in the same partition, so `distinct`
        needs no second exchange, and sorting each partition then orders the whole table by
        institution. It moves one row per record and day, whose service names are exploded where
        they arrive, unless there are too many names for each task to look them up. Ordering by
        more than the key lets a very common key be split across partitions. Partitions are as many
        as the fact's rows need, so a task's memory stays the same however many records there are.
        """
        carry = [*[d.key for d in RECORD_LEVEL], *MEASURE_COLUMNS]
        cores = self.cleaned.sparkSession.sparkContext.defaultParallelism
        partitions = fact_partitions(count_day_services(self.keyed_records), cores)

        def in_ranges(rows: DataFrame) -> DataFrame:
            return rows.repartitionByRange(partitions, *ascending([c for c in FACT_COLUMNS if c in rows.columns]))

        rows = attach_key(distinct_days(self.keyed_records, carry), self.operational_day, ["day"],
                          OPERATIONAL_DAY.key, self.broadcast_limit).drop("day")
        few_names = self.specialized_services.size <= self.broadcast_limit
        if few_names:
            rows = in_ranges(rows)
        rows = attach_key(rows.select("*", F.explode("names").alias("service_name")).drop("names"),
                          self.specialized_services, ["service_name"], SPECIALIZED_SERVICES.key,
                          self.broadcast_limit)
        rows = rows.select(*FACT_COLUMNS)
        if not few_names:
            rows = in_ranges(rows)
        return rows.distinct().sortWithinPartitions(*ascending(FACT_COLUMNS))

    def doctors(self) -> DataFrame:
        """Keyed flat rows with a positive doctor count; keys come from all rows."""
        return self.keyed_flat().where(F.col("number_of_doctors") > 0)

    def table(self, name: str) -> DataFrame:
        if name == FACT_TABLE:
            return self.fact()
        if name == DOCTORS_TABLE:
            return self.doctors()
        for dim in DIMENSIONS:
            if dim.table == name:
                return self.dimension_table(dim)
        raise KeyError(name)

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()


def fact_partitions(rows: int, cores: int) -> int:
    """Partitions for so many fact rows: enough for every core, and never too many rows in one."""
    return max(1, min(cores, rows // LEAST_ROWS_PER_TASK), -(-rows // FACT_ROWS_PER_TASK))


def join_fact_to_institutions(
    fact: DataFrame, institutions: DataFrame, broadcast_limit: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Every fact row with its facility's name and code; the key is unique in the dimension.

    The fact rows, which are many more, are never sorted: tasks hold the dimension, or from a certain
    size on their part of it, in memory and pass the fact rows by.
    """
    dim = institutions.select(
        F.col(INSTITUTION.key).alias("__key"), "facility_name", "facility_code"
    )
    dim = bounded_broadcast(dim.hint("shuffle_hash"), broadcast_limit)
    return fact.join(dim, fact[INSTITUTION.key] == dim["__key"], "inner").select(
        *[fact[c] for c in FACT_COLUMNS], "facility_name", "facility_code"
    )

