"""What changed between two stored warehouses, facility by facility.

Keys are numbered anew by every load, so facilities are compared by what their fact rows lead to: in
each table the set of distinct attribute rows, without keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facstar.schema import DIMENSIONS, FACT_TABLE, INSTITUTION, MEASURE_COLUMNS, SPECIALIZED_SERVICES
from facstar.sources.warehouse import WarehouseStore

# Attributes compared in each table. A service's category is left out: one of several is stored.
COMPARED: dict[str, tuple[str, ...]] = {
    FACT_TABLE: tuple(MEASURE_COLUMNS),
    **{d.table: d.stored_columns for d in DIMENSIONS},
    SPECIALIZED_SERVICES.table: ("service_name",),
}


def facility_contents(store: WarehouseStore) -> DataFrame:
    """(facility_code, table_name, digest) for every table a facility's fact rows lead to.

    The digest covers the sorted distinct attribute rows. Each set is as large as what one facility
    has, and rows are made distinct before they are gathered.
    """
    load_id = store.current().load_id
    fact = store.read(FACT_TABLE, load_id)
    codes = store.read(INSTITUTION.table, load_id).where("facility_code is not null").select(INSTITUTION.key, "facility_code")
    contents = None
    for table, attributes in COMPARED.items():
        columns = [f"`{c}`" for c in attributes]
        if table == FACT_TABLE:
            # A facility's days and services repeat its measures in many rows.
            rows = fact.select(INSTITUTION.key, *columns).distinct().join(codes, INSTITUTION.key)
        elif table == INSTITUTION.table:
            rows = store.read(table, load_id).where("facility_code is not null")
        else:
            key = next(d.key for d in DIMENSIONS if d.table == table)
            rows = fact.select(INSTITUTION.key, key).distinct().join(codes, INSTITUTION.key).join(store.read(table, load_id), key)
        # JSON with nulls tells every value, null and the empty string apart.
        row = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
        own = rows.select("facility_code", row.alias("row")).distinct().groupBy("facility_code").agg(
            F.sha2(F.to_json(F.array_sort(F.collect_list("row"))), 256).alias("digest")
        ).withColumn("table_name", F.lit(table))
        contents = own if contents is None else contents.unionByName(own)
    return contents


def compare_warehouses(spark: SparkSession, old_dir: str, new_dir: str) -> DataFrame:
    """One row per facility code of either warehouse: facility_code, change and changed_tables.

    `change` is 'added', 'removed', 'changed' or 'same'; `changed_tables` names, in order, the tables
    whose content differs, and is empty unless the facility changed. Both warehouses are only read.
    """
    old, new = (
        facility_contents(WarehouseStore(spark, root)).withColumnRenamed("digest", name)
        for root, name in ((old_dir, "old"), (new_dir, "new"))
    )
    tables = old.join(new, ["facility_code", "table_name"], "full").groupBy("facility_code").agg(
        F.count("old").alias("in_old"), F.count("new").alias("in_new"),
        F.array_sort(F.collect_list(F.when(~F.col("old").eqNullSafe(F.col("new")), F.col("table_name")))).alias("differing"),
    )
    change = (
        F.when(F.col("in_old") == 0, "added").when(F.col("in_new") == 0, "removed")
        .when(F.size("differing") > 0, "changed").otherwise("same")
    )
    return tables.select(
        "facility_code", change.alias("change"),
        F.when(change == "changed", F.col("differing")).otherwise(F.array().cast("array<string>")).alias("changed_tables"),
    )
