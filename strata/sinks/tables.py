"""Table maintenance on top of the warehouse: keyed upserts, history plus
current state, retention, catalog registration and listing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.operators.upsert import check_source_keys, merge_newer, upsert_mapped
from strata.sinks.warehouse import LAYERS, Warehouse, list_folders, same_shape

log = logging.getLogger(__name__)


def upsert_table(
    warehouse: Warehouse,
    source: DataFrame,
    layer: str,
    table: str,
    keys: str | list[str],
    update_map: dict[str, str] | None = None,
    insert_map: dict[str, str] | None = None,
    partition_by: list[str] | str | None = None,
) -> None:
    """Merge ``source`` into a stored table (see :func:`upsert_mapped`).

    The merged rows are checkpointed before the table is rewritten, and a
    repeated source key raises before anything is written.
    """
    target = warehouse.read(layer, table)
    merged = upsert_mapped(target, source, keys, update_map, insert_map)
    warehouse.replace(merged, layer, table, partition_by or warehouse.partition_columns(layer, table))


def create_or_upsert(
    warehouse: Warehouse,
    df: DataFrame,
    layer: str,
    table: str,
    keys: str | list[str],
    partition_by: list[str] | str | None = None,
) -> None:
    """First run writes the table; later runs upsert every column on ``keys``."""
    if not warehouse.exists(layer, table):
        warehouse.overwrite(check_source_keys(df, keys), layer, table, partition_by)
        return
    upsert_table(warehouse, df, layer, table, keys, partition_by=partition_by)


def merge_newer_into(
    warehouse: Warehouse,
    source: DataFrame,
    layer: str,
    table: str,
    keys: str | list[str],
    order_col: str,
    schema: T.StructType | None = None,
    partition_by: list[str] | str | None = None,
) -> None:
    """Upsert where a stored row is only replaced by a source row at least as new.

    Tolerates replayed and late batches: re-applying a batch changes nothing,
    and an older snapshot never overwrites a newer one.
    """
    if not warehouse.exists(layer, table):
        if schema is None:
            warehouse.overwrite(source, layer, table, partition_by)
            return
        warehouse.ensure(layer, table, schema, partition_by if isinstance(partition_by, list) else ([partition_by] if partition_by else None))
    target = warehouse.read(layer, table)
    merged = merge_newer(target, source.select(*target.columns), keys, order_col)
    warehouse.replace(merged, layer, table, partition_by or warehouse.partition_columns(layer, table))


def write_history_and_current(
    warehouse: Warehouse,
    batch: DataFrame,
    history: str,
    current: str,
    keys: str | list[str],
    day_col: str,
    layer: str = "silver",
) -> bool:
    """Store one day's batch in a history table and merge it into a current table.

    The day's partition of the history is replaced, and a current row only gives way
    to one of the same or a later day, so a day may be applied again or late.
    The batch is materialised once (checkpointed) because it feeds two
    writes; a key repeated with different rows fails before the first. An empty
    batch writes nothing and returns False.
    """
    if batch.isEmpty():
        log.info("empty batch: nothing written to %s.%s / %s.%s", layer, history, layer, current)
        return False
    stored = check_source_keys(batch, keys).checkpoint(eager=True)
    warehouse.overwrite_partitions(stored, layer, history, day_col)
    merge_newer_into(warehouse, stored, layer, current, keys, day_col, partition_by=day_col)
    return True


def register_tables(warehouse: Warehouse) -> DataFrame:
    """Make every ``<layer>.db/<table>`` folder queryable as ``<layer>.<table>``.

    Creates each layer database when missing, registers each table and its
    partitions, and reports one row per folder: ``database``, ``table_name``,
    ``registered``. Running it again adds partitions written since and takes over a changed
    schema; a folder that cannot be read as a table is reported and does not stop the others.
    """
    spark = warehouse.spark
    rows = []
    for layer in LAYERS:
        tables = list_folders(spark, f"{warehouse.root}/{layer}.db")
        if not tables:
            continue
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{warehouse.root}/{layer}.db'")
        for table in tables:
            try:
                name = f"`{layer}`.`{table}`"
                df = warehouse.read(layer, table)
                if spark.catalog.tableExists(f"{layer}.{table}") and (
                    _location(spark, name) != _qualified(spark, warehouse.path(layer, table))
                    or not same_shape(spark.table(name).schema, df.schema)
                ):
                    spark.sql(f"DROP TABLE {name}")  # the entry only: the files belong to the warehouse
                if not spark.catalog.tableExists(f"{layer}.{table}"):
                    parts = warehouse.partition_columns(layer, table)
                    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
                    partitioned = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)})" if parts else ""
                    spark.sql(
                        f"CREATE TABLE IF NOT EXISTS `{layer}`.`{table}` ({ddl}) USING {warehouse.fmt}"
                        f"{partitioned} LOCATION '{warehouse.path(layer, table)}'"
                    )
                if warehouse.partition_columns(layer, table):
                    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
                spark.catalog.refreshTable(f"{layer}.{table}")
                spark.table(f"{layer}.{table}").isEmpty()  # fails where the files can't be read
                rows.append((layer, table, True))
            except Exception as exc:
                log.warning("could not register %s.%s: %s", layer, table, exc)
                rows.append((layer, table, False))
    return spark.createDataFrame(rows, "database string, table_name string, registered boolean")


def _location(spark, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def _qualified(spark, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString()


def list_tables(warehouse: Warehouse, only_this_warehouse: bool = True) -> DataFrame:
    """Registered tables per database, leaving out ``default`` and temporary views.

    By default only tables stored below this warehouse's root are listed, so
    tables a session registered from elsewhere do not show up.
    """
    spark = warehouse.spark
    root = _qualified(spark, warehouse.root).rstrip("/") + "/"
    rows = []
    for db in spark.catalog.listDatabases():
        if db.name == "default":
            continue
        for t in spark.catalog.listTables(db.name):
            if t.isTemporary:
                continue
            if only_this_warehouse and not (_location(spark, f"`{db.name}`.`{t.name}`") or "").startswith(root):
                continue
            rows.append((db.name, t.name))
    return spark.createDataFrame(sorted(rows), "database string, table_name string")
