"""Marketplace bronze and silver: land the CSV exports, then type the newest load.

Bronze holds every export row unchanged, as text, plus ``dat_ref_carga`` (the
run date as ``yyyy-MM-dd`` text), partitioned by that column and replaced on
each run. Silver keeps the newest load date of a bronze table, drops the load
column and applies the declared types.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.shape import stamp_load_date
from strata.operators.snapshots import latest_load
from strata.plans.marketplace.schemas import apply_declared_schema, check_source
from strata.sinks.warehouse import Warehouse
from strata.sources.files import find_sources, scan_csv_strings

LOAD_COLUMN = "dat_ref_carga"


def _summary(spark: SparkSession, warehouse: Warehouse, tables: list[str], as_of: dt.date) -> DataFrame:
    """One row per written bronze table, counted lazily from the stored rows."""
    if not tables:
        return spark.createDataFrame([], "table_name string, rows bigint, dat_ref_carga string")
    parts = [
        warehouse.read("bronze", t)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), F.col("rows").cast("long"), F.lit(as_of.isoformat()).alias(LOAD_COLUMN))
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_bronze_frames(
    warehouse: Warehouse, frames: dict[str, DataFrame], as_of: dt.date, parallel: int = 4
) -> DataFrame:
    """Write each export (already read as text) as a bronze table named after it.

    The tables are independent, so up to ``parallel`` writes are submitted at
    once and share the cluster. Returns one row per table: ``table_name``,
    ``rows`` written, ``dat_ref_carga``.
    """

    def write(name: str) -> str:
        stamped = stamp_load_date(frames[name], as_of, LOAD_COLUMN, as_text=True)
        warehouse.overwrite(stamped, "bronze", name, partition_by=LOAD_COLUMN, replace_schema=True)
        return name

    names = list(frames)
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(names) or 1))) as pool:
        written = list(pool.map(write, names))
    return _summary(warehouse.spark, warehouse, written, as_of)


def load_bronze(
    spark: SparkSession, landing: str, warehouse: Warehouse, as_of: dt.date, multi_line: bool = True, parallel: int = 4
) -> DataFrame:
    """Land every ``*.csv`` export of ``landing`` as a bronze table named after its stem.

    No exports at all is a successful run that writes nothing.
    """
    sources = find_sources(spark, landing)
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(sources) or 1))) as pool:
        readers = dict(zip(sources, pool.map(lambda path: scan_csv_strings(spark, path, multi_line), sources.values())))
    return load_bronze_frames(warehouse, readers, as_of, parallel)


def silver_frame(bronze: DataFrame, source: str) -> DataFrame:
    """The newest load of a bronze table, typed by its declaration (lazy)."""
    source = check_source(source)
    return apply_declared_schema(latest_load(bronze, LOAD_COLUMN), source)


def load_silver(warehouse: Warehouse, source: str) -> DataFrame:
    """Overwrite ``silver.<source>`` with the typed newest bronze load and return it."""
    source = check_source(source)
    typed = silver_frame(warehouse.read("bronze", source), source)
    warehouse.overwrite(typed, "silver", source, replace_schema=True)
    return warehouse.read("silver", source)
