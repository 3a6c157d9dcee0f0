"""Catalog jobs over a warehouse filled by the pipelines' bronze, silver and
gold loads: register every stored table by name, and list what is registered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.context import run_folder
from strata.plans.bikeshare import jobs as bikeshare
from strata.plans.catalog import jobs as catalog
from strata.plans.directory import jobs as directory
from strata.plans.marketplace import jobs as marketplace
from strata.plans.marketplace.layers import load_bronze_frames, load_silver
from strata.plans.marketplace.schemas import SOURCES
from strata.sinks.tables import list_tables, register_tables
from strata.sinks.warehouse import Warehouse


def fill_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Run the loads of all four pipelines into one fresh warehouse."""
    wh = Warehouse(spark, run_folder(spark, "warehouse"))
    as_of = marketplace.newest_purchase_date(marketplace.read_export(spark, folder, "mkt_orders"))
    load_bronze_frames(wh, {s: marketplace.read_export(spark, folder, s) for s in SOURCES}, as_of)
    for s in SOURCES:
        load_silver(wh, s)
    bikeshare.append_new_files(wh, bikeshare.read_feed_files(spark, folder))
    pages = directory.read_pages(spark, folder)
    wh.overwrite(pages, "bronze", directory.LANDING)
    history = directory.history_rows(pages)
    wh.overwrite(history, "silver", directory.HISTORY, partition_by="date_ref_carga")
    wh.overwrite(directory.current_rows(wh.read("silver", directory.HISTORY)), "silver", directory.CURRENT, partition_by="date_ref_carga")
    wh.overwrite(directory.type_matrix_of(wh.read("silver", directory.CURRENT), directory.newest_load_day(pages)), "gold", directory.MATRIX)
    catalog.load_bronze(wh, catalog.read_catalog_files(spark, folder))
    return wh


def register_all(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a warehouse from the landed tables, then register every table in it."""
    wh = fill_warehouse(spark, folder)
    register_tables(wh)
    return register_tables(wh)


def list_all(spark: SparkSession, folder: str) -> DataFrame:
    """Registered tables per database after registering a freshly filled warehouse."""
    wh = fill_warehouse(spark, folder)
    register_tables(wh)
    return list_tables(wh)
