"""Streaming forms of the bronze loads and current-state tables.

Each function consumes what has landed since the last run (its checkpoint
says where that was) and stops. The final tables equal the batch backfills
over the same files, whatever the number of runs, their boundaries, repeated
files or files landing late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.bikeshare import feeds as bike_feeds
from strata.plans.bikeshare import jobs as bikeshare
from strata.plans.catalog import jobs as catalog
from strata.plans.directory import jobs as directory
from strata.plans.directory.cleaning import RECORD_SCHEMA, load_day
from strata.sinks.warehouse import Warehouse
from strata.streaming.landing import file_stream, run_available, text_file_stream

# A landed bike-share feed file: a one-line JSON array holding one envelope.
FEED_FILE = T.StructType([f for f in bike_feeds.ENVELOPE.fields if f.name not in ("source_file", "type")])


def _feed_stream(warehouse: Warehouse, landing: str) -> DataFrame:
    stream = file_stream(warehouse.spark, landing, FEED_FILE)
    return stream.select(
        "source_file",
        "landed_at",
        F.col("source_folder").alias("type"),
        "last_updated",
        "ttl",
        "version",
        "data",
    )


def bikeshare_ingest(warehouse: Warehouse, landing: str, checkpoint: str) -> DataFrame:
    """Load newly landed feed files into the bronze feed table, each file once."""

    def batch(df: DataFrame, epoch: int) -> None:
        bikeshare.append_new_files(warehouse, df)

    run_available(_feed_stream(warehouse, landing), batch, checkpoint)
    return bikeshare.bronze_summary(warehouse.read("bronze", bikeshare.BRONZE))


def bikeshare_current_state(
    warehouse: Warehouse, landing: str, checkpoint: str, specs: list[bike_feeds.FeedSpec]
) -> None:
    """Keep bronze and the gold tables of ``specs`` up to date as files land.

    For each snapshot touched by a batch, the whole snapshot (all its zone
    files) is re-read from bronze and merged into gold; a row is only
    replaced by an entry at least as new as the stored one.
    """

    def batch(df: DataFrame, epoch: int) -> None:
        bikeshare.append_new_files(warehouse, df)
        bronze = warehouse.read("bronze", bikeshare.BRONZE)
        for spec in specs:
            # from the batch itself: after a stop between the two writes its files are in bronze already
            touched = df.filter(F.col("type") == F.lit(spec.feed)).select("last_updated").distinct()
            snapshots = bronze.filter(F.col("type") == F.lit(spec.feed)).join(touched, "last_updated", "left_semi")
            bikeshare.apply_snapshots(warehouse, snapshots, spec)

    run_available(_feed_stream(warehouse, landing), batch, checkpoint)


def catalog_ingest(warehouse: Warehouse, landing: str, checkpoint: str) -> None:
    """Parse newly landed catalog files into the per-type bronze tables."""

    def batch(df: DataFrame, epoch: int) -> None:
        catalog.load_bronze(warehouse, df)

    run_available(text_file_stream(warehouse.spark, landing), batch, checkpoint)


def catalog_current_state(
    warehouse: Warehouse, landing: str, checkpoint: str, entity: str, processed_at: dt.datetime | None = None
) -> None:
    """Keep bronze and the silver table of ``entity`` up to date as files land."""

    def batch(df: DataFrame, epoch: int) -> None:
        catalog.load_bronze(warehouse, df)
        snapshots = catalog.touched_snapshots(warehouse, df, entity)
        if snapshots is not None:
            catalog.apply_envelopes(warehouse, snapshots, entity, processed_at)

    run_available(text_file_stream(warehouse.spark, landing), batch, checkpoint)


def directory_current_state(warehouse: Warehouse, landing: str, checkpoint: str) -> None:
    """Keep the directory landing, history and current tables up to date.

    Every load day touched by a batch is re-validated from all of its landed
    files; its history partition is replaced and its rows are merged into
    the current table, where an older day never overwrites a newer one.
    """
    schema = RECORD_SCHEMA

    def batch(df: DataFrame, epoch: int) -> None:
        records = df.select("source_file", *schema.fieldNames())
        if warehouse.exists("bronze", directory.LANDING):
            stored = warehouse.read("bronze", directory.LANDING).select("source_file").distinct()
            records = records.join(stored, "source_file", "left_anti")
        records = records.checkpoint(eager=True)
        if not records.isEmpty():
            warehouse.append(records, "bronze", directory.LANDING)
        if not warehouse.exists("bronze", directory.LANDING):
            return
        landing_rows = warehouse.read("bronze", directory.LANDING)
        # from the batch itself: after a stop between the writes its records are stored already
        touched = df.select(load_day("source_file").alias("__day")).distinct()
        day_rows = landing_rows.join(touched, load_day("source_file") == F.col("__day"), "left_semi")
        days = directory.day_batches(day_rows)
        history = directory.clean_records(days.accepted).checkpoint(eager=True)
        warehouse.overwrite_partitions(history, "silver", directory.HISTORY, "date_ref_carga")
        current = directory.current_rows(history)
        directory.merge_current(warehouse, current)
        directory.withdraw_days(warehouse, days.rejected)

    run_available(file_stream(warehouse.spark, landing, schema), batch, checkpoint)
