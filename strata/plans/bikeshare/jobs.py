"""Bike-share pipeline: landed feed snapshots to a shared bronze table, flat
silver history per feed, and a gold current-state table per feed.

* bronze: one row per landed file (a file landed twice is loaded once),
  partitioned by feed type; the nested ``data`` struct is kept as landed.
* silver: the newest snapshot of a feed flattened into typed rows, appended
  to the feed's history; a backfill flattens every snapshot once.
* gold: per key, the entry of the newest snapshot that lists it. Keys that
  vanish keep their last entry. Entries with a NULL key are left out, and a
  snapshot giving one key two different entries is rejected whole; both are
  reported in side tables.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.context import run_folder
from strata.functions.columns import epoch_to_timestamp, utc_date
from strata.operators.quality import QualityError, assert_min_rows
from strata.operators.shape import filter_equals
from strata.operators.snapshots import latest_per_key, latest_snapshot, reject_conflicting_snapshots
from strata.plans.bikeshare.feeds import BIKES, ENVELOPE, PRICING, STATION_STATUS, STATIONS, VEHICLE_TYPES, FeedSpec
from strata.plans.runner import run_parallel
from strata.sinks.tables import merge_newer_into
from strata.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

BRONZE = "bike_feeds"


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landed feed files table ``bike_feed_files`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/bike_feed_files.parquet")


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, run_folder(spark, purpose))


# ------------------------------------------------------------------ bronze

def bronze_rows(landed: DataFrame) -> DataFrame:
    """One envelope row per distinct landed file, with ``last_updated_ts``."""
    cols = [c for c in ("source_file", "landed_at", "type", "last_updated", "ttl", "version", "data") if c in landed.columns]
    return (
        landed.select(*cols)
        .dropDuplicates(["source_file"])
        .withColumn("last_updated_ts", epoch_to_timestamp(F.col("last_updated")))
    )


def append_new_files(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Append files not yet in bronze; return the rows appended (lazily re-read).

    Files already loaded are found with an anti-join on ``source_file``, so
    reruns and files landed twice add nothing. New nested fields widen the
    table schema; older rows read them as NULL.
    """
    new = bronze_rows(landed)
    if not warehouse.exists("bronze", BRONZE):
        warehouse.append(new, "bronze", BRONZE, partition_by="type", merge_schema=True)
        return new
    loaded = warehouse.read("bronze", BRONZE).select("source_file")
    # Materialised before the append: the anti-join reads the table being extended.
    new = new.join(loaded, "source_file", "left_anti").checkpoint(eager=True)
    if not new.isEmpty():
        warehouse.append(new, "bronze", BRONZE, partition_by="type", merge_schema=True)
    return new


def bronze_summary(bronze: DataFrame) -> DataFrame:
    """The envelope columns plus the number of records in each ``data`` list."""

    def n(field: str):
        arr = F.col(f"data.{field}")
        return F.when(arr.isNotNull(), F.size(arr)).cast("int")

    return bronze.select(
        "source_file",
        "type",
        F.col("last_updated").cast("long").alias("last_updated"),
        F.col("ttl").cast("long").alias("ttl"),
        F.col("version").cast("string").alias("version"),
        "last_updated_ts",
        n("bikes").alias("n_bikes"),
        n("plans").alias("n_plans"),
        n("stations").alias("n_stations"),
        n("vehicle_types").alias("n_vehicle_types"),
    )


def bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed feed file once into the shared bronze table."""
    wh = _warehouse(spark, "bikeshare-bronze")
    append_new_files(wh, read_feed_files(spark, folder))
    return bronze_summary(wh.read("bronze", BRONZE))


def newest_snapshot_date(bronze: DataFrame) -> dt.date:
    row = bronze.select(F.max(utc_date(epoch_to_timestamp(F.col("last_updated")))).alias("d")).first()
    return row["d"] if row and row["d"] else dt.date(1970, 1, 1)


def _retain(warehouse: Warehouse, keep: Column) -> None:
    """Drop bronze rows that ``keep`` rules out; without any, the table is not written again."""
    bronze = warehouse.read("bronze", BRONZE)
    if not bronze.filter(~keep).isEmpty():
        warehouse.replace(bronze.filter(keep), "bronze", BRONZE, partition_by="type")


def retain_recent_job(spark: SparkSession, folder: str, n_days: int = 7) -> DataFrame:
    """Load bronze, then drop snapshots dated before the run date minus ``n_days``.

    The run date is the newest snapshot's UTC date; seven days is the window
    kept for the 20-minute feeds.
    """
    wh = _warehouse(spark, "bikeshare-retain")
    append_new_files(wh, read_feed_files(spark, folder))
    bronze = wh.read("bronze", BRONZE)
    as_of = newest_snapshot_date(bronze)
    _retain(wh, F.coalesce(utc_date(F.col("last_updated_ts")) >= F.lit(as_of - dt.timedelta(days=n_days)), F.lit(True)))
    return bronze_summary(wh.read("bronze", BRONZE))


# ------------------------------------------------------------------ flattening

def flatten(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every record of the feed's envelopes as a typed row (not de-duplicated).

    NULL and empty record lists give no row.
    """
    feed = filter_equals(bronze, "type", spec.feed).select(
        "last_updated", F.explode(F.col(f"data.{spec.array}")).alias("__e")
    )
    e = F.col("__e")
    return feed.select(*[fn(e).alias(name) for name, fn in spec.columns])


def empty_bronze(spark: SparkSession) -> DataFrame:
    schema = T.StructType(list(ENVELOPE.fields) + [T.StructField("last_updated_ts", T.TimestampType())])
    return spark.createDataFrame([], schema)


def gold_schema(spark: SparkSession, spec: FeedSpec) -> T.StructType:
    return flatten(empty_bronze(spark), spec).select(*spec.gold_names).schema


def newest_rows(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """The newest snapshot of a feed (all zones), flattened, equal rows collapsed."""
    feed = bronze.filter(F.col("type") == F.lit(spec.feed))
    return flatten(latest_snapshot(feed, "last_updated"), spec).dropDuplicates()


def history_rows(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every snapshot of a feed flattened once; equal rows of a snapshot collapse."""
    return flatten(bronze, spec).dropDuplicates()


def append_newest_snapshot(warehouse: Warehouse, spec: FeedSpec, min_rows: int = 1) -> DataFrame:
    """Append the newest snapshot of a feed to its silver history.

    A snapshot already in the history is skipped; a snapshot that yields
    fewer than ``min_rows`` rows fails with ``No Data``. Returns the stored
    rows of that snapshot.
    """
    bronze = warehouse.read("bronze", BRONZE)
    rows = newest_rows(bronze, spec).checkpoint(eager=True)
    assert_min_rows(rows, min_rows, f"the newest {spec.feed} snapshot")
    newest = rows.agg(F.max("last_updated")).first()[0]
    if warehouse.exists("silver", spec.silver_table):
        stored = warehouse.read("silver", spec.silver_table)
        if not stored.filter(F.col("last_updated") == F.lit(newest)).isEmpty():
            log.info("%s snapshot %s already stored; skipped", spec.feed, newest)
            return stored.filter(F.col("last_updated") == F.lit(newest))
    warehouse.append(rows, "silver", spec.silver_table)
    return warehouse.read("silver", spec.silver_table).filter(F.col("last_updated") == F.lit(newest))


# ------------------------------------------------------------------ gold

def current_state(bronze: DataFrame, spec: FeedSpec, flattened: bool = False):
    """Gold rows of a feed from all its snapshots, plus what was left out.

    Returns ``(rows, null_keys, rejected)``; ``flattened`` means ``bronze``
    already holds the feed's gold columns.
    """
    flat = bronze if flattened else flatten(bronze, spec).select(*spec.gold_names)
    check = reject_conflicting_snapshots(flat, "last_updated", spec.key)
    rows = latest_per_key(check.accepted, spec.key, "last_updated")
    return rows, check.null_keys, check.rejected


def write_current_state(warehouse: Warehouse, bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Build the gold table of a feed and its two report tables; return the table."""
    spark = warehouse.spark
    warehouse.ensure("gold", spec.gold_table, gold_schema(spark, spec))
    flat = flatten(bronze, spec).select(*spec.gold_names).dropDuplicates().persist()
    try:
        rows, null_keys, rejected = current_state(flat, spec, flattened=True)
        run_parallel(
            [
                lambda: warehouse.overwrite(rows, "gold", spec.gold_table),
                lambda: warehouse.overwrite(null_keys, "gold", f"{spec.gold_table}_null_keys", replace_schema=True),
                lambda: warehouse.overwrite(rejected, "gold", f"{spec.gold_table}_rejected_snapshots", replace_schema=True),
            ]
        )
    finally:
        flat.unpersist()
    return warehouse.read("gold", spec.gold_table)


def apply_snapshots(warehouse: Warehouse, envelopes: DataFrame, spec: FeedSpec) -> None:
    """Incremental gold update from a batch of envelopes (any order, replays allowed).

    Within the batch each key keeps its newest accepted entry; against the
    stored table a row is replaced only by an entry at least as new. Rows of a
    snapshot that a late file makes conflicting are withdrawn.
    """
    rows, _, rejected = current_state(envelopes, spec)
    merge_newer_into(
        warehouse, rows, "gold", spec.gold_table, spec.key, "last_updated", schema=gold_schema(warehouse.spark, spec)
    )
    withdraw_snapshots(warehouse, rejected, spec)


def withdraw_snapshots(warehouse: Warehouse, rejected: DataFrame, spec: FeedSpec) -> None:
    """Give the keys whose gold row is from a rejected snapshot their entry of
    the newest other snapshot in bronze; keys without one leave the table."""
    gold = warehouse.read("gold", spec.gold_table)
    stale = gold.join(rejected, "last_updated", "left_semi").select(spec.key).checkpoint()
    if stale.isEmpty():
        return
    rows, _, _ = current_state(warehouse.read("bronze", BRONZE), spec)
    kept = gold.join(stale, spec.key, "left_anti").unionByName(rows.join(stale, spec.key, "left_semi"))
    warehouse.replace(kept.select(*gold.columns), "gold", spec.gold_table)


# ------------------------------------------------------------------ registered jobs

def _with_bronze(spark: SparkSession, folder: str, purpose: str) -> Warehouse:
    wh = _warehouse(spark, purpose)
    append_new_files(wh, read_feed_files(spark, folder))
    return wh


def _silver(spark: SparkSession, folder: str, spec: FeedSpec) -> DataFrame:
    wh = _with_bronze(spark, folder, f"bikeshare-silver-{spec.feed}")
    return append_newest_snapshot(wh, spec).select(*spec.names)


def _history(spark: SparkSession, folder: str, spec: FeedSpec) -> DataFrame:
    wh = _with_bronze(spark, folder, f"bikeshare-history-{spec.feed}")
    wh.overwrite(history_rows(wh.read("bronze", BRONZE), spec), "silver", spec.silver_table)
    return wh.read("silver", spec.silver_table).select(*spec.names)


def _gold(spark: SparkSession, folder: str, spec: FeedSpec) -> DataFrame:
    wh = _with_bronze(spark, folder, f"bikeshare-gold-{spec.feed}")
    return write_current_state(wh, wh.read("bronze", BRONZE), spec).select(*spec.gold_names)


def silver_bikes(spark: SparkSession, folder: str) -> DataFrame:
    """Newest bike_status snapshot, one row per distinct bike entry."""
    return _silver(spark, folder, BIKES)


def silver_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Newest station_information snapshot, one row per distinct station entry."""
    return _silver(spark, folder, STATIONS)


def silver_station_status(spark: SparkSession, folder: str) -> DataFrame:
    """Newest station_status snapshot with availability counts."""
    return _silver(spark, folder, STATION_STATUS)


def silver_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Newest system_pricing_plan snapshot, one row per distinct plan entry."""
    return _silver(spark, folder, PRICING)


def silver_vehicle_types(spark: SparkSession, folder: str) -> DataFrame:
    """Newest vehicle_types snapshot, one row per distinct vehicle type entry."""
    return _silver(spark, folder, VEHICLE_TYPES)


def bike_history(spark: SparkSession, folder: str) -> DataFrame:
    """Silver bike history backfilled from every bike_status snapshot."""
    return _history(spark, folder, BIKES)


def station_information_history(spark: SparkSession, folder: str) -> DataFrame:
    """Silver station information history from every snapshot."""
    return _history(spark, folder, STATIONS)


def station_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Silver station status history from every snapshot."""
    return _history(spark, folder, STATION_STATUS)


def pricing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Silver pricing plan history from every snapshot."""
    return _history(spark, folder, PRICING)


def vehicle_types_history(spark: SparkSession, folder: str) -> DataFrame:
    """Silver vehicle type history from every snapshot."""
    return _history(spark, folder, VEHICLE_TYPES)


def gold_bikes(spark: SparkSession, folder: str) -> DataFrame:
    """Last known state of every bike."""
    return _gold(spark, folder, BIKES)


def gold_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Last known details of every station."""
    return _gold(spark, folder, STATIONS)


def gold_station_status(spark: SparkSession, folder: str) -> DataFrame:
    """Last known availability of every station."""
    return _gold(spark, folder, STATION_STATUS)


def gold_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Last known terms of every pricing plan."""
    return _gold(spark, folder, PRICING)


def gold_vehicle_types(spark: SparkSession, folder: str) -> DataFrame:
    """Last known description of every vehicle type."""
    return _gold(spark, folder, VEHICLE_TYPES)


# ------------------------------------------------------------------ poll cycle

# Days of bronze kept per feed: a week for the 20-minute feeds, two days for the daily ones.
RETAIN_DAYS = {
    "bike_status": 7,
    "station_status": 7,
    "station_information": 2,
    "system_pricing_plan": 2,
    "vehicle_types": 2,
}


def poll_cycle(warehouse: Warehouse, landed: DataFrame, as_of: dt.date, cycle: str) -> DataFrame:
    """One polling cycle: load the newly landed files, append each feed's
    newest snapshot to silver, merge the new snapshots into gold and then drop
    bronze snapshots past each feed's retention.

    Feeds are independent steps: a feed whose newest snapshot has no rows is
    reported as failed and the other feeds still run. Returns one row per
    step: ``cycle``, ``step``, ``status``.
    """
    from strata.plans.bikeshare.feeds import FEEDS

    log_rows = []
    append_new_files(warehouse, landed)
    log_rows.append((cycle, "bronze", "done"))
    for feed, spec in FEEDS.items():
        try:
            append_newest_snapshot(warehouse, spec)
            log_rows.append((cycle, f"silver_{feed}", "done"))
        except QualityError as exc:
            log_rows.append((cycle, f"silver_{feed}", f"failed: {exc}"))
        touched = landed.filter(F.col("type") == F.lit(feed)).select("last_updated").distinct()
        snapshots = warehouse.read("bronze", BRONZE).filter(F.col("type") == F.lit(feed)).join(
            touched, "last_updated", "left_semi"
        )
        apply_snapshots(warehouse, snapshots, spec)
        log_rows.append((cycle, f"gold_{feed}", "done"))
    day, expired = utc_date(F.col("last_updated_ts")), F.lit(False)
    for feed, days in RETAIN_DAYS.items():
        expired = expired | ((F.col("type") == F.lit(feed)) & (day < F.lit(as_of - dt.timedelta(days=days))))
    _retain(warehouse, ~F.coalesce(expired, F.lit(False)))
    log_rows.append((cycle, "retain", "done"))
    return warehouse.spark.createDataFrame(log_rows, "cycle string, step string, status string")


def rejected_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: snapshots rejected because one key has two different entries
    (with the number of such keys), and entries left out for a NULL key."""
    from strata.plans.bikeshare.feeds import FEEDS

    bronze = bronze_rows(read_feed_files(spark, folder))
    parts = []
    for feed, spec in FEEDS.items():
        _, null_keys, rejected = current_state(bronze, spec)
        parts.append(
            rejected.select(
                F.lit(feed).alias("feed"),
                F.lit("conflicting entries").alias("finding"),
                "last_updated",
                F.col("conflicting_keys").cast("long").alias("entries"),
            )
        )
        parts.append(
            null_keys.groupBy("last_updated").agg(F.count(F.lit(1)).alias("entries")).select(
                F.lit(feed).alias("feed"), F.lit("null key").alias("finding"), "last_updated", "entries"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def station_occupancy(history: DataFrame) -> DataFrame:
    """Per station and UTC hour: snapshots seen and the mean bikes and docks
    available over them (exact sums divided once by the counts)."""
    hour = F.timestamp_seconds(F.floor(F.col("last_updated") / 3600) * 3600)
    keyed = history.filter(F.col("station_id").isNotNull())
    grouped = keyed.groupBy("station_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum("num_bikes_available").alias("__bikes"),
        F.count("num_bikes_available").alias("__nb"),
        F.sum("num_docks_available").alias("__docks"),
        F.count("num_docks_available").alias("__nd"),
    )
    return grouped.select(
        "station_id",
        "hour",
        "snapshots",
        F.when(F.col("__nb") > 0, F.col("__bikes").cast("double") / F.col("__nb")).alias("mean_bikes_available"),
        F.when(F.col("__nd") > 0, F.col("__docks").cast("double") / F.col("__nd")).alias("mean_docks_available"),
    )


def station_occupancy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly station occupancy from the station status history."""
    wh = _with_bronze(spark, folder, "bikeshare-occupancy")
    wh.overwrite(history_rows(wh.read("bronze", BRONZE), STATION_STATUS), "silver", STATION_STATUS.silver_table)
    out = station_occupancy(wh.read("silver", STATION_STATUS.silver_table))
    wh.overwrite(out, "gold", "bikeshare_station_occupancy")
    return wh.read("gold", "bikeshare_station_occupancy")
