"""Film-catalog pipeline: landed JSON files to one bronze envelope table per
entity type, then a silver current-state table per type.

Bronze parses each landed file once (a file landed twice is loaded once) and
keeps ``data`` as an array of entity records. Files that are not a JSON
array of envelopes are reported in ``bronze.catalog_rejected_files``.

Silver flattens every snapshot (one ``last_updated``) of a type: entities with
a NULL id are dropped, equal rows of a snapshot collapse, and a snapshot that
gives one id two different rows is rejected whole. Per id the row of the
newest accepted snapshot wins; ids are never deleted.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import run_folder
from strata.functions.columns import epoch_to_timestamp
from strata.operators.quality import QualityError
from strata.operators.shape import FlattenSpec, add_audit_columns, flatten_by_spec
from strata.operators.snapshots import latest_per_key, reject_conflicting_snapshots
from strata.plans.catalog.entities import (
    ENTITY_FIELDS,
    ENTITY_TYPES,
    bronze_table,
    entity_schema,
    raw_envelopes_schema,
    silver_table,
)
from strata.plans.runner import run_parallel
from strata.sinks.tables import merge_newer_into
from strata.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

REJECTED = "catalog_rejected_files"


def read_catalog_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landed catalog files table ``catalog_files`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/catalog_files.parquet")


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, run_folder(spark, purpose))


def newest_landing(files: DataFrame) -> dt.datetime | None:
    """The run time of a backfill: the instant the newest file landed."""
    return files.agg(F.max("landed_at")).first()[0]


# ------------------------------------------------------------------ bronze

def parse_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed files into envelope rows and rejected files.

    Envelope rows keep each entity as its JSON text for now. A file whose text is
    not a JSON array of envelopes with a type and a data list is rejected with a
    reason. One that holds an envelope of an unknown type is reported too, but
    its other envelopes are loaded.
    """
    distinct = files.select("source_file", "content").dropDuplicates(["source_file"])
    # from_json also takes a bare object for an array, and ignores text after the array
    is_array = F.col("content").rlike(r"(?s)^\s*\[.*\]\s*$")
    parsed = distinct.select(
        "source_file", F.when(is_array, F.from_json("content", raw_envelopes_schema())).alias("envs")
    )
    valid = F.col("envs").isNotNull() & (F.size("envs") > 0) & F.forall(
        "envs", lambda e: e["type"].isNotNull() & e["data"].isNotNull()
    )
    valid = F.coalesce(valid, F.lit(False))
    known = F.forall("envs", lambda e: e["type"].isin(*ENTITY_TYPES))
    rejected = parsed.filter(~valid | ~known).select(
        "source_file",
        F.when(valid, F.lit("an envelope of an unknown type"))
        .otherwise(F.lit("not a JSON array of envelopes with type and data")).alias("reason"),
    )
    envelopes = parsed.filter(valid).select("source_file", F.explode("envs").alias("e")).select(
        "source_file",
        F.col("e.type").alias("type"),
        F.col("e.data").alias("raw_data"),
        F.col("e.ttl").alias("ttl"),
        F.col("e.version").alias("version"),
        F.col("e.last_updated").alias("last_updated"),
    ).filter(F.col("type").isin(*ENTITY_TYPES))
    return envelopes, rejected


def typed_envelopes(envelopes: DataFrame, entity: str) -> DataFrame:
    """Envelopes of one type with ``data`` parsed into entity records.

    ``raw_data`` keeps their JSON texts, with all fields, declared or not.
    """
    schema = entity_schema(entity)
    return envelopes.filter(F.col("type") == F.lit(entity)).select(
        "source_file",
        "type",
        F.transform("raw_data", lambda x: F.from_json(x, schema)).alias("data"),
        "ttl",
        "version",
        "last_updated",
        epoch_to_timestamp(F.col("last_updated")).alias("last_updated_ts"),
        "raw_data",
    )


def load_bronze(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Append envelopes of files not loaded before to one table per type and
    return those envelopes (type, snapshot time and raw entities)."""
    new_files = files
    loaded = [
        warehouse.read("bronze", bronze_table(t)).select("source_file")
        for t in ENTITY_TYPES
        if warehouse.exists("bronze", bronze_table(t))
    ]
    if warehouse.exists("bronze", REJECTED):
        loaded.append(warehouse.read("bronze", REJECTED).select("source_file"))
    for seen in loaded:
        new_files = new_files.join(seen, "source_file", "left_anti")
    envelopes, rejected = parse_files(new_files)
    # Parsed once and reused by the five per-type appends.
    envelopes = envelopes.checkpoint(eager=True)
    types = {r[0] for r in envelopes.select("type").distinct().collect()}  # known types only
    appends = [
        (lambda e=entity: warehouse.append(typed_envelopes(envelopes, e), "bronze", bronze_table(e), partition_by="type"))
        for entity in ENTITY_TYPES
        if entity in types
    ]
    run_parallel(appends + [lambda: warehouse.append(rejected, "bronze", REJECTED)])
    return envelopes


def touched_snapshots(warehouse: Warehouse, files: DataFrame, entity: str) -> DataFrame | None:
    """Bronze rows of all snapshots that ``files`` belong to, or None when they hold no such entity.

    The files are looked up in bronze, not among those just added to it, so a
    run that stopped between its two writes finds them again.
    """
    if not warehouse.exists("bronze", bronze_table(entity)):
        return None
    bronze = warehouse.read("bronze", bronze_table(entity))
    touched = bronze.join(files.select("source_file").distinct(), "source_file", "left_semi").select("last_updated").distinct()
    return None if touched.isEmpty() else bronze.join(touched, "last_updated", "left_semi")


SUMMARY = "source_file string, type string, ttl long, version double, last_updated double, last_updated_ts timestamp, records int"


def bronze_summary(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        "source_file", "type", "ttl", "version", "last_updated", "last_updated_ts",
        F.size("data").cast("int").alias("records"),
    )


def bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every landed catalog file once into the per-type bronze tables."""
    wh = _warehouse(spark, "catalog-bronze")
    load_bronze(wh, read_catalog_files(spark, folder))
    out = spark.createDataFrame([], SUMMARY)
    for entity in ENTITY_TYPES:
        if wh.exists("bronze", bronze_table(entity)):
            out = out.union(bronze_summary(wh.read("bronze", bronze_table(entity))))
    return out


# ------------------------------------------------------------------ silver

def flatten_entities(bronze: DataFrame, entity: str) -> DataFrame:
    """One row per entity of every snapshot: the snapshot time and the fields
    (equal rows are collapsed later, per snapshot)."""
    spec = FlattenSpec(
        explode_col="data", fields=[n for n, _ in ENTITY_FIELDS[entity]], keep=["last_updated", "last_updated_ts"]
    )
    return flatten_by_spec(bronze, spec, distinct=False)


def silver_columns(entity: str) -> list[str]:
    return ["last_updated", "last_updated_ts", *[n for n, _ in ENTITY_FIELDS[entity]], "date_ref_carga", "processed_at"]


def current_entities(bronze: DataFrame, entity: str, processed_at: dt.datetime | None):
    """Silver rows of a type from all its snapshots; returns ``(rows, rejected, empty)``.

    ``empty`` lists accepted snapshots that yield no row.
    """
    flat = flatten_entities(bronze, entity).filter(F.col("id").isNotNull())
    check = reject_conflicting_snapshots(flat, "last_updated", "id")
    rows = latest_per_key(check.accepted, "id", "last_updated")
    stamped = add_audit_columns(rows, processed_at)
    snapshots = bronze.select("last_updated").distinct().join(check.rejected.select("last_updated"), "last_updated", "left_anti")
    empty = snapshots.join(check.accepted.select("last_updated").distinct(), "last_updated", "left_anti")
    return stamped.select(*silver_columns(entity)), check.rejected, empty


def write_silver(warehouse: Warehouse, entity: str, processed_at: dt.datetime | None) -> DataFrame:
    """Build the silver table of a type from its bronze table; fail on an
    accepted snapshot without rows."""
    bronze = warehouse.read("bronze", bronze_table(entity))
    rows, rejected, empty = current_entities(bronze, entity, processed_at)
    missing = empty.limit(5).collect()
    if missing:
        raise QualityError(f"No Data: {entity} snapshots {[r[0] for r in missing]} yield no row")
    warehouse.overwrite(rows, "silver", silver_table(entity), partition_by="date_ref_carga", replace_schema=True)
    warehouse.overwrite(rejected, "silver", f"{silver_table(entity)}_rejected_snapshots", replace_schema=True)
    return warehouse.read("silver", silver_table(entity)).select(*silver_columns(entity))


def apply_envelopes(warehouse: Warehouse, bronze_batch: DataFrame, entity: str, processed_at: dt.datetime | None) -> None:
    """Incremental silver update from a batch of bronze envelopes of one type;
    an older snapshot never overwrites a newer row, replays change nothing."""
    rows, _, _ = current_entities(bronze_batch, entity, processed_at)
    merge_newer_into(warehouse, rows, "silver", silver_table(entity), "id", "last_updated", partition_by="date_ref_carga")


def _silver(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    files = read_catalog_files(spark, folder)
    wh = _warehouse(spark, f"catalog-silver-{entity}")
    load_bronze(wh, files)
    return write_silver(wh, entity, newest_landing(files))


def silver_films(spark: SparkSession, folder: str) -> DataFrame:
    """Current films: per id, the row of the newest snapshot listing it."""
    return _silver(spark, folder, "films")


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Current locations: per id, the row of the newest snapshot listing it."""
    return _silver(spark, folder, "locations")


def silver_people(spark: SparkSession, folder: str) -> DataFrame:
    """Current people: per id, the row of the newest snapshot listing it."""
    return _silver(spark, folder, "people")


def silver_species(spark: SparkSession, folder: str) -> DataFrame:
    """Current species: per id, the row of the newest snapshot listing it."""
    return _silver(spark, folder, "species")


def silver_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Current vehicles: per id, the row of the newest snapshot listing it."""
    return _silver(spark, folder, "vehicles")


# ------------------------------------------------------------------ daily run

def daily_run(warehouse: Warehouse, landed: DataFrame, run_day: dt.date, processed_at: dt.datetime | None) -> DataFrame:
    """One day of the catalog pipeline over the files landed for it.

    Loads new files into bronze, then refreshes each silver table from the
    snapshots those files brought; an older snapshot landing late never
    overwrites a newer row. Returns one row per step with its status.
    """
    from strata.plans.runner import run_steps

    def refresh(entity: str):
        def step():
            snapshots = touched_snapshots(warehouse, landed, entity)
            if snapshots is not None:
                apply_envelopes(warehouse, snapshots, entity, processed_at)

        return step

    steps = [("bronze", lambda: load_bronze(warehouse, landed))] + [(f"silver_{e}", refresh(e)) for e in ENTITY_TYPES]
    return run_steps(warehouse, "catalog", run_day, steps)


def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed catalog files that are not a JSON array of envelopes, with the reason."""
    _, rejected = parse_files(read_catalog_files(spark, folder))
    return rejected
