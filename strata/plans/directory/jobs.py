"""Directory pipeline: paged API records landed as dated JSON, cleaned into a
history table and a current table (one row per id), and summarised per country.

Records are batched by load day, the date that starts each landed file's
name. Within a day, records equal in all sixteen fields count once; a day
that gives one id two different records is rejected whole. The current table
holds, per id, its cleaned record from the newest accepted day.

Backfills compute history and current state for all days at once with
aggregates and joins; :func:`apply_day` is the incremental form used by the
daily run and the stream.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.context import run_folder
from strata.operators.quality import QualityError, reconcile_counts
from strata.operators.reports import pivot_count, pivot_values
from strata.operators.shape import retain_recent
from strata.operators.snapshots import SnapshotCheck, latest_per_key, reject_conflicting_snapshots
from strata.operators.upsert import upsert_mapped
from strata.plans.directory.cleaning import CLEAN_COLUMNS, RECORD_FIELDS, RECORD_SCHEMA, clean_records, load_day
from strata.plans.runner import run_parallel
from strata.sinks.tables import merge_newer_into, write_history_and_current
from strata.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

HISTORY = "brewery_daily"
CURRENT = "brewery"
MATRIX = "countries_brewery_type_num"
LANDING = "brewery_landing"
ENVELOPES = "brewery_envelopes"
MAX_RECORDS_PER_FILE = 1000


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The landed records table ``brewery_pages`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/brewery_pages.parquet")


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, run_folder(spark, purpose))


def newest_load_day(pages: DataFrame) -> dt.date:
    row = pages.select(F.max(load_day("source_file")).alias("d")).first()
    return row["d"] if row and row["d"] else dt.date(1970, 1, 1)


# ------------------------------------------------------------------ batches

def day_batches(pages: DataFrame) -> SnapshotCheck:
    """Distinct records per load day, with days that repeat an id with
    different records rejected. Undated records belong to no day."""
    raw = pages.select(*RECORD_FIELDS, load_day("source_file").alias("load_date")).filter(
        F.col("load_date").isNotNull()
    )
    return reject_conflicting_snapshots(raw, "load_date", "id", drop_null_keys=False)


def history_rows(pages: DataFrame) -> DataFrame:
    """Cleaned records of every accepted day: one row per (id, day)."""
    return clean_records(day_batches(pages).accepted)


def current_rows(history: DataFrame) -> DataFrame:
    """Per id, its row from the newest day holding it; ids are never dropped.

    A NULL id never matches in an upsert, so every such row stays.
    """
    keyed = latest_per_key(history.filter(F.col("id").isNotNull()), "id", "date_ref_carga")
    return keyed.unionByName(history.filter(F.col("id").isNull())).select(*CLEAN_COLUMNS)


@dataclass
class DayResult:
    day: dt.date
    status: str


def apply_day(warehouse: Warehouse, records: DataFrame, day: dt.date) -> DayResult:
    """Validate, clean and store one load day's records (incremental form).

    Equal records count once; a repeated id with different records rejects
    the day and writes nothing. Accepted rows replace the day's history and are
    merged into the current table by id; a day may come again or late.
    """
    batch = records.select(*RECORD_FIELDS).dropDuplicates().withColumn("load_date", F.lit(day))
    check = reject_conflicting_snapshots(batch, "load_date", "id", drop_null_keys=False)
    if not check.rejected.isEmpty():
        log.warning("directory day %s rejected: an id has two different records", day)
        return DayResult(day, "rejected")
    cleaned = clean_records(check.accepted)
    written = write_history_and_current(warehouse, cleaned, HISTORY, CURRENT, "id", "date_ref_carga")
    return DayResult(day, "applied" if written else "empty")


def merge_current(warehouse: Warehouse, current: DataFrame) -> None:
    """Merge per-id rows into the current table; an older day never wins."""
    merge_newer_into(warehouse, current, "silver", CURRENT, "id", "date_ref_carga", partition_by="date_ref_carga")


def withdraw_days(warehouse: Warehouse, rejected: DataFrame) -> None:
    """Take days that a late file makes conflicting out of history, and give their
    ids in the current table the record of the newest day that is left.

    History comes last: after a stop in between, the next run finds the same days.
    """
    days = rejected.select(F.col("load_date").alias("date_ref_carga")).checkpoint()
    stored, current = warehouse.read("silver", HISTORY), warehouse.read("silver", CURRENT)
    stale = current.join(days, "date_ref_carga", "left_semi").select("id").checkpoint()
    history = stored.join(days, "date_ref_carga", "left_anti")
    if not stale.isEmpty():
        kept = current.join(days, "date_ref_carga", "left_anti").select(*CLEAN_COLUMNS)
        fresh = current_rows(history.join(stale, "id", "left_semi").select(*CLEAN_COLUMNS))
        warehouse.replace(kept.unionByName(fresh), "silver", CURRENT, partition_by="date_ref_carga")
    if not stored.join(days, "date_ref_carga", "left_semi").isEmpty():
        warehouse.replace(history, "silver", HISTORY, partition_by="date_ref_carga")


# ------------------------------------------------------------------ silver jobs

def silver(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill history and current state from every landed day; return current."""
    wh = _warehouse(spark, "directory-silver")
    pages = read_pages(spark, folder)

    def history_and_current() -> None:
        wh.overwrite(history_rows(pages), "silver", HISTORY, partition_by="date_ref_carga")
        stored = wh.read("silver", HISTORY).select(*CLEAN_COLUMNS)
        wh.overwrite(current_rows(stored), "silver", CURRENT, partition_by="date_ref_carga")

    run_parallel(
        [history_and_current, lambda: wh.overwrite(day_batches(pages).rejected, "silver", "brewery_rejected_days")]
    )
    return wh.read("silver", CURRENT).select(*CLEAN_COLUMNS)


def history(spark: SparkSession, folder: str) -> DataFrame:
    """The history table: every accepted day's cleaned records."""
    wh = _warehouse(spark, "directory-history")
    wh.overwrite(history_rows(read_pages(spark, folder)), "silver", HISTORY, partition_by="date_ref_carga")
    return wh.read("silver", HISTORY).select(*CLEAN_COLUMNS)


# ------------------------------------------------------------------ gold

def type_matrix_of(table: DataFrame, as_of: dt.date) -> DataFrame:
    """Per cleaned country: ``Total`` and one count column per entry type.

    The type columns are the values present (sorted, a NULL type last as
    ``null``); missing counts are 0, and the NULL-country row keeps ``Total``
    with NULL cells. A type named like one of the other columns gets ``_type``
    after its name. Largest country first.
    """
    values = pivot_values(table, "brewery_type")
    totals = table.groupBy("country").agg(F.count(F.lit(1)).alias("Total"))
    # cleaned types are trimmed, so none is named like this
    row = " country"
    grid = pivot_count(table.filter(F.col("country").isNotNull()).select(F.col("country").alias(row), "brewery_type"), row, "brewery_type", values)
    kept = {c: f"{c}_type" if c in ("country", "total", "dat_ref_carga") else c for c in grid.columns if c != row}
    counts = grid.select(row, F.struct(*[F.col(f"`{c}`").cast("long").alias(name) for c, name in kept.items()]).alias("types")) if kept else grid
    return (
        totals.join(counts, totals["country"] == counts[row], "left")
        .select(
            "country",
            F.col("Total").cast("long").alias("Total"),
            *[F.col("types")[name].alias(name) for name in kept.values()],
            F.lit(as_of).alias("dat_ref_carga"),
        )
        .orderBy(F.col("Total").desc(), F.col("country").asc_nulls_last())
    )


def type_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per country entry and per-type counts of the current directory."""
    pages = read_pages(spark, folder)
    as_of = newest_load_day(pages)
    wh = _warehouse(spark, "directory-matrix")
    wh.overwrite(current_rows(history_rows(pages)), "silver", CURRENT, partition_by="date_ref_carga")
    out = type_matrix_of(wh.read("silver", CURRENT), as_of)
    wh.overwrite(out, "gold", MATRIX, replace_schema=True)
    return wh.read("gold", MATRIX).orderBy(F.col("Total").desc(), F.col("country").asc_nulls_last())


def type_matrix_history(spark: SparkSession, folder: str) -> DataFrame:
    """The same matrix over the whole history table, on request."""
    pages = read_pages(spark, folder)
    as_of = newest_load_day(pages)
    wh = _warehouse(spark, "directory-matrix-history")
    wh.overwrite(history_rows(pages), "silver", HISTORY, partition_by="date_ref_carga")
    out = type_matrix_of(wh.read("silver", HISTORY), as_of)
    wh.overwrite(out, "gold", MATRIX + "_history", replace_schema=True)
    return wh.read("gold", MATRIX + "_history").orderBy(F.col("Total").desc(), F.col("country").asc_nulls_last())


def country_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Countries of the current directory with their entry counts, largest first."""
    current = current_rows(history_rows(read_pages(spark, folder)))
    return (
        current.groupBy("country")
        .agg(F.count(F.lit(1)).alias("breweries"))
        .orderBy(F.col("breweries").desc(), F.col("country").asc_nulls_last())
    )


# ------------------------------------------------------------------ landing

def retain_recent_landing(pages: DataFrame, as_of: dt.date, n_days: int) -> DataFrame:
    """Landed rows of load days on or after ``as_of - n_days``; undated rows stay."""
    return retain_recent(pages, load_day("source_file"), as_of, n_days)


def retain_recent_job(spark: SparkSession, folder: str, n_days: int = 1) -> DataFrame:
    """Store the landing, then drop load days before the run date minus ``n_days``.

    The run date is the newest load day; one day back is the usual window.
    """
    pages = read_pages(spark, folder)
    as_of = newest_load_day(pages)
    wh = _warehouse(spark, "directory-retain")
    wh.overwrite(pages, "bronze", LANDING)
    stored = wh.read("bronze", LANDING)
    wh.replace(retain_recent_landing(stored, as_of, n_days), "bronze", LANDING)
    return wh.read("bronze", LANDING).select(*pages.columns)


def files_by_record_count(landed: DataFrame, file_col: str = "source_file", day: F.Column | None = None) -> DataFrame:
    """Per load day and record count: how many landed files hold that many records."""
    day = load_day(file_col) if day is None else day
    per_file = landed.groupBy(F.col(file_col), day.alias("load_date")).agg(F.count(F.lit(1)).alias("rows_in_file"))
    return (
        per_file.select("load_date", F.col("rows_in_file").cast("long"))
        .groupBy("load_date", "rows_in_file")
        .agg(F.count(F.lit(1)).alias("files"))
    )


def check_landed_totals(per_count: DataFrame, expected: DataFrame) -> DataFrame:
    """Days whose landed records differ from ``expected`` (``load_date``, ``expected``)."""
    landed = per_count.select("load_date", (F.col("rows_in_file") * F.col("files")).alias("records"))
    return reconcile_counts(landed, "load_date", "records", expected)


def assert_landed_totals(per_count: DataFrame, expected: DataFrame) -> None:
    bad = check_landed_totals(per_count, expected).collect()
    if bad:
        raise QualityError(f"landed totals differ from the expected ones: {[r.asDict() for r in bad]}")


def reconcile_landing(spark: SparkSession, folder: str, expected: DataFrame | None = None) -> DataFrame:
    """Landed files per load day and number of records.

    ``expected`` (``load_date``, ``expected``) holds the records that the
    extract reported for each day; a day that landed another number fails the
    job and is named in the error.
    """
    per_count = files_by_record_count(read_pages(spark, folder))
    if expected is not None:
        assert_landed_totals(per_count, expected)
    return per_count


def land_json_chunks(records: DataFrame, folder: str, max_records: int = MAX_RECORDS_PER_FILE) -> None:
    """Write records as JSON into one folder per ``load_date``, at most
    ``max_records`` records per file; other days' folders stay as they are."""
    (
        records.select(*RECORD_FIELDS, "load_date")
        .write.mode("overwrite")
        .partitionBy("load_date")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records)
        .json(folder)
    )


def read_landed_json(spark: SparkSession, folder: str) -> DataFrame:
    schema = T.StructType(list(RECORD_SCHEMA.fields) + [T.StructField("load_date", T.DateType(), True)])
    return spark.read.schema(schema).json(folder)


def land_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land every load day's records as dated JSON files of at most 1,000
    records, read them back and verify each day's total."""
    pages = read_pages(spark, folder).withColumn("load_date", load_day("source_file"))
    target = run_folder(spark, "directory-landing-json")
    land_json_chunks(pages, target)
    landed = read_landed_json(spark, target)
    per_count = files_by_record_count(
        landed.withColumn("__file", F.col("_metadata.file_path")), "__file", F.col("load_date")
    )
    expected = pages.groupBy("load_date").agg(F.count(F.lit(1)).alias("expected"))
    assert_landed_totals(per_count, expected)
    wh = _warehouse(spark, "directory-landing-report")
    wh.overwrite(per_count, "bronze", "brewery_landing_files")
    return landed.select(*RECORD_FIELDS, "load_date")


def stamp_batch_envelope(pages: DataFrame) -> DataFrame:
    """One snapshot envelope for each landed batch (one batch per file).

    Each envelope carries type ``breweries``, the batch's record count as
    ``ttl``, version 1.0, the load day's midnight UTC as epoch seconds and
    all the batch's records in ``data``, whatever their number.
    """
    return pages.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("long").alias("ttl"),
        F.collect_list(F.struct(*[F.col(c) for c in RECORD_FIELDS])).alias("data"),
    ).select(
        "source_file",
        F.lit("breweries").alias("type"),
        "ttl",
        F.lit(1.0).alias("version"),
        (F.unix_date(load_day("source_file")).cast("double") * 86400.0).alias("last_updated"),
        "data",
    )


def envelope_summary(envelopes: DataFrame) -> DataFrame:
    """One row per landed batch: source_file, type, ttl, version, last_updated."""
    return envelopes.select("source_file", "type", "ttl", "version", "last_updated")


def stamp_envelope_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, "directory-envelopes")
    wh.overwrite(stamp_batch_envelope(read_pages(spark, folder)), "bronze", ENVELOPES, partition_by="type")
    return envelope_summary(wh.read("bronze", ENVELOPES))


def _day_rows(pages: DataFrame, which: str) -> DataFrame:
    """Distinct records of the first or last load day."""
    day = load_day("source_file")
    bound = pages.agg((F.min(day) if which == "first" else F.max(day)).alias("__day"))
    return (
        pages.join(F.broadcast(bound), day == F.col("__day"), "inner")
        .select(*RECORD_FIELDS)
        .dropDuplicates()
    )


def upsert_first_last(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the last load day's records into a table of the first day's, by id."""
    pages = read_pages(spark, folder)
    wh = _warehouse(spark, "directory-upsert")
    wh.overwrite(_day_rows(pages, "first"), "silver", "brewery_upsert")
    target = wh.read("silver", "brewery_upsert")
    merged = upsert_mapped(target, _day_rows(pages, "last"), "id")
    wh.replace(merged, "silver", "brewery_upsert")
    return wh.read("silver", "brewery_upsert").select(*RECORD_FIELDS)


# ------------------------------------------------------------------ daily run

def extract_pages(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Every record of the directory API, pages fetched in parallel on executors."""
    from strata.context import ship_code
    from strata.sources.paged_api import PagedApiSource

    ship_code(spark)
    spark.dataSource.register(PagedApiSource)
    reader = spark.read.format("paged_api")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def api_total(options: dict[str, str]) -> int:
    """The record total the API reports on its meta endpoint."""
    from strata.sources.paged_api import _json_body, load_transport

    meta = _json_body(*load_transport(options).meta(), "meta")
    return int(meta["total"])


def daily_run(spark: SparkSession, warehouse: Warehouse, options: dict[str, str], day: dt.date, landing: str) -> DataFrame:
    """One day of the directory pipeline.

    Fetch every page, land the records as dated JSON files of at most 1,000
    records, check the landed total against the API's, clean the day into
    history and current state, and rebuild the country matrix. Returns one
    row per step with its status.
    """
    from strata.plans.runner import run_steps

    folder = landing.rstrip("/")

    def fetch_and_land():
        records = extract_pages(spark, options).drop("page").withColumn("load_date", F.lit(day))
        land_json_chunks(records, folder)

    def reconcile():
        landed = read_landed_json(spark, folder).filter(F.col("load_date") == F.lit(day))
        per_count = files_by_record_count(landed.withColumn("__f", F.col("_metadata.file_path")), "__f", F.col("load_date"))
        expected = spark.createDataFrame([(day, api_total(options))], "load_date date, expected long")
        assert_landed_totals(per_count, expected)

    def clean():
        landed = read_landed_json(spark, folder).filter(F.col("load_date") == F.lit(day))
        result = apply_day(warehouse, landed, day)
        if result.status == "rejected":
            raise QualityError(f"directory day {day} rejected: an id has two different records")

    def matrix():
        current = warehouse.read("silver", CURRENT)
        warehouse.overwrite(type_matrix_of(current, day), "gold", MATRIX, replace_schema=True)

    steps = [("fetch_and_land", fetch_and_land), ("reconcile", reconcile), ("clean", clean), ("matrix", matrix)]
    return run_steps(warehouse, "directory", day, steps)


def rejected_days(spark: SparkSession, folder: str) -> DataFrame:
    """Load days rejected because one id carries two different records, with
    the number of such ids."""
    return day_batches(read_pages(spark, folder)).rejected.select(
        "load_date", F.col("conflicting_keys").cast("long").alias("conflicting_keys")
    )


def changes_between_days(history: DataFrame) -> DataFrame:
    """Per accepted load day: ids added, removed, changed and unchanged against
    the previous accepted day (the first day has everything added).

    A record counts as changed when any cleaned field other than the load date
    differs. Each day's rows are joined to the previous day's by (id, day), so
    the work is one shuffle of the history whatever the number of days.
    """
    keyed = history.filter(F.col("id").isNotNull())
    fields = [c for c in CLEAN_COLUMNS if c not in ("id", "date_ref_carga")]
    days = keyed.select("date_ref_carga").distinct()
    # The distinct days are few (one per load day), so ordering them in one window is cheap.
    order = Window.orderBy("date_ref_carga")
    steps = days.select(
        F.col("date_ref_carga").alias("day"), F.lag("date_ref_carga").over(order).alias("previous")
    )
    today = keyed.select("id", F.col("date_ref_carga").alias("day"), F.struct(*fields).alias("now"))
    before = keyed.join(steps, keyed["date_ref_carga"] == steps["previous"], "inner").select(
        "id", "day", F.struct(*[keyed[c] for c in fields]).alias("was")
    )
    pairs = today.join(before, ["id", "day"], "full_outer")
    kind = (
        F.when(F.col("was").isNull(), "added")
        .when(F.col("now").isNull(), "removed")
        .when(F.col("now") != F.col("was"), "changed")
        .otherwise("unchanged")
    )
    counts = pairs.select("day", kind.alias("kind")).groupBy("day").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("added", "removed", "changed", "unchanged")]
    )
    return counts.select(F.col("day").alias("load_date"), "added", "removed", "changed", "unchanged").orderBy("load_date")


def changes(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day changes of the directory history."""
    wh = _warehouse(spark, "directory-changes")
    wh.overwrite(history_rows(read_pages(spark, folder)), "silver", HISTORY, partition_by="date_ref_carga")
    return changes_between_days(wh.read("silver", HISTORY).select(*CLEAN_COLUMNS))
