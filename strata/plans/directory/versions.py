"""The directory as it was: every state a record has had, and the days it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.context import run_folder
from strata.plans.directory.cleaning import CLEAN_COLUMNS
from strata.plans.directory.jobs import HISTORY, history_rows, read_pages
from strata.sinks.warehouse import Warehouse

DAY = "date_ref_carga"


def record_versions(history: DataFrame) -> DataFrame:
    """One row for each longest run of successive days that hold a record in the same state.

    ``valid_from`` is the run's first day and ``valid_to`` the next day of the history
    after it, NULL while the newest day still holds the state. Days missing from
    the history neither end nor extend a version. A state that returns after a
    change or an absence is a new version.
    """
    state = [c for c in history.columns if c != DAY]
    # one row a day: the calendar is small whatever the number of records
    in_order = Window.orderBy(DAY)
    calendar = history.select(DAY).distinct().select(
        DAY, F.row_number().over(in_order).alias("nth_day"), F.lead(DAY).over(in_order).alias("next_day")
    )
    # within a run, the number of the day and the count of the state's days grow alike
    nth_seen = F.row_number().over(Window.partitionBy(*state).orderBy("nth_day"))
    runs = history.join(calendar, DAY).withColumn("run", F.col("nth_day") - nth_seen)
    return runs.groupBy(*state, "run").agg(
        F.min(DAY).alias("valid_from"), F.max_by("next_day", DAY).alias("valid_to")
    ).drop("run")


def as_of(versions: DataFrame, day: dt.date) -> DataFrame:
    """The records that were valid on ``day``."""
    valid = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return versions.where(valid).drop("valid_from", "valid_to")


def record_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of every directory record over all accepted load days."""
    warehouse = Warehouse(spark, run_folder(spark, "directory-versions"))
    warehouse.overwrite(history_rows(read_pages(spark, folder)), "silver", HISTORY, partition_by=DAY)
    versions = record_versions(warehouse.read("silver", HISTORY).select(*CLEAN_COLUMNS))
    warehouse.overwrite(versions, "gold", "brewery_versions")
    return warehouse.read("gold", "brewery_versions")
