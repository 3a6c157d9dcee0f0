"""Marketplace jobs over a folder of landed exports stored as Parquet tables.

Each job takes the session and the folder holding ``mkt_*.parquet`` (the nine
exports as text columns). The run date is the UTC date of the newest
purchase in the orders export, so reruns over the same data give the same
tables. Jobs write into a fresh warehouse below the session's checkpoint
folder and return the table they produce.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import run_folder
from strata.functions.columns import parse_utc_timestamp, utc_date
from strata.operators.quality import assert_unique_key, column_profile, find_repeated_keys
from strata.plans.marketplace import reports
from strata.plans.marketplace.layers import load_bronze_frames, load_silver
from strata.plans.marketplace.schemas import SOURCES, apply_declared_schema
from strata.plans.runner import run_steps
from strata.sinks.warehouse import Warehouse


#: Load date of a table that is loaded once; silver rows don't show it.
ONLY_LOAD = dt.date(1970, 1, 1)


def read_export(spark: SparkSession, folder: str, source: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{source}.parquet")


def newest_purchase_date(orders: DataFrame) -> dt.date:
    """The run date: UTC date of the newest parsable purchase timestamp."""
    row = orders.select(F.max(utc_date(parse_utc_timestamp("order_purchase_timestamp"))).alias("d")).first()
    return row["d"] if row and row["d"] else dt.date(1970, 1, 1)


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, run_folder(spark, purpose))


def _typed(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Silver rows of one export, typed in the plan without intermediate writes."""
    return apply_declared_schema(read_export(spark, folder, source), source)


# ------------------------------------------------------------------ silver

def _silver_job(spark: SparkSession, folder: str, source: str) -> DataFrame:
    wh = _warehouse(spark, f"marketplace-silver-{source}")
    load_bronze_frames(wh, {source: read_export(spark, folder, source)}, ONLY_LOAD)
    return load_silver(wh, source)


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed newest load of the orders export (five UTC timestamps)."""
    return _silver_job(spark, folder, "mkt_orders")


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Newest load of the order items export, all columns kept as text."""
    return _silver_job(spark, folder, "mkt_order_items")


def silver_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Typed newest load of the payments export (ints and decimal(10,4) value)."""
    return _silver_job(spark, folder, "mkt_payments")


def silver_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Typed newest load of the reviews export (score and two timestamps)."""
    return _silver_job(spark, folder, "mkt_reviews")


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Newest load of the customers export (all text)."""
    return _silver_job(spark, folder, "mkt_customers")


def silver_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Typed newest load of the geolocation export (coordinates as doubles)."""
    return _silver_job(spark, folder, "mkt_geolocation")


def silver_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Newest load of the sellers export (all text)."""
    return _silver_job(spark, folder, "mkt_sellers")


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Typed newest load of the products export (six int measures)."""
    return _silver_job(spark, folder, "mkt_products")


def silver_category_names(spark: SparkSession, folder: str) -> DataFrame:
    """Newest load of the category translation export (all text)."""
    return _silver_job(spark, folder, "mkt_category_names")


# ------------------------------------------------------------------ gold

def delivery_time(spark: SparkSession, folder: str) -> DataFrame:
    """Gold delivery punctuality: delivered orders per band with shares."""
    orders = read_export(spark, folder, "mkt_orders")
    as_of = newest_purchase_date(orders)
    wh = _warehouse(spark, "marketplace-delivery-time")
    wh.overwrite(reports.delivery_time(apply_declared_schema(orders, "mkt_orders"), as_of), "gold", "delivery_time")
    return wh.read("gold", "delivery_time")


def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Gold seller scorecard: payments over items, banded items, band mix."""
    orders = read_export(spark, folder, "mkt_orders")
    as_of = newest_purchase_date(orders)
    out = reports.seller_performance(
        apply_declared_schema(orders, "mkt_orders"),
        _typed(spark, folder, "mkt_order_items"),
        _typed(spark, folder, "mkt_payments"),
        _typed(spark, folder, "mkt_sellers"),
        as_of,
    )
    wh = _warehouse(spark, "marketplace-seller-performance")
    wh.overwrite(out, "gold", "sellers_performance", partition_by="date_ref_carga")
    return wh.read("gold", "sellers_performance").select(*out.columns)


def order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Orders joined to payments, after a NULL and uniqueness report on order_id."""
    joined = reports.order_payments(_typed(spark, folder, "mkt_orders"), _typed(spark, folder, "mkt_payments"))
    wh = _warehouse(spark, "marketplace-order-payments")
    profile = reports.check_order_key(joined)  # before anything is replaced
    wh.overwrite(joined, "silver", "order_payments")
    wh.overwrite(profile, "gold", "order_payments_quality")
    return wh.read("silver", "order_payments")


def seller_avg_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Gold per-seller mean purchase-to-delivery days, fastest first."""
    out = reports.seller_avg_delivery(_typed(spark, folder, "mkt_orders"), _typed(spark, folder, "mkt_order_items"))
    wh = _warehouse(spark, "marketplace-seller-avg-delivery")
    wh.overwrite(out, "gold", "seller_avg_delivery")
    return wh.read("gold", "seller_avg_delivery").orderBy("avg_delivery_days", "seller_id")


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Gold per-category item counts, orders, revenue and freight."""
    out = reports.category_revenue(
        _typed(spark, folder, "mkt_order_items"),
        _typed(spark, folder, "mkt_products"),
        _typed(spark, folder, "mkt_category_names"),
    )
    wh = _warehouse(spark, "marketplace-category-revenue")
    wh.overwrite(out, "gold", "category_revenue")
    return wh.read("gold", "category_revenue").orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last())


def review_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Gold per-seller review counts, mean score and low scores."""
    out = reports.review_scores(_typed(spark, folder, "mkt_reviews"), _typed(spark, folder, "mkt_order_items"))
    wh = _warehouse(spark, "marketplace-review-scores")
    wh.overwrite(out, "gold", "seller_review_scores")
    return wh.read("gold", "seller_review_scores")


# ------------------------------------------------------------------ quality

def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of each typed marketplace table: rows, NULLs, distinct values."""
    parts = [column_profile(_typed(spark, folder, s), s) for s in SOURCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique_order_id(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids carried by more than one row of the orders export."""
    return find_repeated_keys(read_export(spark, folder, "mkt_orders").select("order_id"), "order_id")


def require_unique_order_id(spark: SparkSession, folder: str) -> None:
    """Fail when an order id repeats in the orders export."""
    assert_unique_key(read_export(spark, folder, "mkt_orders").select("order_id"), "order_id")


# ------------------------------------------------------------------ daily run

def daily_run(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Bronze, the nine silver loads and both gold reports for one run date.

    Finished steps are remembered per run date, so a rerun after a failure
    resumes at the failed step.
    """
    wh = warehouse or _warehouse(spark, "marketplace-daily")
    orders = read_export(spark, folder, "mkt_orders")
    as_of = newest_purchase_date(orders)

    def bronze():
        load_bronze_frames(wh, {s: read_export(spark, folder, s) for s in SOURCES}, as_of)

    def gold_delivery():
        wh.overwrite(reports.delivery_time(wh.read("silver", "mkt_orders"), as_of), "gold", "delivery_time", replace_schema=True)

    def gold_sellers():
        out = reports.seller_performance(
            wh.read("silver", "mkt_orders"),
            wh.read("silver", "mkt_order_items"),
            wh.read("silver", "mkt_payments"),
            wh.read("silver", "mkt_sellers"),
            as_of,
        )
        wh.overwrite(out, "gold", "sellers_performance", partition_by="date_ref_carga", replace_schema=True)

    steps = [("bronze", bronze)]
    steps += [(f"silver_{s}", (lambda s=s: load_silver(wh, s))) for s in SOURCES]
    steps += [("gold_delivery_time", gold_delivery), ("gold_sellers_performance", gold_sellers)]
    return run_steps(wh, "marketplace", as_of, steps)

