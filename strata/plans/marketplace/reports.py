"""Marketplace gold reports over the silver tables.

* :func:`delivery_time`       delivered orders per punctuality band, with shares
* :func:`seller_performance`  per seller: payments over its items, band mix
* :func:`order_payments`      orders joined to their payments, key checked
* :func:`seller_avg_delivery` per seller: mean purchase-to-delivery days

All of them aggregate before joining wherever the result allows it, so the
wide joins run on one row per order or per (seller, order) rather than on
item x payment pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.bands import classify_bands
from strata.functions.columns import NOT_FOUND_LABEL, coalesce_default, day_diff, parse_price, percent_half_up
from strata.operators.quality import assert_profile, column_profile
from strata.operators.shape import filter_equals, filter_not_null
from strata.operators.reports import collect_labels, share_of_total

DELIVERED = "delivered"


def delivery_delay(orders: DataFrame) -> DataFrame:
    """Orders with ``d``: delivered minus estimated, in UTC calendar days; NULL ``d`` dropped."""
    d = day_diff(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))
    return orders.withColumn("d", d).filter(F.col("d").isNotNull())


def delivery_time(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Delivered orders per punctuality band and each band's share of them.

    Only status exactly ``delivered`` counts (case and padding matter);
    repeated rows count each time. Bands without orders give no row.
    """
    delivered = delivery_delay(orders.select(
        "order_status", "order_delivered_customer_date", "order_estimated_delivery_date"
    ))
    delivered = filter_equals(delivered, "order_status", DELIVERED)
    banded = delivered.select(classify_bands(F.col("d")).alias("sigla"))
    return share_of_total(banded, "sigla", "ordens", "porcentagem").withColumn(
        "date_ref_carga", F.lit(as_of)
    )


def seller_performance(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    sellers: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Per seller: city, state, payment total over its items, banded item count
    and the mix of punctuality bands of its items.

    ``total`` sums every (item row, payment row) pair of an order, so an
    order's payment counts once per item of the seller in it. It is computed
    as sum over orders of (items of the seller) x (payments of the order),
    which needs no item x payment join.
    """
    labelled = (
        delivery_delay(orders.select(
            "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
            "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
        ).dropDuplicates())
        .select("order_id", classify_bands(F.col("d")).alias("label"))
    )
    seller_orders = items.groupBy("seller_id", "order_id").agg(F.count(F.lit(1)).alias("n_items"))

    banded = seller_orders.join(labelled, "order_id", "inner")
    mix = _weighted_mix(banded)
    summary = collect_labels(mix, "seller_id", "label", "share")

    paid = (
        payments.filter(F.col("payment_value").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("paid"))
    )
    totals = (
        seller_orders.join(paid, "order_id", "inner")
        .groupBy("seller_id")
        .agg(F.sum(F.col("paid") * F.col("n_items")).alias("total"))
    )
    seller_rows = sellers.select("seller_id", "seller_city", "seller_state").dropDuplicates()
    return (
        seller_rows.join(totals, "seller_id", "inner")
        .join(summary, "seller_id", "left")
        .select(
            F.col("seller_id").alias("id_vendedor"),
            F.col("seller_city").alias("cidade"),
            F.col("seller_state").alias("estado"),
            F.col("total").cast("double").alias("total"),
            F.col("labelled_rows").cast("int").alias("pedidos"),
            coalesce_default("summary", NOT_FOUND_LABEL).alias("resumo_entregas"),
            F.lit(as_of).alias("date_ref_carga"),
        )
        .orderBy(F.col("total").desc(), F.col("pedidos").desc_nulls_last(), F.col("id_vendedor"))
    )


def _weighted_mix(banded: DataFrame) -> DataFrame:
    """Label mix per seller from (seller, order, n_items, label) rows; the
    window runs over at most one row per (seller, label)."""
    counts = banded.groupBy("seller_id", "label").agg(F.sum("n_items").alias("label_rows"))
    group_rows = F.sum("label_rows").over(Window.partitionBy("seller_id"))
    return counts.select(
        "seller_id",
        "label",
        "label_rows",
        percent_half_up(F.col("label_rows"), group_rows).alias("share"),
    )


def order_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders joined to their payments on ``order_id``, the value as double.

    Repeated rows on either side multiply; unmatched rows give none.
    """
    o = orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    p = payments.select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        F.col("payment_value").cast("double").alias("payment_value"),
    )
    return o.join(p, "order_id", "inner")


def check_order_key(joined: DataFrame) -> DataFrame:
    """NULL and distinct counts of ``order_id``; raise when it has NULLs."""
    profile = column_profile(joined.select("order_id"), "order_payments")
    assert_profile(profile, not_null=["order_id"])
    return profile


def seller_avg_delivery(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: mean whole days from purchase to delivery over its item-order
    pairs, and the number of pairs; fastest first.

    The mean is an exact integer sum divided once by the count, so it does
    not depend on how rows are spread over tasks.
    """
    o = filter_not_null(orders, ["order_purchase_timestamp", "order_delivered_customer_date"]).select(
        "order_id",
        day_diff(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")).alias("days"),
    )
    pairs = items.select("order_id", "seller_id").join(o, "order_id", "inner")
    return (
        pairs.groupBy("seller_id")
        .agg(F.sum(F.col("days").cast("long")).alias("__days"), F.count(F.lit(1)).alias("total_orders"))
        .select(
            "seller_id",
            (F.col("__days").cast("double") / F.col("total_orders")).alias("avg_delivery_days"),
            "total_orders",
        )
        .orderBy(F.col("avg_delivery_days").asc(), F.col("seller_id").asc())
    )


def category_revenue(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per product category (English name where translated): item rows, distinct
    orders, and revenue and freight summed over the item prices that parse.

    Items of a product missing from the products table, or without a
    category, fall under a NULL category. Products and translations are
    small dimensions that adaptive execution broadcasts; a hot product or
    category only costs partial aggregates.
    """
    names = categories.select(
        "product_category_name", "product_category_name_english"
    ).dropDuplicates(["product_category_name"])
    product_category = products.select("product_id", "product_category_name").dropDuplicates(["product_id"]).join(
        names, "product_category_name", "left"
    ).select(
        "product_id",
        F.coalesce("product_category_name_english", "product_category_name").alias("category"),
    )
    priced = items.select(
        "order_id", "product_id", parse_price("price").alias("price"), parse_price("freight_value").alias("freight")
    ).join(product_category, "product_id", "left")
    return priced.groupBy("category").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast("decimal(18,2)").alias("revenue"),
        F.sum("freight").cast("decimal(18,2)").alias("freight"),
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last())


def review_scores(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: reviews of orders holding its items, their mean score and
    the number scored 1 or 2.

    Exactly repeated review rows count once, and a review counts once per
    seller however many of that seller's items the order holds. The mean is
    an exact integer sum divided once by the number of scored reviews.
    """
    distinct_reviews = reviews.select("review_id", "order_id", "review_score").dropDuplicates()
    seller_orders = items.select("seller_id", "order_id").dropDuplicates()
    pairs = seller_orders.join(distinct_reviews, "order_id", "inner")
    scored = F.col("review_score").isNotNull()
    return pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(F.col("review_score").cast("long")).alias("__sum"),
        F.count_if(scored).alias("__scored"),
        F.count_if(scored & (F.col("review_score") <= 2)).alias("low_scores"),
    ).select(
        "seller_id",
        "reviews",
        F.when(F.col("__scored") > 0, F.col("__sum").cast("double") / F.col("__scored")).alias("mean_score"),
        "low_scores",
    )
