"""Declared column types of the nine marketplace exports.

Bronze keeps every column as text; silver applies these declarations. A
column not listed for its table passes through unchanged as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import (
    parse_decimal_10_4,
    parse_double,
    parse_int,
    parse_utc_timestamp,
)

# The nine marketplace sources, in landing order.
SOURCES = (
    "mkt_orders",
    "mkt_order_items",
    "mkt_payments",
    "mkt_reviews",
    "mkt_customers",
    "mkt_geolocation",
    "mkt_sellers",
    "mkt_products",
    "mkt_category_names",
)

# Declared non-text columns per source: column -> kind. Every other column is text.
# The item export has no usable declaration, so all its columns stay text.
DECLARED_TYPES: dict[str, dict[str, str]] = {
    "mkt_orders": {
        "order_purchase_timestamp": "timestamp",
        "order_approved_at": "timestamp",
        "order_delivered_carrier_date": "timestamp",
        "order_delivered_customer_date": "timestamp",
        "order_estimated_delivery_date": "timestamp",
    },
    "mkt_order_items": {},
    "mkt_payments": {
        "payment_sequential": "int",
        "payment_installments": "int",
        "payment_value": "decimal(10,4)",
    },
    "mkt_reviews": {
        "review_score": "int",
        "review_creation_date": "timestamp",
        "review_answer_timestamp": "timestamp",
    },
    "mkt_customers": {},
    "mkt_geolocation": {
        "geolocation_lat": "double",
        "geolocation_lng": "double",
    },
    "mkt_sellers": {},
    "mkt_products": {
        "product_name_lenght": "int",
        "product_description_lenght": "int",
        "product_weight_g": "int",
        "product_length_cm": "int",
        "product_height_cm": "int",
        "product_width_cm": "int",
    },
    "mkt_category_names": {},
}

_PARSERS = {
    "timestamp": parse_utc_timestamp,
    "int": parse_int,
    "double": parse_double,
    "decimal(10,4)": parse_decimal_10_4,
}


def check_source(name: str) -> str:
    """Normalise a source name and reject names outside the nine known sources."""
    key = name.strip().lower()
    if key not in DECLARED_TYPES:
        raise ValueError(f"unknown marketplace table {name!r}; expected one of {SOURCES}")
    return key


def typed_column(source: str, column: str) -> Column:
    kind = DECLARED_TYPES[check_source(source)].get(column)
    c = F.col(f"`{column}`")
    return (_PARSERS[kind](c) if kind else c.cast("string")).alias(column)


def apply_declared_schema(df: DataFrame, source: str) -> DataFrame:
    """Type the text columns of a marketplace export by its declaration.

    Parsing is total: text that does not fit the declared type becomes NULL.
    """
    source = check_source(source)
    return df.select(*[typed_column(source, c) for c in df.columns])
