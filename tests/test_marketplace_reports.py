"""Marketplace silver and gold jobs against their reference SQL, on the
regular tables and on the small copy with NULLs, repeats and odd text."""

from __future__ import annotations

import pytest

from row_compare import assert_same_rows
from strata.plans.marketplace import jobs
from strata.plans.sql import reference_sql

CASES = [
    ("silver_orders", jobs.silver_orders),
    ("silver_order_items", jobs.silver_order_items),
    ("silver_payments", jobs.silver_payments),
    ("silver_reviews", jobs.silver_reviews),
    ("silver_customers", jobs.silver_customers),
    ("silver_geolocation", jobs.silver_geolocation),
    ("silver_sellers", jobs.silver_sellers),
    ("silver_products", jobs.silver_products),
    ("silver_category_names", jobs.silver_category_names),
    ("delivery_time", jobs.delivery_time),
    ("seller_performance", jobs.seller_performance),
    ("order_payments", jobs.order_payments),
    ("seller_avg_delivery", jobs.seller_avg_delivery),
    ("quality_report", jobs.quality_report),
    ("repeated_order_ids", jobs.check_unique_order_id),
    ("category_revenue", jobs.category_revenue),
    ("review_scores", jobs.review_scores),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_name,job", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder_name, sql_name, job):
    folder = str(data_root / folder_name)
    assert_same_rows(job(spark, folder), reference_sql("marketplace", sql_name), folder)
