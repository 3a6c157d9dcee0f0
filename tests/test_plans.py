"""Physical plans keep the work in the JVM, prune at the scan and avoid
Cartesian products."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans.bikeshare import jobs as bikeshare
from strata.plans.bikeshare.feeds import BIKES
from strata.plans.directory import jobs as directory
from strata.plans.marketplace import reports
from strata.plans.marketplace.jobs import read_export
from strata.plans.marketplace.schemas import apply_declared_schema
from strata.sinks.warehouse import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
CARTESIAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(df) -> list[list[str]]:
    """Columns each file scan of the physical plan reads."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    out = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.nodeName().startswith("Scan"):
            out.append(sorted(str(leaf.requiredSchema().fieldNames()[j]) for j in range(len(leaf.requiredSchema().fieldNames()))))
    return out


def assert_jvm_only(plan: str) -> None:
    for node in PYTHON_NODES + CARTESIAN_NODES:
        assert node not in plan, f"{node} in plan:\n{plan}"


@pytest.fixture()
def marketplace(spark, sf001):
    def typed(source):
        return apply_declared_schema(read_export(spark, sf001, source), source)

    return typed


def test_seller_performance_plan(marketplace):
    df = reports.seller_performance(
        marketplace("mkt_orders"), marketplace("mkt_order_items"), marketplace("mkt_payments"),
        marketplace("mkt_sellers"), dt.date(2025, 1, 1),
    )
    plan = plan_of(df)
    assert_jvm_only(plan)
    # Payments are summed per order before they meet the items.
    assert "partial_sum" in plan


def test_delivery_time_reads_three_columns(marketplace):
    df = reports.delivery_time(marketplace("mkt_orders"), dt.date(2025, 1, 1))
    assert_jvm_only(plan_of(df))
    assert scanned_columns(df) == [["order_delivered_customer_date", "order_estimated_delivery_date", "order_status"]]


def test_gold_reads_one_feed_partition(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    bikeshare.append_new_files(wh, bikeshare.read_feed_files(spark, sf001))
    rows, _, _ = bikeshare.current_state(wh.read("bronze", bikeshare.BRONZE), BIKES)
    plan = plan_of(rows)
    assert_jvm_only(plan)
    assert "PartitionFilters: [isnotnull(type" in plan and "(type#" in plan and "= bike_status)" in plan
    # Newest entry per key is a partial aggregate before the shuffle.
    assert "partial_max_by" in plan


def test_newest_load_prunes_to_one_date(spark, scratch):
    wh = Warehouse(spark, scratch)
    df = spark.createDataFrame([("a", "2025-01-01"), ("b", "2025-01-02")], "v string, dat_ref_carga string")
    wh.overwrite(df, "bronze", "loads", partition_by="dat_ref_carga")
    from strata.operators.snapshots import latest_load

    out = latest_load(wh.read("bronze", "loads"))
    out.collect()
    plan = plan_of(out)
    assert_jvm_only(plan)
    assert "PartitionFilters: [(gettimestamp(dat_ref_carga" in plan
    assert "2025-01-02" in out._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_newest_snapshot_stands_in_the_scan(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    bikeshare.append_new_files(wh, bikeshare.read_feed_files(spark, sf001))
    bronze = wh.read("bronze", bikeshare.BRONZE)
    newest = bronze.filter("type = 'bike_status'").selectExpr("max(last_updated)").first()[0]
    plan = plan_of(bikeshare.newest_rows(bronze, BIKES))
    pushed = plan[plan.index("PushedFilters:"):].split("ReadSchema")[0]
    assert f"EqualTo(last_updated,{newest}" in pushed


def test_directory_current_state_plan(spark, sf001):
    df = directory.current_rows(directory.history_rows(directory.read_pages(spark, sf001)))
    plan = plan_of(df)
    assert_jvm_only(plan)
    assert "partial_count" in plan and "max_by" in plan
