"""Resumable daily runs and the catalog jobs over a filled warehouse."""

from __future__ import annotations

from collections import Counter

import pytest

from strata.context import run_folder
from strata.plans import registry
from strata.plans.marketplace import jobs as marketplace
from strata.plans.marketplace import reports
from strata.sinks.warehouse import Warehouse


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_daily_run_resumes_after_a_failed_step(spark, sf001, monkeypatch):
    wh = Warehouse(spark, run_folder(spark, "test-daily"))
    real = reports.seller_performance
    calls = {"n": 0}

    def failing_once(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("made-up failure for the test")
        return real(*args, **kwargs)

    monkeypatch.setattr(reports, "seller_performance", failing_once)
    with pytest.raises(RuntimeError, match="made-up failure"):
        marketplace.daily_run(spark, sf001, wh)
    log = {r.step: r.status for r in marketplace.daily_run(spark, sf001, wh).collect()}
    assert log["bronze"] == "skipped" and log["gold_delivery_time"] == "skipped"
    assert log["gold_sellers_performance"] == "done"
    again = {r.status for r in marketplace.daily_run(spark, sf001, wh).collect()}
    assert again == {"skipped"}
    assert rows(wh.read("gold", "delivery_time")) == rows(marketplace.delivery_time(spark, sf001))
    got = wh.read("gold", "sellers_performance").select(*marketplace.seller_performance(spark, sf001).columns)
    assert rows(got) == rows(marketplace.seller_performance(spark, sf001))


def test_registered_tables_are_listed(spark, sf001):
    registered = registry.register_all(spark, sf001)
    listed = registry.list_all(spark, sf001)
    assert {(r.database, r.table_name) for r in registered.collect() if r.registered} == {tuple(r) for r in listed.collect()}
    assert {r.database for r in listed.collect()} == {"bronze", "silver", "gold"}
    assert spark.table("silver.mkt_orders").count() == spark.read.parquet(f"{sf001}/mkt_orders.parquet").count()
