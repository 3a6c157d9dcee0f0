"""Versions, relations, trends, cohorts and link checks against plain SQL and small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from row_compare import assert_same_rows
from strata.operators.quality import QualityError
from strata.plans.catalog.relations import relations, relations_job
from strata.plans.directory import versions
from strata.plans.marketplace import customers
from strata.plans.sql import reference_sql
from strata.sinks.warehouse import Warehouse

CASES = [
    ("directory", "record_versions", versions.record_versions_job),
    ("catalog", "relations", relations_job),
    ("marketplace", "revenue_trends", customers.revenue_trends),
    ("marketplace", "customer_cohorts", customers.customer_cohorts),
    ("marketplace", "reference_check", customers.reference_check),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize(("domain", "name", "job"), CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder_name, domain, name, job):
    folder = str(data_root / folder_name)
    assert_same_rows(job(spark, folder), reference_sql(domain, name), folder)


def test_versions_give_back_every_day(spark):
    day = lambda n: dt.date(2025, 1, n)
    # made up: a state that returns, an absence, a NULL field; the 4th was never accepted
    rows = [("a", "x", 1), ("a", "x", 2), ("a", "y", 3), ("a", "x", 5), ("b", None, 1), ("b", None, 3), ("b", None, 5), ("c", "z", 2)]
    history = spark.createDataFrame([(i, s, day(n)) for i, s, n in rows], "id string, phone string, date_ref_carga date")
    found = versions.record_versions(history).cache()
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("a", "x", day(1), day(3)), ("a", "y", day(3), day(5)), ("a", "x", day(5), None),
        ("b", None, day(1), day(2)), ("b", None, day(3), None), ("c", "z", day(2), day(3)),
    ], key=repr)
    for n in (1, 2, 3, 5):
        assert sorted(map(tuple, versions.as_of(found, day(n)).collect())) == sorted((i, s) for i, s, m in rows if m == n)


def test_relations_of_made_up_entities(spark):
    rows = [
        ("films", "1", "One", "u1", [("people", "p1"), ("people", "gone")]), ("people", "1", "Ann", "p1", [("films", "u1")]),
        ("people", "2", "Twin", "p1", []), ("people", "3", "No url", None, [("films", "u1")]),
    ]
    found = relations(spark.createDataFrame(rows, "type string, id string, name string, url string, links array<struct<field string, link string>>"))
    assert {(r.from_name, r.link, r.to_name, r.mutual) for r in found.collect()} == {
        ("One", "p1", "Ann", True), ("One", "p1", "Twin", False), ("One", "gone", None, None), ("Ann", "u1", "One", True), ("No url", "u1", "One", False),
    }


def test_sql_over_tables_binds_names_for_one_query(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    warehouse.overwrite(spark.range(5), "silver", "numbers")
    assert customers.sql_over_tables(warehouse, {"n": ("silver", "numbers")}, "SELECT sum(id) AS s FROM n").first().s == 10
    assert not spark.catalog.tableExists("n")


def test_broken_links_can_fail_a_run(spark):
    tables = {"a": spark.createDataFrame([("1",), ("2",), ("2",), (None,)], "b_id string"), "b": spark.createDataFrame([("1",), ("1",)], "id string"),
              "c": spark.createDataFrame([], "b_id string")}
    report = customers.check_links(tables, {("b", "id"): (("a", "b_id"), ("c", "b_id"))})
    assert sorted(map(tuple, report.collect())) == [("a", "b_id", "b", 4, 1, 2, 1), ("c", "b_id", "b", 0, 0, 0, 0)]
    customers.require_links(report, "c.b_id")
    with pytest.raises(QualityError, match="2 rows of a.b_id are not in b"):
        customers.require_links(report, "a.b_id", "c.b_id")
