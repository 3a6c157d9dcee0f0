"""Days applied again or late, changed schemas, and inputs that used to lose rows."""

from __future__ import annotations

import datetime as dt
import json

from strata.plans.catalog import jobs as catalog
from strata.plans.directory import jobs as directory
from strata.plans.directory.cleaning import CLEAN_COLUMNS, RECORD_FIELDS, RECORD_SCHEMA
from strata.sinks.tables import register_tables
from strata.sinks.warehouse import Warehouse


def records(spark, *rows):
    """Made-up directory records with an id, a name and a type."""
    return spark.createDataFrame([{"id": i, "name": n, "brewery_type": t} for i, n, t in rows], RECORD_SCHEMA)


def test_days_can_be_applied_again_and_late(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    days = {n: records(spark, ("a", f"Name {n}", "micro"), (f"only {n}", "x", None)) for n in (1, 2, 3)}
    for n in (2, 3, 3, 1):
        directory.apply_day(warehouse, days[n], dt.date(2025, 1, n))
    pages = days[1].selectExpr("'2025-01-01/a.json' AS source_file", *RECORD_FIELDS)
    for n in (2, 3):
        pages = pages.union(days[n].selectExpr(f"'2025-01-0{n}/a.json' AS source_file", *RECORD_FIELDS))
    history = directory.history_rows(pages)
    for table, want in ((directory.HISTORY, history), (directory.CURRENT, directory.current_rows(history))):
        found = warehouse.read("silver", table).select(*CLEAN_COLUMNS)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, want.select(*CLEAN_COLUMNS).collect()))


def test_types_named_like_other_columns(spark):
    table = spark.createDataFrame([("Peru", "total"), ("Peru", "country"), ("Chile", "total"), (None, "bar")], "country string, brewery_type string")
    matrix = directory.type_matrix_of(table, dt.date(2025, 1, 1))
    assert matrix.columns == ["country", "Total", "bar", "country_type", "total_type", "dat_ref_carga"]
    assert [tuple(r)[:5] for r in matrix.collect()] == [("Peru", 2, 0, 1, 1), ("Chile", 1, 0, 0, 1), (None, 1, None, None, None)]


def test_a_changed_schema_is_registered(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    for query in ("SELECT 1 AS a", "SELECT 2 AS a, 3 AS b"):
        warehouse.overwrite(spark.sql(query), "gold", "changing_table", replace_schema=True)
        register_tables(warehouse)
    assert spark.sql("SELECT b FROM gold.changing_table").first().b == 3


def test_known_envelopes_load_beside_unknown_ones(spark, scratch):
    # made-up catalog file with an unknown type and an undeclared field
    film = {"id": "1", "title": "One", "budget": 5}
    content = json.dumps([{"type": "films", "data": [film], "last_updated": 1.0}, {"type": "songs", "data": [{}], "last_updated": 1.0}])
    files = spark.createDataFrame([("a.json", dt.datetime(2025, 1, 1), content)], "source_file string, landed_at timestamp, content string")
    warehouse = Warehouse(spark, scratch)
    catalog.load_bronze(warehouse, files)
    row = warehouse.read("bronze", "catalog_films").first()
    assert row.data[0].title == "One" and json.loads(row.raw_data[0]) == film
    assert warehouse.read("bronze", catalog.REJECTED).first().reason == "an envelope of an unknown type"
    files.limit(0).write.parquet(f"{scratch}/empty/catalog_files.parquet")
    assert catalog.bronze_load(spark, f"{scratch}/empty").collect() == []
