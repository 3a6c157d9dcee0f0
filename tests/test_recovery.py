"""Loads that meet unexpected inputs, or stop between two writes."""

from __future__ import annotations

import contextlib
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from strata.operators.reports import pivot_count
from strata.plans.catalog import jobs as catalog
from strata.plans.directory import jobs as directory
from strata.plans.directory.cleaning import RECORD_FIELDS
from strata.sinks.warehouse import Warehouse

NOON = dt.datetime(2025, 12, 1, 12)


def _file(name: str, kind: str, n: int = 1):
    # made-up entities
    data = [{"id": f"{kind}-{k}", "title": f"Title {k}", "name": f"Name {k}"} for k in range(n)]
    return name, NOON, json.dumps([{"type": kind, "data": data, "ttl": 1, "version": 1.0, "last_updated": 1764590400.0}])


def _files(spark, rows):
    return spark.createDataFrame(rows, "source_file string, landed_at timestamp, content string")


def test_foreign_catalog_types_are_rejected_beside_the_known_ones(spark, scratch):
    known = ["films", "people", "locations", "species", "vehicles"]
    rows = [_file(f"{k}.json", k) for k in known] + [_file(f"x{n}.json", f"foreign{n}") for n in range(400)]
    rows += [("bare.json", NOON, '{"type": "films", "data": []}'), ("tail.json", NOON, rows[0][2] + " and more")]
    wh = Warehouse(spark, scratch)
    catalog.load_bronze(wh, _files(spark, rows))
    for kind in known:
        assert wh.read("bronze", catalog.bronze_table(kind)).count() == 1
    rejected = {r.source_file for r in wh.read("bronze", catalog.REJECTED).collect()}
    assert len(rejected) == 402 and {"bare.json", "tail.json", "x399.json"} <= rejected


def test_catalog_day_resumes_after_a_failed_silver_step(spark, scratch, monkeypatch):
    files = _files(spark, [_file("films.json", "films", 3)])
    wh, day = Warehouse(spark, scratch), dt.date(2025, 12, 1)
    with monkeypatch.context() as broken:
        broken.setattr(catalog, "apply_envelopes", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with contextlib.suppress(OSError):
            catalog.daily_run(wh, files, day, NOON)
    catalog.daily_run(wh, files, day, NOON)
    assert wh.read("silver", catalog.silver_table("films")).count() == 3


def test_pivot_takes_every_value(spark):
    df = spark.range(1500).select(F.lit("x").alias("country"), F.format_string("t%04d", "id").alias("kind"))
    assert len(pivot_count(df, "country", "kind").columns) == 1501


@pytest.mark.parametrize("n", [1, 2500])
def test_one_envelope_for_each_landed_file(spark, n):
    pages = spark.range(n).select(
        F.lit("2025-12-03/breweries_000001.json").alias("source_file"),
        *[F.col("id").cast("string").alias(c) for c in RECORD_FIELDS],
    )
    row = directory.stamp_batch_envelope(pages).select("ttl", F.size("data")).collect()
    assert [tuple(r) for r in row] == [(n, n)]
