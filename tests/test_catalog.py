"""Film-catalog jobs against their reference SQL, and rejection of bad files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from strata.plans.catalog import jobs
from strata.sinks.warehouse import Warehouse

CASES = [
    ("bronze_load", jobs.bronze_load),
    ("silver_films", jobs.silver_films),
    ("silver_locations", jobs.silver_locations),
    ("silver_people", jobs.silver_people),
    ("silver_species", jobs.silver_species),
    ("silver_vehicles", jobs.silver_vehicles),
    ("rejected_files", jobs.rejected_files),
]


def test_bad_file_is_rejected_and_others_load(spark, scratch):
    landed = dt.datetime(2025, 12, 1, 6, 0, 0)
    # Made-up landed files for the test: one valid envelope, one truncated file.
    good = '[{"type": "films", "data": [{"id": "a", "title": "T"}], "ttl": 1, "version": 1.0, "last_updated": 100.5}]'
    files = spark.createDataFrame(
        [("films/a.json", landed, good), ("films/b.json", landed, '[{"type": "films", "data": ['), ("films/a.json", landed, good)],
        "source_file string, landed_at timestamp, content string",
    )
    wh = Warehouse(spark, f"{scratch}/wh")
    jobs.load_bronze(wh, files)
    jobs.load_bronze(wh, files)
    bronze = wh.read("bronze", "catalog_films").collect()
    assert [(r.source_file, len(r.data)) for r in bronze] == [("films/a.json", 1)]
    rejected = wh.read("bronze", "catalog_rejected_files").collect()
    assert [r.source_file for r in rejected] == ["films/b.json"]
    silver = jobs.write_silver(wh, "films", landed).collect()
    assert [(r.id, r.title, r.last_updated_ts) for r in silver] == [("a", "T", dt.datetime(1970, 1, 1, 0, 1, 40, 500000))]
    assert silver[0].date_ref_carga == silver[0].last_updated_ts
    assert wh.read("silver", "catalog_films").filter(F.col("people").isNotNull()).count() == 0


def test_rejected_files_report(spark, data_root):
    assert jobs.rejected_files(spark, str(data_root / "odd")).columns == ["source_file", "reason"]


def test_files_that_are_not_envelope_arrays_are_rejected(spark):
    import datetime as dt

    landed = dt.datetime(2025, 1, 1)
    # Made-up landed files for the test: valid, truncated, a bare object, an envelope without type.
    files = spark.createDataFrame(
        [
            ("a.json", landed, '[{"type": "films", "data": [{"id": "a"}]}]'),
            ("b.json", landed, '[{"type": "films", "data": ['),
            ("c.json", landed, '{"type": "films"}'),
            ("d.json", landed, '[{"data": []}]'),
        ],
        "source_file string, landed_at timestamp, content string",
    )
    envelopes, rejected = jobs.parse_files(files)
    assert sorted(r.source_file for r in rejected.collect()) == ["b.json", "c.json", "d.json"]
    assert [r.source_file for r in envelopes.collect()] == ["a.json"]
