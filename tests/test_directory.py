"""Directory jobs against their reference SQL, plus properties of the type matrix."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from strata.operators.quality import QualityError
from strata.plans.directory import jobs

CASES = [
    ("current", jobs.silver),
    ("history", jobs.history),
    ("country_profile", jobs.country_profile),
    ("retain_recent", jobs.retain_recent_job),
    ("files_by_record_count", jobs.reconcile_landing),
    ("landed_records", jobs.land_json_job),
    ("batch_envelopes", jobs.stamp_envelope_job),
    ("upsert_first_last", jobs.upsert_first_last),
    ("rejected_days", jobs.rejected_days),
    ("changes", jobs.changes),
]


def test_rejected_day_keeps_previous_records(spark, data_root):
    folder = str(data_root / "odd")
    pages = jobs.read_pages(spark, folder)
    rejected = jobs.day_batches(pages).rejected.collect()
    assert [r["load_date"].isoformat() for r in rejected] == ["2025-12-08"]
    history = jobs.history(spark, folder)
    assert history.filter(F.col("date_ref_carga") == F.lit("2025-12-08").cast("date")).count() == 0


def test_each_landed_file_gives_one_whole_envelope(spark):
    # Made-up records: one batch of 2,500 records and one of 3.
    rows = [("2025-01-01/big.json", f"id{i}") + (None,) * 15 for i in range(2500)]
    rows += [("2025-01-02/small.json", f"s{i}") + (None,) * 15 for i in range(3)]
    from strata.plans.directory.cleaning import RECORD_FIELDS

    pages = spark.createDataFrame(rows, ", ".join(["source_file string"] + [f"{f} string" for f in RECORD_FIELDS]))
    envelopes = {r.source_file: r for r in jobs.stamp_batch_envelope(pages).collect()}
    assert jobs.stamp_batch_envelope(pages).count() == 2
    big, small = envelopes["2025-01-01/big.json"], envelopes["2025-01-02/small.json"]
    assert (big.ttl, big.last_updated) == (2500, 1735689600.0)
    assert (small.ttl, small.last_updated) == (3, 1735776000.0)
    assert sorted(x.id for x in big.data) == sorted(f"id{i}" for i in range(2500))
    assert sorted(x.id for x in small.data) == ["s0", "s1", "s2"]


def _day(spark, rows):
    from strata.plans.directory.cleaning import RECORD_FIELDS

    full = [r + (None,) * (len(RECORD_FIELDS) - len(r)) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{f} string" for f in RECORD_FIELDS))


def test_apply_day_keeps_history_and_current(spark, scratch):
    import datetime as dt

    from strata.sinks.warehouse import Warehouse

    wh = Warehouse(spark, scratch)
    d1, d2, d3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)
    # Made-up directory records: id, name, brewery_type.
    assert jobs.apply_day(wh, _day(spark, [("a", "one", " Micro "), ("b", "two", "nano"), ("b", "two", "nano")]), d1).status == "applied"
    assert jobs.apply_day(wh, _day(spark, [("a", "uno", "micro"), ("c", "three", "bar")]), d2).status == "applied"
    assert jobs.apply_day(wh, _day(spark, [("a", "x", "bar"), ("a", "y", "bar")]), d3).status == "rejected"
    assert jobs.apply_day(wh, _day(spark, []), d3).status == "empty"
    current = {r.id: (r.name, r.brewery_type, r.date_ref_carga) for r in wh.read("silver", jobs.CURRENT).collect()}
    assert current == {"a": ("Uno", "micro", d2), "b": ("Two", "nano", d1), "c": ("Three", "bar", d2)}
    history = sorted((r.id, r.date_ref_carga) for r in wh.read("silver", jobs.HISTORY).collect())
    assert history == [("a", d1), ("a", d2), ("b", d1), ("c", d2)]


def test_overwrite_partitions_replaces_only_given_days(spark, scratch):
    import datetime as dt

    from strata.sinks.warehouse import Warehouse

    wh = Warehouse(spark, scratch)
    first = spark.createDataFrame([("a", dt.date(2025, 1, 1)), ("b", dt.date(2025, 1, 2))], "id string, d date")
    wh.overwrite(first, "silver", "parts", partition_by="d")
    wh.overwrite_partitions(spark.createDataFrame([("c", dt.date(2025, 1, 2))], "id string, d date"), "silver", "parts", "d")
    assert sorted((r.id, r.d.day) for r in wh.read("silver", "parts").collect()) == [("a", 1), ("c", 2)]


def test_reconcile_fails_for_a_day_with_another_total(spark, data_root):
    folder = str(data_root / "sf0.001")
    per_day = jobs.reconcile_landing(spark, folder).groupBy("load_date").agg(
        F.sum(F.col("rows_in_file") * F.col("files")).alias("expected")
    )
    assert not jobs.reconcile_landing(spark, folder, per_day).isEmpty()
    with pytest.raises(QualityError, match="landed totals differ"):
        jobs.reconcile_landing(spark, folder, per_day.withColumn("expected", F.col("expected") + 1))
