"""Streams over small landing folders built by the test (made-up feed files):
restarts, repeated and late files."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from strata.plans.bikeshare import jobs as bikeshare
from strata.plans.bikeshare.feeds import BIKES
from strata.plans.directory import jobs as directory
from strata.sinks.warehouse import Warehouse
from strata.streaming import jobs as streaming


def land(landing, name, last_updated, bikes):
    path = os.path.join(landing, "bike_status", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    envelope = {"data": {"bikes": bikes}, "last_updated": last_updated, "ttl": 60, "version": "2.3"}
    with open(path, "w") as f:
        f.write(json.dumps([envelope]))


def bike(bike_id, lat):
    return {"bike_id": bike_id, "lat": lat, "lon": 1.0, "is_disabled": False, "is_reserved": False, "vehicle_type_id": "1"}


def test_bike_state_survives_restarts_replays_and_late_files(spark, scratch):
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    wh = Warehouse(spark, f"{scratch}/wh")
    land(landing, "b_200.json", 200, [bike("x", 2.0), bike("y", 2.0)])
    streaming.bikeshare_current_state(wh, landing, checkpoint, [BIKES])
    land(landing, "b_100.json", 100, [bike("x", 1.0), bike("z", 1.0)])
    streaming.bikeshare_current_state(wh, landing, checkpoint, [BIKES])
    streaming.bikeshare_current_state(wh, landing, checkpoint, [BIKES])
    land(landing, "b_300.json", 300, [bike("y", 3.0), bike(None, 9.0)])
    streaming.bikeshare_current_state(wh, landing, checkpoint, [BIKES])
    got = {r.bike_id: (r.last_updated, r.lat) for r in wh.read("gold", BIKES.gold_table).collect()}
    assert got == {"x": (200, 2.0), "y": (300, 3.0), "z": (100, 1.0)}
    bronze = bikeshare.bronze_summary(wh.read("bronze", bikeshare.BRONZE))
    assert sorted(r.source_file for r in bronze.collect()) == [
        "bike_status/b_100.json", "bike_status/b_200.json", "bike_status/b_300.json"
    ]
    assert bronze.filter(F.col("type") != "bike_status").count() == 0


def test_ingest_restart_without_new_files_adds_nothing(spark, scratch):
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    wh = Warehouse(spark, f"{scratch}/wh")
    land(landing, "b_1.json", 1, [bike("x", 1.0)])
    first = streaming.bikeshare_ingest(wh, landing, checkpoint).count()
    again = streaming.bikeshare_ingest(wh, landing, checkpoint).count()
    assert first == again == 1


def test_files_are_listed_by_folder_not_one_task_each(spark, scratch):
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    wh = Warehouse(spark, f"{scratch}/wh")
    for n in range(100):
        land(landing, f"b_{n}.json", n, [bike("x", 1.0)])
    with open(f"{landing}/beside.json", "w") as f:  # not in a feed's folder
        f.write("[]")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.parallelize([0], 1).count()
    start = 1 + max(s for j in tracker.getJobIdsForGroup(None) for s in tracker.getJobInfo(j).stageIds)
    assert streaming.bikeshare_ingest(wh, landing, checkpoint).count() == 100
    streaming.bikeshare_ingest(wh, landing, checkpoint)
    stages = [tracker.getStageInfo(s) for s in range(start, start + 200)]
    tasks = [s.numTasks for s in stages if s is not None]
    assert tasks and max(tasks) < 50


def test_current_state_lists_files_by_folder(spark, scratch):
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    wh = Warehouse(spark, f"{scratch}/wh")
    for n in range(100):
        land(landing, f"b_{n}.json", n, [bike("x", float(n))])
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.parallelize([0], 1).count()
    start = 1 + max(s for j in tracker.getJobIdsForGroup(None) for s in tracker.getJobInfo(j).stageIds)
    streaming.bikeshare_current_state(wh, landing, checkpoint, [BIKES])
    assert [(r.bike_id, r.lat) for r in wh.read("gold", BIKES.gold_table).collect()] == [("x", 99.0)]
    stages = [tracker.getStageInfo(s) for s in range(start, start + 200)]
    tasks = [s.numTasks for s in stages if s is not None]
    assert tasks and max(tasks) < 50


def test_late_conflict_withdraws_the_snapshot(spark, scratch):
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    wh = Warehouse(spark, f"{scratch}/wh")
    land(landing, "b_100.json", 100, [bike("x", 1.0)])
    land(landing, "b_200_z0.json", 200, [bike("x", 2.0), bike("y", 2.0)])
    streaming.bikeshare_current_state(wh, landing, checkpoint, [BIKES])
    land(landing, "b_200_z1.json", 200, [bike("y", 9.0)])
    streaming.bikeshare_current_state(wh, landing, checkpoint, [BIKES])
    columns = BIKES.gold_names
    batch, _, _ = bikeshare.current_state(wh.read("bronze", bikeshare.BRONZE), BIKES)
    stream = wh.read("gold", BIKES.gold_table)
    assert stream.select(*columns).collect() == batch.select(*columns).collect()
    assert [(r.bike_id, r.last_updated) for r in stream.collect()] == [("x", 100)]


def test_late_conflict_withdraws_the_directory_day(spark, scratch):
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    wh = Warehouse(spark, f"{scratch}/wh")

    def land_day(name, rows):  # made-up records
        path = os.path.join(landing, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(json.dumps([{"id": i, "name": n, "country": "Ireland"} for i, n in rows]))

    land_day("2025-12-01/a.json", [("x", "old")])
    land_day("2025-12-02/a.json", [("x", "new"), ("y", "new")])
    streaming.directory_current_state(wh, landing, checkpoint)
    assert wh.read("silver", directory.HISTORY).count() == 3
    land_day("2025-12-02/b.json", [("y", "other")])
    streaming.directory_current_state(wh, landing, checkpoint)
    for table in (directory.HISTORY, directory.CURRENT):
        assert [(r.id, str(r.date_ref_carga)) for r in wh.read("silver", table).collect()] == [("x", "2025-12-01")]
