"""Loading folders of JSON exports whose names are spelled in different ways."""

from __future__ import annotations

import json
from pathlib import Path

from strata.plans.catalog.folders import UNREADABLE, FolderRules, export_index, load_folders
from strata.sinks.warehouse import Warehouse


def land(root: str, name: str, content) -> None:
    path = Path(root, "landing", name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content if isinstance(content, str) else json.dumps(content, indent=2))


def test_spelling_changes_nothing_and_bad_files_are_reported(spark, scratch):
    # made-up exports
    one = {"id": "1", "title": "One", "url": "u1", "extra": {"deep name": 5}}
    land(scratch, "films/a.json", [{"type": "films", "data": [one, one], "ttl": 1, "last_updated": 1.5}])
    land(scratch, "films/b.json", [{"Type": "x", "Data": [{"ID": "2", "TITLE": "Two", "Extra": {"Deep Name": 6}}], "Last Updated": 2}])
    land(scratch, "films/cut off.json", '[{"type": "films", "data": [')
    land(scratch, "films/object.json", one)
    land(scratch, "films/no list.json", [{"type": "films"}])
    land(scratch, "people/a.json", [{"data": [{"id": None, "name": "Ann"}], "last_updated": 3.0}])
    land(scratch, "empty/a.json", "[]")
    warehouse = Warehouse(spark, f"{scratch}/tables")
    folders = load_folders(warehouse, f"{scratch}/landing")
    assert sorted(map(tuple, export_index(warehouse, folders).collect()), key=repr) == sorted([
        *[("films", "films/a.json", "1", "One", "u1", 1.5)] * 2, ("films", "films/b.json", "2", "Two", None, 2.0),
        ("people", "people/a.json", None, "Ann", None, 3.0),
    ], key=repr)
    films = warehouse.read("bronze", "export_films")
    assert sorted(r[0] for r in films.select("extra.deep_name").collect()) == [5, 5, 6]
    assert not {"type", "ttl", "title"} & set(films.columns)
    bad = {r[0] for r in warehouse.read("bronze", UNREADABLE).collect()}
    assert bad == {"films/cut off.json", "films/object.json", "films/no list.json", "empty/a.json"}
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_dropped_and_renamed_columns_come_from_the_rules(spark, scratch):
    land(scratch, "people/a.json", [{"type": "people", "data": [{"id": "1", "Hair Color": "red"}], "last_updated": 3.0}])
    warehouse = Warehouse(spark, f"{scratch}/tables")
    load_folders(warehouse, f"{scratch}/landing", FolderRules(drop=["id", "last_updated"], rename={"hair_color": "hair"}))
    assert set(warehouse.read("bronze", "export_people").columns) == {"feed", "source_file", "type", "hair"}
