"""The paged API source against recorded answers (made up for the test)."""

from __future__ import annotations

import json
import os

import pytest

from strata.context import ship_code
from strata.plans.directory import jobs as directory
from strata.sources.paged_api import plan_pages

TRANSPORT = "strata.sources.paged_api:RecordedTransport"


def record(folder, total, pages, meta=None):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "meta.json"), "w") as f:
        f.write(json.dumps(meta if meta is not None else {"total": total}))
    for n, rows in pages.items():
        with open(os.path.join(folder, f"page-{n}.json"), "w") as f:
            f.write(rows if isinstance(rows, str) else json.dumps(rows, ensure_ascii=False))


def options(folder, per_page):
    return {"transport": TRANSPORT, "transport.folder": folder, "per_page": str(per_page), "pages_per_partition": "2"}


def test_page_plan():
    assert plan_pages(2050, 50) == 41
    assert plan_pages(2051, 50) == 42
    assert plan_pages(0, 50) == 0
    with pytest.raises(ValueError):
        plan_pages(10, 0)


def test_reads_every_page_with_numbers_as_text(spark, scratch):
    ship_code(spark)
    pages = {
        1: '[{"id": "a", "name": "Zé", "longitude": 1.50}, {"id": "b", "latitude": "41,5"}]',
        2: [{"id": "c", "phone": 12}, {"id": "d"}],
        3: [{"id": "e"}],
    }
    record(f"{scratch}/api", 5, pages)
    df = directory.extract_pages(spark, options(f"{scratch}/api", 2))
    got = sorted((r.id, r.name, r.longitude, r.latitude, r.phone, r.page) for r in df.collect())
    assert got == [
        ("a", "Zé", "1.50", None, None, 1),
        ("b", None, None, "41,5", None, 1),
        ("c", None, None, None, "12", 2),
        ("d", None, None, None, None, 2),
        ("e", None, None, None, None, 3),
    ]
    assert directory.api_total(options(f"{scratch}/api", 2)) == 5


def test_short_page_fails(spark, scratch):
    ship_code(spark)
    record(f"{scratch}/short", 4, {1: [{"id": "a"}, {"id": "b"}], 2: [{"id": "c"}]})
    with pytest.raises(Exception, match="expected 2"):
        directory.extract_pages(spark, options(f"{scratch}/short", 2)).collect()


def test_meta_without_total_fails(spark, scratch):
    ship_code(spark)
    record(f"{scratch}/nototal", 0, {}, meta={"count": 3})
    with pytest.raises(Exception, match="no total"):
        directory.extract_pages(spark, options(f"{scratch}/nototal", 2)).collect()


def test_missing_page_fails(spark, scratch):
    ship_code(spark)
    record(f"{scratch}/missing", 3, {1: [{"id": "a"}, {"id": "b"}]})
    with pytest.raises(Exception, match="HTTP status 404"):
        directory.extract_pages(spark, options(f"{scratch}/missing", 2)).collect()
