"""Places, trips and outages against plain SQL, and the searches behind them against all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from strata.operators.runs import condition_runs


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(half)))


def test_runs_end_at_the_next_entry(spark):
    rows = [("a", t, v) for t, v in enumerate([0, 0, None, 0, 5, 0])] + [("b", 9, 1)]
    found = condition_runs(spark.createDataFrame(rows, "k string, t int, v int"), "k", "t", {"zero": F.expr("v = 0"), "set": F.expr("v >= 0")})
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("a", "zero", 0, 2, 2), ("a", "zero", 3, 4, 1), ("a", "zero", 5, None, 1),
        ("a", "set", 0, 2, 2), ("a", "set", 3, None, 3), ("b", "set", 9, None, 1),
    ], key=repr)
