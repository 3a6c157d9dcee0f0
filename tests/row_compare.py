"""Compare Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duckdb_rows(sql: str, folder: str, tables: list[str] | None = None) -> tuple[list[str], Counter]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(folder).glob("*.parquet")):
        if tables is None or p.stem in tables:
            con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = Counter(tuple(_norm(v) for v in r) for r in res.fetchall())
    con.close()
    return names, rows


def assert_same_rows(df, sql: str, folder: str) -> None:
    names, expected = duckdb_rows(sql, folder)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    got = rows_of(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}"
    )
