"""Data-quality checks. Each returns a DataFrame of findings; ``assert_*`` wrappers raise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class QualityError(AssertionError):
    """A quality check found rows it does not accept."""


def _names(cols: str | list[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def find_repeated_keys(df: DataFrame, keys: str | list[str]) -> DataFrame:
    """One row per key value carried by more than one row, with ``occurrences``.

    NULL is a value like any other, so two NULL keys are a repeat; values
    compare exactly. Counting is a partial aggregate, so a hot key is cheap.
    """
    keys = _names(keys)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def assert_unique_key(df: DataFrame, keys: str | list[str]) -> None:
    """Raise :class:`QualityError` when a key repeats."""
    sample = find_repeated_keys(df, keys).limit(5).collect()
    if sample:
        raise QualityError(f"key {keys} repeats, e.g. {[r.asDict() for r in sample]}")


def has_at_least(df: DataFrame, n: int) -> bool:
    """True when ``df`` has at least ``n`` rows; reads no more than ``n`` of them."""
    return df.limit(n).count() >= n


def assert_min_rows(df: DataFrame, n: int = 1, what: str = "batch") -> None:
    """Raise ``No Data`` when ``df`` has fewer than ``n`` rows."""
    if not has_at_least(df, n):
        raise QualityError(f"No Data: {what} has fewer than {n} row(s)")


def column_profile(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """Per top-level column: rows, NULL count and exact distinct non-NULL values.

    One aggregate computes everything; Spark expands the distinct counts into
    a single shuffle keyed by (column, value) with map-side de-duplication.
    """
    columns = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}"))
        aggs.append(F.count_distinct(F.col(f"`{c}`")).alias(f"__d{i}"))
    wide = df.agg(*aggs)
    entries = ", ".join(
        f"'{c.replace(chr(39), chr(39) * 2)}', `__n{i}`, `__d{i}`" for i, c in enumerate(columns)
    )
    long = wide.selectExpr(
        "__rows", f"stack({len(columns)}, {entries}) AS (column_name, nulls, distinct_values)"
    )
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("__rows").cast("long").alias("rows"),
        F.col("nulls").cast("long").alias("nulls"),
        F.col("distinct_values").cast("long").alias("distinct_values"),
    )


def assert_profile(profile: DataFrame, not_null: list[str] | None = None, unique: list[str] | None = None) -> None:
    """Fail when a named column has NULLs, or repeats, according to a profile."""
    rows = {r["column_name"]: r for r in profile.collect()}
    problems = []
    for c in not_null or []:
        if rows[c]["nulls"] > 0:
            problems.append(f"{c} has {rows[c]['nulls']} NULL(s)")
    for c in unique or []:
        if rows[c]["distinct_values"] != rows[c]["rows"]:
            problems.append(f"{c} repeats")
    if problems:
        raise QualityError("; ".join(problems))


def reconcile_counts(counts: DataFrame, group_col: str, count_col: str, expected: DataFrame) -> DataFrame:
    """Groups whose summed ``count_col`` differs from the expected total.

    ``expected`` has ``group_col`` and ``expected``; a group missing on
    either side counts as zero there, and NULL is a group like any other.
    """
    got = counts.groupBy(group_col).agg(F.sum(count_col).alias("landed"))
    wanted = expected.select(F.col(group_col).alias("__group"), "expected")
    return (
        got.join(wanted, F.col(group_col).eqNullSafe(F.col("__group")), "full_outer")
        .select(
            F.coalesce(group_col, "__group").alias(group_col),
            F.coalesce("landed", F.lit(0)).cast("long").alias("landed"),
            F.coalesce("expected", F.lit(0)).cast("long").alias("expected"),
        )
        .filter(F.col("landed") != F.col("expected"))
    )
