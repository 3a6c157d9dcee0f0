"""Report building blocks: pivots, shares of a total and label summaries.

Each aggregates first and only then windows or collects, so windows and
collected lists run over at most one row per (group, label), never over the
raw rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import format_label, percent_half_up
from strata.operators.shape import fill_nulls


def pivot_values(df: DataFrame, column: str) -> list:
    """All distinct values of a pivot column: sorted, NULL last.

    They become columns of the report, so they are few enough for the driver.
    """
    values = [r[0] for r in df.select(column).distinct().collect()]
    present = sorted(v for v in values if v is not None)
    return present + ([None] if any(v is None for v in values) else [])


def pivot_count(df: DataFrame, row_col: str, pivot_col: str, values: list | None = None) -> DataFrame:
    """Cross-tab of row counts: one column per pivot value, a NULL value named ``null``.

    Counts missing from a row are filled with 0.
    """
    values = pivot_values(df, pivot_col) if values is None else values
    grid = df.groupBy(row_col).pivot(pivot_col, values).count()
    value_cols = [c for c in grid.columns if c != row_col]
    return fill_nulls(grid, 0, value_cols) if value_cols else grid


def share_of_total(
    df: DataFrame,
    group_col: str,
    count_name: str = "ordens",
    share_name: str = "porcentagem",
) -> DataFrame:
    """Rows per group and the group's share of all rows, as ``decimal(5,2)``.

    The total is a window over the grouped rows (one per group), so no pass
    over the input is needed beyond the aggregate.
    """
    counts = df.groupBy(group_col).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.select(
        group_col,
        F.col(count_name).cast("int").alias(count_name),
        percent_half_up(F.col(count_name), total).alias(share_name),
    )


def collect_labels(mix: DataFrame, group_col: str, label_col: str = "label", share_col: str = "share") -> DataFrame:
    """Per group: ``[L1(p1%), L2(p2%)]`` by share descending, then label ascending,
    plus the group's labelled rows."""
    entry = F.struct(
        (-F.col(share_col)).alias("neg_share"),
        F.col(label_col).alias("label"),
        format_label(F.col(label_col), F.col(share_col)).alias("text"),
    )
    grouped = mix.groupBy(group_col).agg(
        F.array_sort(F.collect_list(entry)).alias("__entries"),
        F.sum("label_rows").alias("labelled_rows"),
    )
    summary = F.concat(
        F.lit("["), F.array_join(F.transform("__entries", lambda e: e["text"]), ", "), F.lit("]")
    )
    return grouped.select(group_col, summary.alias("summary"), "labelled_rows")
