"""Snapshot operators: newest load, newest snapshot, last known row per key.

Landed data arrives as whole snapshots (every bike at one instant, every
record of one load day). These operators pick snapshots and keys from such
tables with aggregates and joins only, so they stay distributed however many
snapshots the table holds:

* :func:`latest_load`      rows of the newest load date, held as text
* :func:`latest_snapshot`  rows at the greatest timestamp, per table or per group
* :func:`reject_conflicting_snapshots`  drop snapshots that give one key two entries
* :func:`latest_per_key`   per key, the row of the newest snapshot holding it
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import parse_date


def _names(cols: str | list[str] | tuple[str, ...]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_load(df: DataFrame, load_col: str = "dat_ref_carga", pattern: str = "yyyy-MM-dd", drop: bool = True) -> DataFrame:
    """Keep the rows of the newest load date and (by default) drop the load column.

    The load column holds text; it is compared as a date parsed with
    ``pattern``. The newest date is fetched first, from that column alone, and
    then stands in the filter, so a table partitioned by the load column is
    read from that partition only.
    """
    load_date = parse_date(F.col(load_col), pattern)
    newest = df.select(F.max(load_date)).first()[0]
    out = df.filter(load_date == F.lit(newest).cast("date"))
    return out.drop(load_col) if drop else out


def latest_snapshot(df: DataFrame, ts_col: str, group_cols: str | list[str] | None = None) -> DataFrame:
    """All rows at the greatest ``ts_col`` of the table, or of each group.

    This is per table or per feed, not per key: every entry of the newest
    snapshot is kept. An empty input gives no rows. The global case fetches the
    greatest value first, from that column alone, and filters on it, so the scan
    skips older row groups; the grouped case joins one row per group and leaves
    the join strategy to adaptive execution.
    """
    groups = _names(group_cols) if group_cols else []
    if not groups:
        newest = df.select(F.max(ts_col)).first()[0]
        return df.filter(F.col(ts_col) == F.lit(newest).cast(df.schema[ts_col].dataType))
    newest = df.groupBy(*[F.col(g).alias(f"__g{i}") for i, g in enumerate(groups)]).agg(
        F.max(ts_col).alias("__newest")
    )
    cond = [F.col(g).eqNullSafe(F.col(f"__g{i}")) for i, g in enumerate(groups)]
    cond.append(F.col(ts_col) == F.col("__newest"))
    return df.join(newest, cond, "left_semi")


@dataclass
class SnapshotCheck:
    """Outcome of validating the snapshots of a table against a key."""

    accepted: DataFrame
    """Distinct rows of the snapshots in which every non-NULL key has one entry."""
    rejected: DataFrame
    """One row per rejected snapshot: the snapshot columns and ``conflicting_keys``."""
    null_keys: DataFrame
    """Rows left out because a key column is NULL (empty unless ``drop_null_keys``)."""


def reject_conflicting_snapshots(
    df: DataFrame,
    snapshot_cols: str | list[str],
    key_cols: str | list[str],
    drop_null_keys: bool = True,
) -> SnapshotCheck:
    """Collapse exactly equal rows, then reject whole snapshots in which one key
    carries two different rows.

    Counting happens per (snapshot, key) with partial aggregation, so a hot key
    costs no more than any other. The rejected set has one row per snapshot
    and is joined back with a runtime-sized join.
    """
    snaps, keys = _names(snapshot_cols), _names(key_cols)
    distinct = df.dropDuplicates()
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    null_keys = distinct.filter(any_null) if drop_null_keys else distinct.limit(0)
    keyed = distinct.filter(~any_null) if drop_null_keys else distinct
    conflicts = (
        keyed.filter(~any_null)
        .groupBy(*snaps, *keys)
        .agg(F.count(F.lit(1)).alias("__entries"))
        .filter(F.col("__entries") > 1)
        .groupBy(*snaps)
        .agg(F.count(F.lit(1)).alias("conflicting_keys"))
    )
    accepted = keyed.join(conflicts.select(*snaps), snaps, "left_anti")
    return SnapshotCheck(accepted=accepted, rejected=conflicts, null_keys=null_keys)


def latest_per_key(df: DataFrame, key_cols: str | list[str], order_col: str | Column) -> DataFrame:
    """Per key, the whole row with the greatest ``order_col``.

    ``max_by`` is a partial aggregate: each task keeps one candidate per key
    before the shuffle, so a key held by a third of the rows still ships one
    row per task. Rows with equal order for one key must be equal (see
    :func:`reject_conflicting_snapshots`), which makes the pick deterministic.
    """
    keys = _names(key_cols)
    order = F.col(order_col) if isinstance(order_col, str) else order_col
    values = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(f"`{c}`") for c in values])
    picked = df.groupBy(*keys).agg(F.max_by(packed, order).alias("__row"))
    return picked.select(*keys, *[F.col("__row")[c].alias(c) for c in values]).select(*df.columns)
