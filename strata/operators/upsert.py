"""Keyed upsert (merge) of a source batch into a current-state table.

Semantics, for keys compared with ``=`` (so NULL never matches):

=============================  ==============================================
key on both sides              mapped columns take the source value, even NULL;
                               other columns keep the target value
key only in the source         inserted; columns without an insert mapping NULL
key only in the target         kept unchanged (nothing is ever deleted)
NULL key in the source         never matches, so it is inserted
non-NULL key twice in source   :class:`DuplicateSourceKeyError`, target unchanged
=============================  ==============================================

Mappings name target columns and give SQL expressions over ``source`` and
``target``, e.g. ``{"name": "source.name"}``. Rows with a NULL key skip the
join entirely, so many of them cannot pile up in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.quality import find_repeated_keys


class DuplicateSourceKeyError(ValueError):
    """A non-NULL key carries two different rows in the source batch."""


def _names(cols: str | list[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _all_keys_set(keys: list[str], prefix: str = "") -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{prefix}`{k}`").isNotNull()
    return cond


def check_source_keys(source: DataFrame, keys: str | list[str]) -> DataFrame:
    """Distinct source rows; raise when a non-NULL key still repeats."""
    keys = _names(keys)
    distinct = source.dropDuplicates()
    repeated = find_repeated_keys(distinct.filter(_all_keys_set(keys)), keys)
    sample = repeated.limit(5).collect()
    if sample:
        raise DuplicateSourceKeyError(
            f"source repeats key(s) {keys} with different rows, e.g. {[r.asDict() for r in sample]}"
        )
    return distinct


def upsert_mapped(
    target: DataFrame,
    source: DataFrame,
    keys: str | list[str],
    update_map: dict[str, str] | None = None,
    insert_map: dict[str, str] | None = None,
    validate: bool = True,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys`` and return the merged rows.

    ``update_map`` and ``insert_map`` default to "every target column from the
    source column of the same name". The result has the target's columns.
    """
    keys = _names(keys)
    cols = target.columns
    if update_map is None:
        update_map = {c: f"source.`{c}`" for c in cols if c not in keys and c in source.columns}
    if insert_map is None:
        insert_map = {c: f"source.`{c}`" for c in cols if c in source.columns}
    if validate:
        source = check_source_keys(source, keys)

    src_keyed = source.filter(_all_keys_set(keys))
    src_null = source.filter(~_all_keys_set(keys))
    tgt_keyed = target.filter(_all_keys_set(keys))
    tgt_null = target.filter(~_all_keys_set(keys))

    s = src_keyed.withColumn("__in_source", F.lit(True)).alias("source")
    t = tgt_keyed.withColumn("__in_target", F.lit(True)).alias("target")
    cond = [F.col(f"source.`{k}`") == F.col(f"target.`{k}`") for k in keys]
    joined = t.join(s, cond, "full_outer")

    matched = F.col("target.__in_target").isNotNull() & F.col("source.__in_source").isNotNull()
    source_only = F.col("target.__in_target").isNull()
    out_cols = []
    for c in cols:
        tgt = F.col(f"target.`{c}`")
        upd = F.expr(update_map[c]) if c in update_map else tgt
        ins = F.expr(insert_map[c]) if c in insert_map else F.lit(None)
        dtype = target.schema[c].dataType
        out_cols.append(
            F.when(matched, upd.cast(dtype)).when(source_only, ins.cast(dtype)).otherwise(tgt).alias(c)
        )
    merged = joined.select(*out_cols)

    inserted_null = src_null.alias("source").select(
        *[
            (F.expr(insert_map[c]) if c in insert_map else F.lit(None)).cast(target.schema[c].dataType).alias(c)
            for c in cols
        ]
    )
    return merged.unionByName(tgt_null.select(*cols)).unionByName(inserted_null)


def merge_newer(
    target: DataFrame,
    source: DataFrame,
    keys: str | list[str],
    order_col: str,
) -> DataFrame:
    """Upsert that only lets a source row replace a target row it is newer than.

    Used when batches can arrive late or be replayed: a row whose ``order_col``
    is older than the stored one is passed over; an equal one rewrites the same
    values, so replaying a batch leaves the table unchanged.
    """
    keys = _names(keys)
    cols = target.columns
    src = source.filter(_all_keys_set(keys))
    s = src.withColumn("__in_source", F.lit(True)).alias("source")
    t = target.filter(_all_keys_set(keys)).withColumn("__in_target", F.lit(True)).alias("target")
    cond = [F.col(f"source.`{k}`") == F.col(f"target.`{k}`") for k in keys]
    joined = t.join(s, cond, "full_outer")
    take_source = F.col("target.__in_target").isNull() | (
        F.col("source.__in_source").isNotNull()
        & (F.col(f"source.`{order_col}`") >= F.col(f"target.`{order_col}`"))
    )
    merged = joined.select(
        *[
            F.when(take_source, F.col(f"source.`{c}`").cast(target.schema[c].dataType))
            .otherwise(F.col(f"target.`{c}`"))
            .alias(c)
            for c in cols
        ]
    )
    return merged.unionByName(target.filter(~_all_keys_set(keys)).select(*cols))
