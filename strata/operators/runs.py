"""Unbroken runs in a sequence of entries: when a condition began, and what ended it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def condition_runs(entries: DataFrame, key: str, order: str, conditions: dict[str, Column]) -> DataFrame:
    """``key, kind, first, next, entries`` for each longest run of entries to which a condition applies.

    Entries of a ``key`` are taken in the order of ``order``, which differs between
    them. ``first`` is the order of the run's first entry, ``next`` that of the
    key's entry after the run, NULL if there is none. Conditions are independent;
    a NULL one doesn't apply.
    """
    by_time = Window.partitionBy(key).orderBy(order)
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    applies = {kind: F.coalesce(c, F.lit(False)) for kind, c in conditions.items()}
    # entries of a run have the same number of other entries before them
    numbered = entries.select(
        key, F.col(order).alias("at"), F.lead(order).over(by_time).alias("after"),
        F.array(*[
            F.struct(F.lit(kind).alias("kind"), c.alias("applies"), F.count_if(~c).over(so_far).alias("run"))
            for kind, c in applies.items()
        ]).alias("kinds"),
    )
    each = numbered.select(key, "at", "after", F.inline(F.filter("kinds", lambda k: k["applies"])))
    return each.groupBy(key, "kind", "run").agg(
        F.min("at").alias("first"), F.max_by("after", "at").alias("next"), F.count(F.lit(1)).alias("entries")
    ).drop("run")
