"""Run the steps of a daily job in order, resuming after a failed step.

Each finished step leaves a marker file under ``<root>/_runs/<job>/<run date>/``.
A rerun for the same run date skips the steps already marked and continues
with the first one that did not finish.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from strata.sinks.warehouse import Warehouse, path_exists, write_text

log = logging.getLogger(__name__)


def run_steps(
    warehouse: Warehouse,
    job: str,
    as_of: dt.date,
    steps: list[tuple[str, Callable[[], object]]],
) -> DataFrame:
    """Run ``steps`` in order; return one row per step: ``step``, ``position``, ``status``.

    ``status`` is ``done`` for a step run now and ``skipped`` for one that a
    previous run of the same job and date already finished. A failing step
    raises after the earlier ones are marked, so the next run resumes there.
    """
    spark = warehouse.spark
    folder = f"{warehouse.root}/_runs/{job}/{as_of.isoformat()}"
    results = []
    for position, (name, fn) in enumerate(steps, start=1):
        marker = f"{folder}/{position:02d}-{name}.done"
        if path_exists(spark, marker):
            results.append((name, position, "skipped"))
            continue
        log.info("%s %s: running %s", job, as_of, name)
        fn()
        write_text(spark, marker, name)
        results.append((name, position, "done"))
    return spark.createDataFrame(results, "step string, position int, status string")


def run_parallel(tasks: list[Callable[[], object]], parallel: int = 4) -> list[object]:
    """Run independent Spark actions from a few threads so their jobs share the
    cluster; results come back in task order and the first failure is raised."""
    from concurrent.futures import ThreadPoolExecutor

    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tasks)))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
