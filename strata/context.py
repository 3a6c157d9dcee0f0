"""Run context shared by the jobs: where scratch tables live and how dates are pinned.

Jobs never read the wall clock: the run date ``as_of`` is always passed in or
derived from the data. Intermediate tables are written below the folder that
the cluster names in ``spark.checkpoint.dir`` so that lineage can be cut with
``DataFrame.checkpoint()`` and every executor sees the same files.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The value of ``spark.checkpoint.dir`` (or the context's checkpoint folder)
    is used as is. Only a local-mode session without one gets a private
    temporary folder, since there every task runs on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoints-"))
    return sc.getCheckpointDir()


def _local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, below the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    folder = f"{root}/strata-runs/{purpose}-{uuid.uuid4().hex[:12]}"
    if folder.startswith("file:") or "://" not in folder:
        os.makedirs(_local_path(folder), exist_ok=True)
    return folder


_SHIPPED: set[tuple[int, str]] = set()


def ship_code(spark: SparkSession, packages: tuple[str, ...] = ("strata",)) -> None:
    """Make the named top-level packages importable in Python workers.

    Needed where Python code runs on executors (a Python data source, pandas
    functions): the packages are zipped once per session, written to the
    shared checkpoint folder through the Hadoop file system and added with
    ``SparkContext.addPyFile``.
    """
    import importlib
    import io
    import zipfile
    from pathlib import Path

    from strata.sinks.warehouse import _hadoop_path

    sc = spark.sparkContext
    key = (id(sc), ",".join(packages))
    if key in _SHIPPED:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for name in packages:
            root = Path(importlib.import_module(name).__file__).resolve().parent
            for path in sorted(root.rglob("*")):
                if path.is_file() and "__pycache__" not in path.parts:
                    zf.write(path, str(Path(name) / path.relative_to(root)))
    target = f"{run_folder(spark, 'code')}/{'-'.join(p.strip('_') for p in packages)}.zip"
    p, fs = _hadoop_path(spark, target)
    out = fs.create(p, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(key)
