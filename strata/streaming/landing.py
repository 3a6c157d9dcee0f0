"""Structured Streaming over a landing folder of files.

Landed files are read as a file stream: Spark's checkpoint remembers which
files each trigger consumed, so a restart resumes after the last committed
batch. Sinks are written with ``foreachBatch`` and are idempotent (files
already stored are skipped by name, rows are merged by key and snapshot
time), which turns the at-least-once batch replay after a failure into an
exactly-once result.

``trigger(availableNow=True)`` processes everything landed so far and stops,
which is how a scheduled run consumes its landing.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sinks.warehouse import _hadoop_path

#: The most tasks that list the new files of a batch.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _relative_name(path: F.Column, depth: int) -> F.Column:
    """The last ``depth`` components of a file path, e.g. ``bike_status/x.json``."""
    return F.regexp_extract(path, "(" + "/".join(["[^/]+"] * depth) + ")$", 1)


def file_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType | None,
    fmt: str = "json",
    glob: str = "*/*",
    name_depth: int = 2,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A stream of landed records with ``source_file`` (path below the landing
    folder), ``source_folder`` (its first component) and ``landed_at`` (the
    file's modification time).

    ``glob`` names folders and, after its last slash, the files in them. Spark
    is given the folders only: a path for every file would be one task for each
    landed file, and its result, whenever the stream looks for new ones.

    ``options`` go to the file source as given; for instance Spark's
    ``cleanSource`` and ``sourceArchiveDir`` archive consumed files when a
    landing folder should not keep them.
    """
    reader = spark.readStream.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folders, _, files = glob.rpartition("/")
    if files != "*":
        reader = reader.option("pathGlobFilter", files)
    stream = reader.load(f"{landing.rstrip('/')}/{folders}".rstrip("/"))
    name = _relative_name(F.col("_metadata.file_path"), name_depth)
    # files beside the folders match their pattern too
    base, fs = _hadoop_path(spark, landing)
    depth = len(re.split("/+", fs.makeQualified(base).toString())) + glob.count("/") + 1
    return stream.filter(F.size(F.split("_metadata.file_path", "/+")) >= depth).select(
        "*",
        name.alias("source_file"),
        F.regexp_extract(name, "^([^/]+)/", 1).alias("source_folder"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def text_file_stream(spark: SparkSession, landing: str, glob: str = "*/*", name_depth: int = 2) -> DataFrame:
    """A stream of whole landed files: ``source_file``, ``landed_at`` and ``content``."""
    stream = file_stream(
        spark, landing, None, fmt="text", glob=glob, name_depth=name_depth, options={"wholetext": "true"}
    )
    return stream.select("source_file", "source_folder", "landed_at", F.col("value").alias("content"))


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def run_available(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
) -> None:
    """Consume every file landed so far with ``batch_fn`` and stop.

    Progress lives in ``checkpoint``; calling this again after more files
    landed (or after a crash) continues from the last committed batch.
    """
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    spark = stream.sparkSession
    # by default every new file is listed by a task of its own
    with _setting(spark, LISTING_TASKS, str(spark.sparkContext.defaultParallelism)):
        query = writer.start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
