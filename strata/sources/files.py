"""Readers for landed files: JSON (declared or inferred), CSV exports, records in memory."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sinks.warehouse import _hadoop_path

log = logging.getLogger(__name__)


def scan_json_declared(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read JSON with a fixed schema. Missing fields read NULL; a number read
    into a string field keeps its text."""
    return spark.read.schema(schema).option("multiLine", multi_line).json(path)


def scan_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read line-delimited JSON (splittable); a one-line array gives one row per element."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def scan_json_multiline(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read pretty-printed JSON files, one file per task."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.option("multiLine", True).json(path)


def scan_csv_strings(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a CSV export with a header, every column a string.

    Quoted fields may hold line breaks and doubled quotes; padding is kept and
    an empty quoted field is an empty string. ``multi_line=False`` makes large
    files splittable when their fields hold no line breaks.
    """
    # A NUL character as the NULL marker keeps the two empty spellings apart:
    # an unquoted empty field reads NULL, a quoted one ("") the empty string.
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def find_sources(spark: SparkSession, folder: str, suffix: str = ".csv") -> dict[str, str]:
    """Map each landed ``<stem><suffix>`` file or folder of parts to its path.

    Listing reads file-system metadata only. A missing folder has no sources.
    """
    p, fs = _hadoop_path(spark, folder)
    if not fs.exists(p):
        return {}
    found = {}
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith((".", "_")) or not name.lower().endswith(suffix):
            continue
        found[name[: -len(suffix)]] = status.getPath().toString()
    return dict(sorted(found.items()))


def scan_json_records(spark: SparkSession, texts: DataFrame, column: str, schema: T.StructType) -> DataFrame:
    """Parse JSON text held in a column into typed rows (one row per object,
    or one per element when the text is an array of objects)."""
    parsed = F.from_json(F.col(column), T.ArrayType(schema))
    single = F.from_json(F.col(column), schema)
    rows = F.when(F.trim(F.col(column)).startswith("["), parsed).otherwise(F.array(single))
    return texts.select(F.explode(rows).alias("__r")).select("__r.*")


def parse_json_column(column: str | Column, schema: T.DataType) -> Column:
    """``from_json`` with a declared schema; malformed text gives NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.from_json(c, schema, {"mode": "PERMISSIVE"})
