"""Load folders of pretty-printed JSON exports as they are, one table per folder.

Nothing about the files is declared but what to drop and rename: their schema is
inferred, names are standardised at every depth, and files that are not a JSON
array of envelopes with a ``data`` list are reported while the others load.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.names import exact_names, standardize_nested
from strata.operators.shape import drop_rename, tag_source
from strata.sinks.warehouse import Warehouse, list_folders
from strata.sources.files import scan_json_multiline

UNREADABLE = "unreadable_exports"
#: Fields that belong to the envelope, even where its entities have them too.
ENVELOPE = ("source_file", "type", "ttl", "version", "last_updated")


@dataclass(frozen=True)
class FolderRules:
    """Columns to leave out and to rename, by their standard names."""

    drop: list[str] = field(default_factory=lambda: ["type", "ttl", "version"])
    rename: dict[str, str] = field(default_factory=lambda: {"title": "name"})


def _file_in(folder: str):
    """The name of the file that a row comes from, with the name of its folder."""
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    return F.concat(F.lit(f"{folder}/"), F.url_decode(name))


def read_export(spark: SparkSession, landing: str, folder: str, rules: FolderRules) -> tuple[DataFrame, DataFrame]:
    """Rows of one folder, one for each element of ``data``, and its unreadable files.

    Call it, and use what it returns, within :func:`exact_names`.
    """
    path = f"{landing.rstrip('/')}/{folder}"
    raw = scan_json_multiline(spark, path)
    files = spark.read.text(path, wholetext=True).select(
        _file_in(folder).alias("source_file"), F.col("value").rlike(r"(?s)^\s*\[.*\]\s*$").alias("is_array")
    )
    rows = standardize_nested(raw.select("*", _file_in(folder).alias("source_file")))
    data = dict(zip(rows.columns, rows.schema.fields)).get("data")
    if data is None or not isinstance(data.dataType, T.ArrayType) or not isinstance(data.dataType.elementType, T.StructType):
        return spark.createDataFrame([], "feed string, source_file string"), files.select("source_file")
    # a file is loaded if all its elements are envelopes
    whole = rows.groupBy("source_file").agg(F.bool_and(F.col("data").isNotNull()).alias("envelopes"))
    checked = files.join(whole, "source_file", "left")
    good = F.col("is_array") & F.coalesce("envelopes", F.lit(False))
    inner = [f.name for f in data.dataType.elementType.fields]
    outer = [c for c in rows.columns if c in ENVELOPE or c not in ("data", "_corrupt_record", *inner)]
    each = rows.join(checked.where(good).select("source_file"), "source_file", "left_semi").select(*outer, F.explode("data").alias("entity"))
    flat = each.select(*outer, *[F.col("entity")[c].alias(c) for c in inner if c not in outer])
    return tag_source(drop_rename(flat, rules.drop, rules.rename), folder, "feed"), checked.where(~good).select("source_file")


def load_folders(warehouse: Warehouse, landing: str, rules: FolderRules | None = None) -> list[str]:
    """Write ``bronze.export_<folder>`` for every folder below ``landing``; return the folders' names.

    All fields that the rules don't drop are kept. Files that could not be loaded are
    listed in ``bronze.unreadable_exports``.
    """
    spark, loaded = warehouse.spark, list_folders(warehouse.spark, landing)
    unreadable = spark.createDataFrame([], "source_file string")
    with exact_names(spark):
        for folder in loaded:
            rows, bad = read_export(spark, landing, folder, rules or FolderRules())
            warehouse.overwrite(rows, "bronze", f"export_{folder}", replace_schema=True)
            unreadable = unreadable.union(bad)
        warehouse.overwrite(unreadable, "bronze", UNREADABLE, replace_schema=True)
    return loaded


def export_index(warehouse: Warehouse, folders: list[str]) -> DataFrame:
    """What was loaded from each folder: ``feed, source_file, id, name, url, last_updated``."""
    kinds = {"feed": "string", "source_file": "string", "id": "string", "name": "string", "url": "string", "last_updated": "double"}
    out = warehouse.spark.createDataFrame([], ", ".join(f"{c} {k}" for c, k in kinds.items()))
    for folder in folders:
        rows = warehouse.read("bronze", f"export_{folder}")
        out = out.union(rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(k).alias(c) for c, k in kinds.items()]))
    return out
