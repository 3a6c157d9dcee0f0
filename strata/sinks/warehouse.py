"""The layered warehouse: one folder per layer, one Parquet table per folder.

Tables live at ``<root>/<layer>.db/<table>`` for the layers bronze, silver and
gold. Every write records the table's schema next to its data in a small
``_strata_schema.json`` file (Spark's readers skip files that start with an
underscore). Readers use it to get partition column types and merged schemas
without opening every Parquet footer, and an empty table still has a schema.

Writes are plain Spark writes, so a table has a single writer at a time and a
replace is not atomic. A session with Delta Lake can pass ``fmt="delta"``.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
WRITE_MODES = ("overwrite", "append")
SCHEMA_FILE = "_strata_schema.json"


class SchemaMismatchError(ValueError):
    """An append or overwrite would change a table's schema without permission."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (none if it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    p, fs = _hadoop_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def merge_schemas(old: T.StructType, new: T.StructType) -> T.StructType:
    """Union of two schemas by name: new columns and nested struct fields are added.

    A field present in both must have the same type apart from added nested
    fields; otherwise :class:`SchemaMismatchError` is raised.
    """

    def merge_type(a: T.DataType, b: T.DataType, where: str) -> T.DataType:
        if isinstance(a, T.StructType) and isinstance(b, T.StructType):
            return merge_schemas(a, b)
        if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
            return T.ArrayType(merge_type(a.elementType, b.elementType, where), True)
        if a == b:
            return a
        raise SchemaMismatchError(f"column {where} changes type from {a.simpleString()} to {b.simpleString()}")

    fields = {f.name: f for f in old.fields}
    out = []
    for f in old.fields:
        other = next((g for g in new.fields if g.name == f.name), None)
        if other is None:
            out.append(T.StructField(f.name, f.dataType, True))
        else:
            out.append(T.StructField(f.name, merge_type(f.dataType, other.dataType, f.name), True))
    for g in new.fields:
        if g.name not in fields:
            out.append(T.StructField(g.name, g.dataType, True))
    return T.StructType(out)


def same_shape(a: T.StructType, b: T.StructType) -> bool:
    """Schemas equal apart from nullability."""

    def strip(t: T.DataType) -> T.DataType:
        if isinstance(t, T.StructType):
            return T.StructType([T.StructField(f.name, strip(f.dataType), True) for f in t.fields])
        if isinstance(t, T.ArrayType):
            return T.ArrayType(strip(t.elementType), True)
        if isinstance(t, T.MapType):
            return T.MapType(strip(t.keyType), strip(t.valueType), True)
        return t

    return {f.name: strip(f.dataType) for f in a.fields} == {f.name: strip(f.dataType) for f in b.fields}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``df`` in the column order of ``schema``, casting to its types;
    columns missing from ``df`` read NULL."""
    have = {f.name: f for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name in have:
            c = F.col(f"`{f.name}`")
            if have[f.name].dataType != f.dataType:
                c = c.cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


class Warehouse:
    """Layered tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    # ------------------------------------------------------------ naming

    @staticmethod
    def _check(layer: str, table: str) -> tuple[str, str]:
        layer, table = layer.strip().lower(), table.strip().lower()
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        if not table:
            raise ValueError("empty table name")
        return layer, table

    def path(self, layer: str, table: str) -> str:
        layer, table = self._check(layer, table)
        return f"{self.root}/{layer}.db/{table}"

    def exists(self, layer: str, table: str) -> bool:
        path = self.path(layer, table)
        return path_exists(self.spark, f"{path}/{SCHEMA_FILE}") or path_exists(
            self.spark, f"{path}/_SUCCESS"
        )

    # ------------------------------------------------------------ schema file

    def _meta(self, layer: str, table: str) -> dict | None:
        text = read_text(self.spark, f"{self.path(layer, table)}/{SCHEMA_FILE}")
        return json.loads(text) if text else None

    def schema(self, layer: str, table: str) -> T.StructType | None:
        meta = self._meta(layer, table)
        return T.StructType.fromJson(meta["schema"]) if meta else None

    def partition_columns(self, layer: str, table: str) -> list[str]:
        meta = self._meta(layer, table)
        return list(meta.get("partition_by") or []) if meta else []

    def _save_meta(self, layer: str, table: str, schema: T.StructType, partition_by: list[str]) -> None:
        meta = {"schema": json.loads(schema.json()), "partition_by": partition_by, "format": self.fmt}
        write_text(self.spark, f"{self.path(layer, table)}/{SCHEMA_FILE}", json.dumps(meta))

    # ------------------------------------------------------------ reads

    def read(self, layer: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table with its recorded schema (or the one given)."""
        path = self.path(layer, table)
        schema = schema or self.schema(layer, table)
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            return reader.schema(schema).load(path)
        return reader.load(path)

    def load(self, layer: str, table: str, view_name: str | None = None, return_df: bool = True) -> DataFrame | None:
        """Read a table, register it as a temporary view for SQL, or both."""
        df = self.read(layer, table)
        if view_name:
            df.createOrReplaceTempView(view_name)
        return df if return_df else None

    # ------------------------------------------------------------ writes

    def ensure(self, layer: str, table: str, schema: T.StructType, partition_by: list[str] | None = None) -> bool:
        """Create an empty table with ``schema`` when it is missing; True if created."""
        if self.exists(layer, table):
            return False
        empty = self.spark.createDataFrame([], schema)
        self._write(empty, layer, table, "overwrite", partition_by or [], schema)
        return True

    def overwrite(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: list[str] | str | None = None,
        replace_schema: bool = False,
    ) -> None:
        """Replace the whole table, all partitions included.

        Changing the schema of an existing table needs ``replace_schema=True``
        (a report whose pivot columns change between runs, for instance).
        """
        parts = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
        old = self.schema(layer, table) if self.exists(layer, table) else None
        if old is not None and not replace_schema and not same_shape(old, _ordered(df, parts).schema):
            raise SchemaMismatchError(
                f"{layer}.{table}: new schema {df.schema.simpleString()} differs from "
                f"{old.simpleString()}; pass replace_schema=True to replace it"
            )
        self._write(df, layer, table, "overwrite", parts, None)

    def append(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: list[str] | str | None = None,
        merge_schema: bool = False,
    ) -> None:
        """Add rows. A different schema is an error unless ``merge_schema`` is set,
        in which case new columns and nested fields are added and old rows read NULL."""
        parts = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
        if not self.exists(layer, table):
            self._write(df, layer, table, "overwrite", parts, None)
            return
        old = self.schema(layer, table)
        parts = self.partition_columns(layer, table) or parts
        new = _ordered(df, parts).schema
        if old is not None and not same_shape(old, new):
            if not merge_schema:
                raise SchemaMismatchError(
                    f"{layer}.{table}: appended schema {new.simpleString()} differs from "
                    f"{old.simpleString()}; pass merge_schema=True to add the new fields"
                )
            # Parquet readers fill fields missing from older files with NULL,
            # so the new files keep their own schema and only the recorded
            # table schema widens.
            merged = merge_schemas(old, new)
            self._write(df, layer, table, "append", parts, merged)
            return
        self._write(conform(df, old) if old is not None else df, layer, table, "append", parts, old)

    def overwrite_partitions(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | str) -> None:
        """Replace only the partitions present in ``df``; other partitions stay.

        ``df`` must not read from the partitions it replaces (checkpoint it first).
        """
        parts = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        if not self.exists(layer, table):
            self._write(df, layer, table, "overwrite", parts, None)
            return
        old = self.schema(layer, table)
        ordered = conform(_ordered(df, parts), old) if old is not None else _ordered(df, parts)
        (
            ordered.write.format(self.fmt)
            .mode("overwrite")
            .partitionBy(*parts)
            .option("partitionOverwriteMode", "dynamic")
            .save(self.path(layer, table))
        )

    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        mode: str = "overwrite",
        partition_by: list[str] | str | None = None,
        merge_schema: bool = False,
        replace_schema: bool = False,
    ) -> None:
        """Write by mode name: ``overwrite`` or ``append`` (case and padding ignored)."""
        mode = mode.strip().lower()
        if mode not in WRITE_MODES:
            raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
        if mode == "overwrite":
            self.overwrite(df, layer, table, partition_by, replace_schema=replace_schema)
        else:
            self.append(df, layer, table, partition_by, merge_schema=merge_schema)

    def replace(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | str | None = None) -> None:
        """Overwrite a table with rows computed from the table itself.

        The rows are first checkpointed into the session's shared checkpoint
        folder, which cuts the lineage to the files about to be replaced.
        """
        from strata.context import checkpoint_root

        checkpoint_root(self.spark)
        materialised = df.checkpoint(eager=True)
        self.overwrite(materialised, layer, table, partition_by, replace_schema=True)

    def _write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        mode: str,
        partition_by: list[str],
        schema: T.StructType | None,
    ) -> None:
        path = self.path(layer, table)
        ordered = _ordered(df, partition_by)
        writer = ordered.write.format(self.fmt).mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
        writer.save(path)
        self._save_meta(layer, table, schema or ordered.schema, partition_by)
        log.info("wrote %s.%s (%s)", layer, table, mode)


def _ordered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Partition columns move to the end, as they do in the stored files."""
    if not partition_by:
        return df
    rest = [c for c in df.columns if c not in partition_by]
    return df.select(*[F.col(f"`{c}`") for c in rest + list(partition_by)])
