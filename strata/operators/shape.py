"""Projections, filters and reshaping driven by small specs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import epoch_to_timestamp, run_timestamp


@dataclass(frozen=True)
class FieldSpec:
    """One output column: a (dotted) source path, an optional cast and a name."""

    path: str
    name: str | None = None
    cast: str | T.DataType | None = None

    @property
    def output(self) -> str:
        return self.name or self.path.split(".")[-1]


def project_typed(df: DataFrame, fields: list[FieldSpec | str]) -> DataFrame:
    """Select (nested) fields, cast and name them in one projection."""
    cols = []
    for f in fields:
        f = FieldSpec(f) if isinstance(f, str) else f
        c = F.col(f.path)
        if f.cast is not None:
            c = c.cast(f.cast)
        cols.append(c.alias(f.output))
    return df.select(*cols)


def tag_source(df: DataFrame, name: str, column: str = "type") -> DataFrame:
    """Add a constant column naming the feed or source."""
    return df.withColumn(column, F.lit(name))


def drop_rename(df: DataFrame, drop: list[str] | None = None, rename: dict[str, str] | None = None) -> DataFrame:
    """Drop listed columns (absent ones are ignored), then rename others."""
    out = df.drop(*(drop or []))
    return out.withColumnsRenamed(rename) if rename else out


def standardize_names(df: DataFrame) -> DataFrame:
    """Lower-case top-level column names and turn spaces into underscores."""
    return df.toDF(*[c.lower().replace(" ", "_") for c in df.columns])


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose column equals ``value`` exactly (case and padding matter)."""
    return df.filter(F.col(column) == F.lit(value))


def filter_not_null(df: DataFrame, columns: str | list[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``."""
    cols = [columns] if isinstance(columns, str) else columns
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def drop_null_ids(df: DataFrame, key: str = "id") -> DataFrame:
    """Drop rows with a NULL ``key`` and collapse equal rows; no-op without the column."""
    if key not in df.columns:
        return df
    return df.filter(F.col(key).isNotNull()).dropDuplicates()


def explode_records(df: DataFrame, array_col: str, alias: str = "entry", keep: list[str] | None = None) -> DataFrame:
    """One row per array element; NULL and empty arrays give no row."""
    keep_cols = [F.col(c) for c in (keep if keep is not None else [c for c in df.columns if c != array_col.split(".")[0]])]
    return df.select(*keep_cols, F.explode(F.col(array_col)).alias(alias))


@dataclass(frozen=True)
class FlattenSpec:
    """How to flatten one entity table: explode a column, lift fields, rename, drop."""

    explode_col: str | None = None
    fields: list[str] = field(default_factory=list)
    rename: dict[str, str] = field(default_factory=dict)
    keep: list[str] = field(default_factory=list)
    drop: list[str] = field(default_factory=list)


def flatten_by_spec(df: DataFrame, spec: FlattenSpec, distinct: bool = True) -> DataFrame:
    """Explode ``spec.explode_col`` if present, lift the listed fields of each
    element (renamed where asked; a field the element lacks reads NULL),
    collapse equal rows (unless ``distinct`` is off), and drop ``spec.drop``."""
    out = df
    entry = None
    if spec.explode_col and spec.explode_col in df.columns:
        out = out.select(*[F.col(c) for c in spec.keep], F.explode(spec.explode_col).alias("__entry"))
        entry = out.schema["__entry"].dataType
    cols = [F.col(c) for c in spec.keep]
    for name in spec.fields:
        if entry is None:
            c = F.col(name) if name in out.columns else F.lit(None).cast("string")
        elif isinstance(entry, T.StructType) and name in entry.fieldNames():
            c = F.col("__entry")[name]
        else:
            c = F.lit(None).cast("string")
        cols.append(c.alias(spec.rename.get(name, name)))
    flat = out.select(*cols)
    return (flat.dropDuplicates() if distinct else flat).drop(*spec.drop)


def add_audit_columns(
    df: DataFrame,
    processed_at: dt.datetime | None = None,
    source_col: str = "last_updated",
    load_col: str = "date_ref_carga",
) -> DataFrame:
    """When ``last_updated`` exists, add it as timestamp ``date_ref_carga``;
    always add ``processed_at``, the run time."""
    out = df
    if source_col in df.columns:
        out = out.withColumn(load_col, epoch_to_timestamp(F.col(source_col)))
    return out.withColumn("processed_at", run_timestamp(processed_at))


def stamp_load_date(df: DataFrame, as_of: dt.date, name: str = "dat_ref_carga", as_text: bool = False) -> DataFrame:
    """Add the run date, as a date or as ``yyyy-MM-dd`` text."""
    value: Column = F.lit(as_of.isoformat()) if as_text else F.lit(as_of)
    return df.withColumn(name, value)


def fill_nulls(df: DataFrame, value=0, subset: list[str] | None = None) -> DataFrame:
    """Replace NULLs in numeric columns (or ``subset``) by ``value``."""
    return df.na.fill(value, subset=subset) if subset else df.na.fill(value)


def retain_recent(df: DataFrame, date_col: Column | str, as_of: dt.date, n_days: int) -> DataFrame:
    """Keep rows dated on or after ``as_of - n_days``; undated rows stay."""
    if n_days < 0:
        raise ValueError("n_days must be at least 0")
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    cutoff = F.lit(as_of - dt.timedelta(days=n_days))
    return df.filter(d.isNull() | (d >= cutoff))
