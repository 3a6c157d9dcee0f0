"""Standard column names at every depth of a table whose schema was inferred."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def standard_name(name: str) -> str:
    """Lower case, with underscores for spaces."""
    return name.lower().replace(" ", "_")


@contextmanager
def exact_names(spark: SparkSession) -> Iterator[None]:
    """Tell columns apart by case while tables that spell a name in several ways are read."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def standard_type(kind: T.DataType) -> T.DataType:
    """The type with standard field names; fields that share one become one."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(standard_type(kind.elementType))
    if not isinstance(kind, T.StructType):
        return kind
    fields: dict[str, T.DataType] = {}
    for f in kind.fields:
        name, own = standard_name(f.name), standard_type(f.dataType)
        fields[name] = common_type(fields[name], own) if name in fields else own
    return T.StructType([T.StructField(n, k) for n, k in fields.items()])


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """A type that holds values of both: all fields of structs, the wider number, else text."""
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(common_type(a.elementType, b.elementType))
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        fields = {f.name: f.dataType for f in a.fields}
        for f in b.fields:
            fields[f.name] = common_type(fields[f.name], f.dataType) if f.name in fields else f.dataType
        return T.StructType([T.StructField(n, k) for n, k in fields.items()])
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    return T.DoubleType() if {a, b} == {T.LongType(), T.DoubleType()} else T.StringType()


def _standard(value: Column, kind: T.DataType, wanted: T.DataType) -> Column:
    """``value`` of type ``kind``, in the type ``wanted`` with standard names."""
    if isinstance(kind, T.ArrayType) and isinstance(wanted, T.ArrayType):
        return F.transform(value, lambda x: _standard(x, kind.elementType, wanted.elementType))
    if isinstance(kind, T.StructType) and isinstance(wanted, T.StructType):
        fields = []
        for f in wanted.fields:
            spelled = [_standard(value.getField(g.name), g.dataType, f.dataType) for g in kind.fields if standard_name(g.name) == f.name]
            fields.append((F.coalesce(*spelled) if spelled else F.lit(None).cast(f.dataType)).alias(f.name))
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, (T.ArrayType, T.StructType)):
        return F.to_json(value)
    return value.cast(wanted)


def standardize_nested(df: DataFrame) -> DataFrame:
    """Standard names for all columns and the fields inside them.

    Where names differ only in case or spaces, the first one that is set counts.
    Call it within :func:`exact_names`, as such columns are ambiguous otherwise.
    """
    kind = standard_type(df.schema)
    columns = []
    for f in kind.fields:
        spelled = [_standard(F.col(f"`{g.name}`"), g.dataType, f.dataType) for g in df.schema.fields if standard_name(g.name) == f.name]
        columns.append(F.coalesce(*spelled).alias(f.name))
    return df.select(*columns)
