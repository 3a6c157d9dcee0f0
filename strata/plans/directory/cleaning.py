"""Directory records: the landed fields, the load day and the cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import (
    compose_address,
    guard_range,
    normalize_code,
    normalize_title,
    parse_decimal_comma,
)

# The sixteen fields of a landed directory record, in landing order.
RECORD_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)

RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS])

# Columns of the cleaned (silver) table, in order.
CLEAN_COLUMNS = (
    "id",
    "name",
    "brewery_type",
    "city",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
    "date_ref_carga",
    "address",
)

LOAD_DAY = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def load_day(source_file: Column | str = "source_file") -> Column:
    """The load day: the date that starts a landed file's name, NULL if none."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    text = F.regexp_extract(c, LOAD_DAY, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def clean_records(df: DataFrame, day_col: str = "load_date") -> DataFrame:
    """Cleaned directory rows from raw records and their load day.

    Type codes are trimmed and lower-cased; names and places title-cased with
    runs of spaces collapsed; coordinates read with a decimal comma allowed,
    invalid text NULL and out-of-range values 0.0; the three address lines
    become one ``address``; ``state_province`` is dropped.
    """
    return df.select(
        F.col("id"),
        normalize_title("name").alias("name"),
        normalize_code("brewery_type").alias("brewery_type"),
        normalize_title("city").alias("city"),
        F.col("postal_code"),
        normalize_title("country").alias("country"),
        guard_range(parse_decimal_comma("longitude"), 180.0).alias("longitude"),
        guard_range(parse_decimal_comma("latitude"), 90.0).alias("latitude"),
        F.col("phone"),
        F.col("website_url"),
        normalize_title("state").alias("state"),
        normalize_title("street").alias("street"),
        F.col(day_col).alias("date_ref_carga"),
        compose_address("address_1", "address_2", "address_3").alias("address"),
    )
