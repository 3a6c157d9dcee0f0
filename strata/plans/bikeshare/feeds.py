"""The five bike-share feeds, each described by one spec.

A landed feed file is one snapshot envelope: ``type``, ``last_updated``
(epoch seconds), ``ttl``, ``version`` and ``data``, a struct holding the
feed's records as an array (``bikes``, ``stations``, ``plans`` or
``vehicle_types``). All zones of a feed publish at the same instant, so a
snapshot is every envelope of a type sharing one ``last_updated``.

The same spec drives the silver flattening, the history backfill and the
gold current-state table of its feed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import epoch_to_timestamp, nested_to_string

# Declared shape of the records inside ``data``; nested fields in the order
# the feeds publish them (alphabetical, as JSON inference gives them).
RENTAL_URIS = T.StructType([T.StructField("android", T.StringType()), T.StructField("ios", T.StringType())])
BIKE = T.StructType(
    [
        T.StructField("bike_id", T.StringType()),
        T.StructField("current_range_meters", T.DoubleType()),
        T.StructField("is_disabled", T.BooleanType()),
        T.StructField("is_reserved", T.BooleanType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("rental_uris", RENTAL_URIS),
        T.StructField("vehicle_type_id", T.StringType()),
    ]
)
PRICE_STEP = T.StructType(
    [T.StructField("interval", T.LongType()), T.StructField("rate", T.DoubleType()), T.StructField("start", T.LongType())]
)
PLAN = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("is_taxable", T.BooleanType()),
        T.StructField("name", T.StringType()),
        T.StructField("per_min_pricing", T.ArrayType(PRICE_STEP)),
        T.StructField("plan_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)
TYPE_COUNT = T.StructType([T.StructField("count", T.LongType()), T.StructField("vehicle_type_id", T.StringType())])
STATION = T.StructType(
    [
        T.StructField("is_installed", T.LongType()),
        T.StructField("is_renting", T.LongType()),
        T.StructField("is_returning", T.LongType()),
        T.StructField("last_reported", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("name", T.StringType()),
        T.StructField("num_bikes_available", T.LongType()),
        T.StructField("num_bikes_disabled", T.LongType()),
        T.StructField("num_docks_available", T.LongType()),
        T.StructField("num_docks_disabled", T.LongType()),
        T.StructField("num_ebikes_available", T.LongType()),
        T.StructField("num_scooters_available", T.LongType()),
        T.StructField("num_scooters_unavailable", T.LongType()),
        T.StructField("rental_uris", RENTAL_URIS),
        T.StructField("short_name", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("vehicle_types_available", T.ArrayType(TYPE_COUNT)),
    ]
)
VEHICLE_TYPE = T.StructType(
    [
        T.StructField("form_factor", T.StringType()),
        T.StructField("propulsion_type", T.StringType()),
        T.StructField("vehicle_type_id", T.StringType()),
    ]
)
DATA = T.StructType(
    [
        T.StructField("bikes", T.ArrayType(BIKE)),
        T.StructField("plans", T.ArrayType(PLAN)),
        T.StructField("stations", T.ArrayType(STATION)),
        T.StructField("vehicle_types", T.ArrayType(VEHICLE_TYPE)),
    ]
)
# One landed feed file as stored in bronze.
ENVELOPE = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("last_updated", T.LongType()),
        T.StructField("ttl", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField("data", DATA),
    ]
)

Field = Callable[[Column], Column]


def entry(name: str, dtype: str) -> Field:
    """A field of the record, cast to its declared type."""
    return lambda e: e[name].cast(dtype)


def entry_text(name: str) -> Field:
    """A nested field of the record printed as text (``{a, b}``, ``[x, y]``)."""
    return lambda e: nested_to_string(e[name])


def snapshot_time() -> Field:
    return lambda e: F.col("last_updated").cast("long")


def snapshot_ts() -> Field:
    return lambda e: epoch_to_timestamp(F.col("last_updated"))


def reported_ts() -> Field:
    return lambda e: epoch_to_timestamp(e["last_reported"])


@dataclass(frozen=True)
class FeedSpec:
    """How one feed's records become silver and gold rows."""

    feed: str
    array: str
    key: str
    columns: tuple[tuple[str, Field], ...]
    gold_drop: tuple[str, ...] = ()
    silver_table: str = ""
    gold_table: str = ""

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def gold_names(self) -> list[str]:
        return [n for n in self.names if n not in self.gold_drop]


BIKES = FeedSpec(
    feed="bike_status",
    array="bikes",
    key="bike_id",
    columns=(
        ("bike_id", entry("bike_id", "string")),
        ("vehicle_type_id", entry("vehicle_type_id", "string")),
        ("lat", entry("lat", "double")),
        ("lon", entry("lon", "double")),
        ("current_range_meters", entry("current_range_meters", "double")),
        ("rental_uris", entry_text("rental_uris")),
        ("is_reserved", entry("is_reserved", "boolean")),
        ("is_disabled", entry("is_disabled", "boolean")),
        ("last_updated", snapshot_time()),
        ("last_updated_ts", snapshot_ts()),
    ),
    gold_drop=("last_updated_ts",),
    silver_table="bikeshare_bike_status",
    gold_table="bikeshare_bike_status",
)

STATIONS = FeedSpec(
    feed="station_information",
    array="stations",
    key="station_id",
    columns=(
        ("station_id", entry("station_id", "string")),
        ("name", entry("name", "string")),
        ("short_name", entry("short_name", "string")),
        ("lat", entry("lat", "double")),
        ("lon", entry("lon", "double")),
        ("rental_uris", entry_text("rental_uris")),
        ("last_updated", snapshot_time()),
        ("last_updated_ts", snapshot_ts()),
    ),
    gold_drop=("last_updated_ts",),
    silver_table="bikeshare_station_information",
    gold_table="bikeshare_station_information",
)

STATION_STATUS = FeedSpec(
    feed="station_status",
    array="stations",
    key="station_id",
    columns=(
        ("num_bikes_disabled", entry("num_bikes_disabled", "long")),
        ("num_docks_disabled", entry("num_docks_disabled", "long")),
        ("is_returning", entry("is_returning", "long")),
        ("is_renting", entry("is_renting", "long")),
        ("vehicle_types_available", entry_text("vehicle_types_available")),
        ("num_ebikes_available", entry("num_ebikes_available", "long")),
        ("is_installed", entry("is_installed", "long")),
        ("last_reported", entry("last_reported", "long")),
        ("num_scooters_unavailable", entry("num_scooters_unavailable", "long")),
        ("num_docks_available", entry("num_docks_available", "long")),
        ("num_bikes_available", entry("num_bikes_available", "long")),
        ("station_id", entry("station_id", "string")),
        ("num_scooters_available", entry("num_scooters_available", "long")),
        ("last_updated", snapshot_time()),
        ("last_updated_ts", snapshot_ts()),
        ("last_reported_ts", reported_ts()),
    ),
    silver_table="bikeshare_station_status",
    gold_table="bikeshare_station_status",
)

PRICING = FeedSpec(
    feed="system_pricing_plan",
    array="plans",
    key="plan_id",
    columns=(
        ("currency", entry("currency", "string")),
        ("description", entry("description", "string")),
        ("name", entry("name", "string")),
        ("price", entry("price", "double")),
        ("plan_id", entry("plan_id", "string")),
        ("is_taxable", entry("is_taxable", "boolean")),
        ("per_min_pricing", entry_text("per_min_pricing")),
        ("last_updated", snapshot_time()),
    ),
    silver_table="bikeshare_system_pricing_plan",
    gold_table="bikeshare_system_pricing_plan",
)

VEHICLE_TYPES = FeedSpec(
    feed="vehicle_types",
    array="vehicle_types",
    key="vehicle_type_id",
    columns=(
        ("form_factor", entry("form_factor", "string")),
        ("propulsion_type", entry("propulsion_type", "string")),
        ("vehicle_type_id", entry("vehicle_type_id", "string")),
        ("last_updated", snapshot_time()),
    ),
    silver_table="bikeshare_vehicle_types",
    gold_table="bikeshare_vehicle_types",
)

FEEDS = {s.feed: s for s in (BIKES, STATIONS, STATION_STATUS, PRICING, VEHICLE_TYPES)}
