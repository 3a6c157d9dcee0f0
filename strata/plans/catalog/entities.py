"""The five film-catalog entity types and their declared fields.

Landed catalog files hold a JSON array of snapshot envelopes
``{type, data, ttl, version, last_updated}``; ``data`` lists the entities of
one type. Text fields are kept exactly as stored, lists as arrays of strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of each entity type in published order; True marks a list of links.
ENTITY_FIELDS: dict[str, tuple[tuple[str, bool], ...]] = {
    "films": (
        ("id", False),
        ("title", False),
        ("original_title", False),
        ("original_title_romanised", False),
        ("image", False),
        ("movie_banner", False),
        ("description", False),
        ("director", False),
        ("producer", False),
        ("release_date", False),
        ("running_time", False),
        ("rt_score", False),
        ("people", True),
        ("species", True),
        ("locations", True),
        ("vehicles", True),
        ("url", False),
    ),
    "locations": (
        ("id", False),
        ("name", False),
        ("climate", False),
        ("terrain", False),
        ("surface_water", False),
        ("residents", True),
        ("films", True),
        ("url", False),
    ),
    "people": (
        ("id", False),
        ("name", False),
        ("gender", False),
        ("age", False),
        ("eye_color", False),
        ("hair_color", False),
        ("films", True),
        ("species", False),
        ("url", False),
    ),
    "species": (
        ("id", False),
        ("name", False),
        ("classification", False),
        ("eye_colors", False),
        ("hair_colors", False),
        ("people", True),
        ("films", True),
        ("url", False),
    ),
    "vehicles": (
        ("id", False),
        ("name", False),
        ("description", False),
        ("vehicle_class", False),
        ("length", False),
        ("pilot", False),
        ("films", True),
        ("url", False),
    ),
}

ENTITY_TYPES = tuple(ENTITY_FIELDS)


def entity_schema(entity: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField(name, T.ArrayType(T.StringType()) if is_list else T.StringType(), True)
            for name, is_list in ENTITY_FIELDS[entity]
        ]
    )


def raw_envelopes_schema() -> T.ArrayType:
    """A file's envelopes with each entity kept as its JSON text, whatever its type."""
    return T.ArrayType(
        T.StructType(
            [
                T.StructField("type", T.StringType()),
                T.StructField("data", T.ArrayType(T.StringType())),
                T.StructField("ttl", T.LongType()),
                T.StructField("version", T.DoubleType()),
                T.StructField("last_updated", T.DoubleType()),
            ]
        )
    )


def bronze_table(entity: str) -> str:
    return f"catalog_{entity}"


def silver_table(entity: str) -> str:
    return f"catalog_{entity}"
