"""Which film, person, species, location or vehicle refers to which other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import run_folder
from strata.plans.catalog.entities import ENTITY_TYPES, bronze_table
from strata.plans.catalog.jobs import current_entities, load_bronze, newest_landing, read_catalog_files
from strata.sinks.warehouse import Warehouse

#: The fields of each entity type that hold links, one or a list.
LINK_FIELDS: dict[str, tuple[str, ...]] = {
    "films": ("people", "species", "locations", "vehicles"),
    "people": ("films", "species"),
    "locations": ("residents", "films"),
    "species": ("people", "films"),
    "vehicles": ("pilot", "films"),
}


def entities_with_links(table: DataFrame, entity: str) -> DataFrame:
    """``type, id, name, url`` of each entity and its links as ``(field, link)``, each once."""
    kinds = dict(table.dtypes)

    def links_of(field: str):
        values = F.col(field) if kinds[field].startswith("array") else F.array(field)
        links = F.transform(F.array_distinct(values), lambda link: F.struct(F.lit(field).alias("field"), link.alias("link")))
        return F.coalesce(links, F.array().cast("array<struct<field string, link string>>"))

    links = F.flatten(F.array(*[links_of(f) for f in LINK_FIELDS[entity]]))
    name = F.col("title" if entity == "films" else "name")
    used = F.filter(links, lambda x: F.coalesce(x["link"] != "", F.lit(False)))
    return table.select(F.lit(entity).alias("type"), "id", name.alias("name"), "url", used.alias("links"))


def relations(entities: DataFrame) -> DataFrame:
    """One row per link and entity that it leads to, or one without a target if there is none.

    A link leads to every entity, of any type, whose ``url`` equals it. ``mutual`` tells
    whether the target has a link that leads back.
    """
    links = entities.select(
        F.col("type").alias("from_type"), F.col("id").alias("from_id"), F.col("name").alias("from_name"),
        F.col("url").alias("from_url"), F.inline("links"),
    )
    targets = entities.select(F.col("type").alias("to_type"), F.col("id").alias("to_id"), F.col("name").alias("to_name"), F.col("url").alias("link"))
    back = links.select(
        F.col("from_type").alias("to_type"), F.col("from_id").alias("to_id"), F.col("link").alias("from_url"), F.lit(True).alias("back")
    ).distinct()
    found = links.join(targets, "link", "left").join(back, ["to_type", "to_id", "from_url"], "left")
    mutual = F.when(F.col("to_id").isNotNull(), F.coalesce("back", F.lit(False)))
    return found.select("from_type", "from_id", "from_name", "field", "link", "to_type", "to_id", "to_name", mutual.alias("mutual"))


def relations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links between all current catalog entities, by name, including those that lead nowhere."""
    files = read_catalog_files(spark, folder)
    warehouse = Warehouse(spark, run_folder(spark, "catalog-relations"))
    load_bronze(warehouse, files)
    at, tables = newest_landing(files), []
    for entity in ENTITY_TYPES:
        if warehouse.exists("bronze", bronze_table(entity)):
            rows, _, _ = current_entities(warehouse.read("bronze", bronze_table(entity)), entity, at)
            tables.append(entities_with_links(rows, entity))
    if not tables:
        tables = [spark.createDataFrame([], "type string, id string, name string, url string, links array<struct<field string, link string>>")]
    entities = tables[0]
    for more in tables[1:]:
        entities = entities.union(more)
    # stored, as the links are joined with the same entities twice
    warehouse.overwrite(entities, "silver", "catalog_entities")
    warehouse.overwrite(relations(warehouse.read("silver", "catalog_entities")), "gold", "catalog_relations")
    return warehouse.read("gold", "catalog_relations")
