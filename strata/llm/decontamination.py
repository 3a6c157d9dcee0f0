"""Find benchmark passages in documents.

A passage that matches an item holds one of the item's heaviest shingles, its
seeds. Where a document has a seed, every passage around it that is as long as
the item is compared with the item by the weighted overlap of their shingles,
so no match is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.near_duplicates import stored

SHINGLE = 5
#: Seeds (about 100 bytes each) up to which their table is broadcast; beyond, the join shuffles.
BROADCAST_SEEDS = 200_000

WORDS = r"array_remove(split(lower(text), '[ \\t\\n\\x0B\\f\\r]+'), '')"
SHINGLES = f"transform(sequence(0, size(words) - {SHINGLE}), i -> array_join(slice(words, i + 1, {SHINGLE}), ' '))"
#: The best of the passages that begin at ``low`` to ``high``; ``shingles`` begin at ``begin``.
BEST = """array_max(transform(sequence(low, high), start -> struct(
    length(array_join(array_intersect(slice(shingles, start - begin + 1, n_shingles), wanted), ''))
    / length(array_join(array_union(slice(shingles, start - begin + 1, n_shingles), wanted), '')) AS similarity,
    -start AS start)))"""


def find_passages(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text", percent: int = 80,
) -> DataFrame:
    """``(key, item_key, similarity, start_word, n_words)``: each item's best match in each document.

    Words are compared in lower case. Similarity is the length of the distinct
    five-word shingles that passage and item share over that of all they have;
    matches below ``percent`` hundredths are left out. Items of fewer than five
    words, NULL texts and rows with a NULL key match nothing.
    """
    items = stored(
        items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text"))
        .where("item is not null and text is not null")
        .select("item", F.expr(WORDS).alias("words")).where(f"size(words) >= {SHINGLE}")
        .select("item", F.size("words").alias("n"), F.array_distinct(F.expr(SHINGLES)).alias("wanted")),
        "benchmark-items",
    )
    # A match misses at most a fifth of an item's shingle weight, so it holds one of the heaviest fifth.
    # Documents are probed for the longest word of each.
    seeds = stored(
        items.select("item", "n", F.explode(F.slice(
            F.expr("sort_array(transform(wanted, s -> struct(length(s) AS weight, s)), false)"),
            1, F.floor(F.size("wanted") * (100 - percent) / 100).cast("int") + 1,
        )).alias("seed"))
        .select("item", "n", F.split("seed.s", " ").alias("seed"))
        .withColumn("longest", F.expr("array_max(transform(seed, (w, i) -> struct(length(w) AS length, i AS nth, w AS word)))"))
        .select("item", "n", "seed", "longest.nth", F.xxhash64("longest.word").alias("probe")),
        "benchmark-seeds",
    )
    if seeds.count() <= BROADCAST_SEEDS:
        seeds, items = F.broadcast(seeds), F.broadcast(items)
    begin = F.greatest(F.lit(0), F.col("at") - F.col("n") + SHINGLE)
    found = (
        docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null")
        .select("id", F.xxhash64("text").alias("version"), F.expr(WORDS).alias("words"))
        .select("id", "version", "words", F.posexplode_outer("words").alias("place", "word"))
        .join(seeds, F.xxhash64("word") == F.col("probe"))
        .where(f"place >= nth AND slice(words, greatest(place - nth, 0) + 1, {SHINGLE}) = seed")
        .withColumn("at", F.col("place") - F.col("nth"))
        .select(
            "id", "version", "item", "n", "at", begin.alias("begin"),
            F.least("at", F.greatest(F.lit(0), F.size("words") - F.col("n"))).alias("high"),
            F.slice("words", begin + 1, F.col("at") + F.col("n") - begin).alias("words"),
        )
    )
    # each passage is looked at once, for the first seed in it
    before = F.lag("at", 1, -1).over(Window.partitionBy("id", "version", "item").orderBy("at"))
    return (
        found.withColumn("low", F.greatest("begin", before + 1)).where("low <= high")
        .withColumn("shingles", F.expr(SHINGLES)).drop("words")
        .join(items.select("item", "wanted"), "item").withColumn("n_shingles", F.col("n") - SHINGLE + 1)
        .select("id", "item", "n", F.expr(BEST).alias("best")).where(F.col("best.similarity") * 100 >= percent)
        .groupBy("id", "item").agg(F.max(F.struct("best.similarity", "best.start", "n")).alias("best"))
        .select(
            F.col("id").alias(key), F.col("item").alias(item_key), "best.similarity",
            (-F.col("best.start")).alias("start_word"), F.col("best.n").alias("n_words"),
        )
    )


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its place."""
    return find_passages(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Drop the documents that hold a benchmark item; columns are unchanged."""
    found = find_passages(docs, items).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
