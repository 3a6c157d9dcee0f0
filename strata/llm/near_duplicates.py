"""Near-duplicate documents: circulant MinHash, banding and exact Jaccard checks.

Two permutations make all signature coordinates: the first scatters a
document's shingles over a ring of places, the second, shifted by one more
place for each coordinate, gives the values whose minimum is kept. Documents
that agree on a band of coordinates are compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import run_folder, ship_code
from strata.llm.batches import list_array, mixed, shingles, text_slices, word_hashes

#: Places on the ring.
PLACES = 1 << 18
#: Bands and coordinates per band. The coarse ones find documents that may have a partner:
#: a pair of similarity 0.8 shares none of them in 1 of 20 million cases. The fine ones, made
#: for those documents only, leave few pairs below the threshold and lose 1 in 2 million above.
COARSE, FINE = (32, 4), (128, 10)
#: Members of a band that the others are compared with, for each turn.
PIVOTS = (1, 4)
#: Coordinates held at a time.
BLOCK = 1 << 17


@lru_cache(maxsize=2)
def _permutations(width: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(11)
    scatter = rng.permutation(PLACES).astype(np.int32)
    values = rng.permutation(PLACES).astype(np.uint32)
    ring = np.concatenate((values, values[:width]))
    return scatter, np.lib.stride_tricks.sliding_window_view(ring, width)


def signature_bands(shingle_set: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band of the circulant MinHash signature."""
    scatter, shifted = _permutations(bands * rows)
    places = scatter[(shingle_set & np.uint64(PLACES - 1)).astype(np.int32)]
    low = np.full(bands * rows, PLACES, np.uint32)
    step = BLOCK // (bands * rows)
    for k in range(0, len(places), step):
        np.minimum(low, shifted[places[k : k + step]].min(axis=0), out=low)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for part in low.reshape(bands, rows).T.astype(np.uint64):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + part)
    return key.view(np.int64)


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for data, offsets in text_slices(texts):
        words, at = word_hashes(data, offsets)
        for a, b in zip(at[:-1], at[1:], strict=True):
            yield shingles(words[a:b], width)


def sketch(text: Column, width: int) -> Column:
    """``struct<n_shingles, set_key, bands>`` with coarse bands; the key tells equal shingle sets."""

    @F.arrow_udf("struct<n_shingles long, set_key binary, bands array<long>>")
    def sketched(texts: pa.Array) -> pa.Array:
        sizes, keys, bands = [], [], []
        for x in _sets(texts, width):
            sizes.append(len(x))
            keys.append(blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None)
            bands.append(signature_bands(x, *COARSE) if len(x) else x)
        columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), list_array(bands)]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "set_key", "bands"])

    return sketched(text)


def full_set(text: Column, width: int) -> Column:
    """``struct<shingles, bands>``: all distinct shingles as sorted hashes, and the fine bands."""

    @F.arrow_udf("struct<shingles array<long>, bands array<long>>")
    def hashed(texts: pa.Array) -> pa.Array:
        found = [*_sets(texts, width)]
        columns = [list_array(found), list_array([signature_bands(x, *FINE) for x in found])]
        return pa.StructArray.from_arrays(columns, ["shingles", "bands"])

    return hashed(text)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once to the shared scratch folder and read it from there."""
    spark = df.sparkSession
    path = f"{run_folder(spark, purpose)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stars(edges: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` from the smallest id ``a`` of each component to its other ids, for undirected edges.

    Every node with its neighbours is turned into a star around the smallest
    of them, first over its larger neighbours, then over the smaller ones, until
    only stars are left. The number of steps grows with the logarithm of the size.
    """

    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()

    edges = ordered(edges).checkpoint()
    while not _only_stars(edges):
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = ordered(both.where("b > a").join(low, "a").select(F.col("low").alias("a"), "b"))
        low = large.groupBy("b").agg(F.min("a").alias("low"))
        edges = ordered(
            large.join(low, "b").select(F.col("low").alias("a"), F.explode(F.array("a", "b")).alias("b"))
        ).checkpoint()
    return edges


def components(star_edges: DataFrame) -> DataFrame:
    """``(id, component)`` for the edges that :func:`stars` returns."""
    return star_edges.select(F.col("b").alias("id"), F.col("a").alias("component")).union(
        star_edges.select("a", "a").distinct()
    )


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node is either a centre or the leaf of one centre."""
    ends = edges.select(F.col("b").alias("id"), F.lit(1).alias("leaf")).union(
        edges.select("a", F.lit(0)).distinct()
    )
    return ends.groupBy("id").count().where("count > 1").isEmpty()


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose shingle sets share at least ``percent`` of their union."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    joined = pairs.join(one, "a").join(two, "b").select(
        "a", "b", F.size("of_a").alias("n_a"), F.size("of_b").alias("n_b"),
        F.size(F.array_intersect("of_a", "of_b")).alias("common"),
    )
    return joined.where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _split_bands(members: DataFrame, edges: DataFrame | None) -> DataFrame:
    """Add ``component`` and keep the members of bands that hold several components."""
    if edges is None:
        members = members.withColumn("component", F.col("id"))
    else:
        members = members.join(components(edges), "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(split.where("low < high").select("band"), "band")


def _rare_first(sets: DataFrame, percent: int) -> DataFrame:
    """``(id, place, shingle)``: the rarest shingles of each set, as many as may be the first that a similar set has too."""
    each = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").count()
    ordered = each.join(counts, "shingle").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("order"))
    length = F.floor((100 - percent) * F.col("n") / 100).cast("int") + 1
    rare = ordered.select("id", F.posexplode(F.slice("order", 1, length)).alias("place", "rare"))
    return rare.where("rare.count > 1").select("id", "place", "rare.shingle")


def _links(docs: DataFrame, one_per_set: DataFrame, width: int, percent: int) -> DataFrame:
    """``(id, component)`` of all shingle sets that are similar to another one.

    In each turn, a few pivots of every band are compared with the members that
    are not in their component yet, and then leave the band. Members of bands that
    still hold several components are compared where, with the rarest shingles
    first, a shared one comes early enough in both for the sets to be similar.
    A large group of copies thus costs a few comparisons a member, not one a pair.
    """
    coarse = one_per_set.select("id", F.explode("bands").alias("band"))
    shared = coarse.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    partnered = coarse.join(shared.select("band"), "band").select("id").distinct()
    sets = stored(
        docs.join(partnered, "id", "left_semi")
        .select("id", full_set(F.col("text"), width).alias("found"))
        .select("id", F.size("found.shingles").alias("n"), "found.*"),
        "shingle-sets",
    )

    def linked(members: DataFrame, others: DataFrame, on: str, early: Column = F.lit(True)) -> DataFrame:
        others = others.select(on, *[F.col(c).alias(f"{c}_b") for c in others.columns if c != on])
        near = 100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b")
        pairs = members.join(others, on).where(near & (F.col("component") != F.col("component_b")) & early)
        return _similar(pairs.select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b")).distinct(), sets, percent)

    members, edges = sets.select("id", "n", F.explode("bands").alias("band")), None
    for pivots in PIVOTS:
        members = stored(_split_bands(members, edges).select("band", "id", "n", "component"), "band-members")
        chosen = members.groupBy("band", F.pmod(F.xxhash64("id"), F.lit(pivots))).agg(F.min(F.struct("id", "n", "component")).alias("pivot"))
        chosen = chosen.select("band", "pivot.*")
        found = linked(members, chosen, "band")
        edges = stars(found if edges is None else edges.union(found))
        members = members.select("band", "id", "n").join(chosen.select("band", "id"), ["band", "id"], "left_anti")
    left = _split_bands(members, edges).select("id", "n", "component").distinct().checkpoint()
    rare = _rare_first(sets.join(left.select("id"), "id", "left_semi"), percent).join(left, "id").checkpoint()
    common = F.ceil(percent * (F.col("n") + F.col("n_b")) / (100 + percent))
    early = (F.col("id") < F.col("id_b")) & (F.col("place") <= F.col("n") - common) & (F.col("place_b") <= F.col("n_b") - common)
    return components(stars(edges.union(linked(rare, rare, "shingle", early))))


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row.

    Texts are compared by their distinct shingles of ``width`` words, with A-Z
    folded to lower case; a shorter text is one shingle. Rows are linked when the
    intersection of their sets is at least ``percent`` of the union, and share
    the smallest key that links reach. NULL and texts without words are linked
    with nothing. Rows with a NULL key stay alone, with a NULL component.
    """
    ship_code(docs.sparkSession)
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    base = stored(docs.select("id", sketch(F.col("text"), width).alias("s")).select("id", "s.*"), "sketches")
    one_per_set = stored(
        base.where("n_shingles > 0 and id is not null").groupBy("set_key")
        .agg(F.min("id").alias("id"), F.any_value("bands").alias("bands")),
        "distinct-sets",
    )
    linked = _links(docs, one_per_set, width, percent)
    groups = one_per_set.select("set_key", "id").join(linked, "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component")
    )
    return base.join(groups, "set_key", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of four words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs, width=4).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Keep one row, with the smallest id, of each near-duplicate group; columns are unchanged.

    Where ids are repeated or NULL, id and text together name a row, so that
    copies with the same id go too and other texts with that id are judged apart.
    """
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return _first_of_each(docs, "doc_id")
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("digest"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text", name.alias("name"))
    # nothing tells whether rows without id and words are copies
    blank = F.col("name.unnamed") & ~F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    distinct = stored(rows.where(~blank).dropDuplicates(["name"]), "named-rows")
    return _first_of_each(distinct, "name").union(rows.where(blank)).select("row.*")


def _first_of_each(docs: DataFrame, key: str) -> DataFrame:
    groups = near_duplicates(docs, key)
    dropped = groups.where(F.col("component_id") < F.col(key)).select(key).distinct()
    return docs.join(dropped, key, "left_anti").select(docs.columns)
