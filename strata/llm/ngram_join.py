"""Link documents whose word n-grams overlap: a grouped prefix join on Jaccard similarity.

Similar sets differ in a few n-grams at most, so with the rarest ones first they
share one among the first few, the prefix. Sets with equal prefixes and sizes form
one group; groups are joined on their prefixes, filtered by size and place, and
only then expanded into members, which are compared in full.

A first pass over the smallest hashes of each set drops those that can't have a
partner. Large groups of copies cost a few comparisons a member: each prefix
n-gram first compares its groups with a few chosen ones, and only groups that
are still in different components are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import ship_code
from strata.llm.batches import list_array, shingles, text_slices, word_hashes
from strata.llm.near_duplicates import components, stars, stored

#: Groups that the others of a prefix n-gram are compared with, for each turn.
CHOSEN = (1, 4)


def spare(n: Column | int, percent: int) -> Column | int:
    """How many n-grams of a set of ``n`` a similar set can lack, at most."""
    return F.floor((100 - percent) * n / 100).cast("int") if isinstance(n, Column) else (100 - percent) * n // 100


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for data, offsets in text_slices(texts):
        words, at = word_hashes(data, offsets)
        for a, b in zip(at[:-1], at[1:], strict=True):
            yield shingles(words[a:b], width)


def outline(text: Column, width: int, percent: int) -> Column:
    """``struct<n, set_key, head>``: size and digest of the n-gram set, and its smallest hashes.

    A similar set lacks at most ``spare`` of them, which is less than half.
    """

    @F.arrow_udf("struct<n long, set_key binary, head array<long>>")
    def outlined(texts: pa.Array) -> pa.Array:
        sizes, keys, heads = [], [], []
        for x in _sets(texts, width):
            sizes.append(len(x))
            keys.append(blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None)
            heads.append(x[: 2 * spare(len(x), percent) + 1].copy())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), list_array(heads)], ["n", "set_key", "head"])

    return outlined(text)


def ngram_sets(text: Column, width: int) -> Column:
    """The distinct n-grams of a text as sorted hashes."""

    @F.arrow_udf("array<long>")
    def hashed(texts: pa.Array) -> pa.Array:
        return list_array([*_sets(texts, width)])

    return hashed(text)


def with_possible_partner(rows: DataFrame, percent: int) -> DataFrame:
    """Hashed ``set_key`` of the sets of whose smallest hashes no more than ``spare`` occur in no other set."""
    rows = rows.select(F.xxhash64("set_key").alias("key"), "n", "head")
    grams = rows.select("key", F.explode("head").alias("gram")).groupBy("gram")
    alone = grams.agg(F.min("key").alias("key"), F.max("key").alias("other")).where("key = other").groupBy("key").count()
    lone = F.coalesce("count", F.lit(0)) <= spare(F.col("n"), percent)
    return rows.groupBy("key").agg(F.max("n").alias("n")).join(alone, "key", "left").where(lone).select("key")


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``(id, n, prefix)``: the rarest n-grams of each set, one more than a similar set can lack.

    Those that no other set has come first and are left out. A set with nothing else in
    its prefix is left out too.
    """
    each = sets.select("id", "n", F.explode("grams").alias("gram"))
    shared = each.groupBy("gram").agg(F.count("*").alias("sets")).where("sets > 1")
    rarest = (
        each.join(shared, "gram").groupBy("id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "gram"))).alias("order"))
    )
    length = spare(F.col("n"), percent) + 1 - (F.col("n") - F.size("order")).cast("int")
    return rarest.where(length > 0).select("id", "n", F.slice("order", F.lit(1), length).getField("gram").alias("prefix"))


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of ids whose n-gram sets share at least ``percent`` of their union."""
    one, two = (sets.select(F.col("id").alias(c), F.col("grams").alias(f"of_{c}")) for c in "ab")
    both = pairs.join(one, "a").join(two, "b")
    common, sizes = F.size(F.array_intersect("of_a", "of_b")), F.size("of_a") + F.size("of_b")
    return both.where((100 + percent) * common >= percent * sizes).select("a", "b")


def _grouped(members: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Members with their group: equal size and prefix, and equal component once edges are known."""
    same = ["n", "prefix"]
    if edges is not None:
        same.append("component")
        members = members.join(components(edges), "id", "left").withColumn("component", F.coalesce("component", "id"))
    groups = members.groupBy(*same).agg(F.min("id").alias("group"))
    grouped = members.join(groups, same)
    return stored(grouped if edges is not None else grouped.withColumn("component", F.col("group")), "ngram-groups")


def _postings(groups: DataFrame, percent: int) -> DataFrame:
    """Groups by the n-grams of their prefixes, without n-grams whose groups are all in one component."""
    each = groups.where("id = group").select("group", "n", "component", F.size("prefix").alias("length"), F.posexplode("prefix").alias("at", "gram"))
    place = F.col("at") + spare(F.col("n"), percent) + 1 - F.col("length")
    each = each.select("gram", "group", "n", "component", place.alias("place"))
    split = each.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return each.join(split.select("gram"), "gram")


def _group_pairs(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups in different components that share a prefix n-gram early enough for their sizes."""
    right = right.select("gram", *[F.col(c).alias(f"{c}_b") for c in ("group", "n", "component", "place")])
    common = F.ceil(percent * (F.col("n") + F.col("n_b")) / (100 + percent))
    possible = (
        (F.col("component") != F.col("component_b"))
        & (F.col("n") - F.col("place") >= common) & (F.col("n_b") - F.col("place_b") >= common)
    )
    return left.join(right, "gram").where(possible).select("group", "group_b").distinct()


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Stars of all links between the sets, found by joining groups."""

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return similar(pairs, sets, percent)

    groups, edges = _grouped(members), None
    for chosen in CHOSEN:
        postings = stored(_postings(groups, percent), "ngram-postings")
        lead = postings.groupBy("gram", F.pmod(F.xxhash64("group"), F.lit(chosen))).agg(
            F.min(F.struct("group", "n", "component", "place")).alias("lead")
        ).select("gram", "lead.*")
        pairs = _group_pairs(postings, lead, percent)
        found = pairs.join(groups.select("group", "id"), "group").select(F.col("id").alias("a"), F.col("group_b").alias("b"))
        if edges is None:  # groups may still hold several components
            found = found.union(groups.select("id", "group"))
        found = verified(found)
        edges = stars(found if edges is None else edges.union(found))
        groups = _grouped(members, edges)
    postings = stored(_postings(groups, percent), "ngram-postings")
    # each remaining pair has a group outside the component that has most groups of the n-gram
    main = postings.groupBy("gram", "component").count().groupBy("gram").agg(F.max(F.struct("count", "component")).alias("main"))
    minor = postings.join(main, "gram").where("component != main.component").drop("main")
    pairs = _group_pairs(minor, postings, percent)
    one, two = groups.select("group", F.col("id").alias("a")), groups.select(F.col("group").alias("group_b"), F.col("id").alias("b"))
    return stars(edges.union(verified(pairs.join(one, "group").join(two, "group_b").select("a", "b"))))


def ngram_join(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row.

    Texts are compared by their distinct runs of ``width`` words, with A-Z folded to
    lower case; a shorter text is one run. Rows are linked when the intersection of
    their sets is at least ``percent`` of the union, and share the smallest key that
    links reach. NULL and texts without words are linked with nothing. Rows with a
    NULL key stay alone, with a NULL component. Rows with the same key are judged each
    on its own text. Other columns are left out.
    """
    ship_code(docs.sparkSession)
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    repeated = not docs.where("id IS NOT NULL").groupBy("id").count().where("count > 1").isEmpty()
    if repeated:  # key and text together name a row
        name = F.struct("id", F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("digest"))
        docs = docs.withColumn("id", F.when(F.col("id").isNotNull(), name))
    base = stored(docs.select("id", outline(F.col("text"), width, percent).alias("s")).select("id", "s.*"), "ngram-outlines")
    worded = base.where("n > 0 AND id IS NOT NULL")
    distinct = stored(worded.groupBy("set_key").agg(F.min("id").alias("id")), "distinct-ngram-sets")
    partnered = distinct.join(with_possible_partner(worded, percent), F.xxhash64("set_key") == F.col("key")).select("id")
    # written first, so that its size decides how the texts are joined
    texts = docs.join(stored(partnered, "partnered-sets"), "id", "left_semi")
    sets = stored(
        texts.select("id", ngram_sets(F.col("text"), width).alias("grams")).select("id", F.size("grams").alias("n"), "grams"),
        "ngram-sets",
    )
    if repeated:
        sets = stored(sets.dropDuplicates(["id"]), "ngram-sets")
    linked = components(_links(prefixes(sets, percent), sets, percent))
    groups = distinct.select("set_key", "id").join(linked, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    own = (lambda c: c["id"]) if repeated else (lambda c: c)
    return base.join(groups, "set_key", "left").select(
        own(F.col("id")).alias(key), F.col("n").alias("n_shingles"), own(F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))).alias("component_id")
    )


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document by links between texts that share 85 % of their four-word runs."""
    return ngram_join(spark.read.parquet(f"{folder}/documents.parquet"), width=4, percent=85)
