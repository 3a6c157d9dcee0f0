"""Even shards that keep linked documents together: balanced label propagation.

Documents start in shards drawn by hash. In each round, linked documents see in
which shard most of their group is and move there as far as its quota allows.
Unlinked documents then fill the places that are left, so that the shards'
sizes differ by one row at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows numbered by one task, about.
RUN_ROWS = 20_000


def numbered(df: DataFrame, part: str, order: list[str], n_rows: int) -> DataFrame:
    """Add ``nth``: places from 0 without gaps within each value of ``part``, about in ``order``.

    Rows are dealt into runs by the leading hash ``order[0]`` and, within large
    groups, by the last column; the runs' sizes give where each begins. No task
    sorts a whole part.
    """
    runs = max(1, n_rows // RUN_ROWS)
    run = F.struct(
        (F.shiftrightunsigned(F.col(order[0]), 33) * runs / float(1 << 31)).cast("long").alias("run"),
        F.pmod(F.xxhash64(order[-1]), F.greatest(F.lit(1), (F.col("members") / RUN_ROWS).cast("long"))).alias("salt"),
    )
    rows = df.withColumn("run", run)
    counts = rows.groupBy(part, "run").count()
    before = F.sum("count").over(Window.partitionBy(part).orderBy("run")) - F.col("count")
    begins = counts.select(part, "run", before.alias("before"))
    within = F.row_number().over(Window.partitionBy(part, "run").orderBy(*order)) - 1
    return rows.withColumn("within", within).join(begins, [part, "run"]).withColumn(
        "nth", F.col("before") + F.col("within")
    ).drop("run", "within", "before")


def _settle(linked: DataFrame, n_shards: int, quota: int, rounds: int) -> DataFrame:
    """Move rows of ``linked`` (``id``, ``group``, ``shard``) towards their groups' shards."""
    for turn in range(rounds):
        cells = linked.groupBy("group", "shard").count()
        load = {r[0]: r[1] for r in cells.groupBy("shard").agg(F.sum("count")).collect()}
        room = {s: max(0, quota - load.get(s, 0)) for s in range(n_shards)}
        # nearly full shards attract no more; ties are broken by hash, so that two copies don't just swap places
        open_ = F.array(*[F.lit(room[s] > quota // 50) for s in range(n_shards)])
        rank = lambda count, shard: F.struct(count.alias("count"), F.xxhash64("group", shard).alias("tie"))
        aims = cells.groupBy("group").agg(
            F.max(F.when(F.get(open_, F.col("shard")), F.struct(rank(F.col("count"), F.col("shard")).alias("rank"), F.col("shard").alias("aim")))).alias("best"),
            F.map_from_entries(F.collect_list(F.struct("shard", "count"))).alias("held"),
        )
        placed = linked.join(aims, "group")
        own = rank(F.element_at("held", F.col("shard")), F.col("shard"))
        gains = F.coalesce(F.col("best.rank") > own, F.lit(False))
        wanted = {r[0]: r[1] for r in placed.where(gains).groupBy("best.aim").count().collect()}
        if not wanted:
            break
        share = F.array(*[F.lit(min(1.0, room[s] / wanted.get(s, 1))) for s in range(n_shards)])
        drawn = F.pmod(F.xxhash64(F.lit(turn), "group", "id"), F.lit(1 << 30)) / float(1 << 30)
        moving = gains & (drawn < F.get(share, F.col("best.aim")))
        linked = placed.withColumn("shard", F.when(moving, F.col("best.aim")).otherwise(F.col("shard"))).drop("best", "held").checkpoint()
    return linked


def balanced_shards(docs: DataFrame, link: Column, n_shards: int = 16, rounds: int = 8) -> DataFrame:
    """Add ``shard`` and ``slot``; shard sizes differ by one row at most.

    Rows with an equal non-NULL ``link`` are linked. Slots count from 0 without
    gaps in each shard. Columns that the numbering uses (``group``, ``members``,
    ``shard``, ``slot``, ``id``) are replaced. Only counts per shard reach the driver.
    """
    own = [c for c in docs.columns if c not in ("group", "members", "shard", "slot", "id", "nth", "part")]
    rows = docs.select(*own, F.xxhash64(*own).alias("id"), F.when(link.isNotNull(), F.xxhash64(link)).alias("group")).checkpoint()
    n_rows = rows.count()
    quota, longer = divmod(n_rows, n_shards)
    members = rows.groupBy("group").agg(F.count("*").alias("members")).where("group IS NOT NULL AND members > 1")
    rows = rows.join(members, "group", "left").withColumn("shard", F.pmod(F.xxhash64("id", F.lit("start")), F.lit(n_shards)).cast("int"))
    linked = _settle(rows.where("members > 1"), n_shards, quota, rounds)
    rest = rows.where("members IS NULL").withColumn("members", F.lit(0).cast("long")).withColumn("group", F.col("id"))

    size = F.when(F.col("shard") < longer, quota + 1).otherwise(quota)
    linked = numbered(linked, "shard", ["group", "id"], n_rows).checkpoint()
    kept = linked.where(F.col("nth") < size)
    filled = {r[0]: r[1] for r in kept.groupBy("shard").count().collect()}
    # what is left over fills the free places, shard after shard
    over = linked.where(F.col("nth") >= size).drop("nth")
    free = numbered(over.unionByName(rest).withColumn("part", F.lit(0)), "part", ["group", "id"], n_rows)
    begin, place = 0, F.struct(F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    for s in range(n_shards):
        held = filled.get(s, 0)
        here = F.struct(F.lit(s).alias("shard"), (F.col("nth") - begin + held).cast("long").alias("slot"))
        place = F.when(F.col("nth") >= begin, here).otherwise(place) if s else here
        begin += quota + (s < longer) - held
    free = free.withColumn("place", place).select(*own, "place.shard", "place.slot")
    return kept.select(*own, "shard", F.col("nth").cast("long").alias("slot")).unionByName(free)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal row counts; documents of equal text are linked."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash"),
    )
    link = F.when(F.col("text_hash").isNotNull(), F.struct("text_hash", "size"))
    return balanced_shards(docs, link).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
