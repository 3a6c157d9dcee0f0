"""Compress vectors to four one-byte codes with metric trees over their parts.

Every vector is cut into four parts, and each part is replaced by the nearest of
256 entries of that part's codebook. The codebooks are fitted by repeated
assignment and averaging. Blocks of vectors are put into metric trees once:
anchors are spread over a block, each taking the points nearest to it, and joined
upwards to one ball and split downwards to small ones. Balls keep the sum and
number of their points. A round passes a list of entries down each tree and drops
those that are too far for a ball; a ball left with one entry is counted whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import ship_code
from strata.llm.near_duplicates import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Whole steps that a vector component of 1.0 has.
STEPS = 1024
#: Vectors whose parts share a tree, and points in its smallest balls.
BLOCK, LEAF = 4096, 24


@dataclass
class Ball:
    """Points within ``radius`` of their mean: either ``rows`` of them or smaller balls."""

    total: np.ndarray
    count: int
    radius: float
    rows: np.ndarray | None = None
    inner: list[Ball] = field(default_factory=list)

    @property
    def centre(self) -> np.ndarray:
        return self.total / self.count


def _spread_anchors(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the points nearest to each of about ``sqrt(n)`` anchors.

    A new anchor is the point farthest from its own anchor. It takes the points
    nearer to it; those closer to their anchor than half the way can't be.
    """
    anchors = [points[0]]
    owner = np.zeros(len(points), np.int64)
    away = np.linalg.norm(points - points[0], axis=1)
    for k in range(1, int(np.ceil(np.sqrt(len(points)))) + 1):
        new = points[int(away.argmax())]
        if not away.max():
            break
        gap = np.linalg.norm(np.array(anchors) - new, axis=1)
        near = np.flatnonzero(2 * away >= gap[owner])
        there = np.linalg.norm(points[near] - new, axis=1)
        taken = there < away[near]
        owner[near[taken]], away[near[taken]] = k, there[taken]
        anchors.append(new)
    order = np.argsort(owner, kind="stable")
    return [x for x in np.split(order, np.cumsum(np.bincount(owner))[:-1]) if len(x)]


def grow(points: np.ndarray, rows: np.ndarray) -> Ball:
    """The ball tree of ``points[rows]``, built from its anchors upwards and downwards."""
    mine = points[rows]
    groups = _spread_anchors(mine) if len(rows) > LEAF else []
    if len(groups) < 2:
        total = mine.sum(axis=0)
        return Ball(total, len(rows), float(np.linalg.norm(mine - total / len(rows), axis=1).max()), rows)
    balls = [grow(points, rows[x]) for x in groups]
    centre, radius = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
    cost = np.linalg.norm(centre[:, None] - centre, axis=2) + radius[:, None] + radius
    np.fill_diagonal(cost, np.inf)
    for _ in range(len(balls) - 1):  # join the two balls that fit into the smallest one
        i, j = divmod(int(cost.argmin()), len(balls))
        a, b = balls[i], balls[j]
        both = Ball(a.total + b.total, a.count + b.count, 0.0, inner=[a, b])
        both.radius = float(max(np.linalg.norm(x.centre - both.centre) + x.radius for x in (a, b)))
        balls[i], centre[i], radius[i] = both, both.centre, both.radius
        cost[j] = cost[:, j] = np.inf
        open_ = np.isfinite(cost[i])
        cost[i, open_] = cost[open_, i] = np.linalg.norm(centre[open_] - centre[i], axis=1) + radius[open_] + radius[i]
    return both


@dataclass
class Tree:
    """A ball tree in flat arrays. Points lie in the order of the smallest balls."""

    order: np.ndarray  # row number of each point
    points: np.ndarray
    begin: np.ndarray  # first point of each ball
    end: np.ndarray
    inner: np.ndarray  # the two balls inside, or -1
    radius: np.ndarray
    total: np.ndarray

    KINDS = ("<i4", "<i8", "<i4", "<i4", "<i4", "<f8", "<i8")

    @classmethod
    def of(cls, points: np.ndarray) -> Tree:
        balls, order, at = [grow(points.astype(np.float64), np.arange(len(points)))], [], 0
        begin, end, inner, nth = {}, {}, {}, 0
        todo = [(0, False)]
        while todo:
            k, closed = todo.pop()
            ball = balls[k]
            if closed:
                end[k] = at
                continue
            begin[k], inner[k] = at, (-1, -1)
            todo.append((k, True))
            if ball.inner:
                nth = len(balls)
                balls += ball.inner
                inner[k] = nth, nth + 1
                todo += [(nth + 1, False), (nth, False)]
            else:
                order.append(ball.rows)
                at += len(ball.rows)
        order = np.concatenate(order)
        flat = [np.array([x[k] for k in range(len(balls))]) for x in (begin, end, inner)]
        return cls(order, points[order], *flat, np.array([b.radius for b in balls]), np.array([b.total for b in balls]).round())

    def pack(self) -> list[bytes]:
        return [np.ascontiguousarray(x, kind).tobytes() for x, kind in zip(vars(self).values(), self.KINDS, strict=True)]

    @classmethod
    def unpack(cls, packed: list[bytes]) -> Tree:
        order, points, begin, end, inner, radius, total = (np.frombuffer(x, k) for x, k in zip(packed, cls.KINDS, strict=True))
        return cls(order, points.reshape(len(order), -1), begin, end, inner.reshape(-1, 2), radius, total.reshape(len(begin), -1))


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances, exact for whole numbers whose squares add up to less than 2^52."""
    return (points * points).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries * entries).sum(axis=1)


def owners(tree: Tree, book: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Balls that have one nearest entry, as ``(ball, entry)``, and the nearest entry of each point.

    Of equally near entries the first one counts.
    """
    book = book.astype(np.float64)
    between = np.sqrt(np.maximum(_distances(book, book), 0))
    first = np.zeros(len(book), bool)  # an entry equal to an earlier one never wins
    first[np.unique(book, axis=0, return_index=True)[1]] = True
    nearest, whole = np.empty(len(tree.order), np.int64), []
    balls, left = np.array([0]), first[None]
    while len(balls):
        centre = tree.total[balls] / (tree.end - tree.begin)[balls, None]
        away = np.where(left, _distances(centre, book), np.inf)
        best = away.argmin(axis=1)
        slack = away - away[np.arange(len(balls)), best][:, None]
        # over a ball, the difference of two squared distances changes by less than this
        reach = 2 * tree.radius[balls][:, None] * between[best]
        left = left & (slack <= reach * (1 + 1e-9) + 1e-6 + 1e-12 * away.min(axis=1)[:, None])
        alone = left.sum(axis=1) == 1
        for k, entry in zip(balls[alone].tolist(), best[alone].tolist(), strict=True):
            whole.append((k, entry))
            nearest[tree.begin[k] : tree.end[k]] = entry
        small = ~alone & (tree.inner[balls, 0] < 0)
        for k, some in zip(balls[small].tolist(), left[small], strict=True):
            some = np.flatnonzero(some)
            a, b = tree.begin[k], tree.end[k]
            nearest[a:b] = some[_distances(tree.points[a:b].astype(np.float64), book[some]).argmin(axis=1)]
        deeper = ~alone & ~small
        balls, left = tree.inner[balls[deeper]].ravel(), np.repeat(left[deeper], 2, axis=0)
    return whole, nearest


def _sums(tree: Tree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and sum of the points nearest to each entry."""
    count, total = np.zeros(len(book), np.int64), np.zeros(book.shape, np.int64)
    whole, nearest = owners(tree, book)
    single = np.ones(len(nearest), bool)
    for k, entry in whole:
        count[entry] += tree.end[k] - tree.begin[k]
        total[entry] += tree.total[k]
        single[tree.begin[k] : tree.end[k]] = False
    count += np.bincount(nearest[single], minlength=len(book))
    np.add.at(total, nearest[single], tree.points[single])
    return count, total


def _plant(width: int):
    """Blocks of vectors with the packed trees of their parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), BLOCK):
                part = batch.slice(row, BLOCK)
                vectors = part.column("vector").flatten().to_numpy().reshape(len(part), PARTS, width)
                trees = [Tree.of(vectors[:, k]).pack() for k in range(PARTS)]
                columns = [pa.ListArray.from_arrays([0, len(part)], part.column(c)) for c in ("id", "label")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([trees], pa.list_(pa.list_(pa.binary())))], ["ids", "labels", "trees"])

    return run


def _refined(books: np.ndarray):
    """Numbers and sums of the parts nearest to each entry, over all blocks of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for block in batch.column("trees"):
                for k, packed in enumerate(block.as_py()):
                    n, x = _sums(Tree.unpack(packed), books[k])
                    count[k] += n
                    total[k] += x
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))],
            ["part", "entry", "n", "total"],
        )

    return run


def _coded(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, labels = (batch.column(c).slice(row, 1).flatten() for c in ("ids", "labels"))
                codes, error = np.empty((len(ids), PARTS), np.uint8), np.zeros(len(ids), np.int64)
                for k, packed in enumerate(batch.column("trees")[row].as_py()):
                    tree = Tree.unpack(packed)
                    nearest = owners(tree, books[k])[1]
                    codes[tree.order, k] = nearest
                    error[tree.order] += ((tree.points - books[k][nearest]) ** 2).sum(axis=1)
                text = codes.tobytes().hex()
                size = 2 * PARTS
                yield pa.RecordBatch.from_arrays(
                    [ids, labels, pa.array([text[a : a + size] for a in range(0, len(text), size)], pa.string()), pa.array(error)],
                    ["id", "label", "code", "error"],
                )

    return run


def whole_vectors(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """``id``, ``label`` and the vector in whole steps, without rows that have no usable vector."""
    x = F.col(vector)
    usable = x.isNotNull() & F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return vectors.where(usable).select(
        F.col(key).alias("id"), F.col(label).alias("label"),
        F.transform(x, lambda v: F.floor(v.cast("double") * STEPS).cast("long")).alias("vector"),
    )


def compress(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> tuple[DataFrame, np.ndarray]:
    """``(id, label, code, error)`` for every usable vector, and the codebooks.

    Components become whole numbers of 1/1024 steps, rounded down. The codebooks,
    by part, entry and position, start as the parts of the vectors with the 256
    smallest keys and are fitted in four rounds; an entry becomes the mean of its
    parts, rounded down, and stays where it has none. ``code`` has two hex digits
    for each part, ``error`` is the squared distance that the code leaves.

    Rows are left out if their vector is NULL, holds a NULL or non-finite
    component or has not the table's most frequent length, which must be a multiple of four.
    NULL keys come last among the first vectors, repeated keys in order of their
    vectors. Distances are exact for components below 2000.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    rows = whole_vectors(vectors, key, vector, label)
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    lengths = rows.groupBy(F.size("vector").alias("length")).count().where(f"length > 0 AND length % {PARTS} = 0")
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    schema = f"id {kinds['id']}, label {kinds['label']}, code string, error long"
    if common is None:
        return spark.createDataFrame([], schema), np.empty((PARTS, 0, 0), np.int64)
    rows = rows.where(F.size("vector") == common["length"])
    width = common["length"] // PARTS
    first = rows.orderBy(F.asc_nulls_last("id"), "vector").limit(ENTRIES).select("vector").collect()
    books = np.array([r[0] for r in first], np.int64).reshape(-1, PARTS, width).transpose(1, 0, 2).copy()
    trees = stored(
        rows.mapInArrow(_plant(width), f"ids array<{kinds['id']}>, labels array<{kinds['label']}>, trees array<array<binary>>"),
        "vector-trees",
    )
    for _ in range(ROUNDS):
        sums = trees.select("trees").mapInArrow(_refined(books), "part long, entry long, n long, total array<long>")
        found = sums.groupBy("part", "entry").agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(width)]).collect()
        for part, entry, n, *total in found:  # one row for each entry
            books[part, entry] = np.array(total, np.int64) // n
    return trees.mapInArrow(_coded(books), schema), books


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, what they lose, and what the vectors with the same label lose together."""
    coded, books = compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
    coded = stored(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
