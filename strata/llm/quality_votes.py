"""Text quality by nearest-neighbour voting in a latent-semantic space.

A bounded sample of labelled texts gives weighted word and character features,
whose strongest directions make a small space. The labelled vectors are shipped
to all tasks; every document takes the votes of the most similar ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import ship_code
from strata.llm.batches import flat_bytes, text_slices
from strata.llm.language_id import held_out

#: Features are counts of pairs of neighbouring bytes, hashed into this many columns.
FEATURES = 1 << 10
DIMENSIONS = 48
NEIGHBOURS = 25
#: Documents compared with all labelled vectors at a time.
BLOCK = 1024


@dataclass
class Neighbours:
    """Labelled unit vectors, and the weights and directions that make them."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, weighted by cosine."""
        located = _unit(_weighted(counts, self.weights) @ self.directions)
        products = located @ self.vectors.T
        k = min(NEIGHBOURS, products.shape[1])
        near = np.argpartition(-products, k - 1, axis=1)[:, :k]
        vote = np.maximum(np.take_along_axis(products, near, 1), 1e-6).astype(np.float64) ** 8
        # a text without features is near to none
        return np.where(located.any(axis=1), (vote * self.labels[near]).sum(axis=1) / vote.sum(axis=1), self.labels.mean())


def pair_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashed counts of byte pairs for each text. Letters beyond ASCII count alike."""
    kind = np.minimum(np.arange(256), 128)
    kind[ord("0") : ord("9") + 1] = ord("0")
    out = np.zeros((len(offsets) - 1, FEATURES), np.float32)
    codes = kind[data].astype(np.int32)
    pairs = (codes[:-1] * 129 + codes[1:]) * 40503 % 65521 % FEATURES
    for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if b - a > 1:
            out[row] = np.bincount(pairs[a : b - 1], minlength=FEATURES)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(share) * weights


def fit(texts: list[str], labels: list[int]) -> Neighbours:
    """Place labelled texts in the space that their own features span."""
    counts = pair_counts(*flat_bytes(pa.array(texts, pa.large_string())))
    seen = (counts > 0).sum(axis=0)
    weights = np.where(seen > 0, np.log1p(len(texts) / np.maximum(seen, 1)) + 0.5, 0).astype(np.float32)
    x = _weighted(counts, weights)
    values, directions = np.linalg.eigh(x.T @ x)
    directions = directions[:, np.argsort(-values)[:DIMENSIONS]].astype(np.float32)
    return Neighbours(weights, directions, _unit(x @ directions), np.array(labels, np.float32))


def learn(
    docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
    most_rows: int = 3000, excerpt: int = 20_000,
) -> Neighbours | None:
    """Fit on about ``most_rows`` labelled documents, chosen by a hash of their key.

    Of longer texts, ``excerpt`` characters from the middle are learnt from.
    None when nothing is labelled.
    """
    labels = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, label)
    n = labels.count()
    drawn = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30))
    chosen = labels.where(drawn < int(min(1.0, most_rows / max(n, 1)) * (1 << 30))).limit(2 * most_rows)
    middle = F.greatest(F.lit(1), (F.length(text) / 2).cast("int") - excerpt // 2)
    sample = (
        docs.join(F.broadcast(chosen), key).where(F.col(text).isNotNull())
        .select(key, F.substring(F.col(text), middle, F.lit(excerpt)).alias("excerpt"), F.col(label).alias("label"))
        .toPandas().sort_values([key, "excerpt"])
    )
    return fit(list(sample["excerpt"]), list(sample["label"])) if len(sample) else None


def quality(text: Column, neighbours: Neighbours | None) -> Column:
    """Score from 0 to 1; NULL counts as an empty text. 0.5 for all when nothing was learnt."""
    if neighbours is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        out = [np.empty(0)]
        for data, offsets in text_slices(texts):
            for k in range(0, len(offsets) - 1, BLOCK):
                part = offsets[k : k + BLOCK + 1]
                out.append(neighbours.scores(pair_counts(data[part[0] : part[-1]], part - part[0])))
        return pa.array(np.clip(np.concatenate(out), 0, 1), pa.float64())

    return scored(text)


def score_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    ship_code(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    apart = held_out(F.col("doc_id"), 5, 0)
    neighbours = learn(docs, labels.where(~apart))
    scored = docs.select("doc_id", apart.alias("held_out"), quality(F.col("text"), neighbours).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
