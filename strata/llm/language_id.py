"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of fixed length. Filters of several widths run over
the embedded bytes, the strongest response of each filter in a window is kept
(max pooling) and a softmax layer turns these into language probabilities. A
text gets the mean over all its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import ship_code
from strata.llm.batches import flat_bytes, text_slices

WINDOW = 256
WIDTHS = (2, 3, 4, 5)
PER_WIDTH = 8
EMBEDDING = 8
#: Windows handled at a time.
BLOCK = 256
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Weights of the network; ``filters`` holds every filter padded to the largest width."""

    labels: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        width = max(WIDTHS)
        embedded = self.embedding[windows].reshape(len(windows), -1)
        n = windows.shape[1] - width + 1
        s0, s1 = embedded.strides
        return np.ascontiguousarray(
            np.lib.stride_tricks.as_strided(
                embedded, (len(windows), n, width * EMBEDDING), (s0, s1 * EMBEDDING, s1)
            )
        )

    def pooled(self, patches: np.ndarray) -> np.ndarray:
        b, n, k = patches.shape
        return (patches.reshape(-1, k) @ self.filters).reshape(b, n, -1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        top = np.maximum(self.pooled(self.patches(windows)).max(axis=1) + self.bias, 0)
        return _softmax(top @ self.dense + self.dense_bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Windows from ``starts``, filled up with zero bytes after ``ends``."""
    at = starts[:, None] + np.arange(WINDOW)
    inside = at < ends[:, None]
    return np.where(inside, data[np.where(inside, at, 0)], 0).astype(np.uint8)


def train(texts: list[str], labels: list[str], epochs: int = 12, seed: int = 7) -> ByteNetwork:
    """Fit the network by gradient descent (Adam) on labelled excerpts."""
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    truth = np.array([names.index(x) for x in labels])
    data, offsets = flat_bytes(pa.array(texts, pa.string()))
    windows = cut_windows(data, offsets[:-1], np.minimum(offsets[1:], offsets[:-1] + WINDOW))
    width, n_filters = max(WIDTHS), PER_WIDTH * len(WIDTHS)
    mask = np.zeros((width, EMBEDDING, n_filters), np.float32)
    for k, w in enumerate(WIDTHS):
        mask[:w, :, k * PER_WIDTH : (k + 1) * PER_WIDTH] = 1
    mask = mask.reshape(-1, n_filters)
    net = ByteNetwork(
        names,
        rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        (rng.normal(0, 0.3, mask.shape) * mask).astype(np.float32),
        np.zeros(n_filters, np.float32),
        rng.normal(0, 0.1, (n_filters, len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    net.embedding[0] = 0
    weights = [net.embedding, net.filters, net.bias, net.dense, net.dense_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for begin in range(0, len(order), 64):
            rows = order[begin : begin + 64]
            batch = windows[rows].copy()
            # short texts occur too: blank the end of some windows
            for k in np.flatnonzero(rng.random(len(rows)) < 0.25):
                batch[k, rng.integers(8, WINDOW) :] = 0
            patches = net.patches(batch)
            raw = net.pooled(patches)
            where = raw.argmax(axis=1)
            pre = np.take_along_axis(raw, where[:, None, :], 1)[:, 0] + net.bias
            top = np.maximum(pre, 0)
            loss = _softmax(top @ net.dense + net.dense_bias)
            loss[np.arange(len(rows)), truth[rows]] -= 1
            loss /= len(rows)
            back = (loss @ net.dense.T) * (pre > 0)
            chosen = patches[np.arange(len(rows))[:, None], where]
            embedding = np.zeros_like(net.embedding)
            spread = (back[:, :, None] * net.filters.T[None]).reshape(*where.shape, width, EMBEDDING)
            hit = batch[np.arange(len(rows))[:, None, None], where[:, :, None] + np.arange(width)]
            np.add.at(embedding, hit.ravel(), spread.reshape(-1, EMBEDDING))
            embedding[0] = 0
            slopes = [
                embedding,
                np.einsum("bf,bfk->kf", back, chosen) * mask,
                back.sum(axis=0),
                top.T @ loss,
                loss.sum(axis=0),
            ]
            step += 1
            for w, g, (m, v) in zip(weights, slopes, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def learn(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    key: str = "doc_id",
    per_label: int = 400,
    excerpts: int = 3,
    max_labels: int = 500,
) -> ByteNetwork | None:
    """Train on a bounded sample of labelled rows; None when no row has text and label.

    About ``per_label`` rows of each of the ``max_labels`` most frequent labels
    are taken by a hash of ``key``, and ``excerpts`` windows from places spread
    over each text. Only these excerpts reach the driver.
    """
    rows = docs.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = (
        docs.where(F.col(label).isNotNull()).groupBy(label).count()
        .orderBy(F.desc("count"), label).limit(max_labels).collect()
    )
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, per_label / r[1]))])
    drawn = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    places = F.array(*[
        F.substring(
            F.col(text),
            (F.pmod(F.xxhash64(F.lit(k), F.col(key)), F.greatest(F.length(text) - WINDOW + 1, F.lit(1))) + 1).cast("int"),
            F.lit(WINDOW),
        )
        for k in range(excerpts)
    ])
    sample = (
        rows.where(drawn < F.element_at(share, F.col(label)))
        .select(F.col(label).alias("label"), F.explode(F.array_distinct(places)).alias("excerpt"))
        .limit(4 * per_label * excerpts * len(counts))
        .toPandas()
        .sort_values(["label", "excerpt"])
    )
    return train(list(sample["excerpt"]), list(sample["label"])) if len(sample) else None


def mean_probabilities(network: ByteNetwork, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The mean probability of each label over all windows of each text."""
    counts = np.maximum(-(-np.diff(offsets) // WINDOW), 1)
    row = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[row] + nth * WINDOW
    total = np.zeros((len(counts), len(network.labels)))
    data = data if len(data) else np.zeros(1, np.uint8)
    for k in range(0, len(row), BLOCK):
        part = slice(k, k + BLOCK)
        np.add.at(total, row[part], network.probabilities(cut_windows(data, starts[part], offsets[row[part] + 1])))
    return total / counts[:, None]


def language(text: Column, network: ByteNetwork | None) -> Column:
    """``struct<label, score>`` for a text column.

    The score is the mean probability of the label over the text's windows. NULL
    and texts without a letter give ``und`` with score 0, as does a missing network.
    """
    undetermined = F.struct(F.lit(UNDETERMINED).alias("label"), F.lit(0.0).alias("score"))
    if network is None:
        return undetermined

    @F.arrow_udf("struct<label string, score double>")
    def predicted(texts: pa.Array) -> pa.Array:
        labels, scores = [np.empty(0, np.int64)], [np.empty(0)]
        for data, offsets in text_slices(texts):
            mean = mean_probabilities(network, data, offsets)
            labels.append(mean.argmax(axis=1))
            scores.append(np.clip(mean.max(axis=1), 0, 1))
        names = pa.array(network.labels, pa.string()).take(pa.array(np.concatenate(labels)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(scores), pa.float64())], ["label", "score"])

    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, predicted(text)).otherwise(undetermined)


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether the CRC-32 of the key as text leaves ``part`` modulo ``parts``; False for NULL."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    ship_code(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    apart = held_out(F.col("doc_id"), 4, 2)
    network = learn(docs.where(~apart))
    return docs.select(
        "doc_id", apart.alias("held_out"), language(F.col("text"), network).alias("found")
    ).select(
        "doc_id", "held_out", F.col("found.label").alias("lang_pred"), F.col("found.score").alias("score")
    )


def keep_identified(docs: DataFrame) -> DataFrame:
    """Drop documents that :func:`language` gives no language, and label those without a ``lang``.

    Documents keep the ``lang`` they have; the others get the predicted one. Labels are
    learnt from the documents' own values; where there are none, ``lang`` stays NULL
    and only texts without a letter go.
    """
    ship_code(docs.sparkSession)
    network = learn(docs)
    if network is None:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    held = docs.select(F.struct(*docs.columns).alias("row"), language(F.col("text"), network)["label"].alias("found"))
    row = F.col("row")
    return held.where(F.col("found") != UNDETERMINED).select(
        *[F.coalesce(row[c], F.col("found")).alias(c) if c == "lang" else row[c].alias(c) for c in docs.columns]
    )
