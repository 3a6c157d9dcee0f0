"""Vector codes against plain rounds over all distances, on made-up vectors."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from strata.llm.vector_codes import compress, compressed_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_rounds(rows):
    """Every part is compared with every entry, in each round."""
    rows = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = np.floor(np.array([r[1] for r in rows], np.float32).astype(np.float64) * 1024).astype(np.int64).reshape(len(rows), 4, -1)
    books = whole[:256].transpose(1, 0, 2).copy()

    def nearest(k):
        away = ((whole[:, None, k] - books[k]) ** 2).sum(axis=2)
        return away.argmin(axis=1), away.min(axis=1)

    for _ in range(4):
        for k in range(4):
            owner = nearest(k)[0]
            for entry in set(owner.tolist()):
                mine = whole[owner == entry, k]
                books[k, entry] = mine.sum(axis=0) // len(mine)
    found = [nearest(k) for k in range(4)]
    errors = sum(x for _, x in found).tolist()
    by_label = Counter()
    for row, error in zip(rows, errors, strict=True):
        by_label[row[2]] += error
    digest = sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    codes = ["".join(f"{found[k][0][n]:02x}" for k in range(4)) for n in range(len(rows))]
    return sorted((r[0], c, e, by_label[r[2]], digest) for r, c, e in zip(rows, codes, errors, strict=True))


def made_up_vectors(n, size, spread):
    rng = np.random.default_rng(n)
    centres = rng.normal(size=(9, size))
    vectors = centres[rng.integers(9, size=n)] + spread * rng.normal(size=(n, size))
    vectors[n // 2 : n // 2 + n // 5] = vectors[0]  # many copies
    return [(int(i), v.tolist(), int(i) % 3 or None, "own") for i, v in zip(rng.permutation(n) * 3 - 50, vectors, strict=True)]


ODD = [
    (10**12, None, 1, ""), (10**12 + 1, [], 1, ""), (10**12 + 2, [1.0, None, 0.0, 2.0] * 2, 2, ""),
    (10**12 + 3, [float("nan")] * 8, 2, ""), (10**12 + 4, [float("-inf")] * 8, None, ""), (10**12 + 5, [-0.0001] * 8, None, ""),
]


@pytest.mark.parametrize(("n", "size", "spread"), [(5000, 8, 0.05), (900, 16, 1.0), (40, 8, 0.3)])
def test_codes_match_plain_rounds(spark, scratch, n, size, spread):
    rows = made_up_vectors(n, size, spread) + (ODD if size == 8 else [])
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    found = compressed_vectors(spark, scratch)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == plain_rounds(rows)


def test_other_lengths_and_keys(spark):
    rows = [(1, [1.0] * 8, 1, ""), (1, [2.0] * 8, 1, ""), (None, [3.0] * 8, 1, ""), (4, [1.0] * 12, 1, ""), (5, [1.0] * 7, 1, "")]
    coded, books = compress(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, coded.collect()), key=repr) == [(1, 1, "00000000", 0), (1, 1, "01010101", 0), (None, 1, "02020202", 0)]
    assert books[:, :, 0].tolist() == [[1024, 2048, 3072]] * 4


def test_no_usable_vector(spark):
    for rows in ([], ODD[:2]):
        assert compress(spark.createDataFrame(rows, SCHEMA))[0].collect() == []
