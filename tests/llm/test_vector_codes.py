"""Codes, errors and codebooks against all distances."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tradeatlas.llm import vector_codes
from tradeatlas.llm.vector_codes import MaskedCodebook

SCHEMA = "vec_id long, embedding array<float>, label int, code string, cells int"


@pytest.mark.parametrize("n", [1, 5, 64, 200])
def test_nearest_entry_with_ties_and_far_parts(n):
    rng = np.random.default_rng(n)
    entries = rng.integers(-20, 20, (n, 3))
    entries[n // 2:] = entries[:n - n // 2]
    parts = np.concatenate([rng.integers(-25, 25, (500, 3)), entries, [[4_000_000, -4_000_000, 0]]])
    apart = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    index, best = MaskedCodebook(entries).nearest(parts)
    assert index.tolist() == apart.argmin(axis=1).tolist() and best.tolist() == apart.min(axis=1).tolist()


def plain(vectors):
    """The same codes from all distances."""
    rows = sorted((i, v, label) for i, v, label, *_ in vectors if v and np.isfinite(np.array(v, float)).all())
    cells = np.floor(np.array([v for _, v, _ in rows], "f4").astype(float) * 1024).astype(int)
    parts = np.array_split(cells, 4, axis=1)
    books = [p[:256].copy() for p in parts]
    for last in (False, False, False, False, True):
        apart = [((p[:, None] - b[None]) ** 2).sum(axis=2) for p, b in zip(parts, books)]
        if last:
            break
        for part, book, far in zip(parts, books, apart):
            chosen = far.argmin(axis=1)
            for e in set(chosen.tolist()):
                book[e] = part[chosen == e].sum(axis=0) // (chosen == e).sum()
    codes = ["".join(f"{i:02x}" for i in c) for c in zip(*(a.argmin(axis=1).tolist() for a in apart))]
    errors, by_label = sum(a.min(axis=1) for a in apart).tolist(), defaultdict(int)
    for (_, _, label), error in zip(rows, errors):
        by_label[label] += error
    digest = sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    return sorted((i, c, e, by_label[label], digest) for (i, _, label), c, e in zip(rows, codes, errors))


@pytest.mark.parametrize("n", [700, 40])
def test_codes_against_all_distances(spark, tmp_path, n):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(0, 0.2, 8).astype("f4").tolist(), [None, 1, 2][i % 3], "mine", 7) for i in range(n)]
    vectors[9] = (9, vectors[8][1], 1, None, None)
    odd = [None, [None] * 8, [0.1] * 7 + [None], [float("nan")] * 8, [float("inf")] * 8, []]
    table = vectors + [(-i, v, 1, "mine", 7) for i, v in enumerate(odd)]
    spark.createDataFrame(table, SCHEMA).repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = vector_codes.compressed_embeddings(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, rows)) == plain(vectors)


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, 1, "", 1)], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert vector_codes.compressed_embeddings(spark, str(tmp_path)).count() == 0
