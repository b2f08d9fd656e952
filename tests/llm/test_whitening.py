"""Whitened embeddings against covariances in exact fractions."""

import math
from fractions import Fraction

import numpy as np

from scoreline.llm.whitening import whiten

NAN, INF = float("nan"), float("inf")


def table(spark, vectors):
    rows = [(i, v, 7, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int, grid string")


def exact(vectors):
    """Number, sums and covariance matrix of the distinct grid vectors."""
    grid = sorted({tuple(math.floor(64 * c) + 1_000_000 for c in v) for v in vectors})
    n, sums = len(grid), [sum(column) for column in zip(*grid)]
    apart = [[n * x - s for x, s in zip(row, sums)] for row in grid]
    return n, sums, np.array([[float(Fraction(sum(r[i] * r[j] for r in apart), n**3)) for j in range(len(sums))]
                              for i in range(len(sums))])


def test_values_against_exact_covariances(spark):
    pick = np.random.default_rng(2)
    vectors = (pick.normal(size=(300, 6)) @ pick.normal(size=(6, 6)) + 50).tolist()
    vectors += vectors[:40] * 3 + [None, [], [None] * 6, [1.0, NAN] * 3, [INF] * 6]
    vectors += [[1e12, -1e12], [3.0, 1.0], [0.0, 0.0]]  # too large for 64-bit squares
    got = whiten(table(spark, vectors), components=4).toPandas()
    assert set(got.vec_id) == {*range(420), 425, 426, 427} and (got.groupby("vec_id").size().isin([4, 2])).all()
    for ids, size in ((range(420), 6), (range(425, 428), 2)):
        n, sums, matrix = exact([vectors[i] for i in ids])
        mine = got[got.vec_id.isin(ids)]
        assert (mine.n == n).all() and mine.identity_error.max() < 1e-9
        want = np.sort(np.linalg.eigvalsh(matrix))[::-1][:4] / np.trace(matrix)
        explained = mine.groupby("component").explained.first()
        assert np.allclose(explained, want, rtol=1e-6, atol=1e-15)
        for i in list(ids)[:20]:
            grid = [math.floor(64 * c) + 1_000_000 for c in vectors[i]]
            deviation = sum((n * x - s) ** 2 for x, s in zip(grid, sums))
            found = mine[mine.vec_id == i].deviation.iloc[0]
            assert found == deviation if deviation < 2**53 else size == 2


def test_all_components_keep_the_distances(spark):
    vectors = np.random.default_rng(5).normal(size=(200, 3))
    got = whiten(table(spark, vectors.tolist())).toPandas().pivot(index="vec_id", columns="component", values="whitened")
    _, sums, matrix = exact(vectors)
    apart = np.floor(vectors * 64) + 1_000_000 - np.array(sums) / 200
    assert np.allclose((got**2).sum(axis=1), np.einsum("ij,ij->i", apart @ np.linalg.inv(matrix), apart))


def test_vectors_without_variance(spark):
    got = whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert len(got) == 6 and all(r.whitened is None and r.explained == 0 and r.n == 1 and r.deviation == 0 for r in got)
    assert whiten(table(spark, [])).count() == 0
