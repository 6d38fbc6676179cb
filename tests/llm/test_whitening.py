"""Whitening against numpy's own eigenvectors and exact whole-number sums."""

import numpy as np
import pytest

from ludex.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def covariances():
    """Ordinary ones, equal eigenvalues, blocks that don't touch, missing directions."""
    rng = np.random.default_rng(1)
    for d in (1, 2, 3, 10, 40):
        a = rng.normal(size=(d, d))
        q = np.linalg.qr(a)[0]
        yield a @ a.T
        yield np.diag(np.resize([5.0, 5.0, 1.0], d))
        yield q @ np.diag(np.where(np.arange(d) < 5, 7.0, 1.0)) @ q.T
        yield a[:, :2] @ a[:, :2].T


@pytest.mark.parametrize("matrix", list(covariances()))
def test_leading_components_are_eigenvectors(matrix):
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading_components(matrix, 8)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    assert len(values) == min(8, (expected > 1e-9 * expected[0]).sum())
    assert values == pytest.approx(expected[:len(values)], rel=1e-12)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * expected[0]


def test_whitened_vectors_equal_a_dense_computation(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(1, 3, 12)).astype(np.float32)
    vectors[200:] = vectors[0]  # a third are copies
    odd = [(None, vectors[0].tolist(), "x"), (901, None, "x"), (902, [None] * 12, "x"), (903, [float("nan")] * 12, "x"),
           (904, [float("-inf")] * 12, "x"), (905, [], "x"), (906, [1.0], "x")]
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)] + odd, SCHEMA).repartition(4)
    rows = whitening.whitened_vectors(df).toPandas()
    x = np.floor(np.vstack([vectors, vectors[:1]]).astype(float) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(rows) == 8 * n and (rows.n == n).all() and rows.identity_error.max() < 1e-10
    for k, part in rows[rows.vec_id.notna()].groupby("component"):
        part = part.sort_values("vec_id")
        expected = centred[:-1] @ directions[:, -k] / np.sqrt(values[-k])
        assert min(np.abs(part.whitened - s * expected).max() for s in (1, -1)) < 1e-9
        assert part.deviation.tolist() == [sum(int(e) ** 2 for e in n * row - sums) for row in x[:-1]]
        assert part.explained.iloc[0] == pytest.approx(values[-k] / values.sum(), rel=1e-12)


def test_large_entries_are_exact(spark):
    """Deviations that 64 bits hold are given, whatever the entries; others are null."""
    rows = [(1, [3e5, 0.0], ""), (2, [-3e5, 1.0], ""), (3, [0.0, 2.0], "")]
    x = [[int(c * 1024) + 100_000 for c in v] for _, v, _ in rows]
    sums = [sum(c) for c in zip(*x)]
    expected = {i: sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for (i, _, _), v in zip(rows, x)}
    got = {r.vec_id: r.deviation for r in whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected
    huge = whitening.whitened_vectors(spark.createDataFrame([*rows, (4, [1e30, 0.0], "")], SCHEMA)).collect()
    assert {r.vec_id for r in huge} == {1, 2, 3, 4} and all(r.deviation is None for r in huge)


def test_without_variance_there_are_no_components(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)
    assert whitening.whitened_vectors(df).count() == 0
    assert whitening.whitened_vectors(df.limit(0)).count() == 0
