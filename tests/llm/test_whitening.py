"""Whitening against a dense eigenvalue decomposition. All vectors are made up."""

import numpy as np
import pytest

from windvane.llm.whitening import SCALE, leading_eigenvectors, whiten


@pytest.mark.parametrize("dimension, spread", [(5, 1.0), (64, 0.001), (300, 0.02)])
def test_eigenvectors_equal_dense_ones(dimension, spread):
    draw = np.random.default_rng(dimension)
    basis = np.linalg.qr(draw.standard_normal((dimension, dimension)))[0]
    values = np.sort(66 * (1 + spread * draw.random(dimension)))[::-1]
    values[:2] = [150, 149.9]
    matrix = (basis * values) @ basis.T
    passes = []
    found, vectors = leading_eigenvectors(lambda c: passes.append(1) or matrix @ c, dimension, 16)
    assert np.allclose(found, values[:16], rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11 and np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert len(passes) < 20 or dimension == 300


def test_equal_eigenvalues():
    found, vectors = leading_eigenvectors(lambda c: 3 * c, 50, 16)
    assert np.allclose(found, 3) and np.allclose(vectors.T @ vectors, np.eye(16))


def table(spark, rows):
    return spark.createDataFrame([(k, v, "zz", 7) for k, v in rows], "vec_id bigint, embedding array<float>, whitened string, n int")


def test_whitening_equals_dense_computation(spark):
    draw = np.random.default_rng(4)
    mixed = draw.standard_normal((20, 20)) / 8
    rows = [(k, (draw.standard_normal(20) @ mixed).tolist()) for k in range(300)]
    rows += [(1000 + k, rows[k % 3][1]) for k in range(90)] + [rows[5]]
    odd = [(1, None), (2, []), (3, [float("nan")] * 20), (4, [float("inf")] + [0.0] * 19), (5, [None] + [0.0] * 19), (6, [1.0] * 19)]
    found = whiten(table(spark, rows + odd)).toPandas()

    x = np.floor(SCALE * np.array([v for _, v in rows], np.float32).astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    want = (n * x - sums) / n @ vectors / np.sqrt(values)
    assert len(found) == len(rows) * 16 and set(found.n) == {n} and found.identity_error.max() < 1e-9
    ids = np.array([k for k, _ in rows])
    got = found.sort_values(["component", "vec_id"]).whitened.to_numpy().reshape(16, -1)
    want = want[np.argsort(ids, kind="stable")].T
    signs = np.sign((got * want).sum(axis=1))[:, None]
    assert np.allclose(got * signs, want, atol=1e-8)
    deviation = dict(zip(ids.tolist(), ((n * x - sums) ** 2).sum(axis=1).tolist()))
    assert all(int(d) == deviation[k] for k, d in zip(found.vec_id, found.deviation))
    explained = found.groupby("component").explained.first()
    assert np.allclose(explained, values / (centred**2).sum() * n)


def test_tables_with_little_variance(spark):
    assert whiten(table(spark, [])).collect() == []
    assert whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    line = whiten(table(spark, [(1, [0.0, 0.0]), (2, [1.0, 1.0]), (3, [1.0, 1.0])])).collect()
    assert [(r.vec_id, r.component, abs(round(r.whitened, 9)), int(r.deviation)) for r in line] == [(k, 1, 1, 2 * 64**2) for k in (1, 2, 3)]


def test_large_entries_stay_exact(spark):
    found = whiten(table(spark, [(1, [2.0**33, 0.0]), (2, [-(2.0**33), 0.0]), (3, [0.0, 1.0])])).collect()
    assert {(r.vec_id, int(r.deviation)) for r in found} == {(1, 9 * 2**78 + 64**2), (2, 9 * 2**78 + 64**2), (3, 4 * 64**2)}
