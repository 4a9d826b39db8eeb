"""Whitened embeddings against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlens.llm.whitening import Centre, leading_components, whiten


@pytest.mark.parametrize("values", [
    [9, 4, 1, 0.25, 0], [3, 3, 3, 2, 2, 1, 1, 0], [1, 1 - 1e-9, 1 - 2e-9, 0.5], [5], [2, 1], [0, 0, 1], [1e12, 1, 1e-3]])
def test_leading_components_of_known_eigenvalues(values):
    axes, _ = np.linalg.qr(np.random.default_rng(len(values)).standard_normal((len(values), len(values))))
    matrix = (axes * values) @ axes.T
    found, vectors = leading_components(matrix, min(4, len(values)))
    assert np.allclose(found, sorted(values, reverse=True)[:4], rtol=0, atol=1e-14 * max(values) * len(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-13 * max(values)


def test_same_as_a_dense_decomposition(spark):
    random = np.random.default_rng(2)
    data = random.standard_normal((500, 20)) @ random.standard_normal((20, 20)) * 0.2 + 3
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(1000 + i, data[0].tolist()) for i in range(300)]
    odd = [(-1, None), (-2, [None] * 20), (-3, [float("inf")] * 20), (-4, []), (-5, [1.0])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd],
                                    "vec_id long, embedding array<double>, component string").repartition(4)
    got = {(r.vec_id, r.component): r for r in whiten(vectors).collect()}
    assert len(got) == len(rows) * 16

    steps = {i: np.floor(64 * np.array(v)).astype(int) + 1_000_000 for i, v in rows}
    fit = np.unique(np.array(list(steps.values())), axis=0)
    sums, n = [sum(column) for column in fit.T.tolist()], len(fit)
    centred = fit - fit.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for component in range(1, 17):
        want = {i: (x - fit.mean(0)) @ axes[:, -component] / np.sqrt(values[-component]) for i, x in steps.items()}
        sign = np.sign(want[0]) * np.sign(got[0, component].whitened)
        assert all(abs(got[i, component].whitened * sign - w) < 1e-6 for i, w in want.items())
        assert got[5, component].explained == pytest.approx(values[-component] / values.sum(), rel=1e-9)
    for i, x in steps.items():
        assert got[i, 1].deviation == sum((n * c - s) ** 2 for c, s in zip(x.tolist(), sums)) and got[i, 1].n == n
    assert got[0, 1].identity_error < 1e-9


def test_deviation_stays_exact_beyond_64_bits():
    centre, x = Centre(3 * 10 ** 9, [10 ** 15 + 7, 2 * 10 ** 15]), np.array([[333_334, 700_000], [-5, 0]])
    want = [sum((centre.n * c - s) ** 2 for c, s in zip(row, (10 ** 15 + 7, 2 * 10 ** 15))) for row in x.tolist()]
    assert [int(d) for d in centre.deviation(x).to_pylist()] == want


def test_tables_without_variance_have_no_components(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten(vectors).collect() == [] and whiten(vectors.limit(0)).collect() == []
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<double>")
    assert [(r.component, abs(r.whitened), r.explained) for r in whiten(line).collect()] == [pytest.approx((1, 1, 1))] * 2
