"""Whitened embeddings against the covariance worked out in one place."""

import numpy as np
import pytest

from barwise.llm.spectral_whitening import largest_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, component int, x string"


@pytest.mark.parametrize("size", [1, 2, 5, 40])
@pytest.mark.parametrize("kind", ["plain", "equal", "one", "clusters"])
def test_eigenpairs(size, kind):
    draw = np.random.default_rng(size)
    a = draw.standard_normal((3 * size, size)) * draw.random(size) ** 2
    v = {"plain": a.T @ a, "equal": np.eye(size), "one": np.outer(a[0], a[0]),
         "clusters": np.diag(1.0 - np.arange(size) // 3 * 1e-4)}[kind]
    values, vectors = largest_eigenpairs(v, 4)
    want = np.linalg.eigvalsh(v)[::-1]
    want = want[want > 1e-11 * want.sum()][:4]
    assert np.allclose(values, want, rtol=1e-12, atol=0)
    assert np.allclose(v @ vectors, vectors * values, rtol=0, atol=1e-13 * want[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-13)


def test_whitening_equals_the_model(spark):
    draw = np.random.default_rng(4)
    # Far from the origin, with one constant dimension, copies and near copies on one grid point.
    x = draw.standard_normal((300, 7)) * [3, 2, 1, 0.5, 0.2, 0.1, 0] + 900
    x[40:80] = x[0]
    x[80:90] = x[1] + 1e-5
    rows = {i: v.astype(np.float32) for i, v in enumerate(x)}
    odd = [(400, None), (401, []), (402, [1.0, None] + [0.0] * 5), (403, [float("nan")] * 7), (404, [float("inf")] * 7), (405, [1.0, 2.0])]
    table = [(i, v.tolist(), 9, "x") for i, v in rows.items()] + [(i, v, None, None) for i, v in odd] + [(5, rows[5].tolist(), 9, "x")]
    got = whiten(spark.createDataFrame(table, SCHEMA).repartition(5)).collect()

    grid = {i: [int(np.floor(256 * float(c))) for c in v] for i, v in rows.items()}
    fit = np.array(sorted(set(map(tuple, grid.values()))))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * 301 and {r.n for r in got} == {n}
    signs = {}
    for r in got:
        e, u = values[-r.component], vectors[:, -r.component]
        want = (np.array(grid[r.vec_id]) - sums / n) @ u / np.sqrt(e)
        sign = signs.setdefault(r.component, np.sign(want * r.whitened))
        assert np.isclose(r.whitened, sign * want, rtol=1e-9, atol=1e-9)
        assert r.deviation == sum((n * int(c) - int(s)) ** 2 for c, s in zip(grid[r.vec_id], sums))
        assert np.isclose(r.explained, e / values.sum(), rtol=1e-9)
        assert r.identity_error < 1e-9


def test_nothing_to_whiten(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, "")], SCHEMA)).collect() == []
