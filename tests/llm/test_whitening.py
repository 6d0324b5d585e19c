"""Whitening against a covariance that numpy builds and solves at once."""

from __future__ import annotations

import numpy as np
import pytest

from lendspark.llm.whitening import fit_whitening, leading_eigenpairs, whitened

SCHEMA = "vec_id long, embedding array<float>, n string, x int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "n", 7) for i, v in enumerate(vectors)], SCHEMA)


def test_equals_the_dense_solution(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 9)) * np.arange(1, 10) / 10).astype(np.float32).tolist()
    odd = [None, [], vectors[0][:8] + [None], vectors[0][:8] + [float("nan")], vectors[0][:8] + [float("-inf")], vectors[0][:4]]
    rows = vectors + odd + [vectors[5]] * 200
    df = table(spark, rows)
    got = whitened(df, fit_whitening(df)).toPandas().sort_values(["vec_id", "component"])

    x = np.floor(256 * np.array(vectors, dtype=np.float64))
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / len(distinct))
    values, components = values[::-1][:4], components[:, ::-1][:, :4]
    ids = [*range(300), *range(306, 506)]
    every = np.vstack([x, np.repeat(x[5:6], 200, axis=0)])
    want = (every - distinct.mean(axis=0)) @ components / np.sqrt(values)
    assert got.vec_id.tolist() == np.repeat(ids, 4).tolist() and got.component.tolist() == [1, 2, 3, 4] * len(ids)
    found = got.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(found * np.sign(found[0] * want[0]), want, atol=1e-9)
    assert np.allclose(got.explained.to_numpy()[:4], values / np.trace(centred.T @ centred / len(distinct)), rtol=1e-12)
    exact = ((len(distinct) * every - distinct.sum(axis=0)) ** 2).sum(axis=1).astype(int)
    assert got.deviation.tolist() == np.repeat(exact, 4).tolist()
    assert set(got.n) == {len(distinct)} and got.identity_error.max() < 1e-10


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_without_variance_nothing_is_returned(spark, vectors):
    df = table(spark, vectors)
    result = whitened(df, fit_whitening(df))
    assert result.collect() == [] and result.columns[:2] == ["vec_id", "component"]


def test_flat_tables_have_fewer_components(spark):
    df = table(spark, [[float(i), 2.0 * i, 1e6] for i in range(20)])
    got = whitened(df, fit_whitening(df)).toPandas()
    assert set(got.component) == {1} and np.isclose(got.whitened.var(ddof=0), 1) and np.allclose(got.explained, 1)


def test_close_eigenvalues_are_found_in_a_large_space():
    rng = np.random.default_rng(0)
    turn, _ = np.linalg.qr(rng.standard_normal((300, 300)))
    values = np.append(np.linspace(1, 2, 298), [2.5, 2.5])
    matrix = (turn * values) @ turn.T
    found, vectors = leading_eigenpairs(lambda block: matrix @ block, 300, 5)
    assert np.allclose(found, np.sort(values)[::-1][:5], rtol=1e-13)
    assert np.linalg.norm(matrix @ vectors - vectors * found) < 1e-11
