"""Whitened vectors against a dense eigendecomposition, over small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest

from cyclewatch.llm.jacobi_davidson import largest_eigenpairs
from cyclewatch.llm.whitening import fit_whitening, identity_error, whiten

SCHEMA = "id bigint, vector array<double>, whitened string"


def _symmetric(values: np.ndarray, seed: int = 1) -> np.ndarray:
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0]
    return turn * values @ turn.T


@pytest.mark.parametrize("values", [
    np.linspace(5, 1, 40), np.r_[np.ones(6) * 3, np.linspace(2.99, 0, 60)], np.ones(20), np.zeros(5),
    np.r_[1.0, np.zeros(30)], np.array([2.0]), 1e8 * 0.99 ** np.arange(150)])
def test_largest_eigenpairs_of_known_matrices(values):
    matrix = _symmetric(values)
    found, vectors = largest_eigenpairs(lambda x: matrix @ x, len(values), 8)
    largest = np.sort(values)[::-1][:8]
    scale = max(largest[0], 1e-300)
    assert np.abs(found - largest).max() <= 1e-13 * scale
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() <= 1e-12 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12


def test_whitened_vectors_equal_a_dense_solution(spark):
    random = np.random.default_rng(3)
    x = np.round(random.normal(size=(300, 12)) * np.arange(12, 0, -1) * 50) + 1e6
    x[100:200] = x[100]  # a large group of equal vectors
    bad = [(900, None, "x"), (901, [], "x"), (902, [float("nan")] * 12, "x"), (903, [None, *[1.0] * 11], "x"),
           (904, [float("inf")] * 12, "x")]
    rows = spark.createDataFrame([*((i, row.tolist(), "x") for i, row in enumerate(x)), *bad], SCHEMA).repartition(5)
    fitted = fit_whitening(rows, components=4)
    out = whiten(rows, fitted)
    assert out.columns == ["id", "vector", "whitened"]
    got = {row.id: row.whitened for row in out.collect()}
    assert all(got[i] is None for i in range(900, 905))
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    found = np.array([got[i] for i in range(len(x))])
    assert np.abs(found * np.sign((found * want).sum(axis=0)) - want).max() < 1e-9
    fit = fitted[12]
    assert fit.count == 300 and fit.sums.tolist() == x.sum(axis=0).tolist()
    assert fit.total_variance == pytest.approx(values.sum(), rel=1e-12)
    assert identity_error(out, 4) < 1e-10


def test_each_length_is_whitened_by_itself(spark):
    rows = spark.createDataFrame([(i, [float(i % 5), float(i % 3), 7.0][:2 + i % 2], None) for i in range(60)], SCHEMA)
    fitted = fit_whitening(rows)
    assert {n: len(x.variances) for n, x in fitted.items()} == {2: 2, 3: 2}  # a constant has no variance
    assert all(len(row.whitened) == 2 for row in whiten(rows, fitted).collect())


def test_tables_without_variance_have_no_components(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fit_whitening(empty) == {} and whiten(empty, {}).count() == 0
    equal = spark.createDataFrame([(i, [0.1, 100000.3], None) for i in range(9)], SCHEMA)
    assert [row.whitened for row in whiten(equal, fit_whitening(equal)).collect()] == [[]] * 9
