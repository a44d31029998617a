"""Whitening against a dense eigendecomposition of the same vectors."""

import math

import numpy as np
import pytest

from touchline.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_bidiagonalisation_finds_the_largest_singular_values():
    rng = np.random.default_rng(4)
    cases = [rng.standard_normal((200, 40)) * np.logspace(0, -5, 40), np.repeat(np.eye(5), 3, axis=0),
             np.eye(30)[:, :20], np.outer(rng.standard_normal(30), rng.standard_normal(6))]
    for x in cases:  # falling, repeated and absent variance
        x = x - x.mean(axis=0)
        values, vectors = whitening.bidiagonalise(lambda w: x.T @ (x @ w), x.shape[1], 16, (x ** 2).sum())
        dense = np.linalg.svd(x, compute_uv=False)
        dense = dense[dense ** 2 > whitening.FLAT * (x ** 2).sum()][:16]
        assert np.allclose(values, dense, rtol=1e-12)
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)
        assert np.allclose(x.T @ (x @ vectors.T), vectors.T * values ** 2, atol=1e-12 * values[0] ** 2)


def test_whitened_rows_equal_the_dense_result(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((90, 20)) * np.linspace(3, 0.2, 20)).astype(np.float32).tolist()
    bad = [None, [], [None] * 20, [math.nan] + [0.0] * 19, [0.0] * 19 + [math.inf], [1.0] * 3]
    rows = list(enumerate(vectors + vectors[:30] + bad))
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    found = whitening.whitened_embeddings(table).collect()

    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors + vectors[:30]], np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    variances, components = np.linalg.eigh(centred.T @ centred / n)
    variances, components = variances[::-1], components[:, ::-1]
    dense = (n * x - sums) / n @ components / np.sqrt(variances)
    made = np.zeros((120, 16))
    for row in found:
        made[row.vec_id, row.component - 1] = row.whitened
        assert row.n == n and row.deviation == ((n * x[row.vec_id] - sums) ** 2).sum()
        assert row.explained == pytest.approx(variances[row.component - 1] / variances.sum())
        assert row.identity_error < 1e-10
    assert len(found) == 120 * 16
    made *= np.sign((made * dense[:, :16]).sum(axis=0))  # a component has either sign
    assert np.allclose(made, dense[:, :16], atol=1e-8)


def test_tables_without_variance_have_no_components(spark):
    for rows in ([], [(1, None, 0)], [(1, [0.5, 2.0], 0), (2, [0.5, 2.0], 0)]):
        assert whitening.whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_a_flat_dimension_leaves_fewer_components(spark):
    rows = [(i, [float(i % 3), 7.0, float(i % 5)], 0) for i in range(30)]
    found = whitening.whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component for r in found} == {1, 2} and len(found) == 60
