"""Whitening against numpy in double precision, and eigenvectors of matrices that are hard to solve."""

import numpy as np
import pytest

from fadewatch.llm.whitening import eigenvectors, fit_whitening, moments, whiten, whole_vectors

SCHEMA = "id long, v array<float>, whitened string"


def test_whitened_vectors_equal_those_of_numpy(spark):
    numbers = np.random.default_rng(3)
    vectors = (numbers.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0] + 1000).astype(np.float32)  # the last entry never changes
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += rows[:5]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [nan] * 6, [inf] * 6, [1e30] * 6, [1.0] * 5]
    table = spark.createDataFrame(rows + [(1000 + i, v, None) for i, v in enumerate(odd)], SCHEMA).repartition(5)
    whole = whole_vectors(table, "v")
    model = fit_whitening(whole, "v", 4)
    done = whiten(whole, "v", model)
    got = {r.id: r.whitened for r in done.collect()}
    assert done.columns == ["id", "v", "whitened"] and done.count() == 305 and set(got) == set(range(300))

    x = np.array([r[1] for r in rows], float)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(0)) @ axes / np.sqrt(np.maximum(values, 1e-30)))[:, ::-1][:300, :4]
    found = np.array([got[i] for i in range(300)])
    assert np.allclose(found, expected * np.sign((found * expected).sum(0)), atol=1e-9)
    assert np.allclose(model.explained, (values / values.sum())[::-1][:4])
    assert np.allclose(moments(done, "whitened").covariance.astype(float), np.eye(4), atol=1e-12)
    assert len(fit_whitening(whole, "v", 9).variances) == 5  # none for the entry without spread


@pytest.mark.parametrize("count", [0, 1, 4])
def test_equal_or_missing_rows_have_no_component(spark, count):
    table = spark.createDataFrame([(i, [1.0, 2.0], "x") for i in range(count)], SCHEMA)
    whole = whole_vectors(table, "v")
    assert [r.whitened for r in whiten(whole, "v", fit_whitening(whole, "v", 8)).collect()] == [[]] * count


@pytest.mark.parametrize("values", [np.linspace(1, 5, 30), np.append([5, 5 + 1e-9, 5 + 2e-9], np.linspace(1, 2, 27)), np.ones(30),
                                    np.append(1, np.zeros(29)), np.append(1e12, np.linspace(1, 2, 29))])
def test_eigenvectors_are_exact_in_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(30, 30)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix.astype(np.longdouble))
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-15
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11 * np.abs(matrix).max()
    assert np.allclose(found.astype(float), np.sort(values)[::-1], atol=1e-15 * max(values) * 30)
