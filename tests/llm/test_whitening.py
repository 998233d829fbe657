"""Whitening against plain arithmetic on small tables of made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from layerwise.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, x string"


def test_cross_products_are_exact():
    rng = np.random.default_rng(4)
    for low, high, rows in ((-300, 300, 130), (-2**62, 2**62, 3), (5, 6, 1)):
        numbers = rng.integers(low, high, (rows, 5))
        whole = np.column_stack([np.ones(rows, int), numbers]).astype(object)
        assert (whitening.scatter(numbers) == whole.T @ whole).all()


def test_whitened_vectors_equal_plain_arithmetic(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 6)) * [1, 2, 3, 4, 5, 6] + 10
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += rows[:3] + [(900 + i, vectors[0].tolist(), None) for i in range(200)]
    odd = [(2, None, "x"), (3, [float("nan")] * 6, "x"), (4, [None] * 6, "x"),
           (5, [float("-inf")] * 6, "x")]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    got = whitening.whiten(table).collect()
    assert len(got) == 4 * len(rows)

    x = np.floor(256 * np.array([v for _, v, _ in rows])).astype(int)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    covariance = np.cov(fitted.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    by_id = {i: row for (i, _, _), row in zip(rows, x)}
    for component in (1, 2, 3, 4):
        some = [r for r in got if r.component == component]
        expected = np.array([(by_id[r.vec_id] - sums / n) @ axes[:, -component] for r in some])
        expected /= np.sqrt(values[-component])
        found = np.array([r.whitened for r in some])
        assert np.allclose(found, expected * np.sign(expected[0] * found[0]), atol=1e-9)
        assert some[0].explained == pytest.approx(values[-component] / values.sum())
    for r in got:
        assert r.n == n and r.identity_error < 1e-9
        assert r.deviation == int(((n * by_id[r.vec_id] - sums) ** 2).sum())


def test_vectors_without_variance(spark):
    none = whitening.whiten(spark.createDataFrame([], SCHEMA))
    assert none.count() == 0 and none.columns[:2] == ["vec_id", "component"]
    one = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (None, [1.0, 2.0], "")], SCHEMA))
    assert sorted((r.component, r.n, r.deviation, r.whitened) for r in one.collect()) == [
        (1, 1, 0, None), (1, 1, 0, None), (2, 1, 0, None), (2, 1, 0, None)]
    # The last two are too far apart for 64 bits; the second is as long as the first with its zero.
    wide = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [1.0], ""), (3, [1e15, 0.0], "")], SCHEMA)
    assert {r.deviation for r in whitening.whiten(wide).collect()} == {None}
