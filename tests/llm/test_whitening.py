"""Whitening against a plain eigendecomposition of the whole covariance."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelstats.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, steps string, n int"


@pytest.mark.parametrize("dimensions", [1, 2, 7, 40])
def test_updates_equal_a_plain_eigendecomposition(dimensions):
    made = np.random.default_rng(dimensions)
    rows = np.floor(made.normal(size=(900, dimensions)) * np.linspace(300, 3, dimensions)).astype(np.int64)
    rows[:, -1] = 5 if dimensions == 7 else rows[:, -1]  # a direction without variance
    first, second = whitening.Spectrum.empty(dimensions), whitening.Spectrum.empty(dimensions)
    for block in (rows[:1], rows[1:4], rows[4:500]):
        first.add(block)
    second.add(rows[500:])
    first.merge(second)
    scatter = np.atleast_2d(np.cov(rows.T, bias=True)) * len(rows)
    scale = np.abs(scatter).max()
    assert first.count == len(rows) and (first.sums == rows.sum(0)).all()
    assert np.abs(first.vectors * first.values @ first.vectors.T - scatter).max() < 1e-12 * scale
    assert np.abs(first.vectors.T @ first.vectors - np.eye(dimensions)).max() < 1e-12
    assert np.abs(first.values - np.linalg.eigvalsh(scatter)).max() < 1e-12 * scale


def test_whitened_rows(spark):
    made = np.random.default_rng(5)
    vectors = (made.normal(size=(700, 9)) * np.linspace(1, 0.2, 9)).astype(np.float32)
    rows = [(k, v.tolist(), 1, "clash", 2) for k, v in enumerate(vectors)] + [(k, vectors[0].tolist(), 1, None, 2) for k in range(1000, 1300)]
    odd = [None, [None, *[0.5] * 8], [math.nan, *[0.5] * 8], [-math.inf, *[0.5] * 8], [], [1.0]]
    rows += [(None, vectors[1].tolist(), None, None, None), *((2000 + k, v, 0, "", 0) for k, v in enumerate(odd))]
    found = whitening.whitened_rows(spark.createDataFrame(rows, SCHEMA).repartition(20)).collect()
    steps = np.floor(vectors.astype(float) * 256).astype(np.int64)
    assert len(found) == 4 * 1001 and {r.n for r in found} == {700} and found[0].identity_error < 1e-9
    values, directions = np.linalg.eigh(np.cov(steps.T, bias=True))
    for component in range(1, 5):
        own = {r.vec_id: r for r in found if r.component == component and r.vec_id is not None}
        wanted = (steps - steps.mean(0)) @ directions[:, -component] / np.sqrt(values[-component])
        got = np.array([own[k].whitened for k in range(700)])
        assert min(np.abs(got - wanted).max(), np.abs(got + wanted).max()) < 1e-9
        assert own[1200].whitened == own[0].whitened and abs(own[0].explained - values[-component] / values.sum()) < 1e-12
        assert all(own[k].deviation == sum((700 * int(x) - int(s)) ** 2 for x, s in zip(steps[k], steps.sum(0))) for k in range(0, 700, 50))


def test_tables_without_variance_or_vectors(spark):
    same = whitening.whitened_rows(spark.createDataFrame([(k, [1.0, 2.0], 0, "", 0) for k in range(3)], SCHEMA)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in same] == [(1, 0, 0.0, 0.0)] * 6
    none = whitening.whitened_rows(spark.createDataFrame([(1, None, 0, "", 0)], SCHEMA))
    assert none.count() == 0 and none.columns == "vec_id component n deviation whitened explained identity_error".split()
