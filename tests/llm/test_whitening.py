"""Whitening against a direct decomposition, on vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from pregao.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, white string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "clashes") for i, v in enumerate(vectors)], SCHEMA)


def test_matches_a_direct_decomposition(spark):
    draw = np.random.default_rng(1)
    x = np.floor(draw.standard_normal((400, 40)) * np.linspace(3, 1, 40) * 256) / 256
    odd = [None, [], [1.0] * 39 + [None], [float("nan")] * 40, [float("inf")] + [0.0] * 39, [1.0, 2.0]]
    table = _table(spark, [*x, *x[:50], *odd])
    model = whitening.fit(table)
    rows, name = whitening.whitened(table, model)
    assert name == "white_" and rows.columns == ["vec_id", "embedding", "white", "white_"]
    got = {r.vec_id: r[name] for r in rows.collect()}
    assert set(got) == set(range(450))

    whole = (x * 256).astype(int)
    values, directions = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    want = (whole - whole.mean(0)) @ directions[:, :4] / np.sqrt(values[:4])
    found = np.array([got[i].whitened for i in range(400)])
    assert np.abs(found * np.sign((found * want).sum(0)) - want).max() < 1e-9
    assert np.allclose(got[0].explained, values[:4] / values.sum())
    assert got[0].identity_error < 1e-9
    assert got[3].n == 400 and got[3].deviation == sum((400 * a - s) ** 2 for a, s in zip(whole[3].tolist(), whole.sum(0).tolist()))
    assert got[3] == got[403]


def test_directions_without_variance_are_left_out(spark):
    line = _table(spark, [[float(i), 2.0 * i, 5.0] for i in range(30)])
    rows, name = whitening.whitened(line, whitening.fit(line))
    assert {len(r[name].whitened) for r in rows.collect()} == {1}


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_tables_without_variance(spark, vectors):
    table = _table(spark, vectors)
    rows, name = whitening.whitened(table, whitening.fit(table))
    assert [len(r[name].whitened) for r in rows.collect()] == [0] * sum(v is not None for v in vectors)


def test_an_outlying_small_direction_does_not_disturb(spark):
    """Forty nearly equal variances, and one that is zero."""
    x = np.random.default_rng(2).integers(-500, 500, (600, 41))
    x[:, 7] = 3
    model = whitening.fit(_table(spark, x / 256))
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(model.variances, values[:4], rtol=1e-11)
