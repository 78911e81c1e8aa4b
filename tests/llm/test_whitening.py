"""Whitening against a dense decomposition."""

import math

import numpy as np
import pytest

from reelflow.llm import whitening

_RNG = np.random.default_rng(1)
_TURN = np.linalg.qr(_RNG.normal(size=(6, 6)))[0]


@pytest.mark.parametrize("matrix", [
    _RNG.normal(size=(40, 40)),
    _RNG.normal(size=(40, 40)) * 10.0 ** -np.arange(40),
    _RNG.normal(size=(30, 4)) @ _RNG.normal(size=(4, 30)),
    _TURN * np.array([5.0, 5, 5, 3, 3, 1]) @ _TURN.T,
    np.diag([1.0, 4, 2, 4]), np.eye(5), np.zeros((3, 3)), np.array([[3.0]]),
])
def test_principal_directions(matrix):
    squares, directions, total = whitening.principal_directions(matrix, 16)
    exact = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert np.allclose(squares, exact[: len(squares)], rtol=1e-10, atol=0) and total == pytest.approx(exact.sum())
    assert len(squares) == min(16, (exact > 1e-24 * exact[0]).sum())
    assert np.allclose(directions.T @ directions, np.eye(len(squares)), atol=1e-11)
    assert np.allclose(matrix.T @ (matrix @ directions), directions * squares, atol=1e-12 * exact[0])


def _vectors(spark, rows, width=8):
    base = _RNG.normal(size=(rows, width)) * np.arange(1, width + 1)
    made = [(i, row.tolist(), "x") for i, row in enumerate(base)]
    odd = [(0, made[0][1], "copy"), (None, made[1][1], None), (90, None, None), (91, [None] * width, None), (92, [math.nan] * width, None),
           (93, [math.inf] * width, None), (94, [1.0], None), (95, [], None), (96, [1e30] * width, None)]
    return spark.createDataFrame(made + odd, "vec_id long, embedding array<float>, n string")


def test_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    frame = _vectors(spark, 60).repartition(7)
    got = whitening.whiten(whitening.on_grid(frame), components=3).toPandas()
    kept = [r for r in frame.collect() if r.vec_id is None or r.vec_id < 90]
    x = np.floor(np.array([r.embedding for r in kept]) * 64).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov((fitted - sums / n).T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert len(got) == 3 * len(kept) and set(got.n) == {60} and got.identity_error.max() < 1e-9
    for row, entry in zip(kept, x, strict=True):
        mine = got[got.vec_id.isna() if row.vec_id is None else got.vec_id == row.vec_id].sort_values("component")[: 3 * 2]
        assert set(mine.deviation) == {((n * entry - sums) ** 2).sum()}
        want = np.abs((entry - sums / n) @ directions[:, :3] / np.sqrt(values[:3]))
        assert np.allclose(np.abs(mine.whitened.to_numpy().reshape(3, -1)), want[:, None], atol=1e-9)
        assert np.allclose(mine.explained.to_numpy().reshape(3, -1), (values[:3] / values.sum())[:, None])


def test_nothing_to_whiten(spark):
    frame = _vectors(spark, 3)
    for rows in (frame.limit(0), frame.where("vec_id = 0"), frame.where("vec_id >= 90 and vec_id < 94")):
        assert whitening.whiten(whitening.on_grid(rows)).count() == 0


def test_deviations_beyond_64_bits_are_null():
    centre = whitening.Centre(2**20, [0, 0])
    assert centre.deviations(np.array([[1, 2], [2**20, 0]])) == [5 * 2**40, None]
