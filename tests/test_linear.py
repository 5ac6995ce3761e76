"""Proximal gradient training against conditions that only the minimum meets."""

import numpy as np
import pytest

from tessera.operators import linear

SHAPE = "id long, x array<double>, y double, label int"


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: two of eight slots decide the target."""
    rng = np.random.default_rng(5)
    x = rng.normal(0, 0.3, (600, 8))
    y = 3 * x[:, 0] - 2 * x[:, 3] + rng.normal(0, 0.2, 600) + 0.3
    return x, y


@pytest.mark.parametrize("losses", [["squared"], ["logistic", "hinge"]])
def test_no_slot_can_improve_the_minimum(spark, rows, losses):
    x, y = rows
    target = y if losses == ["squared"] else (y > 0).astype(float)
    df = spark.createDataFrame(list(zip(x.tolist(), target.tolist(), strict=True)) + [(None, 1.0), ([1.0] * 8, None)], "x array<double>, y double").coalesce(2)
    for model in linear.fit(df, [linear.LinearModel(loss, penalty, 0.02) for loss in losses for penalty in ("L1", "L2")], iterations=150):
        w = np.array(model.coefficients)
        slope = linear.slope(model.loss, x @ w + model.intercept, target)
        gradient = x.T @ slope / len(x)
        assert abs(slope.mean()) < 2e-3
        if model.penalty == "L2":
            assert np.abs(gradient + 0.02 * w).max() < 2e-3 and (w != 0).all()
        else:
            assert np.abs(gradient[w != 0] + 0.02 * np.sign(w[w != 0])).max() < 2e-3
            assert (np.abs(gradient[w == 0]) < 0.022).all() and 2 <= (w != 0).sum() < 8
