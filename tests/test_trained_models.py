"""Model and metric operators on small planted rows, against numpy or what the planted signal must give."""

import math

import numpy as np
import pytest
from tessera.operators import models as M


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(0, 0.4, (800, 8))
    y = 3 * x[:, 0] - 2 * x[:, 1] + rng.normal(0, 0.1, 800)
    df = spark.createDataFrame([(i, a, float(b), float(b > 0)) for i, (a, b) in enumerate(zip(x.tolist(), y, strict=True))], "vec_id long, x array<double>, y double, label double")
    return x, y, df.persist()


def test_classifiers_find_the_signal(rows):
    held_out = {i for i in range(800) if i % 5 == 0}
    for scored in (M.logistic_elastic_net(rows[2], reg=0.05)[0], M.linear_svm(rows[2]), *(M.classify(rows[2], kind) for kind in ("tree", "forest", "gbt"))):
        found = scored.collect()
        assert {r.vec_id for r in found} == held_out and np.mean([r.label == r.prediction for r in found]) > 0.85


def test_regressors_find_the_signal(rows):
    x, y, df = rows
    for kind in ("tree", "forest", "gbt"):
        found = M.regress(df, kind).collect()
        assert np.mean([(y[r.vec_id] - r.prediction) ** 2 for r in found]) < 0.4 * y.var()
    fitted, _ = M.linear_regression(df, reg=0.01)
    assert all(abs(r.residual - (r.y - r.prediction)) < 1e-12 and abs(r.residual) < 0.6 for r in fitted.collect())
    steps = sorted((r.x, r.prediction) for r in M.isotonic(df).collect())
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(steps, steps[1:], strict=False))
    grid = M.train_validation(df).collect()
    assert len(grid) == 12 and [r.rmse for r in grid if r.chosen] == [min(r.rmse for r in grid)]


def test_plain_gradient_steps(rows):
    x, y, df = rows
    sign, w = np.where(y > 0, 1.0, -1.0), np.zeros(8)
    for _ in range(5):
        w -= ((1 / (1 + np.exp(-sign * (x @ w))) - 1) * sign) @ x
    assert np.allclose(M.plain_logistic(df), w)
    w, rounds = np.zeros(8), 0
    for t in range(1, 101):
        step, rounds = 1 / math.sqrt(t), t
        new = w * (1 - step * 0.01) - step * x.T @ (x @ w - y) / len(x)
        moved, w = np.linalg.norm(new - w), new
        if moved < 0.001 * max(1, np.linalg.norm(new)):
            break
    found = M.gradient_descent_linear(df)
    assert np.allclose(found[0], w) and found[1] == rounds
