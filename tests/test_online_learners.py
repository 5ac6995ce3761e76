"""Online learners: many steps share a micro-batch, and a replayed batch learns the same."""

import numpy as np
import pytest

from tessera.session import work_dir
from tessera.streaming import online
from tessera.streaming.state import subfolders

RNG = np.random.default_rng(5)
X = RNG.normal(0, 0.3, (950, 3))
Y = X @ [3.0, -2.0, 0.5]


def learned(spark, monkeypatch, learn, start, y):
    base = work_dir(spark, "online")
    monkeypatch.setattr(online, "work_dir", lambda *_: base)
    rows = spark.createDataFrame([(i, x.tolist(), float(v)) for i, (x, v) in enumerate(zip(X, y))], "id long, x array<double>, y double")
    found = online.learn_online(rows.repartition(4), "id", lambda first: start, learn, "test", 100, 400)
    # 10 steps in 3 micro-batches, beside the state before the first.
    assert len(subfolders(spark, f"{base}/state")) == 4 and spark.read.parquet(f"{base}/state").count() == 11
    # The second batch runs again: its states stay as they were.
    batch = spark.read.parquet(f"{base}/stage").where("_row >= 400 AND _row < 800")
    before = spark.read.parquet(f"{base}/state").where("batch_id = 1").orderBy("step").collect()
    online.learn_batch(batch, 1, f"{base}/state", learn)
    assert spark.read.parquet(f"{base}/state").where("batch_id = 1").orderBy("step").collect() == before
    return np.array(found)


def in_order(learn, w, y):
    for a in range(0, len(X), 100):
        w = learn(w, X[a:a + 100], y[a:a + 100])
    return w


@pytest.mark.parametrize("loss", ["squared", "logistic"])
def test_weights_go_on_from_step_to_step(spark, monkeypatch, loss):
    y = Y if loss == "squared" else (Y > 0).astype(float)
    learn = online.gradient_step(loss)
    found = learned(spark, monkeypatch, learn, [0.0] * 3, y)
    assert np.allclose(found, in_order(learn, np.zeros(3), y), rtol=1e-9)
    assert (((1 / (1 + np.exp(-X @ found)) > 0.5) == y).mean() > 0.95) if loss == "logistic" else np.abs(X @ found - y).mean() < 0.1


def test_centres_go_on_from_step_to_step(spark, monkeypatch):
    start = [v for x in X[:4] for v in [*x.tolist(), 0.0]]
    learn = online.centre_step(4, 3)
    found = learned(spark, monkeypatch, learn, start, Y)
    assert np.allclose(found, in_order(learn, np.array(start), Y), rtol=1e-9)
    assert found.reshape(4, 4)[:, 3].sum() == len(X)
