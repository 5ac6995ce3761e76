"""Linear classifiers and regressors with an L1 or L2 penalty, trained by accelerated proximal gradient steps.

A step follows the gradient of the mean loss and then applies the penalty in closed form: L2 shrinks a
weight, L1 moves it towards zero and leaves it there once it arrives, which is what makes weights sparse.
Several models are trained in the same passes, so each pass over the rows serves all of them. A pass sends
one gradient per model and task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Width of the margin below 1 in which the hinge is rounded off, so that it has a gradient everywhere.
HINGE_ROUNDING = 0.1


@dataclass(frozen=True)
class LinearModel:
    """What to minimise: mean ``loss`` plus ``weight`` times the penalty, and the weights found.

    ``loss`` is 'logistic' or 'hinge' for labels 0 and 1, or 'squared' for any target. ``penalty`` is 'L1' (sum of absolute
    weights) or 'L2' (half the sum of squares). The intercept is not penalised.
    """

    loss: str
    penalty: str
    weight: float = 0.01
    coefficients: tuple[float, ...] = ()
    intercept: float = 0.0

    def margin(self, x: str = "x") -> Column:
        """Raw score of a feature list; class 1 is above 0."""
        weights = F.array(*[F.lit(c) for c in self.coefficients])
        return F.aggregate(F.zip_with(x, weights, lambda a, b: a * b), F.lit(float(self.intercept)), lambda total, v: total + v)


def slope(loss: str, score: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Derivative of the loss by the score."""
    if loss == "squared":
        return score - y
    sign = 2 * y - 1
    if loss == "logistic":
        return -sign / (1 + np.exp(np.clip(sign * score, -700, 700)))
    return -sign * np.clip((1 - sign * score) / HINGE_ROUNDING, 0, 1)


# Largest second derivative of each loss by the score.
CURVATURE = {"squared": 1.0, "logistic": 0.25, "hinge": 1 / HINGE_ROUNDING}


def summed(rows: DataFrame, of_batch, size: int) -> np.ndarray:
    """Sum over all batches of the ``size`` numbers that ``of_batch(x, y)`` gives; ``x`` has a column of ones at the end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                total += of_batch(np.hstack([x, np.ones((len(x), 1))]), batch.column("y").to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays([pa.array([total])], names=["v"])

    # A few hundred bytes from each task, in one stage, since every pass waits for it.
    return np.sum([row["v"] for row in rows.mapInArrow(run, "v array<double>").collect()], axis=0)


def fit(rows: DataFrame, models: list[LinearModel], iterations: int = 100, tolerance: float = 1e-5) -> list[LinearModel]:
    """Train ``models`` on ``x`` (lists of doubles of one length) and ``y``; rows with a null in either are left out.

    Ends after ``iterations`` passes, or when no weight moves by more than ``tolerance``. Raises ``ValueError`` without rows.
    """
    rows = rows.select(F.col("x").cast("array<double>").alias("x"), F.col("y").cast("double").alias("y"))
    rows = rows.where("x IS NOT NULL AND y IS NOT NULL AND NOT exists(x, v -> v IS NULL)").persist()
    try:
        first = rows.select(F.size("x")).first()
        if first is None:
            raise ValueError("no rows to train on")
        width = first[0] + 1
        gram = summed(rows, lambda x, y: (x.T @ x).ravel(), width * width).reshape(width, width)
        n = gram[-1, -1]
        # Row sums bound the curvature in every direction, one step length per slot.
        bound = np.maximum(np.abs(gram).sum(axis=1) / n, 1e-12)
        step = 1 / np.outer([CURVATURE[m.loss] for m in models], bound)
        penalty = np.array([[m.weight] * (width - 1) + [0.0] for m in models])
        sparse = np.array([m.penalty == "L1" for m in models])[:, None]
        weights = ahead = np.zeros((len(models), width))
        momentum = np.ones((len(models), 1))
        for _ in range(iterations):

            def gradients(x: np.ndarray, y: np.ndarray, at: np.ndarray = ahead) -> np.ndarray:
                scores = x @ at.T
                return np.concatenate([slope(m.loss, scores[:, i], y) @ x for i, m in enumerate(models)])

            moved = ahead - step * summed(rows, gradients, weights.size).reshape(weights.shape) / n
            new = np.where(sparse, np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0), moved / (1 + step * penalty))
            # A model that has overshot starts again without momentum.
            momentum = np.where(((ahead - new) * (new - weights) / step).sum(axis=1, keepdims=True) > 0, 1.0, momentum)
            following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
            ahead = new + (momentum - 1) / following * (new - weights)
            done = np.abs(new - weights).max() <= tolerance
            weights, momentum = new, following
            if done:
                break
    finally:
        rows.unpersist()
    return [LinearModel(m.loss, m.penalty, m.weight, tuple(w[:-1].tolist()), float(w[-1])) for m, w in zip(models, weights, strict=True)]


def compare_classifiers(train: DataFrame, test: DataFrame, areas, weight: float = 0.01, iterations: int = 100) -> DataFrame:
    """Train logistic and hinge-loss classifiers with each penalty and report held-out curve areas.

    ``train`` and ``test`` have ``x`` and ``label`` (0 or 1). ``areas(scored)`` turns ``score, label`` rows into ``pr_area, roc_area``.
    One row per (algorithm, penalty), with ``nonzero``, the slots whose weight exceeds a millionth.
    """
    names = {"LR": "logistic", "SVM": "hinge"}
    wanted = [(a, p) for a in names for p in ("L1", "L2")]
    models = fit(train.select("x", F.col("label").alias("y")), [LinearModel(names[a], p, weight) for a, p in wanted], iterations)
    out = None
    for (algorithm, penalty), model in zip(wanted, models, strict=True):
        nonzero = sum(abs(c) > 1e-6 for c in model.coefficients)
        row = areas(test.select(model.margin().alias("score"), "label")).select(
            F.lit(algorithm).alias("algorithm"), F.lit(penalty).alias("penalty"), F.lit(nonzero).alias("nonzero"), "pr_area", "roc_area")
        out = row if out is None else out.unionByName(row)
    return out
