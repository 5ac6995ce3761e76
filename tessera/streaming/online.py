"""Online learners fed by a stream: weights or centres carried from step to step.

A step learns from the next hundred rows or so. Steps depend on each other, so they run in order; a micro-batch holds
many of them, and one bounded task learns them all. The state after each step is stored under its micro-batch. A batch
starts from the newest state of an earlier one, so a replayed batch is never learned twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import with_row_index
from tessera.session import work_dir
from tessera.streaming.runner import folder_stream, run_batches, stage_batches

STATE = "step long, w array<double>"


def _latest(spark: SparkSession, state_path: str, before: int) -> tuple[int, list[float]]:
    """The newest step stored before a micro-batch, with its state."""
    state = spark.read.parquet(state_path).where(F.col("batch_id") < before)
    last = state.agg(F.max_by(F.struct("step", "w"), F.struct("batch_id", "step"))).first()[0]
    return last["step"], list(last["w"])


def init_state(spark: SparkSession, state_path: str, values: list[float]) -> None:
    """Store the state before the first step."""
    spark.createDataFrame([(-1, values)], STATE).write.parquet(f"{state_path}/batch_id=-1")


def final_state(spark: SparkSession, state_path: str) -> list[float]:
    """The state after the newest step."""
    return _latest(spark, state_path, 1 << 62)[1]


def gradient_step(loss: str, rate: float = 1.0, iterations: int = 50) -> Callable:
    """Gradient descent on one step's rows from the weights before it (mean gradients, ``squared`` or ``logistic`` loss)."""

    def learn(w: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        for _ in range(iterations):
            margin = x @ w
            with np.errstate(over="ignore"):
                found = margin if loss == "squared" else 1.0 / (1.0 + np.exp(-margin))
            w = w - rate * (x.T @ (found - y)) / len(x)
        return w

    return learn


def centre_step(k: int, width: int) -> Callable:
    """Move ``k`` centres to the weighted mean of old centres and newly assigned points; see :func:`centres_of`."""

    def learn(w: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        state = w.reshape(k, width + 1).copy()
        apart = ((x[:, None, :] - state[None, :, :width]) ** 2).sum(axis=2)
        nearest = np.where(np.isnan(apart), np.inf, apart).argmin(axis=1)
        for j in np.unique(nearest):
            points = x[nearest == j]
            total = state[j, width] + len(points)
            state[j, :width] = (state[j, width] * state[j, :width] + points.sum(axis=0)) / total
            state[j, width] = total
        return state.ravel()

    return learn


def centres_of(values: list[float], width: int) -> list[list[float]]:
    """Centres held in a state of :func:`centre_step`, which keeps each centre's weight behind its slots."""
    return [values[i:i + width] for i in range(0, len(values), width + 1)]


def learn_batch(batch: DataFrame, batch_id: int, state_path: str, learn: Callable) -> None:
    """Go on from the stored state through the batch's steps, in order, and store the state after each of them."""
    _, start = _latest(batch.sparkSession, state_path, batch_id)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(parts)
        if not sum(p.num_rows for p in parts):
            return
        rows = pa.Table.from_batches(parts).combine_chunks()
        steps, y = rows["_step"].to_numpy(), rows["y"].to_numpy()
        x = rows["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(y), -1)
        w, states = np.array(start), []
        numbers, firsts = np.unique(steps, return_index=True)
        for a, b in zip(firsts, [*firsts[1:], len(y)]):
            w = learn(w, x[a:b], y[a:b])
            states.append(w.tolist())
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(states, pa.list_(pa.float64()))], ["step", "w"])

    ordered = batch.select("_row", "_step", "x", "y").repartition(1).sortWithinPartitions("_row")
    ordered.mapInArrow(run, STATE).write.mode("overwrite").parquet(f"{state_path}/batch_id={batch_id}")


def learn_online(rows: DataFrame, order: str, initial: Callable[[DataFrame], list[float]], learn: Callable, name: str,
                 step_rows: int = 100, batch_rows: int = 50_000) -> list[float]:
    """Learn from ``rows`` (``x``, ``y``) as a stream in ``order``, ``step_rows`` at a time; returns the final state.

    ``initial`` gives the first state from the rows of the first step. A micro-batch has whole steps of about ``batch_rows``.
    """
    spark, base = rows.sparkSession, work_dir(rows.sparkSession, name)
    steps = with_row_index(rows.select(order, "x", "y"), [F.col(order)], name="_row").withColumn("_step", F.floor(F.col("_row") / step_rows))
    steps = steps.withColumn("_batch", F.floor(F.col("_step") / max(1, batch_rows // step_rows)))
    steps.repartition("_batch").write.partitionBy("_batch").parquet(f"{base}/rows")
    steps = spark.read.parquet(f"{base}/rows")
    stage_batches(steps, f"{base}/stage", "_batch", ["_row"])
    init_state(spark, f"{base}/state", initial(steps.where("_batch = 0 AND _step = 0")))
    run_batches(folder_stream(spark, f"{base}/stage", steps.drop("_batch").schema),
                lambda batch, batch_id: learn_batch(batch, batch_id, f"{base}/state", learn), f"{base}/checkpoint")
    return final_state(spark, f"{base}/state")
