"""Windowed counts from a stream, kept as per-batch pane aggregates.

Each micro-batch is reduced to counts per ``(pane, key)`` and written under its
own ``batch_id`` partition (a replayed batch overwrites its partition). The
final windows are folded from the panes: pane counts of all batches are summed,
and a running sum over them gives the counts of each window. Rows that arrive
late simply land in a later batch's panes, so every row counts however late,
and the stream keeps no unbounded aggregation state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.streaming.runner import run_batches, run_distinct_batches, write_batch_partition
from tessera.streaming.windows import MICROS, pane_start, window_ends


def pane_counts(rows: DataFrame, time_col: str, keys: list, length: int, step: int,
                measures: dict[str, Column] | None = None) -> DataFrame:
    """Counts (and optional summed measures) per ``(pane, keys)`` for windows of ``length`` every ``step``."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, expr in (measures or {}).items():
        aggs.append(F.sum(expr).alias(name))
    return rows.groupBy(pane_start(time_col, length, step).alias("pane"), *keys).agg(*aggs)


def run_pane_stream(stream: DataFrame, time_col: str, keys: list, length: int, step: int, sink: str,
                    checkpoint: str, measures: dict[str, Column] | None = None, once: list[str] | None = None,
                    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Run a stream to a sink of per-batch pane counts.

    ``prepare`` turns a batch's records into the rows to count. With ``once``, the columns that name a record,
    re-delivered records are left out before that.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(pane_counts(prepare(batch), time_col, keys, length, step, measures), sink, batch_id)

    if once:
        run_distinct_batches(stream, handle, checkpoint, once, time_col)
    else:
        run_batches(stream, handle, checkpoint)


def fold_windows(panes: DataFrame, keys: list[str], length: int, step: int,
                 sums: list[str] | None = None, end_name: str = "window_end") -> DataFrame:
    """Sum pane counts into windows ``[end - length, end)``; only non-zero windows appear.

    A pane adds its counts from its first window on and takes them off after its last one. A running sum over these changes
    gives the counts of all windows up to the next change, so panes are never copied into each of their windows. Sums run
    within spans of time, so a frequent key is spread over many tasks; panes at a border count in both spans.
    """
    sums = ["n"] + list(sums or [])
    s = step * MICROS
    span = (10 * -(-length // step) + 10_000) * s
    merged = panes.groupBy("pane", *keys).agg(*[F.sum(c).alias(c) for c in sums])
    ends = window_ends("pane", length, step)
    held = merged.select(*keys, *sums, F.unix_micros(F.element_at(ends, 1)).alias("_from"), (F.unix_micros(F.element_at(ends, -1)) + s).alias("_to"))
    first, last = F.floor(F.col("_from") / span).cast("long"), F.floor((F.col("_to") - s) / span).cast("long")
    held = held.withColumn("_span", F.explode(F.sequence(first, last)))
    change = lambda at, sign: F.struct(at.alias("_at"), *[(sign * F.col(c)).alias(c) for c in sums])
    on, off = F.greatest("_from", F.col("_span") * span), F.least("_to", (F.col("_span") + 1) * span)
    changes = held.select(*keys, "_span", F.inline(F.array(change(on, F.lit(1)), change(off, F.lit(-1)))))
    changes = changes.groupBy(*keys, "_span", "_at").agg(*[F.sum(c).alias(c) for c in sums])
    order = Window.partitionBy(*keys, "_span").orderBy("_at")
    levels = changes.select(*keys, "_at", F.lead("_at").over(order).alias("_next"), *[F.sum(c).over(order).cast("long").alias(c) for c in sums])
    until = F.sequence(F.col("_at"), F.col("_next") - s, F.lit(s))
    return levels.where("n > 0").select(F.explode(until).alias("_end"), *keys, *sums).select(
        F.timestamp_micros("_end").alias(end_name), *keys, *sums)


def read_panes(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).drop("batch_id")


def fold_tumbling(panes: DataFrame, keys: list[str], name: str = "batch_start") -> DataFrame:
    """Sum per-batch pane counts of tumbling windows (pane = window) into one row per window and key."""
    return panes.groupBy(F.col("pane").alias(name), *keys).agg(F.sum("n").cast("long").alias("n"))
