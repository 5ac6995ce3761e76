"""Distributed random tables for simulations and load tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def normal_table(spark: SparkSession, rows: int, width: int = 1, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``rows`` rows of standard-normal values, a scalar ``x`` or an ``array<double>`` of ``width``.

    Values are drawn on the executors, repeatably for a seed and partition count.
    """
    base = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    if width == 1:
        return base.select("id", F.randn(seed).alias("x"))
    return base.select("id", F.array(*[F.randn(seed + i) for i in range(width)]).alias("x"))
