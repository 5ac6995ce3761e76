"""Mergeable sketches kept as tables: Count-Min counters.

A Count-Min sketch of width ``w`` and depth ``d`` is the table
``(scope..., d, b, c)``: for each of ``d`` hash functions, the count of items
hashing to bucket ``b``. Two sketches merge by summing ``c`` per ``(d, b)``,
so per-batch sketches fold into an overall sketch without rereading rows. An
item's estimate is the minimum of its ``d`` counters; it never undercounts, and
overcounts by at most ``e / w`` of the total with probability ``1 - exp(-d)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bucket(item, d, width: int, seed: int):
    return F.pmod(F.xxhash64(F.lit(seed), d, item), F.lit(width)).cast("int")


def count_min_table(rows: DataFrame, scope: list[str], item: str, width: int, depth: int, seed: int,
                    count: Column | None = None) -> DataFrame:
    """Counters ``(scope..., d, b, c)`` of a Count-Min sketch per scope (null items are skipped).

    ``count`` says how often a row's item occurred, once by default.
    """
    spread = rows.where(F.col(item).isNotNull()).select(
        *scope, F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("d"), F.col(item),
        (F.lit(1) if count is None else count).cast("long").alias("_n")
    )
    return spread.groupBy(*scope, "d", _bucket(F.col(item), F.col("d"), width, seed).alias("b")).agg(
        F.sum("_n").alias("c")
    )


def count_min_estimates(keys: DataFrame, sketch: DataFrame, scope: list[str], item: str, width: int, depth: int,
                        seed: int) -> DataFrame:
    """Estimated count of each ``(scope..., item)`` of ``keys`` from the sketch: the minimum counter."""
    probes = keys.select(*scope, F.col(item), F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("d"))
    probes = probes.withColumn("b", _bucket(F.col(item), F.col("d"), width, seed))
    hits = probes.join(sketch, [*scope, "d", "b"], "left")
    return hits.groupBy(*scope, item).agg(F.min(F.coalesce(F.col("c"), F.lit(0))).alias("estimate"))
