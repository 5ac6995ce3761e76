"""Relational building blocks: ordering, indexing, joins with defaults, set operations, upserts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_row_index(df: DataFrame, order: list[Column], name: str = "idx", partitions: int | None = None) -> DataFrame:
    """Attach contiguous 0-based positions in a total ``order`` without a single-task window.

    Rows are range-partitioned and sorted, each partition numbers its rows
    locally, and a prefix sum over the per-partition counts (one row per
    partition, a proven small table) gives each partition's offset.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    ranged = ranged.persist()
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, subset=["_off"])
    return (
        # One offset row per partition: bounded by the partition count, not the data.
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
        .drop("_pid", "_local", "_off")
    )


def top_n(df: DataFrame, order: list[Column], n: int, pos: str = "pos") -> DataFrame:
    """The first ``n`` rows of a total order, numbered from 1.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: each task keeps its own
    top n and only those meet in the final merge.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(pos, F.row_number().over(Window.orderBy(*order)).cast("int"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; every row kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_safe_subtract(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows with no equal row on the right (nulls equal); surviving repeats stay."""
    cols = left.columns
    r = right.toDF(*[f"_r_{c}" for c in cols]).distinct()
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols])
    return left.join(r, cond, "left_anti")


def left_join_defaults(left: DataFrame, right: DataFrame, on: list[str], defaults: dict) -> DataFrame:
    """Left outer join, filling the right side's columns with ``defaults`` on a miss."""
    joined = left.join(right, on, "left")
    for col, value in defaults.items():
        joined = joined.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
    return joined


def upsert_totals(target: DataFrame, facts: DataFrame, key: str, amount: str, fact_key: str,
                  fact_amount: str) -> DataFrame:
    """Replace stored totals by freshly summed facts; keys without facts keep their value.

    Facts are summed per key (partial aggregation before the shuffle), then
    full-outer-joined to the target on the key.
    """
    sums = (
        facts.where(F.col(fact_key).isNotNull() & F.col(fact_amount).isNotNull())
        .groupBy(F.col(fact_key).alias(key))
        .agg(F.sum(fact_amount).alias("_new"))
    )
    return target.join(sums, key, "full_outer").select(
        key, F.coalesce(F.col("_new"), F.col(amount)).cast(target.schema[amount].dataType).alias(amount)
    )
