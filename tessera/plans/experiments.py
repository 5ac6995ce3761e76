"""A/B experiment jobs: a cumulative Welch t-test over observation batches."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tessera.operators.evaluation import welch_p_value
from tessera.session import read_table
from tessera.streaming.windows import tumbling_start

SIGNIFICANCE = 0.05


@F.pandas_udf(DoubleType())
def _student_p(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([welch_p_value(a, b) for a, b in zip(t, df)])


def welch_by_batch(per_batch: DataFrame, centre: float, batch_seconds: int) -> DataFrame:
    """Cumulative Welch test after each batch from per-batch, per-arm counts and sums shifted by ``centre``.

    ``per_batch`` holds ``_start, n_a, n_b, s1_a, s1_b, s2_a, s2_b``; one row per
    batch, so the running totals run over a small table. Rows stop at the first
    batch with p < 0.05.
    """
    sums = ["n_a", "n_b", "s1_a", "s1_b", "s2_a", "s2_b"]
    folded = per_batch.groupBy("_start").agg(*[F.sum(c).alias(c) for c in sums])
    upto = Window.orderBy("_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = folded.select("_start", *[F.sum(c).over(upto).alias(c) for c in sums])
    cols = {}
    for s_ in ("a", "b"):
        n = F.col(f"n_{s_}").cast("double")
        cols[f"mean_{s_}"] = F.col(f"s1_{s_}") / n + F.lit(centre)
        cols[f"var_{s_}"] = (F.col(f"s2_{s_}") - F.col(f"s1_{s_}") * F.col(f"s1_{s_}") / n) / (n - 1)
    stats = cum.where((F.col("n_a") >= 2) & (F.col("n_b") >= 2)).select(
        (F.col("_start") + F.expr(f"INTERVAL {batch_seconds} SECONDS")).alias("batch_end"),
        F.col("n_a").cast("long").alias("n_a"), cols["mean_a"].alias("mean_a"), cols["var_a"].alias("var_a"),
        F.col("n_b").cast("long").alias("n_b"), cols["mean_b"].alias("mean_b"), cols["var_b"].alias("var_b"),
    )
    va, vb = F.col("var_a") / F.col("n_a"), F.col("var_b") / F.col("n_b")
    t = (F.col("mean_b") - F.col("mean_a")) / F.sqrt(va + vb)
    dof = (va + vb) * (va + vb) / (va * va / (F.col("n_a") - 1) + vb * vb / (F.col("n_b") - 1))
    tested = stats.withColumn("t", t).withColumn("df", dof).withColumn("p", _student_p(F.col("t"), F.col("df")))
    first = tested.where(F.col("p") < SIGNIFICANCE).agg(F.min("batch_end").alias("_stop"))
    # ``first`` is a single aggregate row.
    out = tested.join(F.broadcast(first), F.col("_stop").isNull() | (F.col("batch_end") <= F.col("_stop")))
    return out.select("batch_end", "n_a", "mean_a", "var_a", "n_b", "mean_b", "var_b", "t", "df", "p")


def _batch_sums(rows: DataFrame, centre: float, batch_seconds: int) -> DataFrame:
    x = F.col("value") - F.lit(centre)
    arms = (("a", False), ("b", True))
    return rows.groupBy(tumbling_start("observed_at", batch_seconds).alias("_start")).agg(
        *[F.count_if(F.col("arm") == arm).alias(f"n_{s}") for s, arm in arms],
        *[F.coalesce(F.sum(F.when(F.col("arm") == arm, x)), F.lit(0.0)).alias(f"s1_{s}") for s, arm in arms],
        *[F.coalesce(F.sum(F.when(F.col("arm") == arm, x * x)), F.lit(0.0)).alias(f"s2_{s}") for s, arm in arms],
    )


def ab_test_stream(spark: SparkSession, tables_dir: str, batch_seconds: int = 60, file_hours: int = 6) -> DataFrame:
    """Welch's t-test after each 60-second batch over all observations so far, stopping at the first p < 0.05.

    Observations are staged in time order as files of ``file_hours`` (a batch
    never spans two files) and streamed. Each micro-batch appends its
    per-batch, per-arm shifted sums; the running test is recomputed over that
    small table, and the stream stops once a batch is significant. The shift
    is the first micro-batch's mean, saved with the sums so a restart reuses it.
    """
    import time

    from tessera.session import work_dir
    from tessera.streaming.runner import folder_stream, stage_batches, write_batch_partition

    obs = read_table(spark, tables_dir, "ab_observations").select("obs_id", "observed_at", "arm", "value")
    base = work_dir(spark, "ab-test")
    keyed = obs.withColumn("_file", tumbling_start("observed_at", file_hours * 3600))
    stage_batches(keyed, f"{base}/stage", "_file", ["observed_at", "obs_id"])
    sums_path = f"{base}/sums"
    state = {"stop": False, "centre": None}

    def handle(batch: DataFrame, batch_id: int) -> None:
        if state["stop"]:
            # The test already stopped: consume the batch without using it so its state commits.
            batch.write.format("noop").mode("overwrite").save()
            return
        rows = batch.where(F.col("arm").isNotNull() & F.col("value").isNotNull())
        if state["centre"] is None:
            state["centre"] = rows.agg(F.avg("value")).first()[0]
            if state["centre"] is None:
                return
        write_batch_partition(_batch_sums(rows, state["centre"], batch_seconds).withColumn(
            "centre", F.lit(state["centre"])), sums_path, batch_id)
        so_far = batch.sparkSession.read.parquet(sums_path)
        if welch_by_batch(so_far, state["centre"], batch_seconds).where(F.col("p") < SIGNIFICANCE).limit(1).count():
            state["stop"] = True

    stream = folder_stream(spark, f"{base}/stage", keyed.schema).dropDuplicates(["obs_id"])
    query = (stream.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(handle)
             .trigger(availableNow=True).start())
    while query.isActive and not state["stop"]:
        time.sleep(0.2)
    if query.exception() is not None:
        raise query.exception()
    query.stop()
    sums = spark.read.parquet(sums_path)
    centre = sums.select("centre").first()[0]
    return welch_by_batch(sums.drop("centre", "batch_id"), centre, batch_seconds)
