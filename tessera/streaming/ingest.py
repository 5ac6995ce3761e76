"""Broker-record ingest: messages into keyed tables, exactly once per record.

A broker record is named by ``(topic, kafka_partition, kafka_offset)``; a
re-delivered record repeats that key. Each micro-batch is de-duplicated, then
merged into the target table by key: only keys not already stored are
appended. Offsets rise within a broker partition, so the merge reads only the
stored rows of the batch's partitions at or above the batch's smallest offset,
which Parquet statistics prune. A replayed batch finds its keys already stored
and writes nothing, so reruns and restarts never duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, asked of the file system (no Spark job)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def merge_new_keys(batch: DataFrame, target: str, keys: list[str], partition_col: str, offset_col: str,
                   partition_by: list[str] | None = None) -> None:
    """Append the rows of ``batch`` whose key is not yet in the Parquet table ``target``.

    The batch's smallest offset per broker (topic, partition) -- one value per
    partition of the topic, so a small list -- becomes a static filter on the
    stored table. Parquet statistics and partition folders then skip all stored
    rows older than the batch, so a merge reads only the recent tail.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(keys)
    if _exists(spark, target):
        group = [k for k in keys if k != offset_col]
        floors = fresh.groupBy(*group).agg(F.min(offset_col).alias("_floor")).collect()
        if not floors:
            return
        recent = None
        for f in floors:
            cond = F.col(offset_col) >= F.lit(f["_floor"])
            for g in group:
                cond = cond & (F.col(g) == F.lit(f[g])) if f[g] is not None else cond & F.col(g).isNull()
            recent = cond if recent is None else recent | cond
        stored = spark.read.parquet(target).select(*keys).where(recent)
        fresh = fresh.join(stored, keys, "left_anti")
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def message_cells(messages: DataFrame, family: str = "title", qualifier: str = "", row_key=None,
                  ts=None) -> DataFrame:
    """Map broker records to cells: one cell per record, value = UTF-8 bytes of the message.

    ``row_key`` defaults to the message key as sent; ``ts`` to the arrival time in
    epoch milliseconds; ``seq`` is the offset.
    """
    rk = row_key if row_key is not None else F.col("msg_key")
    ts_col = ts if ts is not None else F.unix_millis(F.col("arrival_ts"))
    return messages.select(
        F.col("kafka_partition").cast("int").alias("kafka_partition"),
        F.col("kafka_offset").cast("long").alias("seq"),
        rk.cast("string").alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        ts_col.cast("long").alias("ts"),
        F.encode(F.col("msg_value"), "UTF-8").alias("value"),
    )


def ingest_batch(batch: DataFrame, cells_path: str, quarantine_path: str, row_key=None, ts=None) -> None:
    """Ingest one micro-batch of records: quarantine null keys, skip tombstones, merge cells.

    Empty batches and empty halves write nothing; one counting pass decides.
    """
    key = row_key if row_key is not None else F.col("msg_key")
    live = batch.where(F.col("msg_value").isNotNull()).persist()
    counts = live.agg(F.count_if(key.isNotNull()).alias("good"), F.count_if(key.isNull()).alias("bad")).first()
    if counts["good"]:
        cells = message_cells(live.where(key.isNotNull()), row_key=row_key, ts=ts)
        merge_new_keys(cells, cells_path, ["kafka_partition", "seq"], "kafka_partition", "seq",
                       partition_by=["kafka_partition"])
    if counts["bad"]:
        merge_new_keys(live.where(key.isNull()).withColumn("reason", F.lit("null_key")), quarantine_path,
                       ["topic", "kafka_partition", "kafka_offset"], "kafka_partition", "kafka_offset")
    live.unpersist()


def read_cells(spark: SparkSession, cells_path: str) -> DataFrame:
    """Read an ingested cell table with a fixed column order."""
    return spark.read.parquet(cells_path).select(
        "kafka_partition", "seq", "row_key", "family", "qualifier", "ts", "value"
    )
