"""Broker topics: reading records as a stream and publishing rows as messages.

Both use Spark's Kafka connector. Records come back with the column names
the rest of the library expects (``topic, kafka_partition, kafka_offset,
msg_key, msg_value, arrival_ts``), so every job that reads the
``inbound_messages`` table also runs on a live topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topics(spark: SparkSession, servers: str, topics: list[str], start: str = "earliest",
                max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream records of ``topics``; keys and values decoded as UTF-8 text (null stays null)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", start)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("arrival_ts"),
    )


def publish(messages: DataFrame, servers: str, topic: str, checkpoint: str, trigger_seconds: int = 2):
    """Publish ``(key, value)`` rows of a streaming DataFrame to ``topic`` through a checkpointed sink."""
    return (
        messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """UTF-8 lines from a socket as a stream (for demonstrations; it does not replay after a restart)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
