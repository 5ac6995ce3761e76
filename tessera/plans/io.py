"""File and catalog jobs: round trips through text, Parquet and Avro, catalog loads, JSON, watched folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.functions.text import non_space_runs, space_tokens
from tessera.sources import files
from tessera.sources.catalog import load_into_table
from tessera.session import read_table, work_dir
from tessera.streaming.runner import run_batches, write_batch_partition


def text_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write document texts as UTF-8 lines, read them back, and count non-blank runs."""
    path = work_dir(spark, "text-round-trip")
    files.write_lines(read_table(spark, tables_dir, "documents"), "text", path)
    back = files.read_lines(spark, path)
    return back.agg(F.sum(non_space_runs("value")).cast("long").alias("tokens"))


def parquet_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write orders to a new Parquet folder and read them back with the same schema."""
    orders = read_table(spark, tables_dir, "orders")
    path = work_dir(spark, "parquet-round-trip")
    orders.write.parquet(path)
    return spark.read.parquet(path)


def avro_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write orders as Avro records to a new folder and read them back as rows."""
    orders = read_table(spark, tables_dir, "orders")
    path = work_dir(spark, "avro-round-trip")
    files.write_avro(orders, path)
    return files.read_avro(spark, path, orders.schema).select(*orders.columns)


def catalog_table_load(spark: SparkSession, tables_dir: str, table: str = "nation_copy") -> DataFrame:
    """Create a catalog table if absent and append the nation rows to it."""
    nation = read_table(spark, tables_dir, "nation")
    location = work_dir(spark, table)
    return load_into_table(spark, nation, table, location)


def json_props_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read event properties as JSON with a schema inferred over all rows and select integer field ``k``."""
    events = read_table(spark, tables_dir, "events")
    schema = files.infer_json_schema(spark, events, "props", work_dir(spark, "props-json"))
    if "k" not in schema.names:
        return events.select("event_id", F.lit(None).cast("bigint").alias("k"))
    # If some rows hold other kinds of values, the field is read as text, which keeps every digit of the integers.
    kinds = {f.name: f.dataType if f.name != "k" or f.dataType == LongType() else StringType() for f in schema}
    record = F.from_json("props", StructType([StructField(name, kind) for name, kind in kinds.items()]))
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(F.col("props")), "$.k", "variant"))
    is_int = F.coalesce(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit(False))
    return events.select("event_id", F.when(is_int, record["k"].try_cast("bigint")).alias("k"))


def folder_word_counts(lines: DataFrame) -> DataFrame:
    """Word counts of a (streaming) line DataFrame: lines split at LF with a trailing CR dropped."""
    line = F.regexp_replace(F.col("value"), "\\r\\z", "")
    return lines.select(F.explode(space_tokens(line)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def watch_word_counts(spark: SparkSession, folder: str, sink: str, checkpoint: str) -> DataFrame:
    """Stream a watched folder of text files (files already present included) and count words.

    Each micro-batch writes its partial counts under its batch id (a replay
    overwrites them), and the checkpoint records which files were read, so a
    restart never counts a file twice; totals are summed on read.
    """
    stream = spark.readStream.schema("value string").option("maxFilesPerTrigger", 1).option("lineSep", "\n").text(folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(folder_word_counts(batch), sink, batch_id)

    run_batches(stream, handle, checkpoint)
    partial = spark.read.parquet(sink)
    return partial.groupBy("word").agg(F.sum("n").cast("long").alias("n"))


def custom_feed_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None, lines_per_batch: int | None = None) -> DataFrame:
    """Stream the access-log lines through the user-written feed source and collect every line once.

    Partition ends (one per log file) come from one small aggregate; the feed
    then delivers each file's lines in order, a bounded number per batch, and
    the sink de-duplicates nothing because offsets never overlap. By default a
    batch takes 500 lines of a file, or more if the longest would need over 50
    batches. A later run on the same ``state_dir`` goes on where the last one stopped.
    """
    import json
    import os

    from tessera.sources.feeds import LineFeed

    path = os.path.join(tables_dir, "weblog_lines.parquet")
    lines = spark.read.parquet(path)
    ends = {r["log_file"]: int(r["m"]) for r in lines.groupBy("log_file").agg(F.max("line_no").alias("m")).collect()}
    spark.dataSource.register(LineFeed)
    base = state_dir or work_dir(spark, "line-feed")
    lines_per_batch = lines_per_batch or max(500, max(ends.values(), default=0) // 50)
    stream = (
        spark.readStream.format("line_feed").option("path", path).option("ends", json.dumps(ends))
        .option("progress", f"{base}/progress").option("linesPerBatch", str(lines_per_batch)).load()
    )
    query = (
        stream.writeStream.format("parquet").option("path", f"{base}/out").option("checkpointLocation", f"{base}/checkpoint")
        .trigger(processingTime="0 seconds").start()
    )
    query.processAllAvailable()
    query.stop()
    return spark.read.parquet(f"{base}/out")


def socket_word_counts(spark: SparkSession, host: str, port: int, sink: str, checkpoint: str,
                       trigger_seconds: int = 1):
    """Count words per micro-batch of UTF-8 lines from a socket; each batch's counts go under its batch id.

    A socket cannot replay after a restart, so this is for live demonstrations;
    the returned query runs until stopped.
    """
    from tessera.sources.broker import read_socket_lines

    lines = read_socket_lines(spark, host, port)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(folder_word_counts(batch), sink, batch_id)

    return (
        lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
        .trigger(processingTime=f"{trigger_seconds} seconds").start()
    )
