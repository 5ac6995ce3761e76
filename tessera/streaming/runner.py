"""Running Structured Streaming queries over table folders.

Every stream here is checkpointed in the shared checkpoint folder, so a stopped
query resumes from its last committed batch. Sinks are idempotent: a replayed
batch overwrites its own ``batch_id`` partition instead of appending twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table, work_dir
from tessera.streaming.state import first_deliveries


# Size of the files that a table's stream takes into one micro-batch.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, one file or a folder of part files, as a stream.

    The schema is taken from a file footer once (never inferred from rows), and
    new files of the table are picked up as later batches. A batch takes files up to ``BATCH_BYTES``, so the number of
    batches follows the table's size and not its number of files; ``max_files`` sets a number of files instead.
    """
    table = f"{tables_dir.rstrip('/')}/{name}.parquet"
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files is None else ("maxFilesPerTrigger", max_files)
    stream = spark.readStream.schema(read_table(spark, tables_dir, name).schema).option(*limit)
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(path).isDirectory():
        return stream.parquet(table)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def folder_stream(spark: SparkSession, folder: str, schema, max_files: int = 1) -> DataFrame:
    """Read a folder of Parquet files as a stream, ``max_files`` files per batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(folder)


def stage_batches(df: DataFrame, folder: str, batch_col: str, order_cols: list[str]) -> int:
    """Stage ``df`` as one Parquet file per value of ``batch_col``, oldest first.

    Files are written in batch order so a file stream replays them in that order,
    one file per micro-batch. Returns the number of staged batches. The batch
    column must take few values (it drives one small write each).
    """
    batches = [r[0] for r in df.select(batch_col).distinct().orderBy(batch_col).collect()]
    for i, b in enumerate(batches):
        (
            df.where(F.col(batch_col) == F.lit(b))
            .orderBy(*order_cols)
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(f"{folder}/batch={i:06d}")
        )
    return len(batches)


def run_append(stream: DataFrame, sink: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    """Run a stateless or watermarked stream to a Parquet sink until input is drained."""
    writer = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.trigger(availableNow=True).start().awaitTermination()


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                every: str | None = None) -> None:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch until input is drained.

    With ``every`` (such as "2 seconds") a batch starts at that interval and the stream runs until it is stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )


def run_distinct_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, keys: list[str],
                         time_col: str) -> None:
    """Like :func:`run_batches`, but ``handler`` gets every record once, however often and late it is delivered.

    ``keys`` name a record and ``time_col`` is its own time, which all copies share.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        with first_deliveries(batch, batch_id, f"{checkpoint}-seen", keys, time_col) as fresh:
            handler(fresh, batch_id)

    run_batches(stream, handle, checkpoint)


def write_batch_partition(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def stream_paths(spark: SparkSession, name: str, state_dir: str | None = None) -> tuple[str, str]:
    """The (sink, checkpoint) folders of a job: in ``state_dir``, where a later run goes on, or new ones."""
    base = state_dir or work_dir(spark, name)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")
