"""Restart and replay behaviour of the keyed ingest merge and the pane sinks."""

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tessera.session import work_dir
from tessera.streaming.ingest import ingest_batch, merge_new_keys, read_cells
from tessera.streaming.runner import folder_stream, run_batches

SCHEMA = "topic string, kafka_partition int, kafka_offset long, msg_key string, msg_value string, arrival_ts timestamp"


def _records(spark, offsets, key="k"):
    # Made-up broker records for the test: a null key, a tombstone and a repeated offset are included.
    t0 = datetime(2026, 11, 2, tzinfo=timezone.utc)
    rows = [("req-log", 0, o, key if o % 7 else None, None if o % 11 == 0 else f"v{o}", t0 + timedelta(seconds=o))
            for o in offsets]
    return spark.createDataFrame(rows, SCHEMA)


def test_replayed_batch_adds_nothing(spark):
    target = work_dir(spark, "merge-test")
    batch = _records(spark, [1, 2, 3, 3, 4])
    merge_new_keys(batch, target, ["topic", "kafka_partition", "kafka_offset"], "kafka_partition", "kafka_offset")
    merge_new_keys(batch, target, ["topic", "kafka_partition", "kafka_offset"], "kafka_partition", "kafka_offset")
    merge_new_keys(_records(spark, [4, 5]), target, ["topic", "kafka_partition", "kafka_offset"], "kafka_partition",
                   "kafka_offset")
    got = sorted(r["kafka_offset"] for r in spark.read.parquet(target).collect())
    assert got == [1, 2, 3, 4, 5]


def test_stream_restart_resumes_without_duplicates(spark):
    base = work_dir(spark, "ingest-restart")
    stage, cells, quarantine, ck = (os.path.join(base, d) for d in ("stage", "cells", "quarantine", "ck"))
    _records(spark, range(1, 40)).coalesce(1).write.parquet(f"{stage}/a")

    def handle(batch, batch_id):
        ingest_batch(batch, cells, quarantine)

    run_batches(folder_stream(spark, f"{stage}/*", _records(spark, [1]).schema), handle, ck)
    first = read_cells(spark, cells).count()
    # A new file arrives with fresh offsets and a re-delivery of an old one; the query restarts from its checkpoint.
    _records(spark, list(range(40, 60)) + [5]).coalesce(1).write.parquet(f"{stage}/b")
    run_batches(folder_stream(spark, f"{stage}/*", _records(spark, [1]).schema), handle, ck)
    cells_df = read_cells(spark, cells)
    offsets = [r["seq"] for r in cells_df.collect()]
    assert len(offsets) == len(set(offsets))
    expected = {o for o in range(1, 60) if o % 7 and o % 11}
    assert set(offsets) == expected and first < len(offsets)
    assert spark.read.parquet(quarantine).where(F.col("reason") == "null_key").count() == len(
        [o for o in range(1, 60) if o % 7 == 0 and o % 11])
