"""Jobs that go on from their state folder, and replayed events that share an id."""

import json
import os
import time
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tessera.plans import cells, io, messages, posts
from tessera.session import work_dir
from tessera.sources.feeds import LineFeed

START = datetime(2026, 11, 2, tzinfo=timezone.utc)


def test_events_under_one_id_stay_apart(spark):
    # Made-up events: two users share an id, one user has ties in time and id.
    rows = [(1, 10, START, "view"), (1, 11, START, "click"), (2, 12, START, "buy"), (2, 12, START, "view"),
            (3, 10, START - timedelta(1), "buy"), (4, None, START, "view"), (5, 13, None, "view")]
    folder = work_dir(spark, "shared-event-ids")
    spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp, event_type string").write.parquet(f"{folder}/events.parquet")
    assert {tuple(r) for r in cells.user_latest_event_tally(spark, folder).collect()} == {("view", 2), ("click", 1)}


@pytest.mark.parametrize("job,table,key", [
    (messages.message_dedup_compaction, "inbound_messages", "kafka_offset"),
    (messages.request_records_publish, "inbound_messages", "kafka_offset"),
    (messages.trace_recommendations, "inbound_messages", "kafka_offset"),
    (cells.request_ingest_cells, "inbound_messages", "kafka_offset"),
    (posts.recoverable_post_word_counts, "short_posts", "post_id"),
], ids=lambda x: getattr(x, "__name__", None))
def test_second_run_goes_on_without_loss_or_repeats(spark, tables, job, table, key):
    folder, state = work_dir(spark, "growing-table"), work_dir(spark, "job-state")
    spark.read.parquet(f"{tables}/item_scores.parquet").write.parquet(f"{folder}/item_scores.parquet")
    rows = spark.read.parquet(f"{tables}/{table}.parquet")
    late = F.col(key) % 3 == 0
    rows.where(~late).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    first = job(spark, folder, state_dir=state).count()
    rows.where(late).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
    job(spark, folder, state_dir=state)
    again = Counter(map(str, job(spark, folder, state_dir=state).collect()))
    assert again == Counter(map(str, job(spark, tables).collect()))
    assert 0 < first < again.total()


def test_stopped_feed_delivers_every_line_once(spark, tables):
    state, path = work_dir(spark, "feed-state"), f"{tables}/weblog_lines.parquet"
    lines = spark.read.parquet(path)
    ends = {r.log_file: r.n for r in lines.groupBy("log_file").agg(F.max("line_no").alias("n")).collect()}
    step = max(ends.values()) // 8
    spark.dataSource.register(LineFeed)
    feed = (spark.readStream.format("line_feed").option("path", path).option("ends", json.dumps(ends))
            .option("progress", f"{state}/progress").option("linesPerBatch", str(step)).load())
    query = (feed.writeStream.format("parquet").option("path", f"{state}/out").option("checkpointLocation", f"{state}/checkpoint")
             .trigger(processingTime="3 seconds").start())
    commits = f"{state}/checkpoint/commits/1".removeprefix("file:")
    for _ in range(300):
        if os.path.exists(commits):
            break
        time.sleep(0.1)
    query.stop()
    part = spark.read.parquet(f"{state}/out").count()
    found = io.custom_feed_stream(spark, tables, state_dir=state, lines_per_batch=step)
    assert 0 < part < lines.count()
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, lines.select("log_file", "line_no", "line").distinct().collect()))
