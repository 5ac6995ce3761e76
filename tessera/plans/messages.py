"""Jobs over broker records: replay, compaction, request decoding and publishing, traces.

Records of ``inbound_messages`` are named by ``(topic, kafka_partition,
kafka_offset)``; re-delivered copies repeat that key and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.requests import decode_requests, encode_request_value
from tessera.functions.text import space_tokens
from tessera.functions.traces import classify_envelopes, decimal_id, envelopes
from tessera.operators.relational import with_row_index
from tessera.session import bounded_broadcast, input_bytes, read_table, work_dir
from tessera.streaming.ingest import merge_new_keys
from tessera.streaming.panes import fold_tumbling, read_panes, run_pane_stream
from tessera.streaming.runner import folder_stream, run_append, run_batches, stream_paths, table_stream
from tessera.streaming.windows import tumbling_start

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]
# Time stamped in front of formatted recommendation lists, epoch ms (2026-11-03 00:00 UTC).
LIST_STAMP_MS = 1793664000000
LIST_SEPARATOR = "{/c}"
MAX_RECOMMENDATIONS = 10


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "inbound_messages")


def _records(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    df = _messages(spark, tables_dir)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df.dropDuplicates(RECORD_KEY)


def replay_events_as_messages(spark: SparkSession, tables_dir: str, file_bytes: int = 64 << 20):
    """Stage ``events`` as broker messages in time order: key = user, value = type.

    Offsets number the events by time, then id, then type, so events that share an id stay apart.
    Files hold about ``file_bytes`` of events each, and there are four at least, so that the stream has several batches.
    Returns the staging folder and the message schema, ready for a file stream.
    """
    files = max(4, input_bytes(spark, [f"{tables_dir}/events.parquet"]) // file_bytes)
    events = read_table(spark, tables_dir, "events").where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isNotNull()
    )
    events = with_row_index(events, [F.col("ts"), F.col("event_id"), F.col("event_type")], name="_offset")
    messages = events.select(
        F.lit("events").alias("topic"),
        F.lit(0).cast("int").alias("kafka_partition"),
        F.col("_offset").alias("kafka_offset"),
        F.col("user_id").cast("string").alias("msg_key"),
        F.col("event_type").alias("msg_value"),
        F.col("ts").cast("timestamp").alias("arrival_ts"),
    )
    folder = work_dir(spark, "event-replay")
    messages.repartitionByRange(files, "arrival_ts", "kafka_offset").sortWithinPartitions(
        "arrival_ts", "kafka_offset"
    ).write.parquet(folder)
    return folder, messages.schema


def message_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records per 2-second arrival batch, counted by a checkpointed stream."""
    sink, checkpoint = stream_paths(spark, "message-batch-counts")
    stream = table_stream(spark, tables_dir, "inbound_messages")
    run_pane_stream(stream, "arrival_ts", [], 2, 2, sink, checkpoint, once=RECORD_KEY)
    return fold_tumbling(read_panes(spark, sink), [], "batch_start")


def message_value_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 2-second batch, counts of the space-separated words of request-log values."""
    sink, checkpoint = stream_paths(spark, "message-word-counts")
    stream = table_stream(spark, tables_dir, "inbound_messages").where(
        (F.col("topic") == "req-log") & F.col("msg_value").isNotNull())

    def words(records: DataFrame) -> DataFrame:
        return records.select("arrival_ts", F.explode(space_tokens("msg_value")).alias("word"))

    run_pane_stream(stream, "arrival_ts", ["word"], 2, 2, sink, checkpoint, once=RECORD_KEY, prepare=words)
    return fold_tumbling(read_panes(spark, sink), ["word"], "batch_start")


REQUEST_COLUMNS = [
    "kafka_partition", "kafka_offset", "msg_key", "arrival_ts", "requestHeaderMap", "responseHeaderMap",
    "serverName", "serverPort", "serverPath", "localName", "localAddr", "localPort", "remoteHost", "remoteAddr",
    "remotePort", "protocol", "schema", "method", "parameterMap", "queryString", "requestURI", "requestURL",
    "visitDate", "visit_ts",
]


def decoded_requests(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Decode distinct ``req-log`` records into typed request rows and rejected records."""
    records = _records(spark, tables_dir, "req-log")
    accepted, rejected = decode_requests(records)
    return accepted.select(*REQUEST_COLUMNS), rejected


def request_records_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request rows; records that are not JSON objects go to a quarantine table."""
    accepted, rejected = decoded_requests(spark, tables_dir)
    base = work_dir(spark, "requests")
    rejected.select(*RECORD_KEY, "msg_key", "msg_value", "arrival_ts", "reason").write.parquet(f"{base}/quarantine")
    accepted.write.parquet(f"{base}/requests")
    return spark.read.parquet(f"{base}/requests")


def request_records_publish(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Encode decoded request rows as JSON messages and publish them through a checkpointed sink.

    The topic here is a folder of ``(key, value)`` records; with a broker,
    :func:`tessera.sources.broker.publish` writes the same rows to Kafka. A later
    run on the same ``state_dir`` publishes only records that are new.
    """
    accepted, _ = decoded_requests(spark, tables_dir)
    base = state_dir or work_dir(spark, "publish")
    merge_new_keys(accepted, f"{base}/requests", ["kafka_partition", "kafka_offset"], "kafka_partition", "kafka_offset")
    rows = folder_stream(spark, f"{base}/requests", accepted.schema)
    messages = rows.select(
        "kafka_partition", "kafka_offset", F.col("msg_key").alias("key"), encode_request_value(rows).alias("value")
    )
    run_append(messages, f"{base}/topic", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/topic")


def message_dedup_compaction(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                             source: DataFrame | None = None, every: str | None = None) -> DataFrame:
    """Merge re-delivered records into a clean table holding each record once.

    A later run on the same ``state_dir`` goes on where the last one stopped. ``source`` is a live
    stream of records to read instead of the table, in batches at the interval ``every``.
    """
    sink, checkpoint = stream_paths(spark, "message-compaction", state_dir)
    stream = source if source is not None else table_stream(spark, tables_dir, "inbound_messages")

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_new_keys(batch, sink, RECORD_KEY, "kafka_partition", "kafka_offset", partition_by=["topic"])

    run_batches(stream, handle, checkpoint, every)
    return spark.read.parquet(sink).select(
        "topic", "kafka_partition", "kafka_offset", "msg_key", "msg_value", "arrival_ts"
    )


def trace_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every envelope of ``item-trace`` records with its validity status, once per record.

    Envelopes are classified where the records lie; only the narrow extracted
    rows are shuffled to drop re-delivered copies, never the full messages.
    """
    records = _messages(spark, tables_dir).where(
        (F.col("topic") == "item-trace") & F.col("msg_value").isNotNull() & (F.col("msg_value") != "")
    )
    env = classify_envelopes(envelopes(records)).drop("msg_value")
    return env.dropDuplicates([*RECORD_KEY, "pos"])


def message_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected broker input per (topic, reason): tombstones, empty, malformed, bad pairs, unknown items.

    Reasons are decided where the records lie and only rejected keys are
    de-duplicated, so accepted traffic never crosses the network.
    """
    records = _messages(spark, tables_dir)
    record_reason = (
        F.when(F.col("msg_value").isNull(), F.lit("tombstone"))
        .when(F.col("msg_value") == "", F.lit("empty"))
        .when(F.col("topic") == "req-log", F.when(~_is_object("msg_value"), F.lit("malformed")))
    )
    per_record = records.select(*RECORD_KEY, record_reason.alias("reason")).where(F.col("reason").isNotNull())
    per_record = per_record.dropDuplicates(RECORD_KEY).select("topic", "reason")
    items = bounded_broadcast(
        read_table(spark, tables_dir, "item_scores").select(F.col("item_id").alias("_item")).distinct()
    )
    env = trace_events(spark, tables_dir).withColumn("_item_num", decimal_id("item_id"))
    env = env.join(items, env["_item_num"] == items["_item"], "left")
    env_reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("_item").isNull(), F.lit("unknown_item"))
    )
    per_env = env.select("topic", env_reason.alias("reason")).where(F.col("reason").isNotNull())
    return per_record.unionByName(per_env).groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("n"))


def _is_object(col: str):
    from tessera.functions.requests import is_json_object

    return is_json_object(col)


def request_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly requests, sessions, https share and largest port per (path, method)."""
    accepted, _ = decoded_requests(spark, tables_dir)
    rows = accepted.where(F.col("visit_ts").isNotNull())
    return rows.groupBy(
        tumbling_start("visit_ts", 3600).alias("hour_start"), "requestURI", "method"
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("msg_key").alias("sessions"),
        F.count_if(F.col("schema") == "https").alias("https"),
        F.max("serverPort").alias("max_port"),
    )


def trace_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid (user, item) pairs of trace envelopes; malformed envelopes are written to quarantine."""
    env = trace_events(spark, tables_dir)
    base = work_dir(spark, "trace-quarantine")
    env.where(F.col("status") != "ok").select(*RECORD_KEY, "pos", "envelope", "status").write.parquet(base)
    return env.where(F.col("status") == "ok").select("kafka_partition", "kafka_offset", "pos", "user_id", "item_id")


def item_similarities(pairs: DataFrame, limit: int = MAX_RECOMMENDATIONS, block: int = 200) -> DataFrame:
    """Each item's most similar other items: ``item_id, candidate_id, score``, at most ``limit``, by score, then by id.

    The score of two items is the share of their users that have both. ``pairs`` holds ``user_id`` and ``item_id``; repeats don't
    count. A user with many items has them split into blocks of about ``block``, and any two blocks meet under a key of
    their own, so a very active user is spread over many tasks.
    """
    seen = pairs.select("user_id", "item_id").distinct()
    blocks = seen.groupBy("user_id").agg((F.floor(F.count("item_id") / block) + 1).cast("int").alias("blocks")).join(seen, "user_id")
    own, every = F.pmod(F.xxhash64("item_id"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = blocks.select("user_id", "item_id", own.alias("a"), every.alias("b"))
    right = blocks.select("user_id", F.col("item_id").alias("candidate_id"), own.alias("b"), every.alias("a"))
    both = left.join(right, ["user_id", "a", "b"]).where("item_id < candidate_id").groupBy("item_id", "candidate_id").agg(F.count(F.lit(1)).alias("both"))
    users = seen.groupBy("item_id").agg(F.count("user_id").alias("users"))
    scored = both.join(users, "item_id").join(users.select(F.col("item_id").alias("candidate_id"), F.col("users").alias("others")), "candidate_id")
    scored = scored.withColumn("score", F.col("both") / (F.col("users") + F.col("others") - F.col("both")))
    ways = [F.struct(F.col(i).alias("item_id"), F.col(c).alias("candidate_id"), "score") for i, c in (("item_id", "candidate_id"), ("candidate_id", "item_id"))]
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "candidate_id"))
    return scored.select(F.inline(F.array(*ways))).withColumn("rank", rank).where(F.col("rank") <= limit)


def item_similarity_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar items of every traced item, from the users that traced both.

    The lists are written as a table of ``item_id, candidate_id, score``, which :func:`trace_recommendations` takes as ``scores``.
    """
    pairs = trace_pairs(spark, tables_dir).withColumn("item_id", decimal_id("item_id")).where("user_id != '' AND item_id IS NOT NULL")
    folder = work_dir(spark, "item-similarity")
    item_similarities(pairs).write.parquet(folder)
    return spark.read.parquet(folder).select("item_id", "rank", "candidate_id", "score")


def message_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and partition, how long after a record's first delivery its re-deliveries arrive.

    Deliveries are folded into one row per record before the partitions are summed up.
    """
    receipts = read_table(spark, tables_dir, "message_receipts").dropDuplicates(["receipt_id"])
    at = F.unix_micros("received_at")
    records = receipts.groupBy(*RECORD_KEY).agg(
        (F.count(F.lit(1)) - 1).alias("again"), (F.sum(at.cast("decimal(38,0)")) - F.count(F.lit(1)) * F.min(at)).alias("lag"), (F.max(at) - F.min(at)).alias("worst"))
    late = F.col("again") > 0
    return records.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(late).alias("redelivered"), F.sum("again").alias("redeliveries"),
        (F.sum(F.when(late, F.col("lag"))).cast("double") / F.sum(F.when(late, F.col("again"))) / 1e6).alias("mean_lag_s"),
        (F.max(F.when(late, F.col("worst"))) / 1e6).alias("max_lag_s"))


def message_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records that only one of the two consumers has, with the time the other one saw them first."""
    sides = {"inbound_messages": "arrival_ts", "message_receipts": "received_at"}
    tables = [read_table(spark, tables_dir, name).select(*RECORD_KEY, F.col(time).alias("at"), F.lit(name).alias("side")) for name, time in sides.items()]
    records = tables[0].unionByName(tables[1]).groupBy(*RECORD_KEY).agg(F.min("side").alias("side"), F.max("side").alias("other"), F.min("at").alias("seen_at"))
    one, two = sides
    return records.where("side = other").select(*RECORD_KEY, F.when(F.col("side") == one, two).otherwise(one).alias("missing_from"), "seen_at")


def ranked_candidates(scores: DataFrame, limit: int | None) -> DataFrame:
    """Per item, candidate ids by descending score then ascending id, joined by the list separator.

    With a ``limit`` only the top candidates are kept, chosen with a window
    partitioned by item so no list grows beyond the limit before joining.
    """
    ranked = scores
    if limit is not None:
        w = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("candidate_id").asc())
        ranked = scores.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= limit)
    entries = F.struct((-F.col("score")).alias("s"), F.col("candidate_id").alias("c"))
    lists = ranked.groupBy("item_id").agg(F.sort_array(F.collect_list(entries)).alias("_l"))
    return lists.select(
        "item_id", F.array_join(F.transform("_l", lambda e: e["c"].cast("string")), LIST_SEPARATOR).alias("recs")
    )


def recommendation_list_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's full ranked candidate list as ``<ms>:<id>{/c}<id>...``."""
    lists = ranked_candidates(read_table(spark, tables_dir, "item_scores"), None)
    return lists.select("item_id", F.concat(F.lit(f"{LIST_STAMP_MS}:"), F.col("recs")).alias("text"))


def trace_recommendations(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                          source: DataFrame | None = None, every: str | None = None, scores: DataFrame | None = None) -> DataFrame:
    """For each valid traced (user, item) event, the item's top similar candidates as one list.

    Traces are read as a checkpointed stream; each batch's malformed envelopes
    are quarantined, kept events are merged by key into the output, and the
    newest list per user is kept in a keyed table. ``state_dir``, ``source`` and
    ``every`` are as in :func:`message_dedup_compaction`. Similar items come from ``scores``, or else from the table ``item_scores``.
    """
    lists = scores if scores is not None else read_table(spark, tables_dir, "item_scores")
    top = ranked_candidates(lists, MAX_RECOMMENDATIONS)
    base = state_dir or work_dir(spark, "trace-recs")
    top.write.mode("overwrite").parquet(f"{base}/lists")
    records = source if source is not None else table_stream(spark, tables_dir, "inbound_messages")
    stream = records.where(F.col("topic") == "item-trace")

    def handle(batch: DataFrame, batch_id: int) -> None:
        recs = batch.sparkSession.read.parquet(f"{base}/lists")
        live = batch.dropDuplicates(["kafka_partition", "kafka_offset"]).where(
            F.col("msg_value").isNotNull() & (F.col("msg_value") != "")
        )
        rejected = F.when(F.col("status") != "ok", F.col("envelope")).alias("envelope")
        # Kept for the batch, since both tables below are filled from it; only rejected envelopes keep their text.
        env = classify_envelopes(envelopes(live)).select(*RECORD_KEY, "pos", "arrival_ts", "user_id", "item_id", "status", rejected).persist()
        bad = env.where(F.col("status") != "ok").select(*RECORD_KEY, "pos", "envelope", "status")
        merge_new_keys(bad, f"{base}/quarantine", ["topic", "kafka_partition", "kafka_offset", "pos"],
                       "kafka_partition", "kafka_offset")
        good = env.where(F.col("status") == "ok").withColumn("item_id", decimal_id("item_id"))
        out = good.join(bounded_broadcast(recs), "item_id").select(
            "kafka_partition", "kafka_offset", "pos", "user_id", "item_id", "recs", "arrival_ts"
        )
        merge_new_keys(out, f"{base}/events", ["kafka_partition", "kafka_offset", "pos"], "kafka_partition",
                       "kafka_offset")
        env.unpersist()

    run_batches(stream, handle, f"{base}/checkpoint", every)
    events = spark.read.parquet(f"{base}/events")
    newest = events.groupBy("user_id").agg(
        F.max_by(F.struct("item_id", "recs"), F.struct("arrival_ts", "kafka_partition", "kafka_offset", "pos"))
        .alias("_n")
    )
    newest.select("user_id", "_n.item_id", "_n.recs").write.mode("overwrite").parquet(f"{base}/user_lists")
    return events.select("kafka_partition", "kafka_offset", "pos", "user_id", "item_id", "recs")


def group_value_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All offsets per (message key, partition), sorted, with the group size; null keys form a group.

    One grouping does both jobs: records are collected as a set of
    ``(topic, offset)``, which drops re-delivered copies map-side before the
    shuffle, so a hot key ships one partial set per task.
    """
    msgs = _messages(spark, tables_dir)
    grouped = msgs.groupBy("msg_key", "kafka_partition").agg(
        F.collect_set(F.struct("topic", "kafka_offset")).alias("_r"))
    return grouped.select(
        "msg_key", "kafka_partition", F.size("_r").cast("long").alias("n"),
        F.sort_array(F.transform("_r", lambda r: r["kafka_offset"])).alias("offsets"),
    )


def post_union_grep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 1-second batch, records of the post and message streams whose text contains 'the'."""
    sink, checkpoint = stream_paths(spark, "union-grep")
    posts = table_stream(spark, tables_dir, "short_posts").select(
        F.lit("posts").alias("stream"), F.col("post_id").cast("string").alias("id"),
        F.col("body").alias("text"), F.col("posted_at").alias("t"),
    )
    msgs = table_stream(spark, tables_dir, "inbound_messages").select(
        F.lit("messages").alias("stream"),
        F.concat_ws("/", "topic", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string"))
        .alias("id"),
        F.col("msg_value").alias("text"), F.col("arrival_ts").alias("t"),
    )
    hits = posts.unionByName(msgs).where(F.col("text").contains("the"))
    run_pane_stream(hits, "t", [], 1, 1, sink, checkpoint, once=["stream", "id"])
    return fold_tumbling(read_panes(spark, sink), [], "batch_start")


GROUP_VALUE_LISTS_SQL = """
SELECT msg_key, kafka_partition, count(*)::BIGINT AS n, list_sort(list(kafka_offset)) AS offsets
FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key FROM inbound_messages)
GROUP BY msg_key, kafka_partition
"""

RECOMMENDATION_LIST_FORMAT_SQL = """
SELECT item_id, '1793664000000:' || string_agg(candidate_id::VARCHAR, '{/c}' ORDER BY score DESC, candidate_id) AS text
FROM item_scores GROUP BY item_id
"""


MESSAGE_BATCH_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 2 SECOND, arrival_ts) AS batch_start, count(*)::BIGINT AS n
FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, arrival_ts FROM inbound_messages) GROUP BY 1
"""

MESSAGE_DEDUP_COMPACTION_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, msg_value, arrival_ts FROM inbound_messages
"""

POST_UNION_GREP_SQL = """
SELECT time_bucket(INTERVAL 1 SECOND, t) AS batch_start, count(*)::BIGINT AS n FROM (
  SELECT posted_at AS t, body AS x FROM (SELECT DISTINCT ON (post_id) * FROM short_posts)
  UNION ALL
  SELECT arrival_ts, msg_value FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value, arrival_ts FROM inbound_messages))
WHERE contains(x, 'the') GROUP BY 1
"""

REQUEST_TRAFFIC_REPORT_SQL = r"""
WITH r AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM inbound_messages WHERE topic = 'req-log'),
d AS (
  SELECT msg_key, msg_value AS v FROM r
  WHERE msg_value IS NOT NULL AND json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'),
f AS (
  SELECT msg_key,
         CASE WHEN json_type(v, '$.requestURI') = 'VARCHAR' THEN json_extract_string(v, '$.requestURI') END AS uri,
         CASE WHEN json_type(v, '$.method') = 'VARCHAR' THEN json_extract_string(v, '$.method') END AS method,
         CASE WHEN json_type(v, '$.schema') = 'VARCHAR' THEN json_extract_string(v, '$.schema') END AS sch,
         CASE WHEN json_type(v, '$.serverPort') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.serverPort') AS INTEGER)
              WHEN json_type(v, '$.serverPort') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.serverPort'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(v, '$.serverPort') AS INTEGER) END AS port,
         CASE WHEN json_type(v, '$.visitDate') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(v, '$.visitDate'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
              THEN try_strptime(json_extract_string(v, '$.visitDate'), '%Y-%m-%d %H:%M:%S.%g') END AS visit
  FROM d)
SELECT time_bucket(INTERVAL 1 HOUR, visit) AS hour_start, uri AS requestURI, method,
       count(*)::BIGINT AS requests, count(DISTINCT msg_key)::BIGINT AS sessions,
       count(*) FILTER (WHERE sch = 'https')::BIGINT AS https, max(port) AS max_port
FROM f WHERE visit IS NOT NULL GROUP BY ALL
"""


def _request_fields_sql() -> str:
    from tessera.functions.requests import PORT_FIELDS, REQUEST_FIELDS

    cols = []
    for f in REQUEST_FIELDS:
        path = f"'$.{f}'"
        if f in PORT_FIELDS:
            cols.append(
                f"CASE WHEN json_type(v, {path}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, {path}) AS INTEGER) "
                f"WHEN json_type(v, {path}) = 'VARCHAR' AND regexp_full_match(json_extract_string(v, {path}), '[0-9]+') "
                f"THEN TRY_CAST(json_extract_string(v, {path}) AS INTEGER) END AS {f}")
        else:
            cols.append(f"CASE WHEN json_type(v, {path}) = 'VARCHAR' THEN json_extract_string(v, {path}) END AS {f}")
    return ",\n       ".join(cols)


REQUEST_RECORDS_DECODE_SQL = rf"""
WITH r AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM inbound_messages WHERE topic = 'req-log'),
d AS (SELECT kafka_partition, kafka_offset, msg_key, arrival_ts, msg_value AS v FROM r
      WHERE msg_value IS NOT NULL AND json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'),
f AS (SELECT kafka_partition, kafka_offset, msg_key, arrival_ts,
       {_request_fields_sql()}
      FROM d)
SELECT *, CASE WHEN regexp_full_match(visitDate, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}\.\d{{3}}')
               THEN try_strptime(visitDate, '%Y-%m-%d %H:%M:%S.%g') END AS visit_ts
FROM f
"""

MESSAGE_LAG_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (receipt_id) * FROM message_receipts),
f AS (SELECT *, min(received_at) OVER (PARTITION BY topic, kafka_partition, kafka_offset) AS first_at,
             row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY received_at) AS nth FROM d)
SELECT topic, kafka_partition, count(*) FILTER (WHERE nth = 1) AS records, count(*) FILTER (WHERE nth = 2) AS redelivered,
       count(*) FILTER (WHERE nth > 1) AS redeliveries,
       avg(epoch_us(received_at) - epoch_us(first_at)) FILTER (WHERE nth > 1) / 1e6 AS mean_lag_s,
       max(epoch_us(received_at) - epoch_us(first_at)) FILTER (WHERE nth > 1) / 1e6 AS max_lag_s
FROM f GROUP BY topic, kafka_partition
"""

MESSAGE_RECONCILIATION_SQL = """
SELECT topic, kafka_partition, kafka_offset, 'message_receipts' AS missing_from, min(arrival_ts) AS seen_at
FROM inbound_messages ANTI JOIN message_receipts USING (topic, kafka_partition, kafka_offset) GROUP BY ALL
UNION ALL
SELECT topic, kafka_partition, kafka_offset, 'inbound_messages', min(received_at)
FROM message_receipts ANTI JOIN inbound_messages USING (topic, kafka_partition, kafka_offset) GROUP BY ALL
"""
