"""Jobs over the wide-column cell store: ingest, resolution, scans, deletes, exports.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. The mutation
log ``cell_mutations`` and the family declarations ``cell_schemas`` are the
inputs; current cells are resolved with :func:`tessera.operators.cells.current_cells`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tessera.functions.text import split_keep_inner
from tessera.operators import cells as C
from tessera.operators.relational import upsert_totals, with_row_index
from tessera.session import read_table, work_dir
from tessera.streaming.ingest import ingest_batch, read_cells
from tessera.streaming.runner import run_batches, stream_paths, table_stream

# A delete time used by the delete jobs: 2026-11-02 12:00 UTC in epoch ms.
DELETE_AT_MS = 1793620800000
# The run time stamped into word-count row keys: 2026-11-03 00:00 UTC in epoch ms.
WORD_COUNT_RUN_MS = 1793664000000

CURRENT_CELL_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("row_key", StringType()),
    StructField("family", StringType()),
    StructField("qualifier", StringType()),
    StructField("cell_ts", LongType()),
    StructField("value", BinaryType()),
])


def _log(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "cell_mutations"), read_table(spark, tables_dir, "cell_schemas")


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cells of every table, resolved from the mutation log."""
    return C.current_cells(*_log(spark, tables_dir))


def _table_cells(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return current(spark, tables_dir).where(F.col("table_name") == table)


def cell_mutations_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve the log into current cells, quarantining rejected puts.

    Rejected puts are written with their reason; current cells are written to a
    new folder partitioned by table and family and read back. The output folder
    is fresh each run, so rerunning over the same log yields the same table.
    """
    mutations, schemas = _log(spark, tables_dir)
    base = work_dir(spark, "cell-apply")
    C.rejected_puts(mutations, schemas).write.mode("overwrite").parquet(f"{base}/quarantine")
    cells = C.current_cells(mutations, schemas).select(*C.CELL_COLUMNS)
    cells.write.mode("overwrite").partitionBy("table_name", "family").parquet(f"{base}/current")
    return spark.read.schema(CURRENT_CELL_SCHEMA).parquet(f"{base}/current").select(*C.CELL_COLUMNS)


def cell_get_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk lookup: current cells of ``request_cells`` rows keyed by any message key."""
    keys = read_table(spark, tables_dir, "inbound_messages").select(F.col("msg_key").alias("row_key"))
    cells = _table_cells(spark, tables_dir, "request_cells")
    return C.get_rows(cells, keys).select("row_key", "family", "qualifier", "cell_ts", "value")


def cell_full_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current cell with its 1-based position in byte order of table, row, family, qualifier."""
    cells = current(spark, tables_dir)
    order = [F.col(c) for c in C.CELL_KEY]
    indexed = with_row_index(cells, order, name="pos")
    return indexed.select((F.col("pos") + 1).alias("pos"), *C.CELL_KEY, "cell_ts", "value")


def cell_column_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of ``scores`` holding a current ``course:math`` cell."""
    cells = C.scan_column(current(spark, tables_dir), "scores", "course", "math")
    return cells.select("row_key", "cell_ts", "value")


def cell_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows with a current cell, per declared table."""
    mutations, schemas = _log(spark, tables_dir)
    return C.row_counts(C.current_cells(mutations, schemas), schemas)


def cells_to_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed wide rows of ``scores``: grade, course, math and art as ints."""
    cells = _table_cells(spark, tables_dir, "scores")
    columns = {"grade": ("grade", ""), "course": ("course", ""), "math": ("course", "math"), "art": ("course", "art")}
    return C.to_records(cells, columns)


def _with_deletes(spark: SparkSession, tables_dir: str, kind: str, family: str | None, suffix: str) -> DataFrame:
    mutations, schemas = _log(spark, tables_dir)
    keys = (
        mutations.where((F.col("table_name") == "scores") & F.col("row_key").endswith(suffix))
        .select("row_key")
    )
    first_id = mutations.agg(F.max("mutation_id")).first()[0] or 0
    deletes = C.delete_mutations(keys, "scores", DELETE_AT_MS, kind=kind, family=family, first_id=first_id + 1)
    log = mutations.unionByName(deletes)
    cells = C.current_cells(log, schemas).where(F.col("table_name") == "scores")
    return cells.select("row_key", "family", "qualifier", "cell_ts", "value")


def cell_row_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete whole ``scores`` rows whose key ends in '7' at the delete time; newer puts survive."""
    return _with_deletes(spark, tables_dir, "delete_row", None, "7")


def cell_family_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete the ``course`` family of ``scores`` rows whose key ends in '3' at the delete time."""
    return _with_deletes(spark, tables_dir, "delete_family", "course", "3")


def cell_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ``profiles`` row as newline-joined JSON cell objects with escaped bytes."""
    return C.export_json(_table_cells(spark, tables_dir, "profiles"))


def cell_column_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per current value of ``scores`` column ``grade:`` (empty qualifier)."""
    cells = C.scan_column(current(spark, tables_dir), "scores", "grade", "")
    return C.value_tally(cells)


def cell_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count words of ``profiles`` column ``info:name`` and write the counts back as cells."""
    cells = C.scan_column(current(spark, tables_dir), "profiles", "info", "name")
    text = C.utf8_text(F.col("value"))
    words = cells.where(text.isNotNull()).select(F.explode(split_keep_inner(text, "[ ]")).alias("word"))
    counts = (
        words.where(F.col("word") != "")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("wcount"))
        .select(F.concat(F.col("word"), F.lit(f"-COUNT-{WORD_COUNT_RUN_MS}")).alias("row_key"), "word", "wcount")
    )
    target = work_dir(spark, "word-count-cells")
    C.to_cells(counts, "row_key", "count", ["word", "wcount"], ts=WORD_COUNT_RUN_MS).write.parquet(target)
    stored = spark.read.parquet(target)
    back = C.to_records_text(stored, {"word": ("count", "word"), "wcount": ("count", "wcount")})
    return back.select("row_key", "word", F.col("wcount").cast("long").alias("wcount"))


def product_total_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace per-product sold quantity totals in a product table; other products keep 0."""
    target_path = work_dir(spark, "product-totals")
    part = read_table(spark, tables_dir, "part")
    part.select(F.col("p_partkey").alias("prod_id"), F.lit(0.0).alias("sale_count")).write.parquet(f"{target_path}/v0")
    facts = read_table(spark, tables_dir, "lineitem")
    stored = spark.read.parquet(f"{target_path}/v0")
    upsert_totals(stored, facts, "prod_id", "sale_count", "l_partkey", "l_quantity").write.parquet(f"{target_path}/v1")
    return spark.read.parquet(f"{target_path}/v1")


def cells_from_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records as sparse ``info`` cells keyed by the customer key, one per non-null column."""
    customers = read_table(spark, tables_dir, "customer")
    return C.to_cells(customers, F.col("c_custkey").cast("string"), "info",
                      ["c_name", "c_nationkey", "c_acctbal", "c_mktsegment"], ts=0, seq=0)


def cell_versions_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell's newest values, as many as its family keeps."""
    return C.cell_versions(*_log(spark, tables_dir))


# Changes are listed from this time on: 2026-11-03 00:00 UTC in epoch ms.
DIFF_SINCE_MS = 1793664000000


def cell_snapshot_diff(spark: SparkSession, tables_dir: str, since_ms: int = DIFF_SINCE_MS) -> DataFrame:
    """What mutations since a given time changed in the store: cells added, removed or given another value."""
    mutations, schemas = _log(spark, tables_dir)
    before = C.current_cells(mutations.where(F.col("cell_ts") < since_ms), schemas)
    return C.changed_cells(before, C.current_cells(mutations, schemas))


def cell_table_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create namespaces and cell tables from the declarations, drop ``archive``, report the catalog."""
    from tessera.sources.catalog import create_cell_tables, drop_cell_table, cell_catalog

    schemas = read_table(spark, tables_dir, "cell_schemas")
    root = work_dir(spark, "cell-catalog")
    create_cell_tables(spark, schemas, root)
    drop_cell_table(spark, schemas, "archive")
    return cell_catalog(spark, schemas)


def request_ingest_cells(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                         source: DataFrame | None = None, every: str = "2 seconds", files_per_batch: int | None = None) -> DataFrame:
    """Stream ``req-log`` records into a keyed cell table, exactly once per record.

    A later run on the same ``state_dir`` goes on where the last one stopped. The table is read until
    all of it is stored; a live ``source`` of records is read in batches at the interval ``every``.
    """
    sink, checkpoint = stream_paths(spark, "request-cells", state_dir)
    quarantine = f"{sink}-quarantine"
    records = source if source is not None else table_stream(spark, tables_dir, "inbound_messages", files_per_batch)
    stream = records.where(F.col("topic") == "req-log")

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, sink, quarantine)

    run_batches(stream, handle, checkpoint, every if source is not None else None)
    return read_cells(spark, sink)


def user_latest_event_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay events as keyed messages into cells and count users per latest event type.

    Events become messages (key = user, value = event type, offset = place in
    order of time, id and type); they are staged as ordered files, streamed through the
    same cell ingest as broker records, and the newest cell per user decides
    the user's latest type.
    """
    from tessera.plans.messages import replay_events_as_messages

    staged, schema = replay_events_as_messages(spark, tables_dir)
    sink, checkpoint = stream_paths(spark, "event-cells")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(staged)
    # Event times keep microseconds so the newest cell follows event time exactly.
    ts = F.unix_micros(F.col("arrival_ts"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, sink, f"{sink}-quarantine", ts=ts)

    run_batches(stream, handle, checkpoint)
    cells = read_cells(spark, sink)
    newest = C.newest_cells(cells, key=["row_key"], order=["ts", "seq", "value"])
    return newest.groupBy(F.col("value").cast("string").alias("event_type")).agg(F.count(F.lit(1)).alias("n"))


USER_LATEST_EVENT_TALLY_SQL = """
SELECT event_type, count(*)::BIGINT AS n FROM (
  SELECT user_id, event_type,
         row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC, event_type DESC) AS rn
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
) WHERE rn = 1 GROUP BY event_type
"""


PRODUCT_TOTAL_UPSERT_SQL = """
WITH f AS (SELECT l_partkey AS prod_id, sum(l_quantity) AS s FROM lineitem
           WHERE l_partkey IS NOT NULL AND l_quantity IS NOT NULL GROUP BY l_partkey),
t AS (SELECT p_partkey AS prod_id, 0.0::DOUBLE AS sale_count FROM part)
SELECT coalesce(t.prod_id, f.prod_id) AS prod_id, coalesce(f.s, t.sale_count)::DOUBLE AS sale_count
FROM t FULL OUTER JOIN f ON t.prod_id = f.prod_id
"""


# Current cells of every table in SQL: valid visible puts, newest by (cell_ts, mutation_id).
CURRENT_CELLS_SQL = """
WITH puts AS (
  SELECT m.* FROM cell_mutations m
  JOIN (SELECT DISTINCT table_name, family FROM cell_schemas) s
    ON m.table_name = s.table_name AND m.family = s.family
  WHERE m.kind = 'put' AND m.qualifier IS NOT NULL),
rd AS (SELECT table_name, row_key, max(cell_ts) AS t FROM cell_mutations WHERE kind = 'delete_row' GROUP BY 1, 2),
fd AS (SELECT table_name, row_key, family, max(cell_ts) AS t FROM cell_mutations
       WHERE kind = 'delete_family' AND family IS NOT NULL GROUP BY 1, 2, 3),
vis AS (
  SELECT p.* FROM puts p
  LEFT JOIN rd ON rd.table_name = p.table_name AND rd.row_key = p.row_key
  LEFT JOIN fd ON fd.table_name = p.table_name AND fd.row_key = p.row_key AND fd.family = p.family
  WHERE (rd.t IS NULL OR p.cell_ts > rd.t) AND (fd.t IS NULL OR p.cell_ts > fd.t)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                               ORDER BY cell_ts DESC, mutation_id DESC) AS rn FROM vis)
SELECT table_name, row_key, family, qualifier, cell_ts, cell_value AS value FROM ranked WHERE rn = 1
"""

CELL_MUTATIONS_APPLY_SQL = CURRENT_CELLS_SQL

CELL_COLUMN_SCAN_SQL = f"""
SELECT row_key, cell_ts, value FROM ({CURRENT_CELLS_SQL})
WHERE table_name = 'scores' AND family = 'course' AND qualifier = 'math'
"""

CELL_ROW_COUNT_SQL = f"""
SELECT t.table_name, coalesce(c.rows, 0)::BIGINT AS rows
FROM (SELECT DISTINCT table_name FROM cell_schemas) t
LEFT JOIN (SELECT table_name, count(DISTINCT row_key) AS rows FROM ({CURRENT_CELLS_SQL}) GROUP BY 1) c USING (table_name)
"""

CELL_COLUMN_TALLY_SQL = f"""
SELECT value, count(*)::BIGINT AS n FROM ({CURRENT_CELLS_SQL})
WHERE table_name = 'scores' AND family = 'grade' AND qualifier = '' GROUP BY value
"""

CELL_GET_ROWS_SQL = f"""
SELECT row_key, family, qualifier, cell_ts, value FROM ({CURRENT_CELLS_SQL})
WHERE table_name = 'request_cells'
  AND row_key IN (SELECT msg_key FROM inbound_messages WHERE msg_key IS NOT NULL)
"""

CELL_FULL_SCAN_SQL = f"""
SELECT row_number() OVER (ORDER BY table_name, row_key, family, qualifier)::BIGINT AS pos,
       table_name, row_key, family, qualifier, cell_ts, value
FROM ({CURRENT_CELLS_SQL})
"""

CELLS_FROM_RECORDS_SQL = """
SELECT c_custkey::VARCHAR AS row_key, 'info' AS family, q AS qualifier, 0::BIGINT AS ts, 0::BIGINT AS seq,
       encode(v) AS value
FROM (
  SELECT c_custkey, 'c_name' AS q, c_name AS v FROM customer
  UNION ALL SELECT c_custkey, 'c_nationkey', c_nationkey::VARCHAR FROM customer
  UNION ALL SELECT c_custkey, 'c_mktsegment', c_mktsegment FROM customer)
WHERE v IS NOT NULL
"""

CELLS_TO_RECORDS_SQL = f"""
WITH c AS (SELECT row_key, family, qualifier, try(decode(value)) AS t FROM ({CURRENT_CELLS_SQL}) WHERE table_name = 'scores'),
p AS (SELECT row_key, family, qualifier,
             CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS INTEGER) END AS v FROM c)
SELECT row_key,
       max(v) FILTER (WHERE family = 'grade' AND qualifier = '') AS grade,
       max(v) FILTER (WHERE family = 'course' AND qualifier = '') AS course,
       max(v) FILTER (WHERE family = 'course' AND qualifier = 'math') AS math,
       max(v) FILTER (WHERE family = 'course' AND qualifier = 'art') AS art
FROM p GROUP BY row_key
"""

CELL_SNAPSHOT_DIFF_SQL = f"""
WITH after AS ({CURRENT_CELLS_SQL}),
before AS ({CURRENT_CELLS_SQL.replace("FROM cell_mutations", f"FROM (SELECT * FROM cell_mutations WHERE cell_ts < {DIFF_SINCE_MS})")})
SELECT table_name, row_key, family, qualifier,
       CASE WHEN b.cell_ts IS NULL THEN 'added' WHEN a.cell_ts IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.value AS old_value, a.value AS new_value
FROM after a FULL JOIN before b USING (table_name, row_key, family, qualifier)
WHERE a.cell_ts IS NULL OR b.cell_ts IS NULL OR a.value IS DISTINCT FROM b.value
"""
