"""Click-stream jobs over ``page_views``: per-batch and sliding counts, error rates, audits.

Re-delivered views repeat their ``view_id`` and count once. Windows follow the
view time, are aligned to the epoch, and every row counts however late unless
a job states a cut-off.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.operators.udf import fold_by_key, map_column
from tessera.session import bounded_broadcast, read_table, work_dir
from tessera.streaming.panes import fold_windows, read_panes, run_pane_stream
from tessera.streaming.runner import folder_stream, run_distinct_batches, stage_batches, stream_paths, table_stream, write_batch_partition
from tessera.streaming.state import LatestState, MergedState
from tessera.streaming.windows import pane_start, tumbling_start, window_ends

MICROS = 1_000_000


def _views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_views")


def _view_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, tables_dir, "page_views")


def _tumbling(spark: SparkSession, sink: str, keys: list[str], name: str) -> DataFrame:
    panes = read_panes(spark, sink)
    return panes.groupBy(F.col("pane").alias(name), *keys).agg(F.sum("n").cast("long").alias("n"))


def page_counts_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per URL in each 1-second batch of view time."""
    sink, checkpoint = stream_paths(spark, "page-counts")
    run_pane_stream(_view_stream(spark, tables_dir), "view_ts", ["url"], 1, 1, sink, checkpoint, once=["view_id"])
    return _tumbling(spark, sink, ["url"], "batch_start")


def sliding_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per URL over 10-second windows ending every 2 seconds."""
    sink, checkpoint = stream_paths(spark, "sliding-page-counts")
    run_pane_stream(_view_stream(spark, tables_dir), "view_ts", ["url"], 10, 2, sink, checkpoint, once=["view_id"])
    return fold_windows(read_panes(spark, sink), ["url"], 10, 2)


# Rows arriving later than this after a window's end no longer count for it.
ERROR_RATE_CUTOFF_S = 60
ERROR_RATE_FLAG = 0.05


def zip_error_rates(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Share of non-200 responses per zip over 30-second windows every 2 seconds, flagged above 5%.

    A row counts for a window only when it arrived at most 60 s after the
    window's end. Rows are pre-aggregated per 2-second pane together with the
    earliest window end they may still count for, so the cut-off stays exact.

    Views are streamed in the order of arrival. Once a view has arrived more than 60 s after a window's end, the window is
    final and written out once, and only panes of open windows are kept for the next batch. Windows still open when the
    stream has read everything are returned as they stand. A later run on the same ``state_dir`` goes on from there.
    """
    length, step = 30, 2
    sink, checkpoint = stream_paths(spark, "zip-error-rates", state_dir)
    arrived = MergedState(spark, f"{checkpoint}-arrived", [], {"until": F.max})
    open_panes = LatestState(spark, f"{checkpoint}-open")
    s = step * MICROS
    earliest_end = (
        F.ceil((F.unix_micros("arrival_ts") - F.lit(ERROR_RATE_CUTOFF_S * MICROS)) / F.lit(s)).cast("long") * F.lit(s)
    )

    def last_final(state: DataFrame | None) -> int:
        """Windows that end before this time (epoch microseconds) are final."""
        until = state.first()["until"] if state is not None else None
        return 0 if until is None else until - ERROR_RATE_CUTOFF_S * MICROS

    def handle(views: DataFrame, batch_id: int) -> None:
        panes = views.where(F.col("zip_code").isNotNull()).groupBy(
            pane_start("view_ts", length, step).alias("pane"), "zip_code", earliest_end.alias("min_end")
        ).agg(F.count(F.lit(1)).alias("views"), F.count_if(F.col("status") != 200).alias("errors"))
        before = open_panes.before(batch_id)
        panes = (panes if before is None else panes.unionByName(before)).persist()
        arrived.add(views.agg(F.max(F.unix_micros("arrival_ts")).alias("until")), batch_id)
        was, now = last_final(arrived.before(batch_id)), last_final(arrived.before(batch_id + 1))
        end = F.unix_micros("window_end")
        write_batch_partition(_zip_windows(panes, length, step).where((end >= was) & (end < now)), sink, batch_id)
        open_panes.put(panes.where(F.unix_micros("pane") + length * MICROS >= now), batch_id)
        panes.unpersist()

    run_distinct_batches(_view_stream(spark, tables_dir), handle, checkpoint, ["view_id"], "view_ts")
    still_open = _zip_windows(open_panes.before(), length, step).where(F.unix_micros("window_end") >= last_final(arrived.before()))
    rate = F.col("errors").cast("double") / F.col("views").cast("double")
    return spark.read.parquet(sink).drop("batch_id").unionByName(still_open).select(
        "window_end", "zip_code", "views", "errors", rate.alias("rate"), (rate > ERROR_RATE_FLAG).alias("flagged")
    )


def _zip_windows(panes: DataFrame, length: int, step: int) -> DataFrame:
    """Views and errors per window and zip, each pane counting only for windows that end at its ``min_end`` or later."""
    spread = panes.select(
        F.explode(window_ends("pane", length, step)).alias("window_end"), "zip_code", "min_end", "views", "errors"
    ).where(F.unix_micros("window_end") >= F.col("min_end"))
    return spread.groupBy("window_end", "zip_code").agg(
        F.sum("views").cast("long").alias("views"), F.sum("errors").cast("long").alias("errors")
    )


def active_user_windows(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Exact distinct users over 15-second windows ending every 2 seconds.

    A stream writes each batch's distinct (pane, user) pairs per 1-second pane, and only those pairs are copied into the
    windows holding the pane. Windows are folded when read, so late views count, and the stream itself keeps no state. A
    later run on the same ``state_dir`` reads new views only.
    """
    length, step = 15, 2
    sink, checkpoint = stream_paths(spark, "active-users", state_dir)
    views = _view_stream(spark, tables_dir).where(F.col("user_id").isNotNull())
    run_pane_stream(views, "view_ts", ["user_id"], length, step, sink, checkpoint)
    pairs = read_panes(spark, sink).select("pane", "user_id").distinct()
    spread = pairs.select(F.explode(window_ends("pane", length, step)).alias("window_end"), "user_id").distinct()
    return spread.groupBy("window_end").agg(F.count(F.lit(1)).alias("users"))


def page_view_user_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each page-view batch to the static table of known users; unknown users drop out."""
    sink, checkpoint = stream_paths(spark, "view-user-join")
    users = bounded_broadcast(read_table(spark, tables_dir, "site_users"))

    def handle(views: DataFrame, batch_id: int) -> None:
        write_batch_partition(views.join(users, "user_id").select("view_id", "view_ts", "url", "user_id", "user_name"), sink, batch_id)

    run_distinct_batches(_view_stream(spark, tables_dir), handle, checkpoint, ["view_id"], "view_ts")
    return spark.read.parquet(sink).drop("batch_id")


# A longer pause between two views ends a visit.
VISIT_GAP_S = 1800


def visit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's views grouped into visits, with entry page, exit page and length.

    A very active user is not sorted in one task: views are numbered within (user, day), and only one row per user and
    day, with its last view and its number of new visits, is carried over to the next day.
    """
    views = _views(spark, tables_dir).dropDuplicates(["view_id"]).where(F.col("user_id").isNotNull()).select(
        "user_id", "view_id", "view_ts", "url", tumbling_start("view_ts", 86400).alias("_day"))
    gap = VISIT_GAP_S * MICROS
    within = Window.partitionBy("user_id", "_day").orderBy("view_ts", "view_id")
    at = F.unix_micros("view_ts")
    # Visits that begin after a pause within the day; whether the day's first view goes on with a visit is known below.
    marked = views.withColumn("_new", F.coalesce((at - F.lag(at).over(within) > gap).cast("int"), F.lit(0)))
    days = marked.groupBy("user_id", "_day").agg(F.min(at).alias("_first"), F.max(at).alias("_last"), F.sum("_new").alias("_visits"))
    by_day = Window.partitionBy("user_id").orderBy("_day")
    days = days.withColumn("_opens", F.coalesce((F.col("_first") - F.lag("_last").over(by_day) > gap).cast("int"), F.lit(1)))
    before = F.coalesce(F.sum(F.col("_visits") + F.col("_opens")).over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = days.select("user_id", "_day", (before + F.col("_opens")).alias("_start"))
    numbered = marked.withColumn("_nth", F.sum("_new").over(within)).join(starts, ["user_id", "_day"])
    order = F.struct("view_ts", "view_id")
    return numbered.groupBy("user_id", (F.col("_start") + F.col("_nth")).alias("_visit")).agg(
        F.min("view_ts").alias("session_start"), F.max("view_ts").alias("session_end"), F.count(F.lit(1)).alias("views"),
        F.count_distinct("url").alias("pages"), F.min_by("url", order).alias("entry_url"), F.max_by("url", order).alias("exit_url"),
    ).drop("_visit")


# Clicks and purchases count for a user's first view of a day up to this many hours later.
FUNNEL_HOURS = 24


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, users who viewed something, those who then clicked, and those who then bought, each within 24 hours.

    A step is looked up under its user and day: an event can only serve entries of its own date and of the one before, so it is
    joined under these two and no user's whole history comes together.
    """
    events = read_table(spark, tables_dir, "events").select("user_id", F.col("ts").cast("timestamp").alias("at"), "event_type").where(
        F.col("user_id").isNotNull() & F.col("at").isNotNull())
    of = lambda kind: events.where(F.col("event_type") == kind)
    entries = of("view").groupBy("user_id", F.to_date("at").alias("day")).agg(F.min("at").alias("entry"))

    def first_after(reached: DataFrame, kind: str, step: str, name: str) -> DataFrame:
        """Add ``name``, the earliest event of ``kind`` after ``step`` that is still in time."""
        served = of(kind).select("user_id", "at", F.explode(F.array(F.to_date("at"), F.date_sub(F.to_date("at"), 1))).alias("day"))
        in_time = (F.col("at") > F.col(step)) & (F.col("at") <= F.col("entry") + F.expr(f"INTERVAL {FUNNEL_HOURS} HOURS"))
        found = reached.join(served, ["user_id", "day"]).where(in_time).groupBy("user_id", "day").agg(F.min("at").alias(name))
        return reached.join(found, ["user_id", "day"], "left")

    # The earliest click leaves the most time to buy, so no later one has to be tried.
    reached = first_after(first_after(entries, "click", "entry", "click"), "purchase", "click", "purchase")
    return reached.groupBy("day").agg(F.count("entry").alias("viewers"), F.count("click").alias("clickers"), F.count("purchase").alias("buyers"))


# Views arriving more than this many seconds after they happened count as late.
LATE_AFTER_S = 30


def late_arrival_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly delivery audit by arrival time: rows, distinct views, re-deliveries, late views, worst delay."""
    views = _views(spark, tables_dir)
    delay = (F.unix_micros("arrival_ts") - F.unix_micros("view_ts")) / F.lit(float(MICROS))
    hourly = views.groupBy(tumbling_start("arrival_ts", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("view_id").alias("views"),
        F.count_distinct(F.when(delay > LATE_AFTER_S, F.col("view_id"))).alias("late"),
        F.max(delay).alias("max_delay_s"),
    )
    return hourly.select(
        "hour_start", "rows", "views", (F.col("rows") - F.col("views")).alias("redelivered"), "late", "max_delay_s"
    )


def replayed_offset_mod_counts(spark: SparkSession, tables_dir: str, batches_per_file: int = 6 * 3600) -> DataFrame:
    """Replay views in arrival order as staged files and count rows per 1-second batch by id modulo 10.

    The table is staged as one file per six hours of arrival time, streamed one file
    per trigger; every row counts, re-deliveries included.
    """
    views = _views(spark, tables_dir).select("view_id", "arrival_ts")
    staged = work_dir(spark, "replay-stage")
    keyed = views.withColumn("_file", tumbling_start("arrival_ts", batches_per_file))
    stage_batches(keyed, staged, "_file", ["arrival_ts", "view_id"])
    sink, checkpoint = stream_paths(spark, "replay-counts")
    stream = folder_stream(spark, staged, keyed.schema).withColumn("bucket", F.pmod("view_id", F.lit(10)).cast("int"))
    run_pane_stream(stream, "arrival_ts", ["bucket"], 1, 1, sink, checkpoint)
    return _tumbling(spark, sink, ["bucket"], "batch_start").select("batch_start", "bucket", "n")


# Path sections of the site: first path segment -> section name.
SECTIONS = {"item": "catalog", "news": "editorial", "help": "support", "contact": "support"}


def url_section(urls: pd.Series, sections: dict) -> pd.Series:
    """First path segment of each URL looked up in ``sections``; '' gives 'front', unknown 'other'."""
    path = urls.str.replace(r"^[a-zA-Z][a-zA-Z0-9+.\-]*://[^/]*", "", regex=True)
    segment = path.str.lstrip("/").str.split("/", n=1).str[0].str.split("?", n=1).str[0].str.split("#", n=1).str[0]
    out = segment.map(lambda s: "front" if s == "" else sections.get(s, "other"))
    return out.where(urls.notna(), None)


def row_map_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section of each view's URL from a user function with broadcast side data."""
    views = _views(spark, tables_dir)
    section = map_column(views, "url", url_section, StringType(), SECTIONS)
    return views.select("view_id", section.alias("section"))


def _url_stats_zero():
    return {"views": 0, "errors": 0, "first_view": None, "last_view": None, "users": set()}


def _url_stats_add(state, rows: pd.DataFrame):
    state["views"] += len(rows)
    state["errors"] += int((rows["status"] >= 400).sum())
    ts = rows["view_ts"].dropna()
    if len(ts):
        lo, hi = ts.min(), ts.max()
        state["first_view"] = lo if state["first_view"] is None else min(state["first_view"], lo)
        state["last_view"] = hi if state["last_view"] is None else max(state["last_view"], hi)
    state["users"].update(int(u) for u in rows["user_id"].dropna().unique())
    return state


def _url_stats_merge(a, b):
    a["views"] += b["views"]
    a["errors"] += b["errors"]
    for k, pick in (("first_view", min), ("last_view", max)):
        vals = [v for v in (a[k], b[k]) if v is not None]
        a[k] = pick(vals) if vals else None
    a["users"] |= b["users"]
    return a


def _url_stats_finish(state):
    return {
        "views": state["views"], "errors": state["errors"], "first_view": state["first_view"],
        "last_view": state["last_view"], "users": len(state["users"]),
    }


def user_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL, a user-defined mergeable aggregate: views, errors, first and last view, distinct users."""
    views = _views(spark, tables_dir).dropDuplicates(["view_id"]).select("url", "status", "view_ts", "user_id")
    schema = "views long, errors long, first_view timestamp, last_view timestamp, users long"
    return fold_by_key(views, ["url"], _url_stats_zero, _url_stats_add, _url_stats_merge, _url_stats_finish, schema)


def bag_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag union of view, post and observation ids and times, tagged with the source table."""
    from tessera.operators.relational import union_all

    parts = [
        read_table(spark, tables_dir, "page_views").select(
            F.lit("page_views").alias("source"), F.col("view_id").alias("id"), F.col("view_ts").alias("ts")),
        read_table(spark, tables_dir, "short_posts").select(
            F.lit("short_posts").alias("source"), F.col("post_id").alias("id"), F.col("posted_at").alias("ts")),
        read_table(spark, tables_dir, "ab_observations").select(
            F.lit("ab_observations").alias("source"), F.col("obs_id").alias("id"), F.col("observed_at").alias("ts")),
    ]
    return union_all(parts)


LATE_ARRIVAL_AUDIT_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, arrival_ts) AS hour_start, count(*)::BIGINT AS rows,
       count(DISTINCT view_id)::BIGINT AS views, (count(*) - count(DISTINCT view_id))::BIGINT AS redelivered,
       count(DISTINCT CASE WHEN epoch_us(arrival_ts) - epoch_us(view_ts) > 30000000 THEN view_id END)::BIGINT AS late,
       max((epoch_us(arrival_ts) - epoch_us(view_ts)) / 1e6) AS max_delay_s
FROM page_views GROUP BY 1
"""


def _window_ends_sql(ts: str, length: int, step: int) -> str:
    """DuckDB list of window ends (multiples of ``step`` seconds) whose window holds ``ts``."""
    s = step * 1_000_000
    return (f"range((epoch_us({ts}) // {s} + 1) * {s}, (epoch_us({ts}) + {length * 1_000_000}) // {s} * {s} + 1, {s})")


PAGE_COUNTS_PER_BATCH_SQL = """
SELECT time_bucket(INTERVAL 1 SECOND, view_ts) AS batch_start, url, count(*)::BIGINT AS n
FROM (SELECT DISTINCT ON (view_id) * FROM page_views) GROUP BY 1, 2
"""

SLIDING_PAGE_COUNTS_SQL = f"""
SELECT make_timestamp(e) AS window_end, url, count(*)::BIGINT AS n FROM (
  SELECT url, unnest({_window_ends_sql('view_ts', 10, 2)}) AS e FROM (SELECT DISTINCT ON (view_id) * FROM page_views))
GROUP BY 1, 2
"""

ACTIVE_USER_WINDOWS_SQL = f"""
SELECT make_timestamp(e) AS window_end, count(DISTINCT user_id)::BIGINT AS users FROM (
  SELECT user_id, unnest({_window_ends_sql('view_ts', 15, 2)}) AS e FROM page_views WHERE user_id IS NOT NULL)
GROUP BY 1
"""

ZIP_ERROR_RATES_SQL = f"""
SELECT make_timestamp(e) AS window_end, zip_code, count(*)::BIGINT AS views,
       count(*) FILTER (WHERE status <> 200)::BIGINT AS errors,
       (count(*) FILTER (WHERE status <> 200))::DOUBLE / count(*) AS rate,
       (count(*) FILTER (WHERE status <> 200))::DOUBLE / count(*) > 0.05 AS flagged
FROM (
  SELECT zip_code, status, arrival_ts, unnest({_window_ends_sql('view_ts', 30, 2)}) AS e
  FROM (SELECT DISTINCT ON (view_id) * FROM page_views) WHERE zip_code IS NOT NULL)
WHERE epoch_us(arrival_ts) <= e + 60000000
GROUP BY 1, 2
"""

REPLAYED_OFFSET_MOD_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 SECOND, arrival_ts) AS batch_start, (view_id % 10)::INT AS bucket, count(*)::BIGINT AS n
FROM page_views GROUP BY 1, 2
"""

PAGE_VIEW_USER_JOIN_SQL = """
SELECT v.view_id, v.view_ts, v.url, v.user_id, u.user_name
FROM (SELECT DISTINCT ON (view_id) * FROM page_views) v JOIN site_users u ON v.user_id = u.user_id
"""

BAG_UNION_SQL = """
SELECT 'page_views' AS source, view_id AS id, view_ts AS ts FROM page_views
UNION ALL SELECT 'short_posts', post_id, posted_at FROM short_posts
UNION ALL SELECT 'ab_observations', obs_id, observed_at FROM ab_observations
"""

VISIT_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT ON (view_id) * FROM page_views WHERE user_id IS NOT NULL),
g AS (SELECT *, coalesce(view_ts - lag(view_ts) OVER w > INTERVAL 30 MINUTE, true) AS opens FROM v
      WINDOW w AS (PARTITION BY user_id ORDER BY view_ts, view_id)),
s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY view_ts, view_id) AS visit FROM g)
SELECT user_id, min(view_ts) AS session_start, max(view_ts) AS session_end, count(*) AS views, count(DISTINCT url) AS pages,
       first(url ORDER BY view_ts, view_id) AS entry_url, last(url ORDER BY view_ts, view_id) AS exit_url
FROM s GROUP BY user_id, visit
"""

PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT user_id, ts::DATE AS day, min(ts) AS entry FROM e WHERE event_type = 'view' GROUP BY ALL),
f AS (SELECT day, EXISTS (FROM e c WHERE c.user_id = n.user_id AND c.event_type = 'click' AND c.ts > entry AND c.ts <= entry + INTERVAL 24 HOUR) AS clicked,
             EXISTS (FROM e c JOIN e p ON p.user_id = c.user_id AND p.ts > c.ts WHERE c.user_id = n.user_id AND c.event_type = 'click'
                     AND p.event_type = 'purchase' AND c.ts > entry AND p.ts <= entry + INTERVAL 24 HOUR) AS bought FROM n)
SELECT day, count(*) AS viewers, count(*) FILTER (WHERE clicked) AS clickers, count(*) FILTER (WHERE bought) AS buyers FROM f GROUP BY day
"""
