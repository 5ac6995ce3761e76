"""Streams that go on from stored totals, sketches and open windows."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tessera.plans import clicks, posts
from tessera.session import work_dir
from tessera.streaming.state import LatestState, MergedState, first_deliveries, subfolders

START = datetime(2026, 11, 2, tzinfo=timezone.utc)


def rows_of(df):
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("job,table,order", [
    (posts.running_word_counts, "short_posts", "posted_at"),
    (posts.heavy_hitter_users, "short_posts", "posted_at"),
    (posts.distinct_user_sketch, "short_posts", "posted_at"),
    (posts.trending_hashtags, "short_posts", "posted_at"),
    (clicks.zip_error_rates, "page_views", "arrival_ts"),
    (clicks.active_user_windows, "page_views", "arrival_ts"),
], ids=lambda x: getattr(x, "__name__", None))
def test_two_runs_on_one_state_folder_equal_one(spark, tables, job, table, order):
    folder, state = work_dir(spark, "growing-table"), work_dir(spark, "stream-state")
    rows = spark.read.parquet(f"{tables}/{table}.parquet")
    middle = rows.agg(F.percentile(F.unix_micros(order), 0.5)).first()[0]
    early = F.unix_micros(order) <= int(middle)
    rows.where(early).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    first = rows_of(job(spark, folder, state_dir=state))
    # The second run gets the later rows, and some earlier ones are delivered again.
    repeats = rows.where(early).limit(50)
    rows.where(~early).unionByName(repeats).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
    again = rows_of(job(spark, folder, state_dir=state))
    assert again == rows_of(job(spark, tables)) and again != first
    # Nothing new: nothing changes.
    assert rows_of(job(spark, folder, state_dir=state)) == again


def test_merged_state_ignores_later_and_repeated_batches(spark):
    state = MergedState(spark, work_dir(spark, "merged"), ["k"], {"n": F.sum, "top": F.max}, fold_every=3)
    part = lambda *rows: spark.createDataFrame(rows, "k string, n long, top long")
    assert state.before() is None
    state.seed(part(("a", 100, 0)))
    for batch in range(8):
        state.add(part(("a", 1, batch), ("a", 1, 0), (None, 5, batch)), batch)
    state.seed(part(("a", 999, 999)))
    state.add(part(("a", 50, 4)), 4)
    state.add(part(("a", 2, 5), (None, 5, 5)), 5)
    assert {tuple(r) for r in state.before(2).collect()} == {("a", 104, 1), (None, 10, 1)}
    # Batches 0 to 7 add 2 each, but for the replaced batch 4; the fold at 5 has its new part.
    assert {tuple(r) for r in state.before().collect()} == {("a", 100 + 7 * 2 + 50, 7), (None, 35, 7)}


def test_a_copy_is_known_however_late_and_a_batch_can_run_again(spark):
    folder = work_dir(spark, "seen")
    batch = lambda *ids: spark.createDataFrame([(i, START + timedelta(hours=i) if i < 90 else None) for i in ids], "id long, t timestamp")

    def run(batch_id, *ids):
        with first_deliveries(batch(*ids), batch_id, folder, ["id"], "t") as fresh:
            return sorted(r.id for r in fresh.collect())

    assert run(0, 1, 2, 2, 99) == [1, 2, 99]
    assert run(1, 2, 3, 99, 98) == [3, 98]
    assert run(1, 2, 3, 99, 98) == [3, 98]
    assert run(2, 1, 40, 3) == [40]
    assert len(subfolders(spark, folder)) == 5


def test_open_windows_do_not_pile_up(spark):
    """Six batches of views, one minute each: from the third on, as many panes are kept after each."""
    folder, state = work_dir(spark, "views"), work_dir(spark, "views-state")
    sizes = []
    for minute in range(6):
        times = [START + timedelta(minutes=minute, seconds=s) for s in range(60)]
        rows = [(minute * 60 + i, t, t, "u", 500 if i % 3 else 200, 1, 1) for i, t in enumerate(times)]
        views = spark.createDataFrame(rows, "view_id long, view_ts timestamp, arrival_ts timestamp, url string, status int, zip_code int, user_id int")
        views.coalesce(1).write.mode("append").parquet(f"{folder}/page_views.parquet")
        found = clicks.zip_error_rates(spark, folder, state_dir=state)
        sizes.append(LatestState(spark, f"{state}/checkpoint-open").before().count())
    assert len(set(sizes[2:])) == 1 and found.where("views = 30").count() == (360 - 30) // 2 + 1
