"""How many micro-batches a table's stream takes, and that results don't depend on it."""

from collections import Counter

import pytest

from tessera.plans import clicks, messages, posts
from tessera.session import work_dir
from tessera.streaming import runner
from tessera.streaming.panes import fold_windows
from tessera.streaming.state import subfolders


@pytest.fixture(scope="module")
def many_files(spark, tables):
    folder = work_dir(spark, "many-files")
    for name in ("inbound_messages", "page_views", "short_posts", "site_users", "item_scores"):
        spark.read.parquet(f"{tables}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job,counted", [(posts.recoverable_post_word_counts, "out"), (messages.trace_recommendations, None)], ids=["words", "traces"])
def test_small_files_share_a_batch(spark, tables, many_files, monkeypatch, job, counted):
    expected = Counter(map(str, job(spark, tables).collect()))
    for size, batches in ((runner.BATCH_BYTES, 1), (1, 3)):
        monkeypatch.setattr(runner, "BATCH_BYTES", size)
        state = work_dir(spark, "batches")
        assert Counter(map(str, job(spark, many_files, state_dir=state).collect())) == expected
        if counted:
            assert len(subfolders(spark, f"{state}/{counted}")) == batches


@pytest.mark.parametrize("job", [messages.message_value_word_counts, clicks.sliding_page_counts, clicks.page_view_user_join], ids=lambda job: job.__name__)
def test_one_file_a_batch_gives_the_same_rows(spark, tables, many_files, monkeypatch, job):
    expected = Counter(map(str, job(spark, tables).collect()))
    monkeypatch.setattr(runner, "BATCH_BYTES", 1)
    assert Counter(map(str, job(spark, many_files).collect())) == expected != Counter()


def test_windows_are_written_out_only_after_all_sums(spark):
    # Panes lie on both sides of a border between spans of 10,000 windows and more, and overlap across it.
    span = (10 * 300 + 10_000) * 2
    seconds = [span * 70_000 + s for s in (-900, -598, -2, 0, 2, 4, 700)]
    panes = spark.createDataFrame([(s, "a", 2) for s in seconds] + [(seconds[2], None, 1)], "s long, k string, n long").selectExpr("timestamp_seconds(s) AS pane", "k", "n")
    found = fold_windows(panes, ["k"], 600, 2)
    expected = Counter()
    for s, k, n in [(s, "a", 2) for s in seconds] + [(seconds[2], None, 1)]:
        expected.update({(end, k): n for end in range(s + 2, s + 601, 2)})
    assert {(r.end, r.k): r.n for r in found.selectExpr("unix_seconds(window_end) AS end", "k", "n").collect()} == expected
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")
