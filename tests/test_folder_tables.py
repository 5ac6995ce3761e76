"""Streams over tables stored as folders, complete JSON objects, and saved mixture parameters."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.functions.requests import is_json_object
from tessera.functions.traces import classify_envelopes
from tessera.plans import clicks, messages, models
from tessera.session import checkpoint_root, work_dir


@pytest.fixture(scope="module")
def split_tables(spark, tables):
    folder = work_dir(spark, "split-tables")
    for name in ("inbound_messages", "page_views", "site_users"):
        spark.read.parquet(f"{tables}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [messages.message_value_word_counts, clicks.sliding_page_counts, clicks.page_view_user_join])
def test_streams_read_folder_tables(spark, tables, split_tables, job):
    assert Counter(map(tuple, job(spark, split_tables).collect())) == Counter(map(tuple, job(spark, tables).collect())) != Counter()


def test_text_after_an_object_is_not_json(spark):
    # Made-up values: one whole object, and two with something behind it.
    rows = spark.createDataFrame([('{"a":1}',), ('{"a":1} x }',), ('{"a":1},{"a":2}',), (None,)], "v string")
    assert [r[0] for r in rows.select(is_json_object("v")).collect()] == [True, False, False, False]
    envelope = '{"Data":"0%3D7%3A9"}'
    found = classify_envelopes(spark.createDataFrame([(envelope,), (envelope + "x",)], "envelope string"))
    assert [r.status for r in found.select("status").collect()] == ["ok", "malformed"]


def test_mixture_saves_covariances(spark, tables):
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    models.gaussian_mixture(spark, tables)
    new = next(x for x in set(os.listdir(root)) - before if x.startswith("gmm-gaussians"))
    saved = spark.read.parquet(f"{root}/{new}")
    assert saved.count() == 3 and saved.filter(F.size("covariance") == 8).count() == 3
