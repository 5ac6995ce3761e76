"""Similar items, cell versions and samples with replacement, against brute force."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators import cells as C
from tessera.operators import sampling as S
from tessera.plans import cells, clicks, messages, relational
from tessera.session import work_dir


@pytest.mark.parametrize("block", [3, 200])
def test_item_similarities_match_all_pairs(spark, block):
    rng = random.Random(1)
    # Made-up traces: user "busy" has every item, and some pairs repeat.
    rows = [(f"u{rng.randrange(20)}", rng.randrange(40)) for _ in range(150)] + [("busy", i) for i in range(40)] * 2
    users = defaultdict(set)
    for user, item in rows:
        users[item].add(user)
    expected = set()
    for i, own in users.items():
        scores = sorted((-len(own & users[j]) / len(own | users[j]), j) for j in users if j != i and own & users[j])
        expected |= {(i, n + 1, j, -s) for n, (s, j) in enumerate(scores[:4])}
    found = messages.item_similarities(spark.createDataFrame(rows, "user_id string, item_id long"), limit=4, block=block)
    assert {tuple(r) for r in found.select("item_id", "rank", "candidate_id", "score").collect()} == expected


def test_built_similarities_feed_recommendations(spark, tables):
    scores = messages.item_similarity_build(spark, tables)
    lists = defaultdict(dict)
    for r in scores.collect():
        lists[r.item_id][r["rank"]] = str(r.candidate_id)
    served = messages.trace_recommendations(spark, tables, scores=scores).collect()
    assert served and all(r.recs.split("{/c}") == [lists[r.item_id][n] for n in sorted(lists[r.item_id])] for r in served)


def test_cell_versions(spark, tables):
    put = lambda i, ts, value, family="f": (i, "t", "r", family, "q", ts, "put", None if value is None else value.encode())
    log = [put(1, 10, "a"), put(2, 30, "b"), put(4, 30, "c"), put(3, 30, "x"), put(5, 20, None), put(6, 5, "old"), put(7, 40, "other", "g"), put(8, 50, "no", "h"),
           (9, "t", "r", "f", None, 5, "delete_family", None)]
    mutations = spark.createDataFrame(log, "mutation_id long, table_name string, row_key string, family string, qualifier string, cell_ts long, kind string, cell_value binary")
    schemas = spark.createDataFrame([("t", "n", "f", 2), ("t", "n", "g", 0), ("t", "n", "g", 0)], "table_name string, namespace string, family string, max_versions int")
    found = {(r.family, r.version, r.cell_ts, r.value and bytes(r.value)) for r in C.cell_versions(mutations, schemas).collect()}
    assert found == {("f", 1, 30, b"c"), ("f", 2, 20, None)}
    newest = cells.cell_versions_scan(spark, tables).where("version = 1").drop("version")
    current = cells.cell_mutations_apply(spark, tables).select(newest.columns)
    assert Counter(map(str, newest.collect())) == Counter(map(str, current.collect()))


def test_draws_with_replacement(spark, monkeypatch):
    monkeypatch.setattr(S, "DRAWS_PER_ROW", 70)
    # A hot key, a key with one row, a null key and repeated rows.
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 < 2, "hot").when(F.col("id") == 2, "one").when(F.col("id") % 7 > 0, "b").alias("k"), F.floor(F.col("id") / 4).alias("v"))
    folder = work_dir(spark, "numbered")
    S.numbered(rows, "k").write.parquet(folder)
    rows = spark.read.parquet(folder)
    sizes = {r.k: r["count"] for r in rows.groupBy("k").count().collect()}
    for sample, by in ((S.draw_exact(rows, 0.1, 7, "k"), True), (S.draw_exact(rows, 3000, 7), False), (S.draw_fraction(rows, 0.1, 7), False)):
        drawn = sorted(map(tuple, sample.select("k", "v", "row").collect()), key=str)
        assert drawn == sorted(map(tuple, sample.repartition(3).select("k", "v", "row").collect()), key=str)
        counts = Counter(k for k, _, _ in drawn)
        times = Counter(Counter(row for _, _, row in drawn).values())
        assert times[1] > 10 * times[2] > 0
        for k, n in sizes.items():
            assert counts[k] == -(-n // 10) if by else abs(counts[k] - n * (0.15 if len(drawn) == 3000 else 0.1)) <= 5 * math.sqrt(n * 0.15) + 2
    assert S.draw_exact(rows, 3000, 7).count() == 3000 and S.draw_exact(rows.limit(0), 5, 7).count() == 0


def test_replacement_report_keeps_its_bounds(spark, tables):
    report = relational.replacement_sample_report(spark, tables).collect()
    assert sum(r.total for r in report) == spark.read.parquet(f"{tables}/events.parquet").count()
    for r in report:
        assert r.exact_n == -(-r.total // 10) and abs(r.approx_n - r.total / 10) <= 5 * math.sqrt(r.total / 10) + 2
        assert abs(r.exact_rows - r.total * (1 - (1 - 1 / r.total) ** r.exact_n)) <= 0.4 * math.sqrt(r.total) + 2
    assert all(abs(sum(r[c] for r in report) - 1) < 1e-9 for c in ("share", "approx_share", "exact_share"))


def test_purchase_funnel_matches_sql(spark, tables, duck):
    expected = {(str(day)[:10], *counts) for day, *counts in duck.execute(clicks.PURCHASE_FUNNEL_SQL).fetchall()}
    assert {(str(r.day), r.viewers, r.clickers, r.buyers) for r in clicks.purchase_funnel(spark, tables).collect()} == expected
