from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators import sampling as S
from tessera.streaming.panes import fold_windows, pane_counts


def test_pane_windows_equal_direct_windows(spark):
    base = datetime(2026, 11, 2, tzinfo=timezone.utc)
    times = [base + timedelta(seconds=s, microseconds=m) for s, m in [(0, 0), (0, 999999), (1, 5), (14, 0), (15, 0), (33, 7)]]
    df = spark.createDataFrame([(t, "k") for t in times], "t timestamp, k string")
    for length, step in [(15, 2), (10, 2), (30, 2)]:
        got = {(r["window_end"].replace(tzinfo=timezone.utc), r["n"]) for r in
               fold_windows(pane_counts(df, "t", ["k"], length, step), ["k"], length, step).collect()}
        expect = Counter()
        for t in times:
            sec = t.timestamp()
            end = (int(sec // step) + 1) * step
            while end - length <= sec:
                expect[end] += 1
                end += step
        assert got == {(datetime.fromtimestamp(e, timezone.utc), n) for e, n in expect.items()}


def brute_closure(edges):
    nodes = {v for e in edges for v in e}
    reach = {v: set() for v in nodes}
    for s, d in edges:
        reach[s].add(d)
    changed = True
    while changed:
        changed = False
        for v in nodes:
            new = set().union(*[reach[w] for w in reach[v]]) - reach[v]
            if new:
                reach[v] |= new
                changed = True
    return sorted((s, d) for s in nodes for d in reach[s])


# A small graph with a cycle, a self-loop, a repeated edge and two components.
EDGES = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (5, 6), (5, 6), (7, 5)]


def test_closure_components_triangles(spark):
    edges = spark.createDataFrame(EDGES, "src long, dst long")
    got = sorted(tuple(r) for r in G.transitive_closure(edges).collect())
    assert got == brute_closure(EDGES)
    comps = {r["vertex"]: r["component"] for r in G.connected_components(edges).collect()}
    assert comps == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5, 7: 5}
    tri = {r["vertex"]: r["n"] for r in G.triangle_counts(edges).collect()}
    assert tri == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0, 7: 0}


def test_pagerank_keeps_every_vertex(spark):
    edges = spark.createDataFrame(EDGES, "src long, dst long")
    ranks, rounds = G.pagerank(edges, rounds=3)
    assert rounds == 3 and ranks.count() == 7
    simple = {r["vertex"] for r in G.simple_link_rank(edges, rounds=3).collect()}
    assert 7 not in simple


def test_sampling_is_repeatable_and_exact(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 3).cast("string").alias("k"))
    a = {r["id"] for r in S.sample_fraction(df, 0.1, 7, ["id"]).collect()}
    b = {r["id"] for r in S.sample_fraction(df.repartition(13), 0.1, 7, ["id"]).collect()}
    assert a == b and 350 < len(a) < 650
    exact = S.sample_by_key_exact(df.repartition(5), "k", 0.1, 7)
    sizes = {r["k"]: r["count"] for r in exact.groupBy("k").count().collect()}
    assert sizes == {"0": 167, "1": 167, "2": 167}
    assert S.sample_exact(df, 100, 7, ["id"]).count() == 100


def test_edge_lines_skip_comments_and_orient(spark):
    # Made-up edge text: a comment, a tab separator and extra spaces.
    lines = spark.createDataFrame([("# comment",), ("3 1",), ("2\t5",), ("  7   7 ",)], "value string")
    assert sorted(tuple(r) for r in G.read_edge_lines(lines).collect()) == [(2, 5), (3, 1), (7, 7)]
    assert sorted(tuple(r) for r in G.read_edge_lines(lines, canonical=True).collect()) == [(1, 3), (2, 5), (7, 7)]


def test_normal_table_is_repeatable(spark):
    from tessera.sources.generated import normal_table

    a = normal_table(spark, 500, 2, seed=3, partitions=4).collect()
    b = normal_table(spark, 500, 2, seed=3, partitions=4).collect()
    assert a == b and len(a) == 500 and len(a[0]["x"]) == 2
