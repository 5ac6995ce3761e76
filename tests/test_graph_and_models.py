"""Cut sources in link ranks, near pairs, tied recommendations, topic laws and JSON fields."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators.neighbours import near_pairs
from tessera.plans import io, models
from tessera.session import work_dir


def test_links_of_one_popular_source_fill_many_partitions(spark, monkeypatch):
    hub = spark.range(1, 4000).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    back = spark.range(1, 4000).select(F.col("id").alias("src"), F.pmod(F.col("id") * 7, F.lit(50)).alias("dst"))
    edges = hub.unionByName(back)
    results = []
    for limit in (10**6, 100):
        monkeypatch.setattr(G, "LINKS_PER_PART", limit)
        results.append([{r.vertex: r["rank"] for r in ranks.collect()} for ranks in (G.pagerank(edges, rounds=4)[0], G.simple_link_rank(edges, rounds=4))])
    for whole, cut in zip(*results, strict=True):
        assert whole.keys() == cut.keys() and all(abs(whole[v] - cut[v]) < 1e-9 * whole[v] for v in whole)
    links, parts = G._cut_sources(edges.withColumn("w", F.lit(1.0)), 100)
    held = links.where("src = 0").groupBy(F.spark_partition_id()).count().collect()
    assert len(held) == 8 and max(r["count"] for r in held) < 1200 and [r.vertex for r in parts.collect()] == [0]


def test_near_pairs_are_right_and_nearly_all_there(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (150, 12))
    x = np.repeat(centres, 6, axis=0) + rng.normal(0, 0.06, (900, 12))
    x[1], x[7] = x[0], x[0]
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(None, x[0].tolist()), (9999, None)]
    apart = np.sqrt(((x[:, None] - x) ** 2).sum(axis=2))
    expected = {(i, j) for i, j in np.argwhere(apart <= 0.3).tolist() if i < j}
    found = near_pairs(spark.createDataFrame(rows, "vec_id long, v array<double>"), 0.3).collect()
    pairs = {(r.src, r.dst) for r in found}
    assert len(pairs) == len(found) and pairs <= expected and len(pairs) > 0.99 * len(expected) > 1000
    assert all(abs(r.distance - apart[r.src, r.dst]) < 1e-9 for r in found)
    assert near_pairs(spark.createDataFrame([], "vec_id long, v array<double>"), 0.3).count() == 0


def test_tied_movies_come_in_order_of_id(spark):
    """Made-up ratings: movies 100 to 139 are rated alike, so their scores tie far beyond the tenth place."""
    rows = [(u, 139 - m, float(3 + u % 2), 1) for u in range(6) for m in range(40)] + [(u, 200 + u, 1.0, 1) for u in range(6)]
    folder = work_dir(spark, "tied-ratings")
    spark.createDataFrame(rows, "user_id long, movie_id long, rating float, rated_at long").write.parquet(f"{folder}/film_ratings.parquet")
    lists = {}
    for r in models.top_n_recommendations(spark, folder).collect():
        lists.setdefault(r.user_id, []).append((r["rank"], -r.score, r.movie_id))
    assert len(lists) == 6
    for found in lists.values():
        found.sort()
        assert [r for r, _, _ in found] == list(range(1, 11)) and [x[1:] for x in found] == sorted(x[1:] for x in found)
        if len({s for _, s, _ in found}) == 1:
            assert [m for _, _, m in found] == list(range(100, 110))


def test_topic_terms_keep_their_laws(spark, tables):
    rows = models.topic_term_report(spark, tables, k=5, vocab=300).collect()
    shares = {r.topic: r.topic_share for r in rows}
    assert len(rows) == 50 and abs(sum(shares.values()) - 1) < 1e-6
    counted, terms = models._document_terms(spark, tables, 300)
    counts = Counter()
    for r in counted.select("features").collect():
        for i, n in zip(r.features.indices.tolist(), r.features.values.tolist(), strict=True):
            counts[terms[i]] += n
    for topic in shares:
        own = sorted((r for r in rows if r.topic == topic), key=lambda r: r["rank"])
        assert [r.weight for r in own] == sorted((r.weight for r in own), reverse=True) and len({r.term for r in own}) == 10
    for term in {r.term for r in rows}:
        assert sum(r.topic_share * r.weight for r in rows if r.term == term) <= counts[term] / sum(counts.values()) + 1e-6


def test_integer_field_of_mixed_json(spark):
    # Made-up properties: k is also missing, text, a fraction, nested or beyond the digits of a double.
    texts = ['{"k": 7}', '{"k": 9007199254740993, "a": {"b": 1}}', '{"k": "7"}', '{"k": 1.5}', '{"k": {"x": 1}}', '{"j": 1}', "[1]", "{broken", None]
    for rows, expected in ((texts, {0: 7, 1: 9007199254740993}), (texts[:2], {0: 7, 1: 9007199254740993}), (texts[5:], {})):
        folder = work_dir(spark, "json-events")
        spark.createDataFrame(list(enumerate(rows)), "event_id long, props string").write.parquet(f"{folder}/events.parquet")
        assert {r.event_id: r.k for r in io.json_props_load(spark, folder).collect()} == {i: expected.get(i) for i in range(len(rows))}
