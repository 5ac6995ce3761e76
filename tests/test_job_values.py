"""Values of file, feature, user-function and text jobs on the smallest tables, computed again with pandas and numpy."""

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import StopWordsRemover

from helpers import rows_of
from tessera.plans import clicks, features, io, mining, relational


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def table(small):
    return lambda name: pd.read_parquet(f"{small}/{name}.parquet")


def vectors(table):
    rows = table("embeddings")
    return dict(zip(rows.vec_id, np.stack(rows.embedding).astype(float), strict=True))


def test_files_come_back_as_written(spark, small, table):
    for job, name in ((io.parquet_round_trip, "orders"), (io.avro_round_trip, "orders"), (io.catalog_table_load, "nation")):
        found, given = job(spark, small), spark.read.parquet(f"{small}/{name}.parquet")
        assert found.dtypes == given.dtypes and rows_of(found) == rows_of(given), job.__name__
    assert io.text_round_trip(spark, small).first()[0] == sum(len(t.encode().split()) for t in table("documents").text.dropna())


def test_stop_words_go(spark, small):
    tokens = {r.doc_id: r.tokens for r in features.text_tokenize(spark, small).collect()}
    gone = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")} | {w.lower() for w in features.EXTRA_STOP_WORDS}
    found = {r.doc_id: r.tokens for r in features.stop_word_filter(spark, small).collect()}
    assert found == {i: [t for t in words if t not in gone] for i, words in tokens.items()} and found != tokens


def test_document_vectors(spark, small):
    counts = {r.doc_id: np.array(r.counts) for r in features.hashed_term_counts(spark, small).collect()}
    seen = np.sum([c > 0 for c in counts.values()], axis=0)
    for r in features.tf_idf(spark, small).collect():
        assert np.allclose(r.tfidf, counts[r.doc_id] * np.log((len(counts) + 1) / (seen + 1)))
    tokens = {r.doc_id: Counter(r.tokens) for r in features.text_tokenize(spark, small).collect()}
    total, docs = sum(tokens.values(), Counter()), Counter(t for c in tokens.values() for t in c)
    vocabulary = sorted((t for t in total if docs[t] > 1), key=lambda t: (-total[t], t.encode()))[:3]
    for r in features.count_vectors(spark, small).collect():
        assert r.vocab == vocabulary and r.counts == [tokens[r.doc_id][t] for t in vocabulary]


def test_vector_transforms(spark, small, table):
    v = vectors(table)
    x = np.stack(list(v.values()))
    basis = np.cos(np.pi / 64 * np.outer(np.arange(64), np.arange(64) + 0.5)) * np.sqrt(2 / 64)
    basis[0] /= np.sqrt(2)
    for r in features.dct_transform(spark, small).collect():
        assert np.allclose(r.dct, basis @ v[r.vec_id])
    axes = np.linalg.eigh(np.cov(x.T))[1][:, ::-1][:, :3]
    found = {r.vec_id: r.pc for r in features.pca_project(spark, small).collect()}
    assert np.allclose(np.abs([found[i] for i in v]), np.abs(x @ axes), atol=1e-6)


def test_columns_as_features(spark, small, table):
    items = table("lineitem").dropna(subset=["l_quantity", "l_discount", "l_tax"])
    expected, categorical = [], []
    for slot, c in enumerate(["l_quantity", "l_discount", "l_tax"]):
        values = sorted(items[c].unique(), key=lambda x: (x != 0, x))
        categorical += [slot] if len(values) <= features.MAX_CATEGORIES else []
        expected.append(items[c].map(values.index).astype(float) if slot in categorical else items[c])
    found = features.vector_index(spark, small).collect()
    assert {tuple(r.categorical) for r in found} == {tuple(categorical)}
    assert Counter((r.l_orderkey, r.l_linenumber, *r.indexed) for r in found) == Counter(zip(items.l_orderkey, items.l_linenumber, *expected, strict=True))

    kept = table("lineitem").dropna(subset=["l_linenumber", "l_tax", "l_discount", "l_returnflag"])
    report = {r.slot: r for r in features.chi_square_select(spark, small).collect()}
    for slot, c in enumerate(["l_linenumber", "l_tax", "l_discount"]):
        seen = pd.crosstab(kept[c], kept.l_returnflag).to_numpy()
        expected = np.outer(seen.sum(axis=1), seen.sum(axis=0)) / seen.sum()
        assert abs(report[slot].statistic - ((seen - expected) ** 2 / expected).sum()) < 1e-6 and report[slot].dof == (seen.shape[0] - 1) * (seen.shape[1] - 1)
    assert [r.selected for r in sorted(report.values(), key=lambda r: r.p)] == [True, False, False]

    customers = table("customer").dropna(subset=["c_mktsegment", "c_nationkey", "c_acctbal"])
    sizes = customers.c_mktsegment.value_counts()
    order = sorted(sizes.index, key=lambda s: (-sizes[s], s))[:-1]
    expected = {r.c_custkey: ([float(r.c_mktsegment == s) for s in order] + [float(r.c_nationkey)], float(r.c_acctbal > 0)) for r in customers.itertuples()}
    assert {r.c_custkey: (r.features, r.label) for r in features.formula_features(spark, small).collect()} == expected

    prices = table("orders").dropna(subset=["o_totalprice"]).set_index("o_orderkey").o_totalprice
    places = prices.rank(method="first") / len(prices)
    found = {r.o_orderkey: r.bucket for r in features.quantile_bins(spark, small).collect()}
    assert set(found) == set(prices.index) and all(b / 3 - 0.003 <= places[k] <= (b + 1) / 3 + 0.003 for k, b in found.items())


def test_user_functions(spark, small, table):
    docs = table("documents").dropna(subset=["text"])
    lines = Counter((d, i, line.strip(" \t\r")) for d, t in zip(docs.doc_id, docs.text, strict=True) for i, line in enumerate(t.split("\n"), 1) if line.strip(" \t\r"))
    assert Counter(map(tuple, relational.flat_map_udf(spark, small).collect())) == lines
    views = table("page_views")
    part = views.url.str.extract(r"^[a-z]+://[^/]*/?([^/?#]*)")[0].fillna("")
    section = part.map(lambda s: "front" if s == "" else clicks.SECTIONS.get(s, "other"))
    assert Counter(map(tuple, clicks.row_map_udf(spark, small).collect())) == Counter(zip(views.view_id, section, strict=True))
    once = views.drop_duplicates("view_id").groupby("url")
    expected = once.agg(views=("view_id", "size"), errors=("status", lambda s: (s >= 400).sum()), users=("user_id", "nunique"))
    found = {r.url: (r.views, r.errors, r.users) for r in clicks.user_aggregate(spark, small).collect()}
    assert found == {u: tuple(map(int, r)) for u, r in zip(expected.index, expected.to_numpy(), strict=True)}


def test_splits_and_strata(spark, small, table):
    orders = table("orders").o_orderkey
    parts = {r.o_orderkey: r.part for r in relational.weighted_split(spark, small).collect()}
    assert set(parts) == set(orders) and abs(sum(parts.values()) / len(parts) - 0.2) < 5 * np.sqrt(0.16 / len(parts))
    assert parts == {r.o_orderkey: r.part for r in relational.weighted_split(spark, small).repartition(3).collect()}
    sizes = table("events").event_type.value_counts()
    for r in relational.stratified_sample(spark, small).collect():
        assert r.total == sizes[r.event_type] and abs(r.sampled - r.total / 10) < 5 * np.sqrt(r.total / 10) and r.share == r.sampled / r.total


def test_page_itemsets_and_rules(spark, small, table):
    views = table("page_views").drop_duplicates("view_id").dropna(subset=["user_id"])
    baskets = views.groupby([views.user_id, views.view_ts.dt.date]).url.agg(frozenset).tolist()
    support = lambda items: sum(items <= b for b in baskets)
    itemsets = {frozenset(r["items"]): r.freq for r in mining.frequent_itemsets(spark, small).collect()}
    assert itemsets and all(support(i) == n for i, n in itemsets.items())
    # Every page as frequent as the rarest set found is there as well.
    pages = Counter(u for b in baskets for u in b)
    assert {u for u, n in pages.items() if n >= min(itemsets.values())} <= {next(iter(i)) for i in itemsets if len(i) == 1}
    for r in mining.association_rules(spark, small).collect():
        left, both = frozenset(r.antecedent), frozenset(r.antecedent) | {r.consequent}
        assert abs(r.confidence - support(both) / support(left)) < 1e-9 and r.confidence >= 0.8
