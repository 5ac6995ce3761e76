"""Feature jobs: tokenising, hashing, vocabularies, scaling, encoding and projections.

Per-row transforms are JVM-side column expressions. Fitted stages compute a
small model (per-slot statistics, a vocabulary, label order) with one
distributed aggregate, then apply it as literals or a bounded broadcast.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import PCA, HashingTF, RFormula, SQLTransformer, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import (
    bigrams, drop_stop_words, whitespace_tokens, word_char_tokens,
)
from tessera.operators.stats import full_vectors
from tessera.operators.word_vectors import WordVectors, text_blocks
from tessera.session import bounded_broadcast, cut_lineage, read_table, work_dir

WIDTH = 64
HASH_SLOTS = 20
EXTRA_STOP_WORDS = ["le", "de"]


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").where(F.col("text").isNotNull())


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_vectors(read_table(spark, tables_dir, "embeddings"), "embedding", WIDTH)


def text_tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased tokens split at every single whitespace character."""
    return _docs(spark, tables_dir).select("doc_id", whitespace_tokens("text").alias("tokens"))


def regex_tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased tokens split at non-word characters, empty ones dropped, with the token count."""
    t = word_char_tokens("text")
    return _docs(spark, tables_dir).select("doc_id", t.alias("tokens"), F.size(t).cast("int").alias("n"))


def stop_word_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens without English stop words and the custom words, ignoring case."""
    return _docs(spark, tables_dir).select(
        "doc_id", drop_stop_words(whitespace_tokens("text"), EXTRA_STOP_WORDS).alias("tokens")
    )


def word_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-joined word bigrams of each token list."""
    tokens = _docs(spark, tables_dir).select("doc_id", whitespace_tokens("text").alias("tokens"))
    return tokens.select("doc_id", bigrams("tokens").alias("ngrams"))


def hashed_counts(tokens: DataFrame, column: str, slots: int, out: str = "counts") -> DataFrame:
    """Term counts folded into hashed slots: MurmurHash3 (x86, 32-bit) of the UTF-8 bytes, seed 42."""
    hashed = HashingTF(inputCol=column, outputCol="_hv", numFeatures=slots).transform(tokens)
    return hashed.withColumn(out, vector_to_array("_hv")).drop("_hv")


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts folded into 20 hashed slots."""
    tokens = _docs(spark, tables_dir).select("doc_id", whitespace_tokens("text").alias("tokens"))
    return hashed_counts(tokens, "tokens", HASH_SLOTS).select("doc_id", "counts")


def idf_weights(counts: DataFrame, column: str, slots: int) -> list[float]:
    """``ln((N + 1) / (df + 1))`` per slot, from one aggregate over the documents."""
    aggs = [F.count(F.lit(1)).alias("_N")] + [F.count_if(F.col(column)[i] > 0).alias(f"d{i}") for i in range(slots)]
    row = counts.agg(*aggs).first()
    n = row["_N"]
    return [math.log((n + 1) / (row[f"d{i}"] + 1)) for i in range(slots)]


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed term counts weighted by inverse document frequency."""
    counts = hashed_term_counts(spark, tables_dir).persist()
    idf = F.array(*[F.lit(w) for w in idf_weights(counts, "counts", HASH_SLOTS)])
    return counts.select("doc_id", F.zip_with("counts", idf, lambda c, w: c * w).alias("tfidf"))


def term_totals(tokens: DataFrame, min_docs: int) -> DataFrame:
    """Every term with its ``total`` count and the number of ``docs`` it is in, exact up to ``min_docs``.

    Whether a term is in two documents shows in its smallest and largest ``doc_id``, so each task holds one row per term.
    Only a higher ``min_docs`` needs a row per document and term.
    """
    several = F.when(F.min("doc_id") < F.max("doc_id"), 2).when(F.count("doc_id") > 0, 1).otherwise(0)
    docs = F.count_distinct("doc_id") if min_docs > 2 else several
    unnamed = F.max(F.col("doc_id").isNull().cast("long"))  # rows without an id count as one document
    terms = tokens.select("doc_id", F.explode("tokens").alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("total"), (docs + unnamed).alias("docs"))


def learn_vocabulary(tokens: DataFrame, size: int, min_docs: int) -> list[str]:
    """The ``size`` most frequent terms seen in at least ``min_docs`` documents, ties by term."""
    terms = term_totals(tokens, min_docs)
    top = terms.where(F.col("docs") >= min_docs).orderBy(F.col("total").desc(), F.col("term").asc()).limit(size)
    return [r["term"] for r in top.collect()]


def count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the 3 most frequent terms found in at least 2 documents, per document."""
    tokens = text_tokenize(spark, tables_dir)
    vocab = learn_vocabulary(tokens, 3, 2)
    vocab_col = F.array(*[F.lit(v) for v in vocab]).cast("array<string>")
    counts = F.transform(vocab_col, lambda v: F.size(F.filter("tokens", lambda t: t == v)).cast("double"))
    return tokens.select("doc_id", vocab_col.alias("vocab"), counts.alias("counts"))


def word2vec_vectors(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """3-dimensional word vectors; each document is the mean of its tokens' vectors.

    Every distinct token has a vector. The word-vector table is saved beside the run.
    """
    words = WordVectors(text_tokenize(spark, tables_dir), text_blocks(_docs(spark, tables_dir)), size=3, seed=seed)
    words.table.select("word", array_to_vector("vector").alias("vector")).write.parquet(work_dir(spark, "word-vectors"))
    means = cut_lineage(words.means())
    words.unpersist()
    return means


def binarize(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """1.0 when the value is above the threshold, 0.0 otherwise, null for null."""
    ev = read_table(spark, tables_dir, "events")
    flag = F.when(F.col("value") > threshold, F.lit(1.0)).when(F.col("value").isNotNull(), F.lit(0.0))
    return ev.select("event_id", "value", flag.alias("flag"))


BINARIZE_SQL = """
SELECT event_id, value, CASE WHEN value > 0.5 THEN 1.0 WHEN value IS NOT NULL THEN 0.0 END::DOUBLE AS flag FROM events
"""

# Bucket split points for order prices.
PRICE_SPLITS = [float("-inf"), 0.0, 50000.0, 100000.0, 200000.0, 300000.0, float("inf")]


def bucket_of(col, splits: list[float]):
    """Bucket index (double) with buckets [s_i, s_i+1), the last one closed; null for null."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit(None).cast("double")
    for i in reversed(range(len(splits) - 1)):
        lo, hi = splits[i], splits[i + 1]
        upper = (c <= F.lit(hi)) if i == len(splits) - 2 else (c < F.lit(hi))
        expr = F.when((c >= F.lit(lo)) & upper, F.lit(float(i))).otherwise(expr)
    return expr


def bucketize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order prices bucketed by fixed split points."""
    orders = read_table(spark, tables_dir, "orders")
    return orders.select("o_orderkey", bucket_of("o_totalprice", PRICE_SPLITS).alias("bucket"))


BUCKETIZE_SQL = """
SELECT o_orderkey, CASE WHEN o_totalprice IS NULL THEN NULL WHEN o_totalprice < 0 THEN 0.0
  WHEN o_totalprice < 50000 THEN 1.0 WHEN o_totalprice < 100000 THEN 2.0 WHEN o_totalprice < 200000 THEN 3.0
  WHEN o_totalprice < 300000 THEN 4.0 ELSE 5.0 END::DOUBLE AS bucket FROM orders
"""


def quantile_bins(spark: SparkSession, tables_dir: str, buckets: int = 3, relative_error: float = 0.001) -> DataFrame:
    """Prices cut into three buckets at approximate quantiles (rank error at most 0.1% of rows)."""
    orders = read_table(spark, tables_dir, "orders").where(F.col("o_totalprice").isNotNull())
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(orders.approxQuantile("o_totalprice", probs, relative_error)))
    bucket = sum((F.when(F.col("o_totalprice") >= F.lit(c), F.lit(1.0)).otherwise(F.lit(0.0)) for c in cuts), F.lit(0.0))
    return orders.select("o_orderkey", bucket.alias("bucket"))


def label_order(df: DataFrame, label: str) -> DataFrame:
    """Labels with their index: by count descending, then label ascending (a small fitted table)."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    return counts.select(
        label, (F.row_number().over(Window.orderBy(F.col("_c").desc(), F.col(label).asc())) - 1).cast("double").alias("idx")
    )


def string_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market segments indexed by descending frequency."""
    cust = read_table(spark, tables_dir, "customer")
    order = bounded_broadcast(label_order(cust, "c_mktsegment"))
    return cust.join(order, "c_mktsegment", "left").select("c_custkey", "idx")


STRING_INDEX_SQL = """
WITH o AS (SELECT c_mktsegment, (row_number() OVER (ORDER BY count(*) DESC, c_mktsegment) - 1)::DOUBLE AS idx
           FROM customer WHERE c_mktsegment IS NOT NULL GROUP BY c_mktsegment)
SELECT c_custkey, idx FROM customer LEFT JOIN o USING (c_mktsegment)
"""


def index_to_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indices mapped back to their labels through the fitted label order."""
    indexed = string_index(spark, tables_dir)
    order = bounded_broadcast(label_order(read_table(spark, tables_dir, "customer"), "c_mktsegment"))
    return indexed.join(order, "idx", "left").select("c_custkey", F.col("c_mktsegment").alias("label"))


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot vectors of the segment index, the last category dropped."""
    cust = read_table(spark, tables_dir, "customer")
    order = label_order(cust, "c_mktsegment")
    k = order.count()
    indexed = cust.join(bounded_broadcast(order), "c_mktsegment")
    hot = F.transform(F.sequence(F.lit(0), F.lit(k - 2)) if k > 1 else F.array().cast("array<int>"),
                      lambda i: F.when(i.cast("double") == F.col("idx"), F.lit(1.0)).otherwise(F.lit(0.0)))
    return indexed.select("c_custkey", hot.cast("array<double>").alias("onehot"))


MAX_CATEGORIES = 10


def vector_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slots with at most 10 distinct values become category indices (0.0 first, then ascending).

    Distinct values are counted approximately first; only slots that may be
    categorical get an exact distinct count, so a continuous slot never ships
    its distinct values through a shuffle.
    """
    li = read_table(spark, tables_dir, "lineitem")
    cols = ["l_quantity", "l_discount", "l_tax"]
    kept = li.where(F.col(cols[0]).isNotNull() & F.col(cols[1]).isNotNull() & F.col(cols[2]).isNotNull()).select(
        "l_orderkey", "l_linenumber", F.array(*[F.col(c).cast("double") for c in cols]).alias("v"))
    slots = kept.select(F.posexplode("v").alias("slot", "x"))
    approx = slots.groupBy("slot").agg(F.approx_count_distinct("x", 0.01).alias("a")).collect()
    maybe = [r["slot"] for r in approx if r["a"] <= 2 * MAX_CATEGORIES]
    categories: dict[int, list[float]] = {}
    if maybe:
        vals = slots.where(F.col("slot").isin(maybe)).distinct().groupBy("slot").agg(F.collect_list("x").alias("xs"))
        for r in vals.collect():
            xs = sorted(r["xs"])
            if len(xs) <= MAX_CATEGORIES:
                categories[r["slot"]] = ([0.0] if 0.0 in xs else []) + [x for x in xs if x != 0.0]
    exprs = []
    for i in range(len(cols)):
        x = F.col("v")[i]
        if i in categories:
            e = F.lit(None).cast("double")
            for idx, val in reversed(list(enumerate(categories[i]))):
                e = F.when(x == F.lit(val), F.lit(float(idx))).otherwise(e)
            exprs.append(e)
        else:
            exprs.append(x)
    cat = F.array(*[F.lit(i) for i in sorted(categories)]).cast("array<int>")
    return kept.select("l_orderkey", "l_linenumber", F.array(*exprs).alias("indexed"), cat.alias("categorical"))


def vector_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label then the 64 embedding values concatenated into one feature list."""
    v = _vectors(spark, tables_dir).where(F.col("label").isNotNull())
    return v.select("vec_id", F.concat(F.array(F.col("label").cast("double")), F.col("v")).alias("features"))


def vector_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slots 0 and 2 by index, then slot 'f5' by name."""
    names = [f"f{i}" for i in range(WIDTH)]
    chosen = [0, 2, names.index("f5")]
    emb = read_table(spark, tables_dir, "embeddings").where(F.size("embedding") == WIDTH)
    return emb.select("vec_id", F.array(*[F.col("embedding")[i].cast("double") for i in chosen]).alias("sliced"))


def _scale(v, factor):
    return F.transform(v, lambda x: x / factor)


def row_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector scaled to unit 1-norm and to unit max-norm; zero vectors stay zero."""
    v = _vectors(spark, tables_dir)
    l1 = F.aggregate("v", F.lit(0.0), lambda acc, x: acc + F.abs(x))
    linf = F.aggregate("v", F.lit(0.0), lambda acc, x: F.greatest(acc, F.abs(x)))
    return v.select("vec_id", _scale(F.col("v"), _nonzero(l1)).alias("l1"), _scale(F.col("v"), _nonzero(linf)).alias("linf"))


def _nonzero(norm):
    """The norm, or 1 for a zero vector so that it stays zero."""
    return F.when(norm == 0, F.lit(1.0)).otherwise(norm)


def slot_stats(v: DataFrame, column: str = "v") -> list:
    """Per-slot (min, max, sample stddev) of a fixed-width vector column in one aggregate."""
    aggs = []
    for i in range(WIDTH):
        x = F.col(column)[i]
        aggs += [F.min(x).alias(f"mn{i}"), F.max(x).alias(f"mx{i}"), F.stddev_samp(x).alias(f"sd{i}")]
    row = v.agg(*aggs).first()
    return [(row[f"mn{i}"], row[f"mx{i}"], row[f"sd{i}"]) for i in range(WIDTH)]


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each slot divided by its sample standard deviation, without centring."""
    v = _vectors(spark, tables_dir)
    sds = [s[2] or 0.0 for s in slot_stats(v)]
    factors = F.array(*[F.lit(0.0 if s == 0 else 1.0 / s) for s in sds])
    return v.select("vec_id", F.zip_with("v", factors, lambda x, f: x * f).alias("scaled"))


def min_max_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each slot rescaled to [0, 1]; a constant slot maps to 0.5."""
    v = _vectors(spark, tables_dir)
    stats = slot_stats(v)
    lo = F.array(*[F.lit(s[0]) for s in stats])
    span = F.array(*[F.lit(s[1] - s[0]) for s in stats])
    scaled = F.transform(
        F.arrays_zip(F.col("v").alias("x"), lo.alias("lo"), span.alias("d")),
        lambda e: F.when(e["d"] == 0, F.lit(0.5)).otherwise((e["x"] - e["lo"]) / e["d"]),
    )
    return v.select("vec_id", scaled.alias("scaled"))


def elementwise_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each slot multiplied by the weight ``slot mod 3``."""
    v = _vectors(spark, tables_dir)
    w = F.array(*[F.lit(float(i % 3)) for i in range(WIDTH)])
    return v.select("vec_id", F.zip_with("v", w, lambda x, y: x * y).alias("product"))


def polynomial_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree-3 expansion of slots 0 and 1: x, x^2, x^3, y, xy, x^2y, y^2, xy^2, y^3."""
    emb = read_table(spark, tables_dir, "embeddings")
    x = F.try_element_at("embedding", F.lit(1)).cast("double")
    y = F.try_element_at("embedding", F.lit(2)).cast("double")
    kept = emb.select("vec_id", x.alias("x"), y.alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    x, y = F.col("x"), F.col("y")
    terms = [x, x * x, x * x * x, y, x * y, x * x * y, y * y, x * y * y, y * y * y]
    return kept.select("vec_id", F.array(*terms).alias("poly"))


def dct_basis(n: int) -> list[list[float]]:
    """Orthonormal DCT-II basis rows: s_k cos(pi / n (i + 0.5) k)."""
    rows = []
    for k in range(n):
        s = math.sqrt(1.0 / n) if k == 0 else math.sqrt(2.0 / n)
        rows.append([s * math.cos(math.pi / n * (i + 0.5) * k) for i in range(n)])
    return rows


def dct_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orthonormal DCT-II of each vector, a 64 x 64 basis applied as a JVM-side expression."""
    v = _vectors(spark, tables_dir)
    basis = F.array(*[F.array(*[F.lit(b) for b in row]) for row in dct_basis(WIDTH)])
    dct = F.transform(basis, lambda row: F.aggregate(F.zip_with(row, F.col("v"), lambda a, b: a * b), F.lit(0.0),
                                                     lambda acc, t: acc + t))
    return v.select("vec_id", dct.alias("dct"))


def pca_project(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Vectors projected (uncentred) on the top three principal components of their covariance."""
    v = _vectors(spark, tables_dir).withColumn("features", array_to_vector("v"))
    model = PCA(k=k, inputCol="features", outputCol="pcv").fit(v)
    return model.transform(v).select("vec_id", vector_to_array("pcv").alias("pc"))


def chi_square_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson chi-square of each categorical slot against the return flag, selecting the top slot."""
    li = read_table(spark, tables_dir, "lineitem")
    cols = ["l_linenumber", "l_tax", "l_discount"]
    kept = li.where(F.col("l_returnflag").isNotNull())
    for c in cols:
        kept = kept.where(F.col(c).isNotNull())
    indexed = StringIndexer(inputCol="l_returnflag", outputCol="label").fit(kept).transform(kept)
    feats = indexed.select("label", array_to_vector(F.array(*[F.col(c).cast("double") for c in cols])).alias("features"))
    test = ChiSquareTest.test(feats, "features", "label", flatten=True)
    ranked = test.select(
        F.col("featureIndex").cast("int").alias("slot"), F.col("statistic").alias("statistic"),
        F.col("degreesOfFreedom").cast("long").alias("dof"), F.col("pValue").alias("p"),
    )
    best = Window.orderBy(F.col("p").asc(), F.col("statistic").desc(), F.col("slot").asc())
    return ranked.withColumn("selected", F.row_number().over(best) == 1)


def formula_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features and label from ``positive ~ c_mktsegment + c_nationkey``."""
    cust = read_table(spark, tables_dir, "customer").where(
        F.col("c_mktsegment").isNotNull() & F.col("c_nationkey").isNotNull() & F.col("c_acctbal").isNotNull()
    ).withColumn("positive", F.when(F.col("c_acctbal") > 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    formula = RFormula(formula="positive ~ c_mktsegment + c_nationkey", featuresCol="fv", labelCol="label")
    out = formula.fit(cust).transform(cust)
    return out.select("c_custkey", vector_to_array("fv").alias("features"), F.col("label").cast("double").alias("label"))


def sql_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A SQL statement over the stage input adding a sum and a product column."""
    stage = SQLTransformer(statement="SELECT *, l_quantity + l_tax AS v3, l_quantity * l_tax AS v4 FROM __THIS__")
    out = stage.transform(read_table(spark, tables_dir, "lineitem"))
    return out.select("l_orderkey", "l_linenumber", "l_quantity", "l_tax", "v3", "v4")


SQL_STAGE_SQL = """
SELECT l_orderkey, l_linenumber, l_quantity, l_tax, l_quantity + l_tax AS v3, l_quantity * l_tax AS v4 FROM lineitem
"""


_FULL_VECTORS_SQL = """(SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64)"""

INDEX_TO_STRING_SQL = "SELECT c_custkey, c_mktsegment AS label FROM customer"

VECTOR_SLICE_SQL = """
SELECT vec_id, [embedding[1]::DOUBLE, embedding[3]::DOUBLE, embedding[6]::DOUBLE] AS sliced
FROM embeddings WHERE len(embedding) = 64
"""

ELEMENTWISE_PRODUCT_SQL = f"""
SELECT vec_id, list_transform(range(64), lambda i: v[i + 1] * (i % 3)) AS product FROM {_FULL_VECTORS_SQL}
"""

VECTOR_ASSEMBLE_SQL = f"""
SELECT vec_id, list_concat([label::DOUBLE], v) AS features FROM {_FULL_VECTORS_SQL} WHERE label IS NOT NULL
"""

POLYNOMIAL_EXPAND_SQL = """
SELECT vec_id, [x, x * x, x * x * x, y, x * y, x * x * y, y * y, x * y * y, y * y * y] AS poly FROM (
  SELECT vec_id, embedding[1]::DOUBLE AS x, embedding[2]::DOUBLE AS y FROM embeddings
  WHERE len(embedding) >= 2) WHERE x IS NOT NULL AND y IS NOT NULL
"""

ONE_HOT_SQL = """
WITH o AS (SELECT c_mktsegment, row_number() OVER (ORDER BY count(*) DESC, c_mktsegment) - 1 AS idx
           FROM customer WHERE c_mktsegment IS NOT NULL GROUP BY c_mktsegment),
k AS (SELECT count(*) AS k FROM o)
SELECT c_custkey, list_transform(range(k.k - 1), lambda i: CASE WHEN i = o.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS onehot
FROM customer JOIN o USING (c_mktsegment), k
"""

MIN_MAX_SCALE_SQL = f"""
WITH s AS (SELECT list(mn ORDER BY slot) AS mn, list(mx ORDER BY slot) AS mx FROM (
  SELECT slot, min(x) AS mn, max(x) AS mx FROM (SELECT unnest(range(64)) AS slot, unnest(v) AS x FROM {_FULL_VECTORS_SQL})
  GROUP BY slot))
SELECT vec_id, list_transform(range(64), lambda i: CASE WHEN s.mx[i + 1] = s.mn[i + 1] THEN 0.5
       ELSE (v[i + 1] - s.mn[i + 1]) / (s.mx[i + 1] - s.mn[i + 1]) END) AS scaled
FROM {_FULL_VECTORS_SQL}, s
"""

STANDARD_SCALE_SQL = f"""
WITH s AS (SELECT list(sd ORDER BY slot) AS sd FROM (
  SELECT slot, stddev_samp(x) AS sd FROM (SELECT unnest(range(64)) AS slot, unnest(v) AS x FROM {_FULL_VECTORS_SQL})
  GROUP BY slot))
SELECT vec_id, list_transform(range(64), lambda i: CASE WHEN coalesce(s.sd[i + 1], 0) = 0 THEN 0.0
       ELSE v[i + 1] / s.sd[i + 1] END) AS scaled
FROM {_FULL_VECTORS_SQL}, s
"""

ROW_NORMALIZE_SQL = f"""
SELECT vec_id,
       CASE WHEN l1 = 0 THEN v ELSE list_transform(v, lambda x: x / l1) END AS l1,
       CASE WHEN linf = 0 THEN v ELSE list_transform(v, lambda x: x / linf) END AS linf
FROM (SELECT vec_id, v, list_sum(list_transform(v, lambda x: abs(x))) AS l1,
             list_max(list_transform(v, lambda x: abs(x))) AS linf FROM {_FULL_VECTORS_SQL})
"""
