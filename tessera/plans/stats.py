"""Statistics jobs over the embedding vectors: per-slot summaries, correlations, column similarities, spectra."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import stats as ST
from tessera.session import read_table

WIDTH = 64


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.full_vectors(read_table(spark, tables_dir, "embeddings"), "embedding", WIDTH)


def vector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per slot: mean, sample variance, non-zero count, max and min."""
    return ST.vector_summary(_vectors(spark, tables_dir), "v")


def label_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of the label with each slot."""
    rows = _vectors(spark, tables_dir).where(F.col("label").isNotNull())
    return ST.label_correlation(rows, "label", "v")


def column_cosine_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact cosine similarity of every column pair, from one distributed Gram-matrix pass."""
    gram, _ = ST.gram_matrix(_vectors(spark, tables_dir), "v", WIDTH)
    return spark.createDataFrame(ST.column_cosines(gram), "i int, j int, cosine double")


def column_cosine_sampled(spark: SparkSession, tables_dir: str, threshold: float = 0.1) -> DataFrame:
    """Sampled (DIMSUM) column similarities beside the exact values; a missing estimate counts as 0."""
    vectors = _vectors(spark, tables_dir)
    exact = column_cosine_exact(spark, tables_dir).withColumnRenamed("cosine", "exact")
    sampled = ST.sampled_column_similarities(vectors, "v", threshold)
    joined = exact.join(sampled, ["i", "j"], "left").withColumn("estimate", F.coalesce(F.col("estimate"), F.lit(0.0)))
    return joined.select("i", "j", "exact", "estimate", F.abs(F.col("estimate") - F.col("exact")).alias("abs_error"))


def singular_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 64 singular values of the uncentred tall matrix, largest first."""
    gram, _ = ST.gram_matrix(_vectors(spark, tables_dir), "v", WIDTH)
    values = ST.singular_values(gram)
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "index int, value double")


_FULL_VECTORS_SQL = """(SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64)"""

VECTOR_SUMMARY_SQL = f"""
SELECT slot::INT AS slot, avg(x) AS mean, var_samp(x) AS variance, count(*) FILTER (WHERE x <> 0)::BIGINT AS nonzeros,
       max(x) AS max, min(x) AS min
FROM (SELECT unnest(range(64)) AS slot, unnest(v) AS x FROM {_FULL_VECTORS_SQL}) GROUP BY slot
"""

LABEL_CORRELATION_SQL = f"""
SELECT slot::INT AS slot,
       CASE WHEN count(*) < 2 OR var_samp(x) = 0 OR var_samp(y) = 0 THEN NULL ELSE corr(y, x) END AS r
FROM (SELECT label::DOUBLE AS y, unnest(range(64)) AS slot, unnest(v) AS x FROM {_FULL_VECTORS_SQL} WHERE label IS NOT NULL)
GROUP BY slot
"""

COLUMN_COSINE_EXACT_SQL = f"""
WITH e AS (SELECT rid, unnest(range(64)) AS slot, unnest(v) AS x
           FROM (SELECT row_number() OVER () AS rid, v FROM {_FULL_VECTORS_SQL}))
SELECT a.slot::INT AS i, b.slot::INT AS j,
       CASE WHEN sum(a.x * a.x) = 0 OR sum(b.x * b.x) = 0 THEN NULL
            ELSE sum(a.x * b.x) / (sqrt(sum(a.x * a.x)) * sqrt(sum(b.x * b.x))) END AS cosine
FROM e a JOIN e b ON a.rid = b.rid AND a.slot < b.slot GROUP BY a.slot, b.slot
"""
