"""Statistics over tables and vector columns, as distributed aggregates.

Vectors are ``array<double>`` columns. Per-slot statistics explode slots and
aggregate by slot (pre-combined map-side, so each task ships one partial row
per slot). Column-pair statistics use one pass that sums every product
``x_i * x_j`` (the Gram matrix); only the ``w x w`` result reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def full_vectors(df: DataFrame, column: str, width: int, out: str = "v") -> DataFrame:
    """Rows whose vector has exactly ``width`` non-null values, cast to ``array<double>``."""
    arr = F.col(column)
    ok = arr.isNotNull() & (F.size(arr) == width) & F.forall(arr, lambda x: x.isNotNull())
    return df.where(ok).withColumn(out, arr.cast("array<double>"))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Per label: dense index in ascending label order, count and share of labelled rows."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct label: a small table, so a global window is cheap.
    return counts.select(
        label,
        (F.row_number().over(Window.orderBy(label)) - 1).cast("int").alias("index"),
        "n",
        (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("fraction"),
    )


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Typed count, mean, sample standard deviation, min and max per numeric column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
                     F.col(f"{c}__sd").alias("stddev"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
            for c in columns]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def slot_rows(df: DataFrame, vec: str, extra: list[str] | None = None) -> DataFrame:
    """One row per (row, slot) with the slot value ``x``."""
    return df.select(*(extra or []), F.posexplode(F.col(vec)).alias("slot", "x"))


def vector_summary(df: DataFrame, vec: str) -> DataFrame:
    """Per slot: mean, sample variance, non-zero count, max and min."""
    s = slot_rows(df, vec)
    return s.groupBy(F.col("slot").cast("int").alias("slot")).agg(
        F.avg("x").alias("mean"), F.var_samp("x").alias("variance"),
        F.count_if(F.col("x") != 0).alias("nonzeros"), F.max("x").alias("max"), F.min("x").alias("min"),
    )


def label_correlation(df: DataFrame, label: str, vec: str) -> DataFrame:
    """Pearson correlation of the label with each slot; null for constant sides or fewer than 2 rows."""
    s = slot_rows(df.withColumn("_y", F.col(label).cast("double")), vec, ["_y"])
    r = s.groupBy(F.col("slot").cast("int").alias("slot")).agg(F.corr("_y", "x").alias("r"), F.count(F.lit(1)).alias("_n"))
    return r.select("slot", F.when((F.col("_n") >= 2) & ~F.isnan("r"), F.col("r")).alias("r"))


def gram_matrix(df: DataFrame, vec: str, width: int) -> tuple[np.ndarray, int]:
    """``X^T X`` of a tall matrix of ``width`` columns and the row count, in one distributed pass.

    Each row yields the products ``x_i * x_j`` (``i <= j``) as one array; the
    entries are exploded and summed per entry with partial aggregation, so
    every task ships one partial sum per matrix entry.
    """
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    left = F.array(*[F.lit(i) for i, _ in pairs])
    right = F.array(*[F.lit(j) for _, j in pairs])
    x = F.col(vec)
    products = F.zip_with(left, right, lambda i, j: F.element_at(x, i + 1) * F.element_at(x, j + 1))
    sums = df.select(F.posexplode(products).alias("k", "p")).groupBy("k").agg(F.sum("p").alias("s")).collect()
    n = df.count()
    g = np.zeros((width, width))
    for r in sums:
        i, j = pairs[r["k"]]
        g[i, j] = g[j, i] = r["s"] or 0.0
    return g, int(n)


def column_cosines(gram: np.ndarray) -> list[tuple[int, int, float | None]]:
    """Cosine of every column pair ``i < j`` from the Gram matrix; null when a column is all zero."""
    norms = np.sqrt(np.diag(gram))
    out = []
    for i in range(len(norms)):
        for j in range(i + 1, len(norms)):
            out.append((i, j, None if norms[i] == 0 or norms[j] == 0 else float(gram[i, j] / (norms[i] * norms[j]))))
    return out


def singular_values(gram: np.ndarray) -> list[float]:
    """Singular values of the matrix, largest first, from the eigenvalues of its Gram matrix."""
    eig = np.linalg.eigvalsh(gram)
    return [float(np.sqrt(max(v, 0.0))) for v in sorted(eig, reverse=True)]


def sampled_column_similarities(df: DataFrame, vec: str, threshold: float) -> DataFrame:
    """DIMSUM column similarities of a tall matrix (pairs ``i < j``), computed by MLlib's ``RowMatrix``."""
    from pyspark.mllib.linalg import Vectors
    from pyspark.mllib.linalg.distributed import RowMatrix

    rows = df.select(vec).rdd.map(lambda r: Vectors.dense(r[0]))
    sims = RowMatrix(rows).columnSimilarities(threshold).entries
    spark = df.sparkSession
    return spark.createDataFrame(sims.map(lambda e: (int(e.i), int(e.j), float(e.value))), "i int, j int, estimate double")
