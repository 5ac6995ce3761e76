"""K-means over integer vectors whose centroids are filtered by their leading rotated coordinates.

Principal component analysis rotates the vectors so that a few coordinates hold most of the spread. Each vector
is stored with those coordinates and the length of the rest. For a vector and a centroid, the squared distance
between the leading coordinates plus the squared difference of the rests' lengths never exceeds the squared
distance. Centroids whose bound lies above the distance to the most promising one are skipped, and the others
are measured in whole numbers, so the filter changes the work and never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import stored

# Largest integer component, so that squared distances and their sums fit 64 bits.
LIMIT = 1 << 24
# Share of a squared length that rounding may add to a bound; it is far larger than the errors of 64-bit numbers.
SLACK = 1e-9


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """``vec_id`` and ``x``: the vectors of ``width`` finite components, each as floor(scale * component) and at most ``LIMIT`` from zero."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    usable = (F.size("embedding") == width) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(F.greatest(F.least(v * scale, F.lit(float(LIMIT))), F.lit(float(-LIMIT)))).cast("int"))
    return vectors.filter(F.coalesce(usable, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("x"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def summed(rows: DataFrame, batch_sums: Callable[[pa.RecordBatch], np.ndarray], kind: str, width: int) -> np.ndarray:
    """Sum of the matrices that ``batch_sums`` makes of each batch, all of one size whatever the batch. Each task sends one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(batch_sums(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], names=["line", "values"])

    parts = rows.mapInArrow(run, f"line long, values array<{kind}>").groupBy("line")
    lines = parts.agg(F.array(*[F.sum(F.col("values")[i]) for i in range(width)]).alias("values")).orderBy("line").collect()
    return np.array([line["values"] for line in lines])


def rotation(whole: DataFrame, width: int) -> np.ndarray:
    """Principal axes of the vectors as columns, the widest spread first."""

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = matrix(batch.column("x"), width).astype(float)
        return np.vstack([x.T @ x, x.sum(axis=0), np.full(width, float(len(x)))])

    total = summed(whole.select("x"), moments, "double", width)
    if not len(total):
        return np.eye(width)
    mean = total[width] / total[width + 1]
    return np.linalg.eigh(total[:width] / total[width + 1] - np.outer(mean, mean))[1][:, ::-1]


def rotated(x: np.ndarray, axes: np.ndarray, leading: int) -> np.ndarray:
    """Leading rotated coordinates, then the length of the rest."""
    turned = x @ axes
    return np.hstack([turned[:, :leading], np.linalg.norm(turned[:, leading:], axis=1, keepdims=True)])


def nearest(x: np.ndarray, short: np.ndarray, centroids: np.ndarray, short_centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smaller one on ties, and the squared distance."""
    squares = lambda a: (a.astype(float) ** 2).sum(axis=1)
    slack = SLACK * (squares(short)[:, None] + squares(short_centroids) + 1)
    bounds = squares(short)[:, None] + squares(short_centroids) - 2 * short @ short_centroids.T - slack

    def distances(rows: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return ((x[rows].astype(np.int64) - centroids[numbers]) ** 2).sum(axis=1)

    best = bounds.argmin(axis=1)
    known = distances(np.arange(len(x)), best)
    found = np.full(bounds.shape, np.iinfo(np.int64).max)
    found[np.arange(len(x)), best] = known
    rows, numbers = np.nonzero(bounds <= known[:, None])
    found[rows, numbers] = distances(rows, numbers)
    return found.argmin(axis=1), found.min(axis=1)


def cluster_vectors(vectors: DataFrame, order: Column, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, leading: int = 12) -> DataFrame:
    """One row per usable vector: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    Vectors come from the columns ``vec_id`` and ``embedding``; others are ignored. A vector is left out if it is null, hasn't ``width``
    components, or has a null, NaN or infinite one. Components become floor(``scale`` * component), held within ``LIMIT`` of zero. The
    first centroids are the vectors with the smallest ``order``, an expression of ``vec_id``. A vector without an id, or whose order is
    null, starts none. With fewer vectors there are fewer clusters, and if no vector has an order, there is no result. Each round
    replaces a centroid by the floor of its vectors' mean; one without vectors stays. Repeated rows count each time.

    Only sums of one line per cluster and the centroids come to the driver.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, width, scale)
    first = whole.select(order.alias("order"), "x").filter("order IS NOT NULL").orderBy("order", "x").limit(clusters).collect()
    centroids = np.array([row["x"] for row in first], np.int64).reshape(-1, width)
    schema = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
    axes = rotation(whole, width)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(rotated(matrix(batch.column("x"), width), axes, leading)))], names=["vec_id", "x", "short"])

    table = stored(whole.mapInArrow(turn, "vec_id long, x array<int>, short array<double>"), "rotated-vectors")

    def assign(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return nearest(matrix(batch.column("x"), width), matrix(batch.column("short"), leading + 1), centroids, rotated(centroids, axes, leading))

    for _ in range(rounds):

        def cluster_sums(batch: pa.RecordBatch, centroids: np.ndarray = centroids) -> np.ndarray:
            number, _ = assign(batch, centroids)
            sums = np.zeros((len(centroids), width + 1), np.int64)
            np.add.at(sums, number, np.hstack([matrix(batch.column("x"), width), np.ones((batch.num_rows, 1), np.int64)]))
            return sums

        sums = summed(table.select("x", "short"), cluster_sums, "long", width + 1)
        full = sums[:, width] > 0
        centroids[full] = sums[full, :width] // sums[full, width:]

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, distance = assign(batch, centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = stored(table.mapInArrow(result, schema), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters_found = spark.createDataFrame([(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster.
    return assigned.join(F.broadcast(clusters_found), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
