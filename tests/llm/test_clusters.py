import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import centroid_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, x int, short string"
ORDER = "sha2(concat('1:', vec_id), 256)"


def lloyd(rows, clusters, rounds, width):
    """Plain k-means over whole numbers."""
    kept = [(i, [max(min(math.floor(64 * v), 2**24), -(2**24)) for v in e]) for i, e in rows
            if e is not None and len(e) == width and all(v is not None and math.isfinite(v) for v in e)]
    order = sorted((sha256(f"1:{i}".encode()).hexdigest(), x) for i, x in kept if i is not None)
    centroids = [x for _, x in order[:clusters]]
    for left in range(rounds, -1, -1):
        distances = [[sum((a - b) ** 2 for a, b in zip(x, c, strict=True)) for c in centroids] for _, x in kept]
        near = [d.index(min(d)) for d in distances]
        for c in range(len(centroids)):
            own = [x for (_, x), n in zip(kept, near, strict=True) if n == c]
            if left and own:
                centroids[c] = [sum(v) // len(own) for v in zip(*own, strict=True)]
    spread = Counter()
    for n, d in zip(near, distances, strict=True):
        spread[n] += min(d)
    return Counter((i, n, min(d), spread[n], spread.total(), sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
                   for (i, _), n, d in zip(kept, near, distances, strict=True))


def test_clusters_match_plain_k_means(spark):
    rng = random.Random(2)
    centres = [[rng.uniform(-3, 3) for _ in range(8)] for _ in range(4)]
    rows = [(i, [float(np.float32(v + rng.gauss(0, 0.5))) for v in rng.choice(centres)]) for i in range(300)]
    # Null, short, long and non-finite vectors, ties, repeated rows, a null id and a huge component.
    rows += [(400, None), (401, []), (402, [1.0] * 7), (403, [1.0] * 9), (404, [None] + [1.0] * 7), (405, [math.nan] + [1.0] * 7), (406, [math.inf] + [0.0] * 7)]
    rows += [(i, [0.0] * 8) for i in range(500, 520)] + [rows[0], rows[0], (None, [0.5] * 8), (600, [3e30] + [0.0] * 7)]
    vectors = spark.createDataFrame([(*r, "a", 1, "b") for r in rows], SCHEMA).repartition(5)
    for clusters, leading in ((6, 3), (16, 8), (400, 1)):
        found = centroid_clusters.cluster_vectors(vectors, F.expr(ORDER), clusters=clusters, rounds=3, width=8, leading=leading)
        assert Counter(map(tuple, found.collect())) == lloyd(rows, clusters, 3, 8)


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(1)
    x, centroids = rng.integers(-500, 500, (200, 8)), rng.integers(-500, 500, (9, 8))
    axes = np.linalg.qr(rng.normal(size=(8, 8)))[0]
    short, short_centroids = (centroid_clusters.rotated(v, axes, 3) for v in (x, centroids))
    exact = ((x[:, None] - centroids) ** 2).sum(axis=2)
    assert (((short[:, None] - short_centroids) ** 2).sum(axis=2) <= exact + 1e-6).all()
    number, distance = centroid_clusters.nearest(x, short, centroids, short_centroids)
    assert (number == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


def test_no_usable_vectors(spark):
    for rows in ([], [(1, None, "a", 1, "b")], [(None, [1.0] * 64, "a", 1, "b")]):
        assert centroid_clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA), F.expr(ORDER)).count() == 0
