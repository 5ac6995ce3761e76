"""Pairs of near vectors in a large collection, found without comparing all pairs.

Each vector is projected on random directions, and each projection is cut into cells four search radii wide. A table's
bucket combines the cells of several directions, so two vectors far apart rarely share one, while near ones share
the bucket of at least one table almost surely, wherever they lie. Pairs that share a bucket are measured exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cell width in radii, and the chance that two vectors one radius apart share a cell of one direction.
CELL = 4.0
SHARED = 1 - math.erfc(CELL / math.sqrt(2)) - math.sqrt(2 / math.pi) / CELL * (1 - math.exp(-CELL * CELL / 2))


def table_shape(rows: int, recall: float) -> tuple[int, int]:
    """Directions per table, more for more rows so that buckets stay small, and the tables that ``recall`` takes."""
    directions = max(1, round(math.log(max(rows, 2)) / 1.8))
    return directions, math.ceil(math.log(1 - recall) / math.log(1 - SHARED**directions))


def near_pairs(points: DataFrame, radius: float, recall: float = 0.998, seed: int = 7) -> DataFrame:
    """``src < dst`` and ``distance`` of vectors at most ``radius`` apart, each pair once.

    ``points`` has ``vec_id`` and ``v``, lists of doubles of one length; rows with a null id or vector are left out. A pair
    at the full radius is found with probability ``recall``, and closer ones with a higher one. Every pair given is right.
    """
    points = points.select("vec_id", "v").where("vec_id IS NOT NULL AND v IS NOT NULL")
    first = points.select(F.size("v")).first()
    directions, tables = table_shape(points.count(), recall)
    rng = np.random.default_rng(seed)
    axes, shifts = rng.normal(size=(first[0] if first else 1, directions * tables)), rng.uniform(0, 1, directions * tables)
    odd = rng.integers(1, 2**62, directions * tables) * 2 + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                cells = np.floor(v @ axes / (CELL * radius) + shifts).astype(np.int64)
                buckets = (cells * odd).reshape(len(v), tables, directions).sum(axis=2)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(list(buckets))], names=["vec_id", "buckets"])

    placed = points.mapInArrow(place, "vec_id long, buckets array<long>").select("vec_id", F.posexplode("buckets").alias("table", "bucket"))
    other = placed.select(F.col("vec_id").alias("dst"), "table", "bucket")
    pairs = placed.withColumnRenamed("vec_id", "src").join(other, ["table", "bucket"]).where("src < dst").select("src", "dst").distinct()
    side = lambda name: points.select(F.col("vec_id").alias(name), F.col("v").alias(f"{name}_v"))
    squares = F.zip_with("src_v", "dst_v", lambda a, b: (a - b) * (a - b))
    measured = pairs.join(side("src"), "src").join(side("dst"), "dst").withColumn("distance", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)))
    return measured.where(F.col("distance") <= radius).select("src", "dst", "distance")
