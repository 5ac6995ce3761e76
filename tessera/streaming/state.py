"""State that streams keep between micro-batches and restarts, as tables in their state folder.

All state is written per micro-batch and read only as of an earlier one, so a batch that
runs again after a failure sees what it saw before and replaces what it wrote.

* :class:`MergedState` holds mergeable values per key: totals, sketch counters, binary sketches.
* :class:`LatestState` holds a small table that each batch replaces, such as what is still open.
* :func:`first_deliveries` keeps the keys of records already seen, in folders by the hour of the record's time.
  A batch compares its records only with the hours that it touches, so its work and memory don't grow with the
  stream's age, and a copy is recognised however late it comes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly under ``folder``; none if it doesn't exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return [s.getPath().getName() for s in files.listStatus(path) if s.isDirectory()] if files.exists(path) else []


class MergedState:
    """Values per key that every micro-batch adds to.

    ``merges`` gives for each value column the aggregate that merges two of its values into one, such as ``F.sum``. It
    must not matter in what order or grouping values are merged. A batch writes only its own part. Every
    ``fold_every`` batches the parts so far are merged into one table, so a read opens at most that many.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], merges: dict[str, Callable[[str], Column]], fold_every: int = 32):
        self._spark, self._folder, self._keys, self._merges, self._fold_every = spark, folder, keys, merges, fold_every

    def merge(self, rows: DataFrame) -> DataFrame:
        if not self._merges:
            return rows.select(*self._keys).distinct()
        return rows.groupBy(*self._keys).agg(*[merge(c).alias(c) for c, merge in self._merges.items()])

    def _batches(self, kind: str) -> list[int]:
        return [int(name.removeprefix("batch=")) for name in subfolders(self._spark, f"{self._folder}/{kind}") if name.startswith("batch=")]

    def before(self, batch_id: int | None = None) -> DataFrame | None:
        """State from all batches before ``batch_id`` (all batches if it is None), or None if there is none."""
        return self._merged(batch_id, batch_id)

    def _merged(self, parts_below: int | None, folded_below: int | None) -> DataFrame | None:
        below = lambda kind, end: [b for b in self._batches(kind) if end is None or b < end]
        folded = max(below("folded", folded_below), default=None)
        paths = [f"{self._folder}/parts/batch={b}" for b in below("parts", parts_below) if folded is None or b > folded]
        paths += [] if folded is None else [f"{self._folder}/folded/batch={folded}"]
        return self.merge(self._spark.read.parquet(*sorted(paths))) if paths else None

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write what ``batch_id`` adds; ``rows`` may hold a key more than once. Seeds go under -1."""
        self.merge(rows).write.mode("overwrite").parquet(f"{self._folder}/parts/batch={batch_id}")
        if batch_id > 0 and batch_id % self._fold_every == self._fold_every - 1:
            self._merged(batch_id + 1, batch_id).write.mode("overwrite").parquet(f"{self._folder}/folded/batch={batch_id}")

    def seed(self, rows: DataFrame) -> None:
        """Values present before the first batch; a later run on the same folder keeps those of the first one."""
        if -1 not in self._batches("parts"):
            self.add(rows, -1)


class LatestState:
    """A table that each micro-batch writes anew from the one before."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def before(self, batch_id: int | None = None) -> DataFrame | None:
        """The table of the last batch before ``batch_id`` (of the last one if it is None), or None if there is none."""
        batches = [int(name.removeprefix("batch=")) for name in subfolders(self._spark, self._folder) if name.startswith("batch=")]
        last = max((b for b in batches if batch_id is None or b < batch_id), default=None)
        return None if last is None else self._spark.read.parquet(f"{self._folder}/batch={last}")

    def put(self, table: DataFrame, batch_id: int) -> None:
        table.write.mode("overwrite").parquet(f"{self._folder}/batch={batch_id}")


@contextmanager
def first_deliveries(batch: DataFrame, batch_id: int, folder: str, keys: list[str], time_col: str) -> Iterator[DataFrame]:
    """Records of ``batch`` whose ``keys`` neither an earlier batch had nor another row here.

    All copies of a record must carry the same ``time_col`` (or none).
    """
    spark = batch.sparkSession
    hour = F.coalesce(F.floor(F.unix_micros(F.col(time_col)) / HOUR_MICROS), F.lit(-1)).cast("long")
    fresh = batch.dropDuplicates(keys).withColumn("_hour", hour)
    known = {int(name.removeprefix("_hour=")) for name in subfolders(spark, folder) if name.startswith("_hour=")}
    touched = known and known & {r["_hour"] for r in batch.select(hour.alias("_hour")).distinct().collect()}
    if touched:
        seen = spark.read.option("basePath", folder).parquet(*[f"{folder}/_hour={h}" for h in sorted(touched)])
        seen = seen.filter(F.col("_batch") < batch_id).select(*[F.col(k).alias(f"_seen_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"_seen_{k}")) for k in keys]
        fresh = fresh.join(seen, same, "left_anti")
    fresh = fresh.persist()
    try:
        # One file for each hour, or more where an hour is large.
        seen_now = fresh.select(*keys, "_hour", F.lit(batch_id).cast("long").alias("_batch")).hint("rebalance", "_hour")
        written = seen_now.write.partitionBy("_hour", "_batch")
        written.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)
        yield fresh.drop("_hour")
    finally:
        fresh.unpersist()
