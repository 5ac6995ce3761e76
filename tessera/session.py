"""Session-level helpers: table loading, shared work folders and bounded broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have before we stop hinting a broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. On a
    local master with no setting, a fresh folder under the system temp folder is
    made and registered, so single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the side is proven small.

    The row count is measured (one cheap job on a dimension-sized input). Above
    the limit the plain DataFrame is returned and Spark picks a shuffled join.
    """
    if df.limit(limit_rows + 1).count() <= limit_rows:
        return F.broadcast(df)
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage.

    Used inside iterative loops so plans stay bounded and a lost executor does
    not force a recomputation from the first round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Size of files and folders, read from the file system (no Spark job)."""
    total = 0
    for p in paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        total += fs.getContentSummary(path).getLength() if fs.exists(path) else 0
    return total


def size_shuffle_partitions(spark: SparkSession, paths: list[str], target_bytes: int = 128 * 1024 * 1024,
                            minimum: int = 8) -> int:
    """Set ``spark.sql.shuffle.partitions`` so each shuffle partition holds about ``target_bytes`` of input.

    The input size is read from the file system (no Spark job). AQE still
    coalesces small partitions and splits skewed ones at run time; this sets
    the starting width so that wide jobs over large inputs do not spill.
    """
    width = max(minimum, -(-input_bytes(spark, paths) // target_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(width))
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes))
    return width
