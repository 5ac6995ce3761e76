"""Graph algorithms as DataFrame loops over edge tables ``(src, dst)``.

Every loop keeps its per-round state (ranks, labels, frontier) as a DataFrame,
persists it each round and checkpoints it to the shared checkpoint folder every
few rounds, so plans stay small and a lost executor replays at most a few
rounds; loops fail loudly when a round limit is reached instead of returning a
partial answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage, work_dir

# Rounds between lineage cuts; rounds in between are persisted (memory, spilling to disk).
CHECKPOINT_EVERY = 3


def _settle(df: DataFrame, round_no: int, previous: DataFrame | None = None) -> DataFrame:
    """Persist a round's state; every few rounds write it to the checkpoint folder to cut lineage."""
    out = cut_lineage(df) if round_no % CHECKPOINT_EVERY == 0 else df.persist()
    if round_no % CHECKPOINT_EVERY != 0:
        out.count()
    if previous is not None:
        previous.unpersist()
    return out


class RoundLimitExceeded(RuntimeError):
    """An iterative job did not reach its fixed point within the allowed rounds."""


def read_edge_lines(lines: DataFrame, column: str = "value", canonical: bool = False) -> DataFrame:
    """Parse whitespace-separated ``src dst`` lines, skipping lines that start with '#'.

    With ``canonical`` every edge is oriented from the smaller to the larger id.
    """
    body = lines.where(~F.col(column).startswith("#"))
    parts = F.split(F.trim(F.col(column)), "\\s+")
    edges = body.select(parts[0].cast("long").alias("src"), parts[1].cast("long").alias("dst"))
    if canonical:
        edges = edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    return edges


def vertices(edges: DataFrame) -> DataFrame:
    """All endpoint ids."""
    return edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()


def degree_histogram(edges: DataFrame) -> DataFrame:
    """Vertices per total degree (in plus out; a self-loop adds one to each)."""
    deg = edges.select(F.explode(F.array("src", "dst")).alias("vertex")).groupBy("vertex").agg(
        F.count(F.lit(1)).alias("degree"))
    return deg.groupBy("degree").agg(F.count(F.lit(1)).alias("n"))


# Links of one source that are kept in one partition.
LINKS_PER_PART = 100_000


def _cut_sources(weighted: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Spread each source's links over parts of about ``limit``: links with their ``part``, and the ``parts`` of sources that have several.

    Links are laid out by (src, part) once, so a very popular source fills several partitions. Each round sends
    a source's rank to all its parts.
    """
    parts = weighted.groupBy(F.col("src").alias("vertex")).agg((F.floor(F.count(F.lit(1)) / limit) + 1).cast("int").alias("parts")).where("parts > 1")
    cut = weighted.join(parts.withColumnRenamed("vertex", "src"), "src", "left")
    part = F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1))).cast("int")
    return cut.select("src", "dst", "w", part.alias("part")).repartition("src", "part").persist(), parts.persist()


def _received(links: DataFrame, parts: DataFrame, ranks: DataFrame) -> DataFrame:
    """Rank that each ``vertex`` receives over all links to it, as ``c``."""
    sent = ranks.select("vertex", "rank").join(parts, "vertex", "left")
    sent = sent.select(F.col("vertex").alias("src"), "rank", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"))
    return links.join(sent, ["src", "part"]).groupBy(F.col("dst").alias("vertex")).agg(F.sum(F.col("rank") * F.col("w")).alias("c"))


def simple_link_rank(edges: DataFrame, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """Rank over distinct links where only vertices receiving rank stay in the rank set."""
    links = edges.select("src", "dst").distinct()
    out = links.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    weighted = links.join(out, "src").select("src", "dst", (F.lit(1.0) / F.col("_out")).alias("w"))
    weighted, parts = _cut_sources(weighted, LINKS_PER_PART)
    ranks = out.select(F.col("src").alias("vertex"), F.lit(1.0).alias("rank"))
    for r in range(1, rounds + 1):
        new = _received(weighted, parts, ranks).select("vertex", (F.lit(1 - damping) + F.lit(damping) * F.col("c")).alias("rank"))
        ranks = _settle(new, r, ranks if r > 1 else None)
    weighted.unpersist()
    parts.unpersist()
    return ranks


def _pagerank_edges(edges: DataFrame) -> DataFrame:
    """Parallel edges folded into one weighted edge: ``w = count(u -> v) / outdeg(u)``."""
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_k"))
    return pairs.join(out, "src").select("src", "dst", (F.col("_k") / F.col("_out")).alias("w"))


def pagerank(edges: DataFrame, rounds: int | None = 10, tolerance: float | None = None, damping: float = 0.85,
             max_rounds: int = 1000) -> tuple[DataFrame, int]:
    """Unnormalised PageRank keeping every vertex; fixed rounds, or until every change is below ``tolerance``.

    Returns the ranks and the number of rounds run.
    """
    weighted, parts = _cut_sources(_pagerank_edges(edges), LINKS_PER_PART)
    ranks = vertices(edges).select("vertex", F.lit(1.0).alias("rank"))
    previous = None
    done = 0
    while True:
        contrib = _received(weighted, parts, ranks)
        # Every vertex keeps a row; its previous rank rides along, so the change needs no second join.
        updated = ranks.join(contrib, "vertex", "left").select(
            "vertex", (F.lit(1 - damping) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"))
        done += 1
        settled = _settle(updated.select("vertex", "rank", F.abs(F.col("rank") - F.col("_old")).alias("_d")), done,
                          previous)
        previous = settled
        ranks = settled.select("vertex", "rank")
        if tolerance is not None:
            delta = settled.agg(F.max("_d")).first()[0]
            if delta is None or delta < tolerance:
                break
            if done >= max_rounds:
                raise RoundLimitExceeded(f"pagerank did not converge in {max_rounds} rounds")
        elif done >= (rounds or 0):
            break
    weighted.unpersist()
    parts.unpersist()
    return ranks, done


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every non-loop edge, once each."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected components labelled by their smallest vertex id.

    Alternates two steps until the edges stop changing: every vertex links its larger neighbours to the
    smallest vertex around it, then its smaller neighbours and itself. Trees flatten into stars around
    the smallest id in a number of rounds that grows with the logarithm of the longest path.
    """
    links, state = cut_lineage(undirected(edges).where("src > dst")), None
    while True:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
        large = both.where("dst > src").join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
        lowest = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = large.join(lowest, "src").where("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        links = cut_lineage(small.unionByName(lowest.select("src", F.col("low").alias("dst"))).distinct())
        new = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if new == state:
            break
        state = new
    return vertices(edges).join(links.withColumnRenamed("src", "vertex"), "vertex", "left").select(
        "vertex", F.coalesce("dst", "vertex").alias("component"))


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the undirected simple graph (0 for vertices in none).

    Edges are oriented from lower to higher (degree, id), which bounds every
    vertex's out-list by about the square root of the edge count; wedges are
    joined on their apex and closed by a lookup of the third edge.
    """
    simple = undirected(edges).where(F.col("src") < F.col("dst"))
    deg = simple.select(F.explode(F.array("src", "dst")).alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("d"))
    ranked = simple.join(deg.select(F.col("v").alias("src"), F.col("d").alias("ds")), "src").join(
        deg.select(F.col("v").alias("dst"), F.col("d").alias("dd")), "dst")
    low_first = (F.col("ds") < F.col("dd")) | ((F.col("ds") == F.col("dd")) & (F.col("src") < F.col("dst")))
    oriented = ranked.select(
        F.when(low_first, F.col("src")).otherwise(F.col("dst")).alias("a"),
        F.when(low_first, F.col("dst")).otherwise(F.col("src")).alias("b"),
    ).persist()
    e1 = oriented.select(F.col("a"), F.col("b"))
    e2 = oriented.select(F.col("a").alias("a2"), F.col("b").alias("c"))
    wedges = e1.join(e2, e1["a"] == e2["a2"]).where(F.col("b") != F.col("c")).select("a", "b", "c")
    closing = oriented.select(F.col("a").alias("x"), F.col("b").alias("y"))
    tri = wedges.join(closing, (wedges["b"] == closing["x"]) & (wedges["c"] == closing["y"]), "left_semi")
    per_vertex = tri.select(F.explode(F.array("a", "b", "c")).alias("vertex")).groupBy("vertex").agg(
        F.count(F.lit(1)).alias("n"))
    return vertices(edges).join(per_vertex, "vertex", "left").select(
        "vertex", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def transitive_closure(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """All (src, dst) joined by a directed path.

    Each round extends only the pairs that the last one found, and writes only those that are new.
    """
    spark, parts = edges.sparkSession, []
    base = edges.select("src", "dst").distinct()

    def read(*paths: str) -> DataFrame:
        return spark.read.schema(base.schema).parquet(*paths)

    def keep(pairs: DataFrame) -> DataFrame:
        parts.append(work_dir(spark, "closure"))
        pairs.write.parquet(parts[-1])
        return read(parts[-1])

    links = frontier = keep(base)
    for _ in range(max_rounds):
        known = read(*parts)
        step = frontier.select("src", F.col("dst").alias("via")).join(links.select(F.col("src").alias("via"), "dst"), "via").select("src", "dst").distinct()
        frontier = keep(step.join(known, ["src", "dst"], "left_anti"))
        if frontier.isEmpty():
            return known
    raise RoundLimitExceeded(f"closure did not reach a fixed point in {max_rounds} rounds")
