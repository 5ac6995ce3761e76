"""Repeatable sampling and splitting keyed by row content, not by partition layout.

Each row draws a uniform number from a 64-bit hash of the seed and its key
columns, so the same seed and input select the same rows on any partitioning
and after any executor loss.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import with_row_index

_SPAN = 1 << 53


def uniform(seed: int, keys: list) -> Column:
    """A repeatable uniform draw in [0, 1) per row from the seed and key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(_SPAN)).cast("double") / F.lit(float(_SPAN))


def sample_fraction(df: DataFrame, fraction: float, seed: int, keys: list | None = None) -> DataFrame:
    """Bernoulli sample without replacement: each row kept with probability ``fraction``."""
    return df.where(uniform(seed, keys or df.columns) < F.lit(fraction))


def sample_exact(df: DataFrame, n: int, seed: int, keys: list | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniformly; a distributed top-n by the hash draw."""
    u = uniform(seed, keys or df.columns)
    return df.withColumn("_u", u).orderBy("_u", *[F.col(c) for c in df.columns]).limit(n).drop("_u")


def sample_by_key(df: DataFrame, key: str, fractions: dict | float, seed: int, keys: list | None = None) -> DataFrame:
    """Stratified Bernoulli sample: rows of each key value kept at that key's fraction."""
    u = uniform(seed, keys or df.columns)
    if isinstance(fractions, dict):
        frac = F.coalesce(*[F.when(F.col(key).eqNullSafe(F.lit(k)), F.lit(v)) for k, v in fractions.items()], F.lit(0.0))
    else:
        frac = F.lit(float(fractions))
    return df.where(u < frac)


def sample_by_key_exact(df: DataFrame, key: str, fraction: float, seed: int, keys: list | None = None) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` rows from each key group of ``n`` rows.

    Only rows whose draw falls below a per-group bound a few standard
    deviations above ``fraction`` are ranked, so a hot group ranks about a tenth
    of its rows, not all of them. Groups where the bound would not yield enough
    candidates rank all their rows instead; the result is exact either way.
    """
    u = uniform(seed, keys or df.columns)
    drawn = df.withColumn("_u", u)
    sizes = drawn.groupBy(F.col(key).alias("_skey")).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_k", F.ceil(F.lit(fraction) * F.col("_n")).cast("long")).withColumn(
        "_bound",
        F.least(
            F.lit(1.0),
            F.lit(fraction) + F.lit(6.0) * F.sqrt(F.lit(fraction * (1 - fraction)) / F.col("_n"))
            + F.lit(2.0) / F.col("_n"),
        ),
    )
    sized = drawn.join(sizes, drawn[key].eqNullSafe(sizes["_skey"]))
    have = sized.where(F.col("_u") < F.col("_bound")).groupBy(F.col("_skey").alias("_hkey")).agg(
        F.count(F.lit(1)).alias("_c"))
    short = (
        sizes.join(have, sizes["_skey"].eqNullSafe(have["_hkey"]), "left")
        .where(F.coalesce(F.col("_c"), F.lit(0)) < F.col("_k"))
        .select(F.col("_skey").alias("_short"), F.lit(True).alias("_all"))
    )
    pool = sized.join(short, sized["_skey"].eqNullSafe(short["_short"]), "left")
    pool = pool.where(F.coalesce(F.col("_all"), F.lit(False)) | (F.col("_u") < F.col("_bound")))
    order = [F.col("_u")] + [F.col(c) for c in df.columns]
    ranked = pool.withColumn("_r", F.row_number().over(Window.partitionBy("_skey").orderBy(*order)))
    return ranked.where(F.col("_r") <= F.col("_k")).select(*df.columns)


def weighted_split(df: DataFrame, weights: list[float], seed: int, keys: list | None = None) -> Column:
    """The part index (0-based) of each row for a split by normalised ``weights``."""
    total = float(sum(weights))
    u = uniform(seed, keys or df.columns)
    part = F.lit(len(weights) - 1)
    bound = 0.0
    edges = []
    for i, w in enumerate(weights[:-1]):
        bound += w / total
        edges.append((i, bound))
    for i, b in reversed(edges):
        part = F.when(u < F.lit(b), F.lit(i)).otherwise(part)
    return part.cast("int")


# Draws that one input row of a task turns into.
DRAWS_PER_ROW = 100_000


def numbered(df: DataFrame, key: str | None = None) -> DataFrame:
    """Add ``row``, each row's number, with the rows of one ``key`` next to each other. All columns must be orderable."""
    first = [F.col(key)] if key else []
    return with_row_index(df, [*first, *[F.col(c) for c in df.columns if c != key]], "row")


def draw_fraction(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample :func:`numbered` rows with replacement: each is drawn a Poisson-distributed number of times with mean ``fraction``.

    A row drawn twice comes twice. Every stratum is sampled at the same fraction.
    """
    share = total = math.exp(-fraction)
    bounds = []
    while total < 1 - 1e-15 and share > 1e-300 and len(bounds) < 1000:
        bounds.append(total)
        share *= fraction / len(bounds)
        total += share
    u = uniform(seed, ["row"])
    times = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<double>"), lambda b: b <= u))
    return rows.withColumn("_times", times).where("_times > 0").withColumn("_times", F.explode(F.sequence(F.lit(1), "_times"))).drop("_times")


def draw_exact(rows: DataFrame, n: int | float, seed: int, key: str | None = None) -> DataFrame:
    """Draw an exact number of :func:`numbered` rows with replacement, each with the same chance.

    Without ``key``, ``n`` rows are drawn from the whole table (none from an empty one). With it, ``n`` is a fraction, and that share of
    each key's rows, rounded up, is drawn among them; ``rows`` must be numbered by that key. Draws are row numbers, made in
    pieces of bounded size and joined to the rows, so a large stratum is spread like any other.
    """
    strata = rows.groupBy(*([key] if key else [])).agg(F.min("row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # Decimal arithmetic: a tenth of 30 rows is 3, not 3.0000000000000004.
    wanted = F.ceil(F.col("_n") * F.lit(Decimal(str(n)))).cast("long") if key else F.lit(n).cast("long")
    strata = strata.select("_first", "_n", wanted.alias("_wanted")).where("_n > 0 AND _wanted > 0")
    pieces = strata.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_wanted") - 1, F.lit(DRAWS_PER_ROW).cast("long"))))
    pieces = pieces.repartition("_first", "_from")
    last = F.least(F.col("_from") + DRAWS_PER_ROW, F.col("_wanted")) - 1
    draws = pieces.withColumn("_draw", F.explode(F.sequence(F.col("_from"), last)))
    return draws.select((F.col("_first") + F.pmod(F.xxhash64(F.lit(seed), "_first", "_draw"), F.col("_n"))).alias("row")).join(rows, "row")
