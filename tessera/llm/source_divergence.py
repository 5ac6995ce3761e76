"""How far the word use of a language's sources differs, from a quadtree over the matrix of groups and terms.

A group is one source in one language. Each language's matrix holds a count for every group and term, and most of
it is zero. It is cut into blocks of terms and groups, and in each block a quadtree splits every part with counts in
four until tiles are reached. Two groups are compared by walking their parts side by side: where both are
empty the walk stops, since all terms there differ by the same amount, which is multiplied at the end.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.staging import stored
from tessera.llm.text_arrays import slices

SCALE = 1_000_000_000
ADDED = 5
# Side of a tile, and the groups and terms (on average) of a block. All are powers of two.
TILE, GROUPS, TERMS = 8, 128, 4096
# Terms that a task counts before it hands them on.
HELD = 200_000
# A term is a run of ASCII letters, in lower case here, and of all bytes of other characters.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term in a group and the documents that hold it.

    Each group also has a row with an empty term and no occurrences.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, holders, held = defaultdict(Counter), defaultdict(Counter), 0

        def flush() -> pa.RecordBatch:
            rows = [(*group, term.decode(), n, holders[group][term]) for group, counts in times.items() for term, n in counts.items()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["lang", "source", "term", "n", "docs"])

        types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        for batch in slices(batches):
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text")), strict=True):
                terms = text.encode().translate(_TERM_BYTES).split()
                counts, had = times[lang, source], len(times[lang, source])
                counts.update(terms)
                counts[b""] = 0
                holders[lang, source].update(set(terms))
                held += len(counts) - had
            if held > HELD:
                yield flush()
                times, holders, held = defaultdict(Counter), defaultdict(Counter), 0
        if times:
            yield flush()

    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    parts = rows.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: str, total: str) -> Column:
    """Smoothed share of a term in whole billionths, plus one; exact for counts of any size."""
    return F.expr(f"1 + cast({count} + {ADDED} as decimal(28, 0)) * {SCALE} div ({total} + {ADDED} * kept_terms)")


def tiles(rows: np.ndarray, columns: np.ndarray, side: int, width: int) -> list[np.ndarray]:
    """Which parts of a matrix hold values, from its tiles up to the whole."""
    levels = [np.zeros((side // TILE, width // TILE), bool)]
    levels[0][rows // TILE, columns // TILE] = True
    while levels[-1].size > 1:
        part = levels[-1]
        part = part if len(part) == 1 else part[::2] | part[1::2]
        levels.append(part if part.shape[1] == 1 else part[:, ::2] | part[:, 1::2])
    return levels


def visited_tiles(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tile rows ``a <= b`` and the tile column of every pair of tiles of which one at least holds values."""
    a = b = column = np.zeros(int(levels[-1].any()), np.int64)
    for above, part in zip(levels[:0:-1], levels[-2::-1], strict=True):
        tall, wide = (np.arange(n // m) for n, m in zip(part.shape, above.shape, strict=True))
        children = np.stack([x.ravel() for x in np.meshgrid(tall, tall, wide, indexing="ij")])
        a, b, column = (x[:, None] * len(s) + c for x, s, c in zip((a, b, column), (tall, tall, wide), children, strict=True))
        a, b, column = a.ravel(), b.ravel(), column.ravel()
        go = (a <= b) & (part[a, column] | part[b, column])
        a, b, column = a[go], b[go], column[go]
    return a, b, column


def compare_block(group: np.ndarray, term: np.ndarray, price: np.ndarray, empty: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every two groups of a block: the summed differences over the terms visited, and how many were visited.

    ``price`` is the share of ``term`` in ``group`` (both numbered from 0), ``empty`` each group's share of a term that it lacks.
    """
    terms = int(term.max()) + 1
    side, width = (max(TILE, 1 << (n - 1).bit_length()) for n in (len(empty), terms))
    grid = np.zeros((side, width), np.int64)
    grid[: len(empty), :terms] = empty[:, None]
    grid[group, term] = price
    grid = grid.reshape(side // TILE, TILE, width // TILE, TILE).swapaxes(1, 2)
    real = np.clip(terms - np.arange(0, width, TILE), 0, TILE)
    apart, seen = (np.zeros((side // TILE, side // TILE, TILE, TILE), np.int64) for _ in range(2))
    a, b, column = visited_tiles(tiles(group, term, side, width))
    for at in range(0, len(a), 1 << 12):
        i, j, c = (x[at : at + (1 << 12)] for x in (a, b, column))
        np.add.at(apart, (i, j), np.abs(grid[i, c][:, :, None] - grid[j, c][:, None]).sum(axis=3))
        np.add.at(seen, (i, j), real[c][:, None, None])
    return tuple(x.swapaxes(1, 2).reshape(side, side) for x in (apart, seen))


def compared_groups(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, other, apart, seen`` for every two sources of a language that have terms, once.

    ``apart`` sums the differences over the ``seen`` terms; either group lacks all others. ``cells`` has ``lang, source, term, p`` where a
    group has a term; ``groups`` has ``lang, source, kept_terms, sources, empty``.
    """
    blocks, parts = F.floor(F.col("kept_terms") / TERMS) + 1, F.floor(F.col("sources") / GROUPS) + 1
    numbered = groups.filter("kept_terms > 0").select("lang", "source", "empty", F.pmod(F.xxhash64("source"), parts).alias("part"), parts.alias("parts"), blocks.alias("blocks"))
    counted = cells.join(numbered, ["lang", "source"]).withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")))
    # Each group stands in every block, with or without terms, and each part of the groups meets every other one.
    present = numbered.withColumns({"term": F.lit(None).cast("string"), "p": F.lit(None).cast("long"), "block": F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))})
    rows = counted.unionByName(present).withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    rows = rows.select("lang", "block", F.least("part", "met").alias("low"), F.greatest("part", "met").alias("high"), "source", "part", "empty", "term", "p")

    def run(key: tuple, table: pa.Table) -> pa.Table:
        source = table.column("source").combine_chunks().dictionary_encode()
        group = source.indices.to_numpy()
        empty, part = (np.zeros(len(source.dictionary), np.int64) for _ in range(2))
        empty[group], part[group] = table.column("empty").to_numpy(), table.column("part").to_numpy()
        a, b = np.triu_indices(len(empty), 1)
        a, b = (x[(part[a] != part[b]) | (key[2] == key[3])] for x in (a, b))
        held = table.column("term").is_valid().to_numpy()
        term = table.column("term").combine_chunks().dictionary_encode().indices.filter(pa.array(held)).to_numpy()
        apart = seen = np.zeros((len(empty), len(empty)), np.int64)
        if len(term):
            # Frequent terms come first, so that the parts behind them are empty for most groups.
            place = np.argsort(np.argsort(-np.bincount(term), kind="stable"))
            apart, seen = compare_block(group[held], place[term], table.column("p").filter(pa.array(held)).to_numpy(), empty)
        return pa.table({"lang": pa.repeat(key[0], len(a)), "a": source.dictionary.take(pa.array(a)), "b": source.dictionary.take(pa.array(b)), "apart": apart[a, b], "seen": seen[a, b]})

    found = rows.groupBy("lang", "block", "low", "high").applyInArrow(run, "lang string, a string, b string, apart long, seen long")
    return found.groupBy("lang", F.least("a", "b").alias("source"), F.greatest("a", "b").alias("other")).agg(F.sum("apart").alias("apart"), F.sum("seen").alias("seen"))


def audit_sources(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """How much each source's word use differs from the other sources' and from its whole language's.

    One row per ``lang, source, part, item`` with ``value`` and ``rank``. In part ``pair`` the items are the language's other sources, with
    the differences of all terms' shares summed. In part ``term`` they are the ``top`` terms that the source uses more than its language.
    Shares are smoothed whole billionths over the terms that at least ``least_docs`` rows of the language hold.

    Null text, language and source count as empty, and repeated rows as documents of their own. Ties rank by item in UTF-8 order. A
    language with one source has no pairs. An empty table gives no rows. Columns other than ``text``, ``lang`` and ``source`` are ignored.
    """
    counts = stored(term_counts(docs), "term-counts")
    kept = counts.filter("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs).drop("docs")
    cells = stored(counts.drop("docs").join(kept, ["lang", "term"]), "kept-terms")
    langs = counts.filter("term = ''").groupBy("lang").agg(F.count("source").alias("sources"))
    langs = langs.join(kept.groupBy("lang").agg(F.count("term").alias("kept_terms"), F.sum("lang_n").alias("lang_total")), "lang", "left")
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.filter("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang").na.fill(0)
    groups = stored(groups.withColumn("empty", F.when(F.col("kept_terms") > 0, share("0", "total")).otherwise(0)), "term-groups")
    shares = cells.join(groups.select("lang", "source", "total", "lang_total", "kept_terms"), ["lang", "source"])
    shares = shares.select("lang", "source", "term", share("n", "total").alias("p"), share("lang_n", "lang_total").alias("q"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    terms = terms.withColumn("rank", rank).filter(F.col("rank") <= top)

    one, other = groups.select("lang", "source", "empty", "kept_terms"), groups.select("lang", F.col("source").alias("other"), F.col("empty").alias("other_empty"))
    pairs = one.join(other, "lang").filter("source < other").join(compared_groups(shares.drop("q"), groups), ["lang", "source", "other"], "left").na.fill(0, ["apart", "seen"])
    pairs = pairs.withColumn("value", F.expr("apart + (kept_terms - seen) * abs(empty - other_empty)"))
    both = F.explode(F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item")))).alias("way")
    pairs = pairs.select("lang", "value", both).select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value").withColumn("rank", rank)
    return pairs.unionByName(terms)
