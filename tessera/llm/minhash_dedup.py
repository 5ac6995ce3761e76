"""MinHash near-duplicates from two permutations, confirmed by the exact Jaccard similarity of word shingles.

One permutation shuffles the universe of shingles, a second one gives the first signature coordinate, and
the same one shifted around by 1, 2, ... places gives all others. A shingle's values for every coordinate
therefore stand next to each other in one table, and a signature is the columnwise minimum of such rows.

Documents with equal shingle sets form one class. A class is compared with the first class of each bucket
that it falls in, the bucket's hub, so a bucket of n classes costs n comparisons and not n squared. Classes
that links don't join to their hub yet are then compared with the bucket's other classes: what matters is
only how each of them differs from the hub, and those differences meet in blocks of bounded size.

Two sets at a similarity of 0.85 share at least one of 24 buckets with a probability above 0.99999997.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import stored
from tessera.llm.text_arrays import RunHasher, Texts, mix, slices
from tessera.operators.graph import connected_components

UNIVERSE = 1 << 20
BANDS, ROWS = 24, 4
# Classes of one hub that are compared in one task, against as many others.
BLOCK = 1000
# Shingles of one text whose rows of the table are held at once.
CHUNK = 1 << 14
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@lru_cache(1)
def permutations() -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and for each place of the universe the second one's values under every shift."""
    places = np.arange(UNIVERSE, dtype=np.uint64)
    first, second = (np.argsort(mix(places + np.uint64(seed * UNIVERSE)), kind="stable").astype(np.uint32) for seed in (1, 2))
    around = np.append(second, second[: BANDS * ROWS])
    return first, np.lib.stride_tricks.sliding_window_view(around, BANDS * ROWS)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the different runs of ``size`` words of each text, ASCII letters in lower case.

    A text with fewer words has all of them as its only run; null texts and texts without words have none.
    """
    raw = Texts.of(texts)
    lower = Texts(_LOWER[raw.data], raw.offsets)
    words = lower.words()
    hashes = lower.byte_hasher().runs(words.starts, words.ends)
    runs, firsts = RunHasher(hashes), words.firsts()
    windows = runs.windows(size)
    sets = []
    for start, end in zip(firsts[:-1], firsts[1:], strict=True):
        whole = end - start < size
        sets.append(runs.runs(firsts[:0] if start == end else np.array([start]), firsts[:0] if start == end else np.array([end])) if whole else np.unique(windows[start : end - size + 1]))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of the shingles under each shift of the second permutation."""
    first, shifts = permutations()
    places = first[shingles & np.uint64(UNIVERSE - 1)]
    return np.min([shifts[places[at : at + CHUNK]].min(axis=0) for at in range(0, len(places), CHUNK)], axis=0)


def buckets(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit bucket for each band of each signature."""
    values = signatures.reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(values), 1))
    for row in range(ROWS):
        keys = mix(keys * np.uint64(UNIVERSE) + values[:, :, row] + np.uint64(1))
    return keys.view(np.int64)


def signed_documents(docs: DataFrame, size: int = 3) -> DataFrame:
    """``row`` (a number of the row), ``doc_id``, ``text``, ``n_shingles``, and for texts with words ``set_key`` (equal for
    equal shingle sets) and ``bands``. Row numbers may differ between runs, so write the result before using it twice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), size)
            full = [s for s in sets if len(s)]
            bands = iter(buckets(np.array([signature(s) for s in full])).tolist() if full else [])
            keys = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            columns = [*batch.columns, pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                       pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "text", "n_shingles", "set_key", "bands"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    return rows.mapInArrow(run, "row long, doc_id long, text string, n_shingles long, set_key binary, bands array<long>")


def compare_with_hubs(pairs: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """Add to pairs ``row, hub`` the set's size, whether the sets are similar, and the shingles that only one of them has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for batch in slices(batches):
            out = []
            hubs = batch.column("hub").to_pylist()
            for i, own in enumerate(shingle_sets(batch.column("text"), size)):
                if hubs[i] != hub:
                    hub, hub_set = hubs[i], shingle_sets(batch.column("hub_text").slice(i, 1), size)[0]
                apart = np.setxor1d(own, hub_set, assume_unique=True)
                out.append((len(own), similar(len(own) + len(hub_set), len(apart), percent), apart.tobytes()))
            n, linked, apart = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("hub"), pa.array(n, pa.int64()), pa.array(linked, pa.bool_()), pa.array(apart, pa.binary())],
                                             names=["row", "hub", "n", "linked", "apart"])

    both = pairs.join(texts, "row").join(texts.select(F.col("row").alias("hub"), F.col("text").alias("hub_text")), "hub")
    return both.select("row", "hub", "text", "hub_text").mapInArrow(run, "row long, hub long, n long, linked boolean, apart binary")


def similar(sizes, apart, percent: int):
    """Whether two sets with ``sizes`` elements in all, ``apart`` of them in one set only, reach the similarity."""
    return 100 * (sizes - apart) >= percent * (sizes + apart)


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every left and every right set."""
    counts = np.zeros((len(left), len(right)), np.float32)
    sides = [(np.concatenate(s), np.repeat(np.arange(len(s)), [len(x) for x in s])) for s in (left, right)]
    common = np.intersect1d(sides[0][0], sides[1][0])
    for at in range(0, len(common), 4096):
        columns, holds = common[at : at + 4096], []
        for (elements, owner), n in zip(sides, counts.shape, strict=True):
            place = np.minimum(np.searchsorted(columns, elements), len(columns) - 1)
            found = columns[place] == elements
            grid = np.zeros((n, len(columns)), np.float32)
            grid[owner[found], place[found]] = 1
            holds.append(grid)
        counts += holds[0] @ holds[1].T
    return counts.astype(np.int64)


def links_beside_hubs(compared: DataFrame, component: DataFrame, percent: int) -> DataFrame:
    """``src, dst``: similar classes of one hub whose components no link joins yet, one pair for two components in a block.

    One of the two is not joined to the hub. Such classes meet the hub's other classes in blocks of ``BLOCK`` by ``BLOCK``.
    """
    of = lambda name, out: component.select(F.col("vertex").alias(name), F.col("component").alias(out))
    labelled = compared.join(of("row", "own"), "row", "left").join(of("hub", "hubs"), "hub", "left")
    labelled = labelled.select("hub", "row", "n", "apart", F.coalesce("own", "row").alias("component"), (F.coalesce("own", "row") != F.coalesce("hubs", "hub")).alias("open"))
    sizes = labelled.groupBy("hub").agg(F.count("row").alias("members"), F.count_if("open").alias("opens")).filter("opens > 0 AND members > 1")
    blocks = lambda n: F.floor(F.col(n) / BLOCK).cast("int") + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    place = lambda n: F.pmod(F.xxhash64("row"), blocks(n)).cast("int")
    rows = labelled.join(sizes, "hub")
    left = rows.filter("open").select("*", place("opens").alias("i")).select("*", every("members").alias("j"), F.lit(True).alias("probe"))
    right = rows.select("*", place("members").alias("j")).select("*", every("opens").alias("i"), F.lit(False).alias("probe"))

    def meet(table: pa.Table) -> pa.Table:
        probe = table.column("probe").to_numpy()
        row, n, group = (table.column(c).to_numpy() for c in ("row", "n", "component"))
        apart = [np.frombuffer(x, np.uint64) for x in table.column("apart").to_pylist()]
        a, b = np.flatnonzero(probe), np.flatnonzero(~probe)
        if not len(a) or not len(b):
            return pa.table({"src": pa.array([], pa.int64()), "dst": pa.array([], pa.int64())})
        sizes = np.array([len(x) for x in apart])
        between = sizes[a][:, None] + sizes[b] - 2 * shared_counts([apart[i] for i in a], [apart[i] for i in b])
        x, y = np.nonzero(similar(n[a][:, None] + n[b], between, percent) & (group[a][:, None] != group[b]))
        one = np.unique(np.stack([group[a[x]], group[b[y]]]), axis=1, return_index=True)[1]
        return pa.table({"src": row[a[x[one]]], "dst": row[b[y[one]]]})

    columns = ["hub", "i", "j", "row", "n", "component", "apart", "probe"]
    return left.select(columns).unionByName(right.select(columns)).groupBy("hub", "i", "j").applyInArrow(meet, "src long, dst long")


def group_documents(docs: DataFrame, percent: int = 85, size: int = 3) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents link if at least ``percent`` of the runs of ``size`` words that either has are in both. ``component_id`` is the smallest
    id reachable over links and ``kept`` says whether it is the document's own. Null, empty and blank texts link with nothing.
    Equal rows get equal results. A document without an id counts for links, but never names a group: its ``component_id`` is null and
    it is kept if no document that has an id is reachable. Other columns are ignored.
    """
    signed = stored(signed_documents(docs, size), "minhash-documents")
    classes = stored(signed.filter("n_shingles > 0").groupBy("set_key").agg(F.min("row").alias("row"), F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands")), "minhash-classes")
    members = classes.select("row", F.explode("bands").alias("bucket"))
    hubs = members.groupBy("bucket").agg(F.min("row").alias("hub"), F.max("row").alias("last")).filter("hub < last").drop("last")
    pairs = stored(members.join(hubs, "bucket").filter("row > hub").select("row", "hub").distinct(), "minhash-pairs")
    needed = pairs.select(F.explode(F.array("row", "hub")).alias("row")).distinct()
    # A merge join at every size: the rows needed grow with the corpus, so a broadcast would only suit small ones.
    texts = stored(signed.select("row", "text").join(needed.hint("merge"), "row", "left_semi"), "minhash-texts")
    compared = stored(compare_with_hubs(pairs, texts, percent, size), "minhash-compared")
    links = compared.filter("linked").select(F.col("row").alias("src"), F.col("hub").alias("dst"))
    more = stored(links_beside_hubs(compared, connected_components(links), percent), "minhash-links")
    component = connected_components(links.unionByName(more)).withColumnRenamed("vertex", "row")
    labelled = classes.drop("bands").join(component, "row", "left").withColumn("component", F.coalesce("component", "row"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = labelled.join(smallest, "component").select("set_key", "component_id")
    found = signed.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component_id.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
