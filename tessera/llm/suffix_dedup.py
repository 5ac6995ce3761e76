"""Removal of long byte strings that stand more than once, from the suffixes that begin them.

Two suffixes share a string of 400 bytes if they fall in one common-prefix interval of the suffix array
at that depth. Intervals are formed by the hash of a suffix's first 400 bytes, so suffixes are
grouped in packed buckets of even size instead of one sorted array, and no group of copies has to be
held together. Only suffixes that can lie in an interval take part: equal strings choose equal
landmarks, so a stretch without a landmark known from elsewhere has no repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import postings
from tessera.llm.postings import Postings
from tessera.llm.text_arrays import RunHasher, Texts, cover, slices

LENGTH = 400
# Landmarks are strings of half that length with the lowest hash among all that a 400-byte string holds.
LANDMARK = LENGTH // 2
# Several numbers are held for each byte of a slice.
SLICE_BYTES = 3 << 20


def running(reduce: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum over every run of ``width`` values, by start."""
    size = 1
    while 2 * size <= width:
        values = reduce(values[:-size], values[size:])
        size *= 2
    return reduce(values[: len(values) - (width - size)], values[width - size :])


def whole_windows(texts: Texts, length: int) -> np.ndarray:
    """Starts of all strings of ``length`` bytes that lie inside one text."""
    n = max(len(texts.data) - length + 1, 0)
    left = np.repeat(texts.offsets[1:], np.diff(texts.offsets))[:n] - np.arange(n)
    return np.flatnonzero(left >= length)


def landmarks(texts: Texts, hasher: RunHasher) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the landmarks: every 400-byte string has one, at the same place in all its copies."""
    starts = whole_windows(texts, LENGTH)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    hashes, width = hasher.windows(LANDMARK), LENGTH - LANDMARK + 1
    lowest = np.zeros(len(hashes) + width - 1, np.uint64)
    lowest[starts + width - 1] = running(np.minimum, hashes, width)[starts]
    chosen = np.flatnonzero((running(np.maximum, lowest, width) == hashes) & (hashes > 0))
    return chosen, hashes[chosen]


def repeated(texts: DataFrame, buckets: int, entries: Callable[[pa.RecordBatch], tuple[Texts, np.ndarray, np.ndarray]]) -> DataFrame:
    """Positions whose hash stands at another position too; ``entries`` gives those of a slice of distinct texts."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            data, at, hashes = entries(batch)
            of = data.text_at(at)
            keys = batch.column("text_key").to_numpy()[of]
            all_ = Postings(keys, np.zeros(len(at), np.int64), at - data.offsets[of], hashes)
            # What repeats inside the slice is found already; one position stands for it among other slices.
            _, first, which, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            sent, local = np.sort(first), np.flatnonzero(times[which] > 1)
            yield postings.to_batch([*postings.packed(all_.take(sent), (hashes[sent] % np.uint64(buckets)).astype(np.int64), False),
                                     *postings.packed(all_.take(local), keys[local] % buckets, True)])

    def match(rows: pa.Table) -> pa.Table:
        done, seen = postings.split(rows)
        _, which, times = np.unique(seen.hashes, return_inverse=True, return_counts=True)
        return postings.answers([done, seen.take(np.flatnonzero(times[which] > 1))], buckets)

    return texts.mapInArrow(send, postings.SCHEMA).groupBy("bucket").applyInArrow(match, postings.SCHEMA)


def landmark_entries(batch: pa.RecordBatch) -> tuple[Texts, np.ndarray, np.ndarray]:
    texts = Texts.of(batch.column("text"))
    return texts, *landmarks(texts, texts.byte_hasher())


def suffix_entries(batch: pa.RecordBatch) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Suffixes whose first 400 bytes hold a landmark known from elsewhere, with the hash of those bytes."""
    texts = Texts.of(batch.column("text"))
    near = postings.positions_in(batch.column("hits"), texts.offsets)
    starts = whole_windows(texts, LENGTH)
    starts = starts[cover(np.maximum(near - (LENGTH - LANDMARK), 0), near + 1, len(texts.data))[starts]]
    return texts, starts, texts.byte_hasher().runs(starts, starts + LENGTH)


def find_repeats(docs: DataFrame) -> DataFrame:
    """Bytes of each text of ``docs`` (``doc_id``, ``text``) in a 400-byte string that also starts elsewhere.

    Returns ``doc_id, n_bytes, n_removed, n_spans, spans, kept_sha256``: the maximal runs of such bytes as
    ``(start, length)``, and the SHA-256 of all other bytes. Repeats inside a text count, and may overlap.
    A null text is empty. Equal rows are repeats of each other.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    buckets = postings.bucket_count(rows)
    # Copies of a whole text meet in the partial aggregation; from here on each text stands once. All
    # steps take the same columns, so that they read one exchange of the texts.
    texts = rows.groupBy("text_key").agg(F.first("text").alias("text"), F.count("text").alias("copies"))
    marks = repeated(texts, buckets, landmark_entries)
    near = texts.join(postings.gathered(marks), texts["text_key"] == F.col("row_key"))
    starts = repeated(near, buckets, suffix_entries)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data = Texts.of(batch.column("text"))
            at = postings.positions_in(batch.column("hits"), data.offsets)
            gone = cover(at, at + LENGTH, len(data.data))
            out = []
            for key, copies, a, b in zip(batch.column("text_key").to_pylist(), batch.column("copies").to_pylist(), data.offsets, data.offsets[1:], strict=False):
                cut = np.ones(b - a, bool) if copies > 1 and b - a >= LENGTH else gone[a:b]
                edges = np.flatnonzero(np.diff(np.concatenate(([False], cut, [False])).astype(np.int8))).reshape(-1, 2)
                out.append({"text_key": key, "n_bytes": int(b - a), "n_removed": int(cut.sum()), "n_spans": len(edges),
                            "spans": [{"start": int(s), "length": int(e - s)} for s, e in edges], "kept_sha256": hashlib.sha256(data.data[a:b][~cut].tobytes()).hexdigest()})
            span = pa.struct([("start", pa.int64()), ("length", pa.int64())])
            yield pa.RecordBatch.from_pylist(out, pa.schema([("text_key", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                                             ("n_spans", pa.int64()), ("spans", pa.list_(span)), ("kept_sha256", pa.string())]))

    found = texts.join(postings.gathered(starts), texts["text_key"] == F.col("row_key"), "left").mapInArrow(
        measure, "text_key long, n_bytes long, n_removed long, n_spans long, spans array<struct<start: long, length: long>>, kept_sha256 string")
    return rows.select("doc_id", "text_key").join(found, "text_key").drop("text_key")
