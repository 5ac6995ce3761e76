"""Removal of word passages that an earlier document already has, found with fixed-block anchors.

Each text is cut into non-overlapping blocks of 7 words, which are indexed by hash. Every rolling
7-word window of every text probes that index. Two texts that share 13 words in a row share a whole
block of the first text, so no such passage is missed. Around the hits, matches are extended: every
13-word window there is compared exactly, and overlapping repeated windows join to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import postings
from tessera.llm.postings import Postings
from tessera.llm.text_arrays import Texts, cover, slices

WINDOW = 13
# A window of 2n - 1 words holds a whole block of n words wherever the blocks begin.
BLOCK = (WINDOW + 1) // 2
# Texts without an id come after all others.
LAST = 2**63 - 1


def keyed(docs: DataFrame) -> DataFrame:
    """Add ``row_key`` and ``order_id``. Repeated rows share a key, different texts under one id don't."""
    return docs.withColumns({"row_key": F.xxhash64("doc_id", "text"), "order_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))})


def block_hits(docs: DataFrame, buckets: int) -> DataFrame:
    """Rolling windows whose words stand elsewhere too, at least once as an indexed block."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=postings.SLICE_BYTES):
            texts = Texts.of(batch.column("text"))
            words = texts.words()
            starts, hashes = words.windows(texts.byte_hasher().runs(words.starts, words.ends), BLOCK)
            of = words.text[starts]
            all_ = Postings(batch.column("row_key").to_numpy()[of], np.zeros(len(of), np.int64), starts - words.firsts()[of], hashes)
            # Windows repeated in this slice are hits already; one of them stands for all in the exchange,
            # an indexed one if there is any.
            order = np.lexsort((all_.positions % BLOCK != 0, hashes))
            new = np.append(True, np.diff(hashes[order]) != 0)[: len(order)]
            again = ~new | ~np.append(new[1:], True)[: len(order)]
            sent = np.sort(order[new])
            local = np.sort(order[again])
            rows = [*postings.packed(all_.take(sent), (hashes[sent] % np.uint64(buckets)).astype(np.int64), False, "<u4"),
                    *postings.packed(all_.take(local), all_.keys[local] % buckets, True)]
            yield postings.to_batch(rows)

    def match(rows: pa.Table) -> pa.Table:
        done, seen = postings.split(rows, "<u4")
        _, which, times = np.unique(seen.hashes, return_inverse=True, return_counts=True)
        indexed = np.bincount(which, seen.positions % BLOCK == 0, len(times)) > 0
        found = seen.take(np.flatnonzero((times > 1)[which] & indexed[which]))
        return postings.answers([done, found], buckets)

    return docs.select("row_key", "order_id", "text").mapInArrow(probe, postings.SCHEMA).groupBy("bucket").applyInArrow(match, postings.SCHEMA)


def repeated_windows(docs: DataFrame, hits: DataFrame, buckets: int) -> DataFrame:
    """First words of the windows whose whole sequence also starts in a text with a smaller id."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=postings.SLICE_BYTES):
            texts = Texts.of(batch.column("text"))
            words = texts.words()
            firsts = words.firsts()
            blocks = postings.positions_in(batch.column("hits"), firsts)
            near = cover(np.maximum(blocks - (WINDOW - BLOCK), 0), blocks + 1, len(words))
            starts, hashes = words.windows(texts.byte_hasher().runs(words.starts, words.ends), WINDOW)
            starts, hashes = starts[near[starts]], hashes[near[starts]]
            of = words.text[starts]
            all_ = Postings(batch.column("row_key").to_numpy()[of], batch.column("order_id").to_numpy()[of], starts - firsts[of], hashes)
            _, which = np.unique(hashes, return_inverse=True)
            first = np.full(which.max(initial=-1) + 1, LAST)
            np.minimum.at(first, which, all_.ids)
            late = all_.ids > first[which]
            sent, local = np.flatnonzero(~late), np.flatnonzero(late)
            yield postings.to_batch([*postings.packed(all_.take(sent), (hashes[sent] % np.uint64(buckets)).astype(np.int64), False),
                                     *postings.packed(all_.take(local), all_.keys[local] % buckets, True)])

    def compare(rows: pa.Table) -> pa.Table:
        done, seen = postings.split(rows)
        _, which = np.unique(seen.hashes, return_inverse=True)
        first = np.full(which.max(initial=-1) + 1, LAST)
        np.minimum.at(first, which, seen.ids)
        return postings.answers([done, seen.take(np.flatnonzero(seen.ids > first[which]))], buckets)

    # All columns stay, as in the final join, so that both read one exchange of the texts.
    around = docs.join(postings.gathered(hits), "row_key")
    return around.mapInArrow(extend, postings.SCHEMA).groupBy("bucket").applyInArrow(compare, postings.SCHEMA)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Drop from each text of ``docs`` every word in a 13-word window that a text with a smaller ``doc_id`` has.

    Adds ``n_words``, ``n_removed`` and ``kept_text`` (the words left, joined by one space); other columns
    stay. Windows are judged on the texts as given. Null texts have no words. Rows without an id yield to
    all others but not to each other, and neither do rows that share an id.
    """
    own = [c for c in docs.columns if c not in ("n_words", "n_removed", "kept_text")]
    # Inside, other columns have numbers for names, so none clashes with those added here.
    inner = [c if c in ("doc_id", "text") else f"c{i}" for i, c in enumerate(own)]
    rows = keyed(docs.select(*(docs[f"`{c}`"].alias(n) for c, n in zip(own, inner, strict=True))))
    buckets = postings.bucket_count(rows)
    repeats = repeated_windows(rows, block_hits(rows, buckets), buckets)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts.of(batch.column("text"))
            words = texts.words()
            starts = postings.positions_in(batch.column("hits"), words.firsts())
            gone = cover(starts, starts + WINDOW, len(words))
            kept = np.flatnonzero(~gone)
            # Keep each word's bytes and, but for the first one left in a text, the separator before it, as a space.
            leads = np.append(True, np.diff(words.text[kept]) != 0)[: len(kept)]
            data = np.where(cover(words.starts, words.ends, len(texts.data)), texts.data, ord(" ")).astype(np.uint8)
            left = cover(words.starts[kept] - ~leads, words.ends[kept], len(data))
            ends = np.concatenate(([0], np.cumsum(left)))[texts.offsets]
            text = pa.Array.from_buffers(pa.large_utf8(), len(texts), [None, pa.py_buffer(ends.astype(np.int64).tobytes()), pa.py_buffer(data[left].tobytes())])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in inner), pa.array(words.counts()), pa.array(np.bincount(words.text[gone], minlength=len(texts))), text.cast(pa.string())],
                names=[*inner, "n_words", "n_removed", "kept_text"])

    schema = ", ".join([*(f"{n} {docs.schema[c].dataType.simpleString()}" for c, n in zip(own, inner, strict=True)), "n_words long, n_removed long, kept_text string"])
    cleaned = rows.join(postings.gathered(repeats), "row_key", "left").mapInArrow(clean, schema)
    return cleaned.toDF(*own, "n_words", "n_removed", "kept_text")
