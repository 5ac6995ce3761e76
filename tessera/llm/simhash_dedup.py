"""SimHash near-duplicates found around the words of a covering code.

A fingerprint's first 63 bits lie within one bit of exactly one word of the Hamming code, whose words
are the anchors. Two fingerprints at most two bits apart have a point between them within one bit of
both, and that point has an anchor within one bit. So each fingerprint goes to every anchor within two
bits (32 of them, covering radius plus the way to the point between), and linked ones always meet.
No anchor can have more than 4,162 different fingerprints around it, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import stored
from tessera.llm.text_arrays import slices
from tessera.operators.graph import connected_components

MAX_DISTANCE = 2
ONE = np.uint64(1)
# By syndrome of the code: the bits to flip to reach each anchor within two bits. The syndrome of a
# word is the exclusive or of its set bits' numbers, counted from 1.
FLIPS = [[0]] + [[1 << (s - 1)] + [1 << (i - 1) | 1 << (i ^ s) - 1 for i in range(1, 64) if i < i ^ s] for s in range(1, 64)]
# Bits whose number has bit k set.
CHECKS = np.array([sum(1 << (i - 1) for i in range(1, 64) if i >> k & 1) for k in range(6)], np.uint64)


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``size`` words, ASCII letters in lower case; fewer words are one run."""
    words = (text or "").encode().lower().split()
    runs = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False)) if len(words) >= size else [b" ".join(words)] if words else []
    return np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), runs), np.uint64)


def simhash(hashes: np.ndarray) -> int:
    """A bit is set if it is in over half of the hashes."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``row_key`` (a hash of id and text) and ``bits``, the fingerprint of each whole text as a signed number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.array([simhash(shingle_hashes(t, shingle)) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), pa.array(bits.view(np.int64))], names=["doc_id", "row_key", "bits"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_key"), F.col("text").alias("text"))
    return rows.mapInArrow(run, "doc_id long, row_key long, bits long")


def anchors(bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index of each fingerprint and the anchors within two bits of it, by syndrome."""
    words = bits & np.uint64((1 << 63) - 1)
    syndromes = sum((np.bitwise_count(words & check) & 1).astype(np.int64) << k for k, check in enumerate(CHECKS))
    for s in np.unique(syndromes):
        at = np.flatnonzero(syndromes == s)
        flips = np.array(FLIPS[s], np.uint64)
        yield np.repeat(at, len(flips)), (words[at][:, None] ^ flips).ravel()


def nearest_links(bits: np.ndarray) -> np.ndarray:
    """For fingerprints around one anchor: the first one that each is joined to by links."""
    label, near = np.arange(len(bits)), np.bitwise_count(bits[:, None] ^ bits) <= MAX_DISTANCE
    while True:
        new = np.where(near, label, len(bits)).min(axis=1)
        if (new == label).all():
            return label
        label = new


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """``src, dst``: links that join all fingerprints (``bits``) of ``distinct`` within two bits of each other."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy().view(np.uint64)
            for at, anchor in anchors(bits):
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(bits[at].view(np.int64))], names=["anchor", "bits"])

    def compare(groups: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in groups:
            pairs = [np.zeros((0, 2), np.int64)]
            for group in series:
                bits = np.sort(group.view(np.uint64))
                first = nearest_links(bits)
                linked = first != np.arange(len(bits))
                pairs.append(np.stack([bits[linked], bits[first[linked]]], axis=1).view(np.int64))
            yield pd.DataFrame(np.concatenate(pairs), columns=["src", "dst"])

    around = distinct.mapInArrow(place, "anchor long, bits long").groupBy("anchor").agg(F.collect_list("bits").alias("bits"))
    return around.filter(F.size("bits") > 1).select("bits").mapInPandas(lambda frames: compare(f["bits"] for f in frames), "src long, dst long").distinct()


def group_documents(prints: DataFrame) -> DataFrame:
    """Add ``component`` and ``component_id`` to stored fingerprints: a fingerprint that stands for all reachable
    over links, and the smallest document id among them, which is null if none has an id.
    """
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    component = connected_components(stored(fingerprint_links(distinct), "fingerprint-links"))
    groups = distinct.join(component.withColumnRenamed("vertex", "bits"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(groups.join(smallest, "component").select("bits", "component", "component_id"), "bits")
