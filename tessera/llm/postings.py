"""Hashes of many text positions, exchanged between tasks in packed form.

A row holds all hashes of one slice of texts that fall in one bucket: 4 to 8 bytes a hash and one or
two a position, instead of a Spark row for each. A bucket receives a hash once per slice at most for
each text, so a passage that a third of all texts share does not fill one task.

Positions are held as steps from the one before in the same text, low bytes first and high bytes, which
are mostly zero, together at the end, where shuffle compression leaves nearly nothing of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text whose hashes are packed together.
SLICE_BYTES = 3 << 20
# Bytes of text whose hashes meet in one bucket.
BUCKET_BYTES = 16 << 20
SCHEMA = "bucket int, resolved boolean, owner_keys binary, owner_ids binary, owner_sizes binary, hashes binary, positions binary"
HITS = "row_key long, hits binary"


@dataclass
class Postings:
    """One entry per text position: the text's row key and id, the position, and a hash."""

    keys: np.ndarray
    ids: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray

    def take(self, at: np.ndarray) -> Postings:
        return Postings(self.keys[at], self.ids[at], self.positions[at], self.hashes[at])


def to_steps(values: np.ndarray, firsts: np.ndarray) -> bytes:
    """``values`` (32 bits at most) as steps that begin anew at ``firsts``: the bytes a step takes, then all lowest bytes, all second ones and so on."""
    steps = np.diff(values.astype("<u4"), prepend=np.zeros(1, "<u4"))
    steps[firsts] = values[firsts]
    width = max(int(steps.max(initial=0)).bit_length() + 7 >> 3, 1)
    return bytes([width]) + steps.view(np.uint8).reshape(-1, 4)[:, :width].T.tobytes()


def from_steps(packed_values: bytes, sizes: np.ndarray | None = None) -> np.ndarray:
    """The values that ``to_steps`` packed; ``sizes`` says how many follow each first one (default: all of them)."""
    planes = np.frombuffer(packed_values, np.uint8, offset=1).reshape(packed_values[0], -1)
    steps = np.zeros((planes.shape[1], 4), np.uint8)
    steps[:, : len(planes)] = planes.T
    steps = steps.view("<u4").ravel()
    sums = np.cumsum(steps, dtype=np.uint32)
    if sizes is not None:
        firsts = np.cumsum(sizes) - sizes
        sums -= np.repeat(sums[firsts] - steps[firsts], sizes)
    return sums.astype(np.int64)


def bucket_count(docs: DataFrame) -> int:
    """Buckets for all texts of ``docs``, each small enough for one task."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(max(size // BUCKET_BYTES + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))


def packed(postings: Postings, buckets: np.ndarray, resolved: bool, hash_type: str = "<u8") -> Iterator[dict]:
    """Rows of ``SCHEMA``, one per bucket."""
    order = np.argsort(buckets, kind="stable")
    bounds = np.flatnonzero(np.append(True, np.diff(buckets[order]) != 0)) if len(order) else []
    for at in np.split(order, bounds[1:]) if len(order) else []:
        part = postings.take(at)
        first = np.flatnonzero(np.append(True, np.diff(part.keys) != 0))
        sizes = np.diff(np.append(first, len(at)))
        yield {"bucket": int(buckets[at[0]]), "resolved": resolved, "owner_keys": part.keys[first].tobytes(), "owner_ids": part.ids[first].tobytes() if part.ids.any() else b"",
               "owner_sizes": to_steps(sizes, np.arange(len(sizes))), "hashes": b"" if resolved else part.hashes.astype(hash_type).tobytes(),
               "positions": to_steps(part.positions, first)}


def to_batch(rows: list[dict]) -> pa.RecordBatch:
    types = {"int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(n, types[t]) for n, t in (c.split() for c in SCHEMA.split(", "))]))


def unpacked(rows: pa.Table, hash_type: str = "<u8") -> Postings:
    """All entries of the given rows together.

    Columns are joined one after the other, so that one of them at most is held twice.
    """
    keys, ids, positions, hashes = [], [], [], []
    for row in (row for batch in rows.to_batches(max_chunksize=16) for row in batch.to_pylist()):
        owners = np.frombuffer(row["owner_keys"], np.int64)
        sizes = from_steps(row["owner_sizes"], np.ones(len(owners), np.int64))
        positions.append(from_steps(row["positions"], sizes))
        keys.append(np.repeat(owners, sizes))
        ids.append(np.repeat(np.frombuffer(row["owner_ids"], np.int64), sizes) if row["owner_ids"] else None)
        hashes.append(np.frombuffer(row["hashes"], hash_type) if row["hashes"] else None)

    def joined(parts: list[np.ndarray | None], dtype: type) -> np.ndarray:
        """All parts; None stands for zeros."""
        out, at = np.zeros(total, dtype), 0
        for i, size in enumerate(lengths):
            if parts[i] is not None:
                out[at : at + size] = parts[i]
            parts[i], at = None, at + size
        return out

    lengths = [len(p) for p in positions]
    total = sum(lengths)
    return Postings(joined(keys, np.int64), joined(ids, np.int64), joined(positions, np.int64), joined(hashes, np.uint64))


def split(rows: pa.Table, hash_type: str = "<u8") -> tuple[Postings, Postings]:
    """Entries that were resolved before the exchange, and those to compare."""
    resolved = rows.column("resolved")
    return unpacked(rows.filter(resolved)), unpacked(rows.filter(pc.invert(resolved)), hash_type)


def answers(parts: list[Postings], buckets: int) -> pa.Table:
    """The positions found in one bucket, packed for the buckets where each text's positions come together."""
    rows = []
    for found in parts:
        found = found.take(np.argsort(found.keys, kind="stable"))
        plain = Postings(found.keys, np.zeros(len(found.keys), np.int64), found.positions, found.hashes)
        rows += packed(plain, found.keys % buckets, True)
    return pa.Table.from_batches([to_batch(rows)])


def gathered(found: DataFrame) -> DataFrame:
    """Rows of ``HITS``: one per text with any position, holding all of them in order."""

    def by_text(rows: pa.Table) -> pa.Table:
        all_ = unpacked(rows)
        order = np.lexsort((all_.positions, all_.keys))
        keys, positions = all_.keys[order], all_.positions[order]
        first = np.flatnonzero(np.append(True, np.diff(keys) != 0)) if len(keys) else np.zeros(0, np.int64)
        hits = [to_steps(at, np.zeros(1, np.int64)) for at in np.split(positions, first[1:])] if len(keys) else []
        return pa.table({"row_key": pa.array(keys[first], pa.int64()), "hits": pa.array(hits, pa.binary())})

    return found.groupBy("bucket").applyInArrow(by_text, HITS)


def positions_in(hits: pa.Array, firsts: np.ndarray) -> np.ndarray:
    """All positions of the gathered ``hits``, counted from where each text begins in its slice."""
    found = [from_steps(part) + first for part, first in zip(hits.to_pylist(), firsts, strict=False) if part]
    return np.concatenate([np.zeros(0, np.int64), *found])
