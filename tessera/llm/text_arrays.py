"""Texts of an Arrow batch as flat numpy arrays: words, lines, and hashes of any run of them.

Every operator that looks at all words or bytes of a corpus works on these arrays inside Spark
tasks, so no Python code runs per word. Hashes are 64-bit polynomials with fixed constants: equal
runs hash alike in every task, and a run's hash comes from two prefix sums whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text that are turned into arrays at once (a longer text is taken alone).
SLICE_BYTES = 1 << 20
# Code points 0x09-0x0D and 0x20 separate words.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for exponents 0 to n."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        factors = np.full(size, _BASE, dtype=np.uint64)
        factors[0] = 1
        inverse = np.full(size, pow(_BASE, -1, 2**64), dtype=np.uint64)
        inverse[0] = 1
        _powers, _inverses = np.cumprod(factors, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RunHasher:
    """Hashes of runs ``values[start:end]``, each from two prefix sums."""

    def __init__(self, values: np.ndarray):
        powers, self._inverse = _power_tables(len(values))
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of every run of ``length`` values, by start."""
        n = max(len(self._sums) - length, 0)
        return mix((self._sums[length : length + n] - self._sums[:n]) * self._inverse[:n])


@dataclass
class Texts:
    """The UTF-8 bytes of consecutive texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array | pa.ChunkedArray) -> Texts:
        """From an Arrow string column; null texts are empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        return Texts(whole[bounds[0] : bounds[-1]], bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def byte_hasher(self) -> RunHasher:
        return RunHasher(_BYTE_VALUES[self.data])

    def runs_between(self, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of maximal runs without separator bytes, never across texts."""
        inside = ~separator[self.data]
        n = len(inside)
        edge = np.zeros(n + 1, dtype=bool)
        edge[self.offsets] = True
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1] | edge[1:n]
        ends[:-1] &= ~inside[1:] | edge[1:n]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    def words(self) -> Words:
        starts, ends = self.runs_between(SPACE)
        return Words(starts, ends, self.text_at(starts), len(self))


@dataclass
class Words:
    """Words of a :class:`Texts`: byte bounds and the index of each word's text."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    n_texts: int

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.bincount(self.text, minlength=self.n_texts)

    def firsts(self) -> np.ndarray:
        """Index of the first word of each text, with the total at the end."""
        return np.concatenate(([0], np.cumsum(self.counts())))

    def windows(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of ``length`` words inside one text."""
        if len(self) < length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        starts = np.flatnonzero(self.text[: len(self) - length + 1] == self.text[length - 1 :])
        return starts, RunHasher(hashes).windows(length)[starts]


def cover(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the runs ``[start, end)``."""
    steps = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(ends, minlength=size + 1)[: size + 1]
    return np.cumsum(steps[:size]) > 0


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice hold about ``limit`` bytes at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(Texts.of(batch.column(column)).offsets[1:] - Texts.of(batch.column(column)).offsets[:-1])
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            yield batch.slice(at, end - at)
            at = end
