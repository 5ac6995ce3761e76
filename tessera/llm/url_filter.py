"""URL rules behind a cascade of Bloom filters.

A rule is a host with a path prefix (``example.com/en/``) and holds for all subdomains. Each URL has a
few keys that a rule could be: its host's suffixes joined with its path's prefixes. The first filter
encodes the listed keys; the second the keys of the corpus that pass it by mistake; the third the
listed keys that pass the second; and so on until no key of the corpus is left in doubt. Over that
universe the answer is exact, and judging a URL needs neither the list nor a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import mix

# Listed keys are hashed by one process and their filters held by every task (a few bytes a key).
MAX_RULES = 20_000_000
HOST = r"(?s)^.*?://([^/?#]*)"
PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class BloomFilter:
    """Keys are rows of two 64-bit hashes; every level of a cascade mixes them anew."""

    level: int
    n_bits: int
    n_hashes: int
    bits: np.ndarray

    @staticmethod
    def of(keys: np.ndarray, level: int, false_share: float) -> BloomFilter:
        n_hashes = max(1, round(-np.log2(false_share)))
        n_bits = max(64, int(1.45 * len(keys) * n_hashes))
        empty = BloomFilter(level, n_bits, n_hashes, np.zeros(n_bits, bool))
        for at in empty._positions(keys):
            empty.bits[at] = True
        return empty

    def _positions(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        first, step = mix(keys[:, 0] + np.uint64(self.level)), mix(keys[:, 1] + np.uint64(self.level)) | np.uint64(1)
        for i in range(self.n_hashes):
            yield (first + np.uint64(i) * step) % np.uint64(self.n_bits)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for at in self._positions(keys):
            found &= self.bits[at]
        return found


def listed_in(cascade: list[BloomFilter], keys: np.ndarray) -> np.ndarray:
    """Whether keys of the universe are listed: the first level that a key fails decides."""
    listed, rest = np.zeros(len(keys), bool), np.arange(len(keys))
    for level in cascade:
        passed = level.passes(keys[rest])
        listed[rest[~passed]] = level.level % 2 == 1
        rest = rest[passed]
    listed[rest] = len(cascade) % 2 == 1
    return listed


def build_cascade(listed: np.ndarray, universe: DataFrame, universe_size: int) -> list[BloomFilter]:
    """Filters that tell ``listed`` keys from all others of ``universe`` (columns ``h1``, ``h2``).

    The first level's error rate leaves about as many false keys as there are listed ones, so what
    comes to the driver is bounded by the list, whatever the size of the universe.
    """
    if not len(listed):
        return []
    first = BloomFilter.of(listed, 0, min(0.5, len(listed) / max(universe_size, 1)))
    shared = universe.sparkSession.sparkContext.broadcast(first)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.passes(hash_rows(batch.column("h1"), batch.column("h2")))))

    found = universe.mapInArrow(passing, "h1 long, h2 long").distinct().toArrow()
    names = set(map(tuple, listed.tolist()))
    false = np.array([k for k in hash_rows(found.column("h1"), found.column("h2")).tolist() if tuple(k) not in names], np.uint64).reshape(-1, 2)
    cascade, encoded = [first], listed
    while len(false):
        if len(cascade) > 100:
            raise RuntimeError("two keys share both hashes")
        cascade.append(BloomFilter.of(false, len(cascade), 0.5))
        encoded, false = false, encoded[cascade[-1].passes(encoded)]
    return cascade


def hashes(key: str | Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(F.lit(1), key)


def hash_rows(h1: pa.Array | pa.ChunkedArray, h2: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.stack([h1.to_numpy(zero_copy_only=False).view(np.uint64), h2.to_numpy(zero_copy_only=False).view(np.uint64)], axis=1)


def with_keys(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path`` and ``keys``: the strings that a rule fitting the URL could be, longest first.

    Only suffixes with as many labels, and prefixes as long, as some rule has can be one.
    """
    host = F.translate(F.regexp_extract("url", HOST, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = urls.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(F.regexp_extract("url", PATH, 1), F.lit("")).alias("path"))
    dots = F.length("host") - F.length(F.replace("host", F.lit("."), F.lit("")))
    keys = [F.when((dots >= labels - 1) & (F.length("path") >= size), F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, size)))
            for labels, size in sorted({(r.host.count(".") + 1, len(r.path)) for r in rules})]
    found = F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>")
    return parts.withColumn("keys", F.reverse(F.array_sort(found, lambda a, b: F.length(a) - F.length(b))))


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """Judge every ``url`` of ``pages`` by the longest rule that fits it.

    Returns ``page_id, host, path, rule, verdict``. ``rule`` is null and the verdict ``default`` where no
    rule fits. A null URL, or one without ``://``, has an empty host and path. Repeated rows are judged
    once each, and other columns of ``pages`` are ignored.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; filters are bounded to {MAX_RULES}")
    spark = pages.sparkSession
    keyed = with_keys(pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("url")), rules)
    h1, h2 = F.transform("keys", lambda k: hashes(k)[0]), F.transform("keys", lambda k: hashes(k)[1])
    keyed = keyed.withColumns({"h1": h1, "h2": h2})
    universe = keyed.select(F.explode(F.arrays_zip("h1", "h2")).alias("k")).select("k.h1", "k.h2")
    size = keyed.agg(F.sum(F.size("keys"))).first()[0] or 0
    cascades = {}
    for verdict in sorted({r.verdict for r in rules}):
        listed = spark.createDataFrame([(r.host + r.path,) for r in rules if r.verdict == verdict], "key string")
        found = listed.select(*(h.alias(n) for n, h in zip(("h1", "h2"), hashes("key"), strict=True))).toArrow()
        cascades[verdict] = build_cascade(hash_rows(found.column("h1"), found.column("h2")), universe, size)
    shared = spark.sparkContext.broadcast(cascades)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("keys").value_lengths().to_numpy(zero_copy_only=False)
            strings = batch.column("keys").flatten()
            rows = hash_rows(batch.column("h1").flatten(), batch.column("h2").flatten())
            first, verdicts = np.full(batch.num_rows, -1), np.full(batch.num_rows, default, object)
            owner = np.repeat(np.arange(batch.num_rows), lengths)
            for verdict, cascade in shared.value.items():
                hits = np.flatnonzero(listed_in(cascade, rows))[::-1]
                best = np.full(batch.num_rows, len(rows))
                best[owner[hits]] = hits
                better = (best < len(rows)) & ((first < 0) | (best < first))
                first[better], verdicts[better] = best[better], verdict
            rule = strings.take(pa.array(first, mask=first < 0)) if len(strings) else pa.nulls(batch.num_rows, pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("host"), batch.column("path"), rule, pa.array(verdicts, pa.string())],
                                             names=["page_id", "host", "path", "rule", "verdict"])

    return keyed.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
