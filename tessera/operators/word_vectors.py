"""Word vectors for vocabularies of any size, trained in blocks of texts.

A task trains the words of its own block only (skip-gram with negative sampling). After each round a word's vectors from
all blocks are averaged, by how often it occurs in each, and the next round starts from there. The vocabulary stays a table
throughout: neither the Spark driver nor a task ever holds all of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

# Characters of text in a block, about 2 million words.
BLOCK_CHARS = 12_000_000
WINDOW = 5
NEGATIVES = 5
STEP = 0.05
# Word positions that are trained at once, at most; a small block is still trained in at least this many steps.
BATCH = 20_000
LEAST_STEPS = 100


def text_blocks(texts: DataFrame, column: str = "text") -> int:
    """Number of blocks that the texts of ``column`` fill."""
    chars = texts.agg(F.sum(F.length(column))).first()[0] or 0
    return int(chars // BLOCK_CHARS + 1)


class WordVectors:
    """Vectors of all words in ``texts`` (an id column and ``tokens``), and the mean vector of each text.

    ``table`` holds one row per distinct token: ``word`` and ``vector``. Call :meth:`unpersist` once nothing reads the
    texts any more.
    """

    def __init__(self, texts: DataFrame, blocks: int, size: int = 3, rounds: int = 1, seed: int = 42, id_col: str = "doc_id"):
        self._size, self._id = size, id_col
        block = F.pmod(F.xxhash64(id_col, "tokens"), F.lit(blocks)).cast("int")
        self._texts = texts.select(block.alias("block"), id_col, "tokens").repartition(blocks, "block").persist()
        words = self._texts.select("block", F.explode("tokens").alias("word")).groupBy("block", "word").agg(F.count(F.lit(1)).alias("n"))
        self._words = cut_lineage(words)
        # A word starts at a place that only its text and the seed decide, so it is the same in all blocks.
        place = lambda i: F.pmod(F.xxhash64("word", F.lit(seed), F.lit(i)), F.lit(1 << 20)) / float(1 << 20)
        self.table = self._words.select("word").distinct().select(
            "word", F.array(*[(place(i) - 0.5) / size for i in range(size)]).alias("vector"),
            F.array(*[F.lit(0.0)] * size).alias("context"))
        for r in range(rounds):
            self.table = cut_lineage(self._round(seed + r))
        self.table = self.table.select("word", "vector")

    def _cogroup(self, function, schema: str) -> DataFrame:
        """Apply ``function(texts, words)`` to each block's texts and the words in them with their vectors."""
        known = self._words.join(self.table, "word")
        return self._texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(function, schema)

    def _round(self, seed: int) -> DataFrame:
        size = self._size

        def train(texts: pa.Table, words: pa.Table) -> pa.Table:
            codes, lengths = _encode(texts, words)
            vector, context = _matrix(words["vector"], size), _matrix(words["context"], size)
            _skip_grams(codes, lengths, vector, context, np.random.default_rng([seed, len(codes)]))
            return pa.table({"word": words["word"], "n": words["n"], "vector": _lists(vector), "context": _lists(context)})

        trained = self._cogroup(train, "word string, n long, vector array<double>, context array<double>")
        mean = lambda c: F.array(*[F.sum(F.col("n") * F.col(c)[i]) / F.sum("n") for i in range(size)]).alias(c)
        return trained.groupBy("word").agg(mean("vector"), mean("context"))

    def means(self) -> DataFrame:
        """The mean of its tokens' vectors for each text, zeros for a text without tokens."""
        size, name = self._size, self._id

        def average(texts: pa.Table, words: pa.Table) -> pa.Table:
            codes, lengths = _encode(texts, words)
            text, vector = np.repeat(np.arange(len(lengths)), lengths), _matrix(words["vector"], size)
            sums = [np.bincount(text, weights=vector[codes, i], minlength=len(lengths)) for i in range(size)]
            return pa.table({name: texts[name], "vector": _lists(np.stack(sums, axis=1) / np.maximum(lengths, 1)[:, None])})

        kind = self._texts.schema[name].dataType.simpleString()
        return self._cogroup(average, f"{name} {kind}, vector array<double>")

    def unpersist(self) -> None:
        self._texts.unpersist()


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    parts = [pc.list_flatten(c).to_numpy(zero_copy_only=False) for c in column.chunks]
    return np.concatenate([np.empty(0), *parts]).reshape(-1, size)


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel().astype(np.float64)))


def _encode(texts: pa.Table, words: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Every token's row in ``words``, text after text, and the number of tokens of each text."""
    known = pa.array([], pa.string()) if len(words) == 0 else pa.concat_arrays(words["word"].chunks)
    codes = [pc.index_in(pc.list_flatten(c), value_set=known).to_numpy(zero_copy_only=False) for c in texts["tokens"].chunks]
    lengths = [pc.list_value_length(c).to_numpy(zero_copy_only=False) for c in texts["tokens"].chunks]
    none = np.empty(0, dtype=np.int64)
    return np.concatenate([none, *codes]).astype(np.int64), np.concatenate([none, *lengths]).astype(np.int64)


def _skip_grams(codes: np.ndarray, lengths: np.ndarray, vector: np.ndarray, context: np.ndarray, rng: np.random.Generator) -> None:
    """Train ``vector`` and ``context`` in place on one pass over the texts.

    A word learns from up to ``WINDOW`` words on each side and from random words of the block. Each step is divided by the
    size of the gradients so far, so it stays bounded however often a word occurs in a batch.
    """
    ends = np.repeat(np.cumsum(lengths), lengths)
    starts = ends - np.repeat(lengths, lengths)
    around = np.array([o for o in range(-WINDOW, WINDOW + 1) if o])
    label = np.array([1] * len(around) + [0] * NEGATIVES, dtype=np.float32)
    # One array per component, which is faster than rows of a few numbers.
    vectors, contexts = ([np.ascontiguousarray(column, dtype=np.float32) for column in m.T] for m in (vector, context))
    past = [[np.full(len(m), 1e-8, dtype=np.float32) for _ in m.T] for m in (vector, context)]

    def move(values: np.ndarray, seen: np.ndarray, rows: np.ndarray, gradient: np.ndarray) -> None:
        total = np.bincount(rows, weights=gradient, minlength=len(values)).astype(np.float32)
        seen += total * total
        values += STEP * total / np.sqrt(seen)

    batch = min(BATCH, len(codes) // LEAST_STEPS + 1)
    for start in range(0, len(codes), batch):
        at = np.arange(start, min(start + batch, len(codes)))
        reach = rng.integers(1, WINDOW + 1, len(at))
        left, right = np.minimum(reach, at - starts[at]), np.minimum(reach, ends[at] - 1 - at)
        paired = (around >= -left[:, None]) & (around <= right[:, None])
        near = np.clip(at[:, None] + around, 0, len(codes) - 1)
        word, other = codes[at], codes[np.hstack([near, rng.integers(0, len(codes), (len(at), NEGATIVES))])]
        # The random words stand for as many of each pair.
        weight = np.hstack([paired, np.repeat((left + right)[:, None], NEGATIVES, axis=1)]).astype(np.float32)
        v, u = [c[word][:, None] for c in vectors], [c[other] for c in contexts]
        likeness = sum(a * b for a, b in zip(v, u))
        error = weight * (label - 1 / (1 + np.exp(-np.clip(likeness, -30, 30))))
        for i in range(len(vectors)):
            move(vectors[i], past[0][i], word, (error * u[i]).sum(axis=1))
            move(contexts[i], past[1][i], other.ravel(), (error * v[i]).ravel())
    vector[:], context[:] = np.stack(vectors, axis=1), np.stack(contexts, axis=1)
