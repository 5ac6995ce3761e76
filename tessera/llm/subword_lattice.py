"""Language-model scores of whole texts from a lattice of subword pieces.

A public vocabulary gives the pieces. A word's probability is the sum over every way to cut it into
pieces, each weighted by the product of its pieces' probabilities; a forward recursion in log space
adds them up. Piece probabilities start from the vocabulary's own ranking and are fitted to the rare
words of the training texts by expectation maximisation. A word seen in training has one more edge,
for the whole word; all such edges together leave the share of new words to the pieces.

Words are counted and scored once each over the corpus. The most frequent ones go to every task; the
rest of each document's words meet their scores in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import RunHasher, Texts, slices

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32
WORD_MARK = "▁"
FREQUENT_WORDS = 200_000
WORDS_AT_ONCE = 50_000


@dataclass
class Lattice:
    """Pieces by hash with their log probabilities; ``byte`` and ``end`` are those of one byte and of a text's end."""

    hashes: np.ndarray
    scores: np.ndarray
    longest: int
    byte: float
    end: float

    @staticmethod
    def ranked(model_file: str, end_share: float) -> Lattice:
        """Pieces of a SentencePiece vocabulary, weighted by one over their rank."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or set(model.id_to_piece(i)) == {WORD_MARK} != {model.id_to_piece(i)})]
        pieces = [p for p in pieces if not any("A" <= c <= "Z" for c in p)]
        points, starts = code_points(pieces)
        hashes, first = np.unique(RunHasher(points).runs(starts[:-1], starts[1:]), return_index=True)
        return Lattice(hashes, np.zeros(len(hashes)), max(map(len, pieces)), 0.0, 0.0).weighted(1.0 / (first + 10.0), end_share)

    def weighted(self, weights: np.ndarray, end_share: float) -> Lattice:
        """Probabilities in proportion to the weights, with a small share for single bytes."""
        smoothed = weights + weights.sum() * 1e-7
        rest = 1 - end_share
        return Lattice(self.hashes, np.log(smoothed / smoothed.sum() * rest * 0.9999), self.longest, np.log(rest * 0.0001 / 256), np.log(end_share))

    def _edges(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word bounds; score and number of the piece by length and last character (number -1: no piece)."""
        points, starts = code_points([WORD_MARK + w for w in words])
        hasher, n = RunHasher(points), len(points)
        scores, which = np.full((self.longest, n), -np.inf), np.full((self.longest, n), -1)
        at = np.arange(n) - np.repeat(starts[:-1], np.diff(starts))
        for k in range(self.longest):
            last = np.flatnonzero(at >= k)
            runs = hasher.runs(last - k, last + 1)
            found = np.minimum(np.searchsorted(self.hashes, runs), len(self.hashes) - 1)
            hit = self.hashes[found] == runs
            which[k, last[hit]], scores[k, last[hit]] = found[hit], self.scores[found[hit]]
        size = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        return starts, np.logaddexp(scores[0], size * self.byte), scores, which

    def word_scores(self, words: list[str], counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each word over all its cuts and, given counts, how often each piece is expected."""
        starts, single, scores, which = self._edges(words)
        scores[0] = single
        sizes = np.diff(starts)
        base = starts[:-1] + np.arange(len(words))
        order = np.argsort(-sizes, kind="stable")
        active = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), side="right")
        forward = np.full(starts[-1] + len(words), -np.inf)
        forward[base] = 0.0
        for end, n in enumerate(active):
            at = order[:n]
            reach = min(self.longest, end + 1)
            paths = np.stack([forward[base[at] + end - k] + scores[k, starts[at] + end] for k in range(reach)])
            forward[base[at] + end + 1] = np.logaddexp.reduce(paths)
        total = forward[base + sizes]
        expected = np.zeros(len(self.hashes))
        if counts is not None:
            backward = np.full(len(forward), -np.inf)
            backward[base + sizes] = np.log(np.maximum(counts, 1e-300)) - total
            for end in range(len(active) - 1, -1, -1):
                at = order[: active[end]]
                after = backward[base[at] + end + 1]
                for k in range(min(self.longest, end + 1)):
                    edge = starts[at] + end
                    hit = which[k, edge] >= 0
                    if k and not hit.any():
                        continue
                    start = base[at] + end - k
                    weight = np.exp(forward[start[hit]] + self.scores[which[k, edge[hit]]] + after[hit])
                    expected += np.bincount(which[k, edge[hit]], weight, len(expected))
                    backward[start] = np.logaddexp(backward[start], scores[k, edge] + after)
        return total, expected


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters in turn, and where each word starts, with the total at the end."""
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    return points, np.concatenate(([0], np.cumsum([len(w) for w in words], dtype=np.int64)))


def word_counts(docs: DataFrame, learn: Column) -> DataFrame:
    """``word, n``: how often each word of any text stands in those where ``learn`` holds (0 for some)."""
    words = F.explode(F.split(F.translate("text", UPPER, LOWER), r"[\x20\x09-\x0D]+")).alias("word")
    return docs.select(F.coalesce(learn, F.lit(False)).cast("long").alias("learn"), words).filter("word != ''").groupBy("word").agg(F.sum("learn").alias("n"))


def chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, WORDS_AT_ONCE):
        yield batch.slice(at, WORDS_AT_ONCE)


def fit(counts: DataFrame, lattice: Lattice, end_share: float, rounds: int = 4) -> Lattice:
    """Fit piece probabilities to the words seen once, which are most like those that a new text brings."""
    for _ in range(rounds):
        shared = counts.sparkSession.sparkContext.broadcast(lattice)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value.hashes))
            for part in (p for batch in batches for p in chunks(batch)):
                total += shared.value.word_scores(part.column("word").to_pylist(), part.column("n").to_numpy().astype(float))[1]
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["piece", "expected"])

        found = counts.filter("n = 1").mapInArrow(expect, "piece long, expected double").groupBy("piece").agg(F.sum("expected").alias("expected")).toArrow()
        weights = np.zeros(len(lattice.hashes))
        weights[found.column("piece").to_numpy()] = found.column("expected").to_numpy()
        lattice = lattice.weighted(weights, end_share) if weights.sum() else lattice
    return lattice


def scored_words(counts: DataFrame, lattice: Lattice, train_tokens: int, new_share: float) -> DataFrame:
    """``hash, n, score``: every distinct word by hash, with its count and log10 probability.

    ``new_share`` is the expected share of words that training has not seen: that of words seen once.
    """
    shared = counts.sparkSession.sparkContext.broadcast(lattice)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in chunks(batch)):
            texts = Texts.of(part.column("word"))
            pieces = shared.value.word_scores(part.column("word").to_pylist())[0] + np.log(new_share)
            seen = part.column("n").to_numpy() / max(train_tokens, 1) * (1 - new_share)
            scores = np.logaddexp(pieces, np.log(np.maximum(seen, 1e-300))) / np.log(10)
            hashes = texts.byte_hasher().runs(texts.offsets[:-1], texts.offsets[1:])
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), part.column("n"), pa.array(scores)], names=["hash", "n", "score"])

    return counts.mapInArrow(run, "hash long, n long, score double")


def score_documents(docs: DataFrame, words: DataFrame, train_tokens: int, train_distinct: int, train_documents: int, end_score: float) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``) with stored ``words`` from :func:`scored_words`.

    Returns ``doc_id, n_tokens, n_known, base_score, score``: tokens are the words and one end; ``n_known``
    counts those seen in training; ``base_score`` is the log10 probability under smoothed word counts and
    ``score`` that of the lattice. A null text has only its end. Repeated rows are scored once each.
    """
    floor = np.log10(train_tokens + 0.1 * (train_distinct + 1))
    top = words.orderBy(F.desc("n"), "hash").limit(FREQUENT_WORDS).toArrow().sort_by("hash")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(top.column(c).to_numpy() for c in ("hash", "n", "score")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, scores = shared.value
        base = np.log10(counts + 0.1) - floor
        for batch in slices(batches):
            texts, rows = Texts.of(batch.column("text")), batch.num_rows
            texts.data = TO_LOWER[texts.data]
            found = texts.words()
            hashes = texts.byte_hasher().runs(found.starts, found.ends).view(np.int64)
            at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            at, of = at[hit], found.text[hit]
            keys, ids = batch.column("row_key").to_numpy(), batch.column("doc_id")
            sums = [np.bincount(of, v[at], rows) for v in ((counts > 0).astype(float), base, scores)]
            # A text's own row joins nothing; each of its other words brings a row of its own.
            rare = np.flatnonzero(~hit)
            order = rare[np.lexsort((hashes[rare], found.text[rare]))]
            new = np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(found.text[order]) != 0))[: len(order)]
            first, owner = order[new], found.text[order[new]]
            times = np.diff(np.append(np.flatnonzero(new), len(order)))
            none = np.zeros(len(first))
            columns = [np.append(keys, keys[owner]), np.append(keys, hashes[first]), np.append(np.ones(rows, np.int64), none.astype(np.int64)),
                       np.append(found.counts(), none.astype(np.int64)), np.append(np.zeros(rows, np.int64), times), *(np.append(s, none) for s in sums)]
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([ids, ids.take(pa.array(owner))]), *map(pa.array, columns)],
                                             names=["doc_id", "row_key", "hash", "copies", "n_words", "times", "known", "base", "score"])

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    parts = keyed.mapInArrow(run, "doc_id long, row_key long, hash long, copies long, n_words long, times long, known double, base double, score double")
    looked_up = parts.join(words.select("hash", F.col("n").alias("c"), F.col("score").alias("s")), "hash", "left")
    c, times = F.coalesce("c", F.lit(0)), F.col("times")
    sums = looked_up.groupBy("row_key", "doc_id").agg(
        F.sum("copies").alias("copies"), F.sum("n_words").alias("n_words"), F.sum(F.col("known") + F.when(c > 0, times).otherwise(0)).alias("known"),
        F.sum(F.col("base") + F.when(times > 0, times * (F.log10(c + 0.1) - floor)).otherwise(0.0)).alias("base"),
        F.sum(F.col("score") + F.when(times > 0, times * F.col("s")).otherwise(0.0)).alias("score"))
    # Equal rows were added up together: share the sums out again.
    each = sums.select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return each.select("doc_id", (F.col("n_words") / F.col("copies") + 1).cast("long").alias("n_tokens"),
                       (F.round(F.col("known") / F.col("copies")) + int(train_documents > 0)).cast("long").alias("n_known"),
                       (F.col("base") / F.col("copies") + float(np.log10(train_documents + 0.1) - floor)).alias("base_score"),
                       (F.col("score") / F.col("copies") + end_score).alias("score"))
