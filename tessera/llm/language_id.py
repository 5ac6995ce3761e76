"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training adds up n-gram counts per language over all labelled texts; a language's counts are one row
of a matrix whose size is fixed by the number of hash buckets. The matrix of log probabilities goes to
every task, where a slice of texts is scored as one sparse product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import mix, slices

UNKNOWN = "und"
# The matrix is held by every task: at most this many languages times the number of buckets.
MAX_LANGUAGES = 1_000


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    # One row per language: log probability of each bucket, and the log share of each language.
    log_probabilities: np.ndarray
    log_priors: np.ndarray


def hashed_ngrams(texts: list[str], buckets: int, longest: int = 3) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``longest``: text index and bucket of every n-gram of lower-cased characters.

    Everything in ASCII below the letters counts as one separator.
    """
    low = [t.lower() for t in texts]
    points = np.frombuffer("".join(low).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    points = np.where(points < 65, np.uint64(32), points)
    of = np.repeat(np.arange(len(low)), [len(t) for t in low])
    code = np.zeros(len(points), np.uint64)
    for n in range(1, min(longest, len(points)) + 1):
        size = len(points) - n + 1
        code = code[:size] * np.uint64(0x110000) + points[n - 1 :]
        inside = of[:size] == of[n - 1 :]
        yield of[:size][inside], (mix(code[inside] + np.uint64(n)) & np.uint64(buckets - 1)).astype(np.int64)


def fit(labelled: DataFrame, buckets: int = 1 << 15, smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row of ``labelled`` (``text``, ``lang``) where both are set. ``buckets`` is a power of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in slices(batches):
            langs = np.array(batch.column("lang").to_pylist())
            names, of_lang = np.unique(langs, return_inverse=True)
            for name in names:
                totals.setdefault(name, np.zeros(buckets, np.int64))
                documents[name] = documents.get(name, 0) + int((langs == name).sum())
            for text, bucket in hashed_ngrams(batch.column("text").to_pylist(), buckets):
                found = np.bincount(of_lang[text] * buckets + bucket, minlength=len(names) * buckets).reshape(-1, buckets)
                for name, row in zip(names, found, strict=True):
                    totals[name] += row
        for name, row in totals.items():
            some = np.append(np.flatnonzero(row), -1)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(some)), pa.array(some), pa.array(np.append(row[some[:-1]], documents[name]))],
                                             names=["lang", "bucket", "n"])

    usable = labelled.select(F.col("text").alias("text"), F.col("lang").alias("lang")).dropna()
    counts = usable.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    languages = sorted(set(found.column("lang").to_pylist()))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{len(languages)} languages; the matrix is bounded to {MAX_LANGUAGES}")
    row = np.searchsorted(languages, found.column("lang").to_pylist()) if languages else np.zeros(0, np.int64)
    bucket, n = found.column("bucket").to_numpy(), found.column("n").to_numpy()
    grams, documents = np.full((len(languages), buckets), smoothing), np.zeros(len(languages))
    grams[row[bucket >= 0], bucket[bucket >= 0]] += n[bucket >= 0]
    documents[row[bucket < 0]] = n[bucket < 0]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=1, keepdims=True)), np.log(documents / max(documents.sum(), 1)))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Likeliest language of each whole text of ``docs`` (``doc_id``, ``text``) and its posterior probability.

    Returns ``doc_id, lang_pred, score``. A text that is null or has no letter is ``und`` with score 0,
    as is every text if the model has no language. Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            totals = np.tile(model.log_priors[:, None], len(texts))
            for text, bucket in hashed_ngrams(texts, model.log_probabilities.shape[1]):
                for row, weights in zip(totals, model.log_probabilities, strict=True):
                    row += np.bincount(text, weights[bucket], len(texts))
            known = np.array([bool(model.languages) and any(map(str.isalpha, t)) for t in texts])
            best = totals.argmax(axis=0) if model.languages else np.zeros(len(texts), int)
            share = 1 / np.exp(totals - totals.max(axis=0, initial=-np.inf)).sum(axis=0) if model.languages else np.zeros(len(texts))
            names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names), pa.array(np.where(known, share, 0.0))], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")).mapInArrow(score, "doc_id long, lang_pred string, score double")
