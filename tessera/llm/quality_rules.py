"""Quality rules: word and line repetition, symbols, and how well a public vocabulary fits a text.

Tokenizer fertility needs no model of its own. A public vocabulary cuts ordinary prose of one language
into pieces of nearly the same mean length and variety; tables, markup, encoded data and filler differ.
The accepted bands are a median and a multiple of the quartile distance over all documents of one
language (or script, where the language is unknown) and of similar length, since short texts vary more.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import Texts, slices
from tessera.llm.word_memo import WordMemo
from tessera.session import bounded_broadcast

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, "
            "chars_per_token double, fallback_share double, token_entropy double, script string")
SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
NEWLINE = np.arange(256) == ord("\n")



@dataclass(frozen=True)
class Bands:
    """How far a text's measures may lie from those of its language."""

    # Distance from the median, in quartile distances, for characters per token and token entropy.
    spread: float = 3.0
    # Least half-width of a band, as a share of the median; few or equal texts have no spread of their own.
    least: float = 0.05
    max_fallback_share: float = 0.5


def repeated_before(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run: does an equal one stand earlier in its text, and does one stand anywhere else in it?"""
    order = np.lexsort((hashes, text))
    same = (text[order][1:] == text[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    earlier, any_other = np.zeros(len(text), bool), np.zeros(len(text), bool)
    earlier[order[1:]] = same
    any_other[order[1:]] = same
    any_other[order[:-1]] |= same
    return earlier, any_other


def repetition(texts: Texts) -> dict[str, np.ndarray]:
    """Words, their code points, symbols, repeated lines and words in repeated 3-word windows of each text."""
    words, n = texts.words(), len(texts)
    hasher = texts.byte_hasher()
    begins = (texts.data & 0xC0) != 0x80
    points = np.concatenate(([0], np.cumsum(begins)))
    starts, hashes = words.windows(hasher.runs(words.starts, words.ends), 3)
    _, again = repeated_before(words.text[starts], hashes)
    covered = np.zeros(len(words) + 2, bool)
    for step in range(3):
        covered[starts[again] + step] = True
    line_starts, line_ends = texts.runs_between(NEWLINE)
    first_word = np.searchsorted(words.starts, line_starts)
    worded = np.append(words.starts, np.iinfo(np.int64).max)[first_word] < line_ends
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_text = texts.text_at(line_starts)
    repeated, _ = repeated_before(line_text, hasher.runs(line_starts, line_ends))
    return {
        "n_words": words.counts(),
        "word_chars": np.bincount(words.text, points[words.ends] - points[words.starts], n).astype(np.int64),
        "n_symbols": np.bincount(texts.text_at(np.flatnonzero(SYMBOLS[texts.data])), minlength=n),
        "n_dup_lines": np.bincount(line_text[repeated], minlength=n),
        "n_repeat_words": np.bincount(words.text[covered[:-2]], minlength=n),
    }


def fertility(ids: np.ndarray, text: np.ndarray, n: int, is_byte: np.ndarray) -> dict[str, np.ndarray]:
    """Tokens, share of byte-fallback tokens and entropy in bits of each text's tokens."""
    size = np.bincount(text, minlength=n)
    keys = np.sort(text.astype(np.int64) * len(is_byte) + ids)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    times = np.diff(np.append(first, len(keys)))
    owner = keys[first] // len(is_byte)
    some = np.maximum(size, 1)
    return {
        "n_tokens": size,
        "fallback_share": np.bincount(text, is_byte[ids], n) / some,
        "token_entropy": np.maximum(np.log2(some) - np.bincount(owner, times * np.log2(times), n) / some, 0.0),
    }


@cache
def word_ids(model_file: str) -> tuple[WordMemo, np.ndarray]:
    """Memo of each word's 32-bit ids, and which ids are byte-fallback tokens."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
    return WordMemo(lambda words: [array("I", x).tobytes() for x in model.encode(words, num_threads=1)]), is_byte


def measure(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with the measures above for its whole ``text``, one row for each of its rows.

    Other columns stay, but a column named like a measure gives way to it. A null text measures like an empty one.
    """
    added = [c.split()[0] for c in MEASURES.split(", ")]
    kept = [c for c in docs.columns if c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, is_byte = word_ids(model_file)
        for batch in slices(batches):
            texts, n = Texts.of(batch.column("text")), batch.num_rows
            found = repetition(texts)
            ids = list(map(b"".join, ids_of([(x or "").split() for x in batch.column("text").to_pylist()])))
            of = np.repeat(np.arange(n), [len(x) // 4 for x in ids])
            found |= fertility(np.frombuffer(b"".join(ids), np.uint32), of, n, is_byte)
            found["chars_per_token"] = found["word_chars"] / np.maximum(found["n_tokens"], 1)
            # Latin letters are ASCII or begin with the bytes C3 to C9.
            high = texts.data >= 0xCA
            letters = np.bincount(texts.text_at(np.flatnonzero(high)), minlength=n)
            found["script"] = np.where(letters * 2 > found["word_chars"], "other", "latin")
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(found[c]) for c in added)], names=[*kept, *added])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema), MEASURES])
    return docs.select(*kept).mapInArrow(run, schema)


def judge(measured: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """Add ``base_failed`` (under 50 words, or over half the words repeated) and ``kept`` to measured documents.

    ``kept`` needs the base rules and the bands of the text's language, or script if ``lang`` is null or
    absent. Bands come from all documents that pass the base rules. A null or empty text fails. Earlier columns
    named ``base_failed`` or ``kept`` give way to these. Repeated rows are judged alike.
    ``measured`` is read twice, so it should be stored.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    language = F.coalesce(F.col("lang"), F.col("script")) if "lang" in measured.columns else F.col("script")
    length = F.floor(F.log2(F.greatest(F.col("n_tokens"), F.lit(1))))
    judged = measured.withColumns({"base_failed": failed, "_language": language, "_length": length})
    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"_{c}") for c in ("chars_per_token", "token_entropy")]
    usual = judged.filter("NOT base_failed").groupBy("_language", "_length").agg(*quartiles)

    def width(c: str) -> Column:
        return F.greatest(bands.spread * (F.col(f"_{c}")[2] - F.col(f"_{c}")[0]), bands.least * F.col(f"_{c}")[1])

    fits = ((F.abs(F.col("chars_per_token") - F.col("_chars_per_token")[1]) <= width("chars_per_token"))
            & (F.col("token_entropy") >= F.col("_token_entropy")[1] - width("token_entropy"))
            & (F.col("fallback_share") <= bands.max_fallback_share))
    joined = judged.join(bounded_broadcast(usual, 10_000), ["_language", "_length"], "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(False)))
    return joined.select(*(f"`{c}`" for c in measured.columns if c not in ("base_failed", "kept")), "base_failed", "kept")
