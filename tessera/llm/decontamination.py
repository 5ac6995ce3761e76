"""Benchmark questions found in documents, even with other numbers, names or units.

Texts become templates: numbers, names and units turn into placeholders of their type and everything
else into lower-case words. Windows of a document's template are looked up by hash among those of the
benchmark. A match counts if its slots are consistent: each value of the question stands for one value
of the document and the other way round. So "Ann has 7 apples" meets "Tom has 5 apples", while
unrelated texts that only share a skeleton do not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import RunHasher, Texts, slices

# Template tokens compared at once, and the fewest consecutive ones that make a match with part of a question.
WINDOW = 8
MIN_TOKENS = 13
# Characters of benchmark text that every task holds at a time; a larger benchmark takes more passes.
BENCHMARK_BYTES = 32 << 20
UNITS = ("percent mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds "
         "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
         "dollar dollars cent cents euro euros degree degrees meter meters metre metres kilometer kilometers kilometre kilometres").split()

BYTES = np.arange(256)
DIGIT = (BYTES >= 48) & (BYTES < 58)
CAPITAL = (BYTES >= 65) & (BYTES < 91)
SEPARATOR = ~(DIGIT | CAPITAL | (BYTES >= 97) & (BYTES < 123) | (BYTES >= 128))
SENTENCE_END = np.isin(BYTES, [ord(c) for c in ".!?:\n"])
NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))


@dataclass(frozen=True)
class Templates:
    """Template tokens of consecutive texts: their hash or placeholder, their text, and the hash of what stood there."""

    tokens: np.ndarray
    text: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> Templates:
        texts = Texts.of(column)
        data = texts.data
        # Capitals of ASCII and of the Latin letters after the byte C3.
        accented = np.append(False, data[:-1] == 0xC3)[: len(data)] & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)
        capital = CAPITAL[data] | np.append(accented[1:], False)[: len(data)]
        folded = Texts(data + 32 * (CAPITAL[data] | accented).astype(np.uint8), texts.offsets)
        starts, ends = texts.runs_between(SEPARATOR)
        of = texts.text_at(starts)
        values = folded.byte_hasher().runs(starts, ends)
        number = DIGIT[data[starts]]
        stops = np.concatenate(([0], np.cumsum(SENTENCE_END[data])))
        first = np.append(True, np.diff(of) != 0)[: len(of)]
        opens = first | (stops[starts] > stops[np.append(0, ends[:-1])[: len(ends)]])
        after_number = np.append(False, number[:-1])[: len(number)] & ~first
        # A name goes on in lower case; a text in capitals has no names.
        second = starts + 1 + (data[starts] == 0xC3)
        named = capital[starts] & (second < ends) & ~np.append(capital, [False, False])[second]
        tokens = np.where(named & ~opens, NAME, values)
        tokens = np.where(after_number & np.isin(values, UNIT_VALUES), UNIT, tokens)
        return Templates(np.where(number, NUMBER, tokens), of, values)

    def windows(self, length: int, exact: bool) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each window inside one text: of its values, or of its template if words outnumber placeholders."""
        n = max(len(self.tokens) - length + 1, 0)
        good = self.text[:n] == self.text[length - 1 :][:n]
        if not exact:
            slots = np.concatenate(([0], np.cumsum(self.tokens <= UNIT)))
            good &= 2 * (slots[length : length + n] - slots[:n]) < length
        return np.flatnonzero(good), RunHasher(self.values if exact else self.tokens).windows(length)[:n][good]


def _unit_values() -> np.ndarray:
    texts = Texts.of(pa.array(UNITS))
    return texts.byte_hasher().runs(texts.offsets[:-1], texts.offsets[1:])


UNIT_VALUES = _unit_values()


def consistent(asked: np.ndarray, found: np.ndarray) -> bool:
    """Whether the values of a question and of a document stand for each other one to one."""
    return len(set(zip(asked.tolist(), found.tolist(), strict=True))) == len(set(asked.tolist())) == len(set(found.tolist()))


@dataclass(frozen=True)
class Questions:
    """Benchmark questions with their windows in order of hash: long questions by template and by value, short ones whole."""

    templates: Templates
    sizes: np.ndarray
    windows: list[tuple[int, bool, np.ndarray, np.ndarray]]

    @staticmethod
    def of(column: pa.Array) -> Questions:
        asked = Templates.of(column)
        sizes = np.bincount(asked.text, minlength=len(column))
        short = np.unique(sizes[(sizes > 0) & (sizes < MIN_TOKENS)]).tolist()
        indexed = []
        for length, exact, of_size in [(WINDOW, False, None), (WINDOW, True, None), *((n, True, n) for n in short)]:
            at, hashes = asked.windows(length, exact)
            size = sizes[asked.text[at]]
            wanted = np.flatnonzero(size >= MIN_TOKENS if of_size is None else size == of_size)
            order = wanted[np.argsort(hashes[wanted], kind="stable")]
            indexed.append((length, exact, at[order], hashes[order]))
        return Questions(asked, sizes, indexed)

    def runs(self, docs: Templates) -> Iterator[tuple[bool, int, int, int]]:
        """By value or by template; first token in the document and in the question; length of each stretch of equal windows."""
        for length, exact, at, hashes in self.windows:
            starts, probes = docs.windows(length, exact)
            low, high = np.searchsorted(hashes, probes), np.searchsorted(hashes, probes, side="right")
            hit = np.flatnonzero(high > low)
            if not len(hit):
                continue
            doc_at = np.repeat(starts[hit], high[hit] - low[hit])
            question_at = at[np.concatenate([np.arange(a, b) for a, b in zip(low[hit], high[hit], strict=True)])]
            # Consecutive windows on one diagonal are one run; a window that is a whole question stands alone.
            order = np.lexsort((doc_at, question_at - doc_at))
            doc_at, question_at = doc_at[order], question_at[order]
            same = ((np.diff(question_at - doc_at) == 0) & (np.diff(doc_at) <= length)
                    & (np.diff(docs.text[doc_at]) == 0) & (np.diff(self.templates.text[question_at]) == 0))
            bounds = np.flatnonzero(np.concatenate(([True], ~same, [True])))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                yield exact, int(doc_at[a]), int(question_at[a]), int(doc_at[b - 1] - doc_at[a]) + length

    def matches(self, docs: Templates) -> Iterator[tuple[int, int, int, int]]:
        """Document, question, tokens in matching runs that are long enough, and how many of their slots differ."""
        sums: dict[tuple[int, int, bool], tuple[int, int]] = {}
        for exact, d, q, size in self.runs(docs):
            key = int(docs.text[d]), int(self.templates.text[q]), exact
            slots = docs.tokens[d : d + size] <= UNIT
            ours, theirs = docs.values[d : d + size][slots], self.templates.values[q : q + size][slots]
            if size >= min(MIN_TOKENS, self.sizes[key[1]]) and consistent(theirs, ours):
                tokens, unchanged = sums.get(key, (0, 0))
                sums[key] = tokens + size, unchanged - int((ours != theirs).sum())
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for (text, question, _), found in sums.items():
            best[text, question] = max(found, best.get((text, question), found))
        return ((*pair, tokens, -unchanged) for pair, (tokens, unchanged) in best.items())


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Questions of ``benchmark`` (``item_id``, ``text``) that stand in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, item_id, n_tokens, n_changed``: matching template tokens, and numbers, names and units
    among them that differ from the question. A question of fewer than 13 tokens matches where all of it stands
    word for word, in any case and punctuation; however short it is, so callers may want a least ``n_tokens``.
    Windows in which numbers, names and units outnumber other words match by value only. Of matches by template and
    by value, the longer counts. Null and empty texts match nothing. Repeated rows give repeated results.
    """
    questions = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("text"))
    size = questions.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // BENCHMARK_BYTES + 1
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))

    def one_pass(k: int) -> DataFrame:
        held = questions.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast((Questions.of(held.column("text")), held.column("item_id").to_pylist()))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked, items = shared.value
            for batch in slices(batches):
                ids = batch.column("doc_id").to_pylist()
                found = [(ids[d], items[q], n, changed) for d, q, n, changed in asked.matches(Templates.of(batch.column("text")))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else [[]] * 4)],
                                                 names=["doc_id", "item_id", "n_tokens", "n_changed"])

        return rows.mapInArrow(search, "doc_id long, item_id long, n_tokens long, n_changed long")

    return reduce(DataFrame.unionByName, map(one_pass, range(passes)))
