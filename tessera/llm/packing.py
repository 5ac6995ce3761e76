"""Sum-of-squares packing: documents become training sequences of a fixed token length.

Each document is tokenized whole and ended by a separator id; only documents longer than a sequence
are cut. A piece goes to the open sequence, or a new one, for which the sum over all gaps of the
squared number of open sequences with that gap becomes smallest. That keeps sequences with many
different gaps open, so later pieces find an exact fit.

Pieces are packed in groups of a bounded number of documents, spread by hash. Inside a group, what lies
in sequences with a gap is packed again twice, which leaves about one sequence per group unfilled.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.text_arrays import slices
from tessera.llm.word_memo import WordMemo

# Documents whose pieces are packed together: small enough for one task, large enough to fill sequences.
DOCS_PER_GROUP = 8_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long"


# Letter runs, digits and sign runs, as the tokenizer parts them; a byte outside printable Latin-1 is
# shown to its model as the next unused code point from 256 on.
RUNS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
SHOWN = {b: 256 + i for i, b in enumerate(_HIDDEN)}


class LowerCaseTokenizer:
    """32-bit ids of whole texts under a tokenizer that lower-cases and merges inside runs only."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        cut = self._tokenizer.model.tokenize
        of_runs = WordMemo(lambda runs: [
            array("I", [t.id for t in cut(r if r.isascii() and r.isprintable() else r.encode().decode("latin-1").translate(SHOWN))]).tobytes() for r in runs])
        # Most words are one run of letters; those with signs share their runs with the others.
        self._ids_of = WordMemo(lambda words: map(b"".join, of_runs([(w,) if w.isalpha() else RUNS.findall(w) for w in words])))

    def _words(self, text: str) -> list[str] | None:
        """The text's words, or None where composing or folding letters could move a run's bounds.

        Other white space than spaces and line ends stays inside words and parts their runs.
        """
        if "<|" in text or "Σ" in text or "İ" in text or not is_normalized("NFC", text):
            return None
        low = text.lower()
        return low.replace("\n", " ").split(" ") if len(low) == len(text) else None

    def __call__(self, texts: list[str]) -> list[bytes]:
        words = [self._words(text) for text in texts]
        ids = map(b"".join, self._ids_of([w for w in words if w is not None]))
        whole = iter(self._tokenizer.encode_batch_fast([t for t, w in zip(texts, words, strict=True) if w is None], add_special_tokens=False))
        return [array("I", next(whole).ids).tobytes() if w is None else next(ids) for w in words]


@cache
def load_tokenizer(tokenizer_file: str) -> LowerCaseTokenizer:
    return LowerCaseTokenizer(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, separator: int = 0) -> DataFrame:
    """One row per piece of at most ``capacity`` ids, with its place in the document and a checksum of its ids."""

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = load_tokenizer(tokenizer_file), array("I", [separator]).tobytes()
        for batch in slices(batches):
            rows = []
            texts = ids([text or "" for text in batch.column("text").to_pylist()])
            for doc, tokens in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                tokens += end
                for k, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    part = tokens[at : at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, schema.types, strict=True)], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")).mapInArrow(pieces, PIECES)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, placed in the given order."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1, dtype=np.int64)
    bins, offsets, n = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        # Moving a bin from gap g to g - size changes the sum by 2 (N[g - size] - N[g]) + 2, or by
        # 1 - 2 N[g] if it closes; a new bin adds 2 N[capacity - size] + 1.
        change = np.where(counts[size:] > 0, 2 * (counts[: capacity + 1 - size] - counts[size:]) + 2, np.iinfo(np.int64).max)
        if counts[size]:
            change[0] = 1 - 2 * counts[size]
        change[-1] = 2 * counts[capacity - size] + 1 if size < capacity else 0
        gap = size + int(np.argmin(change))
        if gap == capacity:
            bins[i], n = n, n + 1
        else:
            bins[i] = open_bins[gap].pop()
            counts[gap] -= 1
        offsets[i] = capacity - gap
        if gap > size:
            open_bins[gap - size].append(int(bins[i]))
            counts[gap - size] += 1
    return bins, offsets


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum-of-squares packing, longest first; sequences with a gap are emptied and packed again twice."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left, used = np.argsort(-lengths, kind="stable"), 0
    for last in (False, False, True):
        new, at = sum_of_squares(lengths[left], capacity)
        loads = np.bincount(new, lengths[left])
        keep = np.full(len(left), True) if last else loads[new] == capacity
        _, names = np.unique(new[keep], return_inverse=True)
        bins[left[keep]], offsets[left[keep]] = names + used, at[keep]
        used += int(names.max()) + 1 if len(names) else 0
        left = left[~keep]
        if not len(left):
            break
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Place every document (``doc_id``, ``text``) in sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A null
    or empty text is one separator token. Repeated rows are packed once each; an empty table gives no
    rows. Other columns of ``docs`` are ignored.
    """
    groups = max(1, -(-docs.count() // DOCS_PER_GROUP))

    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = pack_lengths(pieces["length"].to_numpy(), capacity)
        return pieces.assign(sequence_id=pieces["part"].astype("int64") * 2**40 + bins, offset=offsets).drop(columns="part")

    pieces = token_pieces(docs, tokenizer_file, capacity)
    spread = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("long")
    return pieces.withColumn("part", spread).groupBy("part").applyInPandas(pack, PACKED)
