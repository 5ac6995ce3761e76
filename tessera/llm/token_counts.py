"""Token counts under a unigram vocabulary, without producing the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word. One pass over the characters then
keeps, for each end, the best total score and the number of pieces that reach it. Among equal scores
the longest last piece wins, which is how unigram tokenizers break ties, so counts equal theirs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import slices
from tessera.llm.word_memo import WordMemo

# Added to the lowest score of the vocabulary for a character that no piece covers.
UNKNOWN_PENALTY = 10.0
WORD_MARK = "▁"


def vocabulary(model_file: str) -> dict[str, float]:
    """Text pieces and scores of a SentencePiece file, without control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in ids}


def automaton(pieces: dict[str, float]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for piece, score in pieces.items():
        found.add_word(piece, (len(piece), score))
    found.make_automaton()
    return found


class PieceCounter:
    """Counts the pieces of a word's best segmentation under a vocabulary with scores."""

    def __init__(self, pieces: dict[str, float]):
        self._pieces = automaton(pieces)
        self._singles = {p for p in pieces if len(p) == 1}
        self._unknown = min(pieces.values()) - UNKNOWN_PENALTY

    def _matches(self, text: str) -> Iterable[tuple[int, tuple[int, float]]]:
        """Last character, length and score of every piece in the text; by end, longest first."""
        found = self._pieces.iter(text)
        if self._singles.issuperset(text):
            return found
        unknown = [(i, (1, self._unknown)) for i, c in enumerate(text) if c not in self._singles]
        return sorted([*found, *unknown], key=lambda m: (m[0], -m[1][0]))

    def __call__(self, text: str) -> int:
        """A run of characters that no piece covers is one piece."""
        n = len(text) + 1
        best, counts, unknown = [0.0] + [float("-inf")] * (n - 1), [0] * n, [False] * n
        for last, (length, score) in self._matches(text):
            start, end = last + 1 - length, last + 1
            if (total := best[start] + score) > best[end]:
                best[end] = total
                unknown[end] = score == self._unknown
                counts[end] = counts[start] + (not (unknown[start] and unknown[end]))
        return counts[-1]


@cache
def word_counts(model_file: str) -> WordMemo:
    count = PieceCounter(vocabulary(model_file))
    return WordMemo(lambda words: [count(WORD_MARK + w) for w in words])


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Words and tokens of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, n_words, n_tokens``. Words are split at white space and begin with the vocabulary's
    word mark. A null, empty or blank text has no tokens. Repeated rows are counted once each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = word_counts(model_file)
        for batch in slices(batches):
            words = [(text or "").split() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, words), pa.int64()), pa.array(map(sum, counts(words)), pa.int64())],
                names=["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")).mapInArrow(count, "doc_id long, n_words long, n_tokens long")
