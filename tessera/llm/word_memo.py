"""Tokenizer output per distinct word, remembered by each worker.

The tokenizers used here never merge across white space, so a text's tokens are those of its words
in turn. Natural text repeats its words; looking them up costs far less than encoding them again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain


class WordMemo:
    """``memo(texts)`` gives, for each list of words, each word's value; unknown words are encoded together.

    Memory is bounded: when more than ``limit`` words are held, all are forgotten and relearned.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int = 200_000):
        self._encode, self._limit, self._known = encode, limit, {}

    def __call__(self, texts: list[list[str]]) -> Iterator[Iterable]:
        if len(self._known) > self._limit:
            self._known = {}
        if new := list(set(chain.from_iterable(texts)).difference(self._known)):
            self._known.update(zip(new, self._encode(new), strict=True))
        return (map(self._known.__getitem__, words) for words in texts)
