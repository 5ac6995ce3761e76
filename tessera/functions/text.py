"""Column expressions for splitting and tokenising text, all JVM-side.

Splitting follows the rule of Java's ``String.split``: pieces between separator
characters, trailing empty pieces removed, leading and inner empty pieces kept,
an empty input giving one empty piece and an input of separators only giving
none. Spark's ``split`` keeps trailing pieces, so the trailing run of
separators is cut first.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, LF, VT, FF, CR.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_inner(text, sep_class: str) -> Column:
    """Split at every single character of ``sep_class`` (a regex character class).

    Trailing empty pieces are removed; leading and inner ones stay.
    """
    s = _col(text)
    return _pieces(s, F.regexp_replace(s, f"{sep_class}+\\z", ""), sep_class)


def _pieces(s: Column, trimmed: Column, sep: str) -> Column:
    return (
        F.when(s.isNull(), F.lit(None))
        .when(s == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, sep, -1))
    )


def space_tokens(text) -> Column:
    """Pieces between single U+0020 characters (case and other characters kept)."""
    s = _col(text)
    # A plain trim and a one-character separator need no regular expression.
    return _pieces(s, F.rtrim(s), " ")


def whitespace_tokens(text) -> Column:
    """Lower-case, then split at each single whitespace character (space, tab, LF, VT, FF, CR)."""
    return split_keep_inner(F.lower(_col(text)), WHITESPACE_CLASS)


def word_char_tokens(text) -> Column:
    """Lower-case, then split at every character that is not an ASCII letter, digit or '_'.

    Empty pieces are dropped, so accented letters separate words.
    """
    pieces = F.split(F.lower(_col(text)), "[^a-zA-Z0-9_]", -1)
    return F.filter(pieces, lambda t: t != "")


def english_stop_words() -> list[str]:
    """Spark's default English stop-word list."""
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def drop_stop_words(tokens, extra: list[str] | None = None) -> Column:
    """Remove English stop words and ``extra`` words, ignoring case; order and empty tokens kept."""
    words = sorted({w.lower() for w in english_stop_words() + list(extra or [])})
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))


def bigrams(tokens) -> Column:
    """Space-joined neighbouring pairs of a token list; fewer than two tokens give none.

    Pass a materialised column: the list is read three times, never re-split per element.
    """
    t = _col(tokens)
    n = F.greatest(F.size(t) - 1, F.lit(0))
    return F.zip_with(F.slice(t, 1, n), F.slice(t, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))


def non_space_runs(text) -> Column:
    """Number of maximal runs of characters other than space, tab, CR and LF."""
    return F.size(F.regexp_extract_all(_col(text), F.lit("[^ \\t\\r\\n]+"), 0))


def hashtags(tokens) -> Column:
    """Tokens starting with '#', with their 1-based positions, as ``array<struct<pos, tag>>``."""
    indexed = F.transform(_col(tokens), lambda t, i: F.struct((i + 1).cast("int").alias("pos"), t.alias("tag")))
    return F.filter(indexed, lambda e: e["tag"].startswith("#"))
