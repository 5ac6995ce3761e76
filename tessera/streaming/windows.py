"""Time windows aligned to the epoch, for batch and streaming DataFrames alike.

A sliding window ``[end - length, end)`` exists for every ``end`` that is a
multiple of ``step``. Copying each row into all of its windows multiplies the
data by ``length / step`` (300 for ten minutes every two seconds), so rows are
first aggregated into *panes* of ``gcd(length, step)`` seconds, and only the
pane aggregates are copied into windows. Every row of a pane belongs to exactly
the same windows, so the result is exact.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tumbling_start(col, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding the timestamp."""
    return F.window(_c(col), f"{seconds} seconds").start


def pane_seconds(length: int, step: int) -> int:
    """Width of the panes that tile sliding windows of ``length`` every ``step``."""
    return gcd(length, step)


def pane_start(col, length: int, step: int) -> Column:
    """Start of the pane holding the timestamp."""
    g = pane_seconds(length, step) * MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(_c(col)) / F.lit(g)).cast("long") * F.lit(g))


def window_ends(pane, length: int, step: int) -> Column:
    """Ends of all windows ``[end - length, end)``, ``end`` a multiple of ``step``, holding the pane."""
    s = step * MICROS
    p = F.unix_micros(_c(pane))
    first = (F.floor(p / F.lit(s)).cast("long") + 1) * F.lit(s)
    last = F.floor((p + F.lit(length * MICROS)) / F.lit(s)).cast("long") * F.lit(s)
    return F.transform(F.sequence(first, last, F.lit(s)), lambda e: F.timestamp_micros(e))
