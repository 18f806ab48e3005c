"""Runs of consecutive words as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_hashes(text: Column, separators: str) -> Column:
    """The hash of each word of a text; a null text has none."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def _following(column: str, n: int, combine) -> Column:
    whole = F.greatest(F.size(column) - n + 1, F.lit(0))
    return F.slice(F.transform(column, lambda x, i: combine(
        x, *[F.get(column, i + k) for k in range(1, n)])), F.lit(1), whole)


def runs(column: str, n: int) -> Column:
    """The hash of each run of ``n`` elements of an array column, in order."""
    return _following(column, n, F.xxhash64) if n > 1 else F.col(column)


def run_minima(column: str, n: int) -> Column:
    """The smallest of each run of ``n`` elements of an array column, in order."""
    return _following(column, n, F.least)
