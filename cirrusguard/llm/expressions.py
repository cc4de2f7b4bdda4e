"""Column helpers shared by the text operators (built-in Spark expressions only)."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body refers to it.

    Without this, an array expression used inside a lambda would be computed again for every element."""
    return F.transform(F.array(value), body)[0]


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def row_key() -> Column:
    """What tells documents apart in joins: ``doc_id``, and for rows without one the hash of their text."""
    return F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text_hash"))


def split_words(text: Column, separators: str) -> Column:
    """The non-empty parts of ``text`` between runs of the ``separators`` pattern."""
    return F.array_remove(F.split(text, separators), "")


def windows(words: Column, width: int, of: Callable[[Column], Column]) -> Column:
    """``of(i)`` for every 1-based start ``i`` of a window of ``width`` words; empty for shorter texts."""
    starts = F.sequence(F.lit(1), F.size(words) - F.lit(width - 1))
    return F.when(F.size(words) >= width, F.transform(starts, of)).otherwise(F.array().cast("array<bigint>"))


# Runs of characters that are not letters, digits or outside ASCII; used on text whose A-Z are lower case.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """The text's words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return split_words(lowered, NOT_ALPHANUMERIC)
