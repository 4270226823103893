"""Text column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    regexp_extract_all,
    transform,
)

from hearthcast.functions.columns import ColumnOrName, as_column

# Word delimiters, written as the contents of regex character classes: ASCII whitespace, or any
# non-alphanumeric ASCII character.
WHITESPACE = r"\x20\x09-\x0D"
NON_ALPHANUMERIC = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def null_to_empty(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(as_column(text), lit(""))


def split_words(text: ColumnOrName = "text", delimiters: str = WHITESPACE) -> Column:
    """Split text into an array of words. Null text produces an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(f"[^{delimiters}]+"), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regular expression."""
    return regexp_count(text, lit(pattern)).cast("bigint")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An expression referenced directly in a higher-order function is re-evaluated for each element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def id_hash_bucket(n_buckets: int) -> Column:
    """Return a deterministic bucket: the CRC-32 of ``doc_id`` as a string, modulo ``n_buckets``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_buckets
