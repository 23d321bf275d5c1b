"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.arrays import let

# A word is a sequence of characters other than ASCII punctuation, spaces and control characters.
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_key() -> Column:
    """Return the first 128 bits of the text's SHA-256 as a join key.

    Results are keyed by content, so duplicate texts share them and ids need not be unique.
    """
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def extract_alphanumeric_words(text: Column) -> Column:
    """Extract the words of a text without normalising them."""
    return F.regexp_extract_all(text, F.lit(ALPHANUMERIC_WORD), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower`, which gives the same result and is much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def indices(count: Column) -> Column:
    """Return the integers from 0 to `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in log(n) doubling passes. Appending elements one by one would be quadratic."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), value)
            ).otherwise(value),
        )

    return let(
        values,
        lambda array: F.aggregate(
            indices(F.length(F.bin(F.size(array)))), array, scan_step
        ),
    )
