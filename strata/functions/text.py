"""Column expressions for strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r" *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string. Anchoring with `$` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def try_parse_decimal(col_name: str) -> Column:
    """Parse a decimal string as a double, or null if invalid. A plain cast would also accept 'NaN', 'inf' and '1d'."""
    return F.when(
        is_full_match(F.col(col_name), _DECIMAL_PATTERN),
        F.col(col_name).try_cast("double"),
    )


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def capitalise_words(col_name: str) -> Column:
    """Uppercase the first character of each space-separated word and lowercase the rest.

    `initcap` is used only for ASCII. For other text it lowercases each word first, which does not always round-trip.
    """
    words = f"transform(split({col_name}, ' '), word -> concat(upper(left(word, 1)), lower(substr(word, 2))))"
    return F.expr(
        f"if(length({col_name}) = octet_length({col_name}), initcap({col_name}), array_join({words}, ' '))"
    )


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]", "")


def extract_words(text: Column) -> Column:
    """Tokenize text into lowercase sequences of Unicode letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)
