"""Small corpora for tests. All texts, names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import create_literal_df

SYLLABLES = ("ba", "ke", "li", "mo", "nu", "pé", "ra", "si", "tö", "va", "wen", "zor")
# Blank values, non-Latin scripts, non-ASCII whitespace and Unicode lowercasing edge cases.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "a b c",
    "İ K ÉCOLE école",
    "😀 𝒳\x00y ﻿",
    "日本語。",
)
# Column names that operators use internally. Any of them may also appear in an input.
CONFLICTING_COLUMN_NAMES = (
    "key count score predicted spans shape node row words tokens n_words n_tokens pool fingerprint start length part "
    "rank size col pos label term dropped a.b"
).split()


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, insert or delete up to `n_edits` words in the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`. By default, IDs are sequential from 0."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_literal_df(spark, list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(None if len(name) % 2 else "own").cast("string")
            for name in CONFLICTING_COLUMN_NAMES
        }
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the given columns ordered by `doc_id`, as plain values for one column or tuples for several."""
    rows = sorted(
        df.select("doc_id", *columns).collect(),
        key=lambda row: (row[0] is None, row[0]),
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]
