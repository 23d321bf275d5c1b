"""Bounded-size Bloom filters that keep unmatched rows out of a join's shuffle.

A key sets three bits of one 64-bit word. Regardless of the key count, the filter has at most 2**word_bits words, so
it is safe to broadcast. A saturated filter passes more false positives to the exact join, but never drops a match.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join

# As a broadcast join table, 2**18 words take up to 16 MB. As a NumPy array, 2**21 words take the same.
TABLE_WORD_BITS = 18
ARRAY_WORD_BITS = 21
_BIT_SHIFTS = (40, 46, 52)


def bloom_prefilter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `rows` whose keys occur in `other`, plus false positives, without shuffling them. Null equals null."""
    return bloom_split(rows, other, keys)[0]


def bloom_split(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that pass `bloom_prefilter` and those that do not."""
    probed, might_match = _probe_bloom_filter(rows, other, keys)
    temp_cols = probed.columns[len(rows.columns) :]
    return probed.where(might_match).drop(*temp_cols), probed.where(~might_match).drop(
        *temp_cols
    )


def enrich_rows(
    rows: DataFrame,
    key: Column,
    lookup: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]] = lambda match: {},
    where: Callable[[Column], Column] = lambda match: F.lit(True),
    once_per_key: bool = False,
) -> DataFrame:
    """Left join `rows` to `lookup`, filter by `where(match)`, and add `columns(match)`.

    `match` is a struct of the single `lookup` row with the same `key`, or null. Intended for wide rows of which few
    have a match: a Bloom filter lets the others bypass the shuffle. With `once_per_key`, matched rows are deduplicated
    by key.
    """
    key_col = _temp_column_name()
    match_col = _temp_column_name()
    keyed = rows.withColumn(key_col, key)
    keyed_lookup = lookup.select(
        F.col("key").alias(key_col),
        F.struct(*lookup.drop("key").columns).alias(match_col),
    )
    probed, might_match = _probe_bloom_filter(keyed, keyed_lookup, [key_col])
    joined = lookup_join(probed.where(might_match), keyed_lookup, [key_col]).where(
        where(F.col(match_col))
    )
    if once_per_key:
        is_matched = F.col(match_col).isNotNull()
        joined = (
            joined.where(is_matched)
            .dropDuplicates([key_col])
            .union(joined.where(~is_matched))
        )
    bypassed = probed.where(~might_match).withColumn(
        match_col, F.lit(None).cast(keyed_lookup.schema[match_col].dataType)
    )
    combined = joined.union(bypassed.where(where(F.col(match_col))))
    return combined.withColumns(dict(columns(F.col(match_col)))).drop(
        *joined.columns[len(rows.columns) :]
    )


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter for hashes computed with NumPy inside a task."""

    words: Broadcast

    @classmethod
    def of(cls, rows: DataFrame, hash_col: str, n_rows: int) -> BloomFilter:
        """Build a filter from the 64-bit column `hash_col`, sized for about `n_rows` values."""
        word_bits = min(max(n_rows.bit_length() + 2, 10), ARRAY_WORD_BITS)
        table = _build_filter_words(rows, F.col(hash_col), word_bits).toArrow()
        words = np.zeros(1 << word_bits, np.int64)
        words[table["word"].to_numpy()] = table["bits"].to_numpy()
        return cls(rows.sparkSession.sparkContext.broadcast(words.view(np.uint64)))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that the filter might contain."""
        words = self.words.value
        bits = words[hashes.view(np.int64) & (len(words) - 1)]
        candidates = np.flatnonzero(bits)
        for shift in _BIT_SHIFTS:
            positions = (hashes[candidates] >> np.uint64(shift)) & np.uint64(63)
            candidates = candidates[
                ((bits[candidates] >> positions) & np.uint64(1)).astype(bool)
            ]
        return candidates


def _probe_bloom_filter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    key_hash = F.xxhash64(*keys)
    word_col = _temp_column_name()
    bits_col = _temp_column_name()
    words = _build_filter_words(other, key_hash, TABLE_WORD_BITS).toDF(
        word_col, bits_col
    )
    probed = rows.join(
        F.broadcast(words), _word(key_hash, TABLE_WORD_BITS) == F.col(word_col), "left"
    )
    return (
        probed,
        _bits(key_hash).bitwiseAND(F.bitwise_not(F.zeroifnull(bits_col))) == 0,
    )


def _build_filter_words(rows: DataFrame, key_hash: Column, word_bits: int) -> DataFrame:
    return rows.groupBy(_word(key_hash, word_bits).alias("word")).agg(
        F.bit_or(_bits(key_hash)).alias("bits")
    )


def _word(key_hash: Column, word_bits: int) -> Column:
    return key_hash.bitwiseAND((1 << word_bits) - 1).cast("int")


def _bits(key_hash: Column) -> Column:
    positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex[:12]}"
