"""Running aggregates over sequences that are too long to be sorted in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join

# For any 64-bit position: a window partition holds the rows of at most 2**16 positions, or at most 2**24 block totals.
INTEGER_BLOCK_BITS = (16, 24)
# For epoch microseconds: 4.5-minute blocks, giving about 117,000 block totals per year.
TIME_BLOCK_BITS = (28,)


def add_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    position: Column,
    keys: Sequence[str] = (),
    block_bits: Sequence[int] = INTEGER_BLOCK_BITS,
) -> DataFrame:
    """Add `output_col`: `agg_func(value)` over rows with the same keys and a smaller position, or null if none exist.

    `agg_func` is `F.sum`, `F.min` or `F.max`. `position` is an integer with few duplicates per key;
    pass its `bitwise_not` to aggregate the following rows instead of the preceding ones.

    Positions are split into blocks of 2**block_bits[0], each with its own window partition. The aggregate of
    earlier blocks is prepended as a single carry-in row, computed recursively from the block totals.
    """
    scan_input = df.withColumns({"_value": value, "_position": position.cast("bigint")})
    return _compute_prefix_scan(scan_input, list(keys), agg_func, block_bits).select(
        *df.columns, F.col("_before").alias(output_col)
    )


def add_row_number(df: DataFrame, output_col: str, position: Column) -> DataFrame:
    """Number rows from 1 by a unique integer `position`, without moving them to a single partition."""
    return add_preceding_aggregate(
        df, output_col, F.sum, F.lit(1), position
    ).withColumn(output_col, F.zeroifnull(output_col) + 1)


def add_row_number_by_count(
    df: DataFrame, output_col: str, count_col: str, id_col: str
) -> DataFrame:
    """Number rows from 1 by `count_col` descending, then by the unique `id_col` ascending.

    Counts that sum to n have fewer than sqrt(2n) distinct values, so they do not need to be split into blocks.
    """
    histogram = df.groupBy(count_col).agg(F.count("*").alias("_n_tied"))
    offsets = add_preceding_aggregate(
        histogram, "_n_above", F.sum, F.col("_n_tied"), -F.col(count_col), block_bits=()
    )
    with_tie_offsets = add_preceding_aggregate(
        df, "_n_ahead", F.sum, F.lit(1), F.col(id_col), [count_col]
    )
    rank = F.zeroifnull("_n_above") + F.zeroifnull("_n_ahead") + 1
    return lookup_join(with_tie_offsets, offsets, [count_col]).select(
        *df.columns, rank.alias(output_col)
    )


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return `n_values` and the named nearest-rank `percentiles` of a non-null integer column per key.

    Spark's `percentile` collects all values of a key in one task. This instead counts each distinct
    value and computes the cumulative counts in blocks.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("_n_equal"))
    group_sizes = histogram.groupBy(*keys).agg(F.sum("_n_equal").alias("n_values"))
    cumulative_counts = lookup_join(
        add_preceding_aggregate(
            histogram, "_n_below", F.sum, F.col("_n_equal"), F.col(value_col), keys
        ),
        group_sizes,
        keys,
    )
    return cumulative_counts.groupBy(*keys, "n_values").agg(
        *[
            F.max(
                F.when(
                    F.zeroifnull("_n_below") * 100 < F.col("n_values") * percentile,
                    F.col(value_col),
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        ]
    )


def _compute_prefix_scan(
    df: DataFrame,
    keys: list[str],
    agg_func: Callable[[str], Column],
    block_bits: Sequence[int],
) -> DataFrame:
    """Add `_before`, the exclusive running aggregate of `_value` ordered by `_position`."""
    if not block_bits:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("_position")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumn("_before", agg_func("_value").over(preceding_window))

    bits = block_bits[0]
    block_id = F.shiftright("_position", bits)
    block_totals = df.groupBy(*keys, block_id.alias("_position")).agg(
        agg_func("_value").alias("_value")
    )
    carry_in_rows = _compute_prefix_scan(
        block_totals, keys, agg_func, block_bits[1:]
    ).select(
        *keys,
        F.col("_position").alias("_block"),
        F.lit(-1).alias("_position"),
        F.col("_before").alias("_value"),
    )
    block_rows = df.withColumns(
        {
            "_block": block_id,
            "_position": F.col("_position").bitwiseAND((1 << bits) - 1),
        }
    )
    scanned = _compute_prefix_scan(
        block_rows.unionByName(carry_in_rows, allowMissingColumns=True),
        [*keys, "_block"],
        agg_func,
        (),
    )
    return scanned.where(F.col("_position") >= 0).withColumn(
        "_position", F.shiftleft("_block", bits) + F.col("_position")
    )
