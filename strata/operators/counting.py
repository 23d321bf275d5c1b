"""Exact bitmap-based distinct counts of several integer id columns, computed together with sums.

Spark's default plan keeps one row per id. Here each id is one bit of a 64-bit word. Sequential ids share words,
so up to 64 times fewer rows are shuffled. The words of a skewed group are distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITMAP_KEYS = ("_which", "_word")


def distinct_counts(
    rows: DataFrame,
    keys: Sequence[str],
    ids: Mapping[str, str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Return the distinct count of each `ids` column and the `sums` per key, under the given output names."""
    return _aggregate_bitmaps(_build_bitmaps(rows, keys, ids, sums), keys, ids, sums)


def distinct_counts_cube(
    rows: DataFrame,
    keys: Sequence[str],
    ids: Mapping[str, str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Compute `distinct_counts` for every subset of the keys, with Spark's grouping id as `rollup_level`.

    Only the finest-grained bitmaps are replicated across the grouping sets, not the input rows.
    """
    grouping_sets = [
        [*subset, *_BITMAP_KEYS]
        for size in range(len(keys) + 1)
        for subset in combinations(keys, size)
    ]
    rollup_level = (
        F.shiftright(F.grouping_id(), len(_BITMAP_KEYS))
        .cast("int")
        .alias("rollup_level")
    )
    rolled_up = (
        _build_bitmaps(rows, keys, ids, sums)
        .groupingSets(grouping_sets, *keys, *_BITMAP_KEYS)
        .agg(
            rollup_level,
            F.bit_or("_bits").alias("_bits"),
            *[F.sum(name).alias(name) for name in sums],
        )
    )
    return _aggregate_bitmaps(rolled_up, ["rollup_level", *keys], ids, sums)


def rebalance_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance into partitions of bounded size with few keys each, limiting the bitmap state held per task.

    A rebalance splits every large partition, however few there are. It partitions by a hash of the keys because Spark
    would reuse a shuffle on the keys themselves for the aggregation, and then could not split a skewed group.
    """
    return (
        rows.withColumn("_group", F.hash(*keys))
        .hint("rebalance", "_group")
        .drop("_group")
    )


def _build_bitmaps(
    rows: DataFrame,
    keys: Sequence[str],
    ids: Mapping[str, str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Build a bitmap (`_bits`) of the ids present per key, id column (`_which`) and range of 64 ids (`_word`).

    Each key's sums are stored in a separate row. Storing them on every word would dominate the shuffle size.
    """
    id_array = F.array(*ids.values(), F.lit(None)).alias("_ids")
    sum_exprs = [
        F.expr(f"sum(if(_which = {len(ids)}, {name}, NULL)) AS {name}") for name in sums
    ]
    return (
        rows.select(
            *keys, *[value.alias(name) for name, value in sums.items()], id_array
        )
        .selectExpr(*keys, *sums, "posexplode(_ids) AS (_which, _id)")
        .groupBy(*keys, "_which", F.shiftright("_id", 6).alias("_word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(_id & 63))) AS _bits"), *sum_exprs)
    )


def _aggregate_bitmaps(
    bitmaps: DataFrame,
    keys: Sequence[str],
    ids: Mapping[str, str],
    sums: Mapping[str, Column],
) -> DataFrame:
    count_exprs = [
        f"zeroifnull(sum(if(_which = {index}, bit_count(_bits), 0))) AS {name}"
        for index, name in enumerate(ids)
    ]
    sum_exprs = [f"sum({name}) AS {name}" for name in sums]
    return bitmaps.groupBy(*keys).agg(*map(F.expr, count_exprs + sum_exprs))
