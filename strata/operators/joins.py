"""Joins that are robust to skewed join keys.

No broadcast hints are used. Spark broadcasts a side only when it is below the size threshold,
and falls back to a shuffle otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup_df` to `df` with null-safe key equality, keeping the key columns of `df`.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly from a
    shuffle. A side that was just grouped or ranked by the join key would reuse its partitioning, leaving all
    rows of a hot key, such as the guest account or a best seller, in one task. Null-safe keys use a different
    partitioning expression from plain keys, so both sides always get a shuffle that can be split.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    calendar: Sequence[date],
    matched_date_col: str,
) -> DataFrame:
    """Left join each row to the latest `history` row for its key on or before its `date_col`.

    `history` has one row per key and date, and the matched date is returned as `matched_date_col`. `calendar` is a
    sorted list of all dates on either side. Each history row is forward-filled until the key's next snapshot,
    which reduces the lookup to an equi-join with a single pass over `df`.
    """
    dates = F.lit(list(calendar)).cast("array<date>")
    indexed_history = history.withColumnRenamed(date_col, matched_date_col).withColumn(
        "_from", F.array_position(dates, F.col(matched_date_col))
    )
    next_position = F.lead("_from", default=len(calendar) + 1).over(
        Window.partitionBy(*keys).orderBy("_from")
    )
    filled_history = indexed_history.withColumn(
        "_days", F.slice(dates, "_from", next_position - F.col("_from"))
    )
    return lookup_join(
        df,
        filled_history.withColumn(date_col, F.explode("_days")).drop("_from", "_days"),
        [*keys, date_col],
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
