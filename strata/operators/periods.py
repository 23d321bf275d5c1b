"""Period-over-period comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_previous_period(
    df: DataFrame, period_col: str, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return `value_cols` per key and period as structs `new` (current period) and `old` (previous period in `df`).

    `df` has one row per key and period. A struct is null where the key is absent, so keys present only in the
    previous period also get a row. `is_first` flags the earliest period. Periods are days or months, so the
    list of distinct periods is small enough to send to every task.
    """
    calendar = df.agg(F.sort_array(F.collect_set(period_col))).scalar()
    with_calendar = df.select(
        *keys,
        period_col,
        F.struct(*value_cols).alias("_values"),
        calendar.alias("_calendar"),
    )
    position = F.array_position("_calendar", F.col(period_col)).cast("int")
    next_period = F.get("_calendar", position).alias(period_col)
    as_new = F.struct(
        F.col(period_col),
        F.lit(True).alias("_is_new"),
        (position == 1).alias("is_first"),
    )
    as_old = F.struct(
        next_period, F.lit(False).alias("_is_new"), F.lit(False).alias("is_first")
    )
    return (
        with_calendar.select(*keys, "_values", F.inline(F.array(as_new, as_old)))
        .where(F.col(period_col).isNotNull())
        .groupBy(*keys, period_col, "is_first")
        .agg(
            F.max(F.when(~F.col("_is_new"), F.col("_values"))).alias("old"),
            F.max(F.when(F.col("_is_new"), F.col("_values"))).alias("new"),
        )
    )
