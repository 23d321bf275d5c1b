"""Top-k, ranking and deduplication operators. `order_by` takes SQL sort keys, such as "revenue DESC".

A rank filter with a small limit is planned as a window group limit: each input partition is pruned before the
shuffle, so a hot key sends at most `k` rows per partition. List the highest-cardinality key first: Spark
sorts on a prefix of it, and compares whole rows only when the prefixes tie.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.scratch import materialized, materialize_with_count

# Size of the duplicate-key Bloom filter in 64-bit words. Sufficient for roughly ten million duplicate keys.
SIEVE_WORDS = 1 << 20


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the first `k` rows per key in the given order, numbered from 1 in `row_rank`."""
    return rows.selectExpr(
        "*", f"row_number() OVER {_build_window_sql(keys, order_by)} AS row_rank"
    ).where(f"row_rank <= {k:d}")


def top_k(rows: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the first `k` rows in the given order, numbered from 1 in `row_rank`. Each task emits its local top `k`."""
    top_rows = rows.sparkSession.sql(
        f"SELECT * FROM {{rows}} ORDER BY {', '.join(order_by)} LIMIT {k:d}", rows=rows
    )
    return top_rows.selectExpr(
        "*", f"row_number() OVER {_build_window_sql([], order_by)} AS row_rank"
    )


def top_k_by_latest_period(
    load_rows: Callable[[Column], DataFrame],
    period_col: str,
    periods: Sequence,
    order_by: Sequence[str],
    k: int,
) -> DataFrame:
    """Return the `top_k` rows by descending `period_col`, then `order_by`, skipping periods that cannot qualify.

    `periods` is a sorted list of all possible periods, and `load_rows` returns the rows matching a period predicate.
    The lookback starts at the latest period and quadruples while it yields fewer than `k` rows.
    """
    order_by = [f"{period_col} DESC", *order_by]
    lookback = 1
    while lookback < len(periods):
        top_rows, n_rows = materialize_with_count(
            top_k(load_rows(F.col(period_col) >= periods[-lookback]), order_by, k)
        )
        if n_rows == k:
            return top_rows
        lookback *= 4
    return materialized(top_k(load_rows(F.lit(True)), order_by, k))


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[str], k: int | None = None
) -> DataFrame:
    """Return all rows, or the first `k`, numbered from 1 in `row_rank` by the given order.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes go to a single task.
    """
    if k is not None:
        return top_k(rows, order_by, k).withColumn(
            "row_rank", F.col("row_rank").cast("bigint")
        )
    sorted_rows = rows.sparkSession.sql(
        f"SELECT * FROM {{rows}} ORDER BY {', '.join(order_by)}", rows=rows
    )
    position_cols = {
        "_range": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    indexed_rows = materialized(sorted_rows.withColumns(position_cols))
    partition_stats = indexed_rows.groupBy("_range").agg(
        F.count("*").alias("_size"), F.max("_id").alias("_last_id")
    )
    offsets = partition_stats.selectExpr(
        "_range", "sum(_size) OVER (ORDER BY _range) - _last_id AS _shift"
    )
    return lookup_join(indexed_rows, offsets, ["_range"]).select(
        *rows.columns, F.expr("_id + _shift AS row_rank")
    )


def get_earliest_per_key(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by `columns` ascending."""
    return top_k_per_group(rows, keys, columns, 1).drop("row_rank")


def latest_per(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by `columns` descending."""
    return top_k_per_group(rows, keys, [f"{name} DESC" for name in columns], 1).drop(
        "row_rank"
    )


def sieved_latest_per(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate like `latest_per` without shuffling rows with unique keys. Suits wide rows that are cheap to rescan.

    Keys are counted first, and duplicate keys are added to a fixed-size Bloom filter. Only rows that match the filter
    are ranked. A false positive is ranked only against itself, so a saturated filter does not change the result.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 18), {SIEVE_WORDS})")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    duplicate_keys = (
        rows.groupBy(*keys).agg(F.count("*").alias("_n_rows")).where("_n_rows > 1")
    )
    bloom_filter = F.broadcast(
        duplicate_keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    matches_filter = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    deduplicated = latest_per(
        rows.join(bloom_filter, matches_filter, "left_semi"), keys, columns
    )
    return deduplicated.unionByName(
        rows.join(bloom_filter, matches_filter, "left_anti")
    )


def get_top_ranked_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the top-ranked rows per key in the given order, including ties."""
    return (
        rows.selectExpr(
            "*", f"rank() OVER {_build_window_sql(keys, [order_by])} AS _rank"
        )
        .where("_rank = 1")
        .drop("_rank")
    )


def _build_window_sql(keys: Sequence[str], order_by: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"({partition_clause}ORDER BY {', '.join(order_by)})"
