"""Exact frequent itemset mining over unique (`basket`, `item`) rows.

Items in fewer than `min_count` baskets cannot appear in a result, so they are pruned before candidate
generation. Identical baskets are then deduplicated and weighted. An item may appear in any number of
baskets, but each basket must fit in one row, as a basket read from a single record does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join, union_all
from strata.operators.ranking import top_k_per_group
from strata.scratch import (
    materialized,
    materialize_with_count,
    materialize_with_metrics,
)

# A single row never yields more than TILE_WIDTH**2 candidate pairs, regardless of basket size.
TILE_WIDTH = 64
# Baskets with more items than this are probed for known candidate pairs instead of generating their own.
BULK_WIDTH = 512


def count_frequent_items(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return each `item` in at least `min_count` baskets, with its support count `n_baskets`."""
    return (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("n_baskets"))
        .where(F.col("n_baskets") >= min_count)
    )


def count_frequent_pairs(
    basket_items: DataFrame, min_count: int, bulk_threshold: int = BULK_WIDTH
) -> DataFrame:
    """Return the item pairs `a` < `b` that co-occur in at least `min_count` baskets, with `n_baskets`.

    A bulk basket would generate a number of candidate pairs quadratic in its size, so a prefix filter is applied
    (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning", 2006):
    each item is excluded from its `min_count - 1` largest bulk baskets. A pair that occurs in `min_count` baskets
    is still generated by the smallest of them, and is then looked up in the baskets it was excluded from.
    """
    baskets, metrics = materialize_with_metrics(
        _build_frequent_item_baskets(basket_items, min_count),
        widest=F.max(F.size("items")),
    )
    if (metrics["widest"] or 0) <= bulk_threshold:
        return _count_candidate_pairs(baskets).where(F.col("n_baskets") >= min_count)

    is_bulk = F.size("items") > bulk_threshold
    bulk_items = baskets.where(is_bulk).selectExpr(
        "basket", "size(items) AS width", "explode(items) AS item"
    )
    excluded_items = materialized(
        top_k_per_group(bulk_items, ["item"], ["width DESC", "basket"], min_count - 1)
    )
    pruned_baskets = _build_baskets(
        bulk_items.join(excluded_items, ["basket", "item"], "left_anti")
    )
    candidates = materialized(
        _count_candidate_pairs(baskets.where(~is_bulk).unionByName(pruned_baskets))
    )
    return (
        candidates.unionByName(
            _count_missed_baskets(candidates, excluded_items, bulk_items).selectExpr(
                "a", "b", "1L AS n_baskets"
            )
        )
        .groupBy("a", "b")
        .agg(F.sum("n_baskets").alias("n_baskets"))
        .where(F.col("n_baskets") >= min_count)
    )


def find_frequent_itemsets(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return every sorted `itemset` of two or more items in at least `min_count` baskets, with `n_baskets`.

    Itemsets grow by one item per iteration. Each row pairs a frequent itemset with the suffix (`rest`) of a basket
    containing it: the later items that could still extend it. MLlib's FP-growth is not used because it recurses
    once per basket item, so a single bulk order can overflow an executor's stack.
    """
    baskets = (
        _build_frequent_item_baskets(basket_items, min_count)
        .groupBy("items")
        .agg(F.count("*").alias("weight"))
    )
    projected_baskets = materialized(
        baskets.selectExpr("slice(items, 1, 0) AS itemset", "items AS rest", "weight")
    )
    itemsets_by_size = []
    while True:
        extended = _extend_itemsets(projected_baskets)
        extensions, n_extensions = materialize_with_count(
            extended.selectExpr("itemset", "explode(rest) AS item", "weight")
            .groupBy("itemset", "item")
            .agg(F.sum("weight").alias("n_baskets"))
            .where(F.col("n_baskets") >= min_count)
        )
        itemsets_by_size.append(
            extensions.selectExpr("array_append(itemset, item) AS itemset", "n_baskets")
        )
        # Apriori property: a larger frequent itemset needs all its len(itemsets_by_size) + 2 subsets at this level.
        if n_extensions < len(itemsets_by_size) + 2:
            return union_all(itemsets_by_size)
        extendable_itemsets = (
            extensions.groupBy("itemset")
            .agg(F.collect_list("item").alias("viable"))
            .where("size(viable) > 1")
        )
        projected_baskets = materialized(
            lookup_join(extended, extendable_itemsets, ["itemset"], "inner")
            .withColumn("rest", F.sort_array(F.array_intersect("viable", "rest")))
            .where("size(rest) > 1")
            .groupBy("itemset", "rest")
            .agg(F.sum("weight").alias("weight"))
        )


def _build_frequent_item_baskets(basket_items: DataFrame, min_count: int) -> DataFrame:
    return _build_baskets(
        lookup_join(
            basket_items,
            count_frequent_items(basket_items, min_count),
            ["item"],
            "left_semi",
        )
    )


def _build_baskets(basket_items: DataFrame) -> DataFrame:
    """Collect the sorted `items` of each basket, keeping baskets with at least two."""
    return (
        basket_items.groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .where("size(items) > 1")
    )


def _count_candidate_pairs(baskets: DataFrame) -> DataFrame:
    """Count the baskets that contain each item pair.

    Large baskets are split into tiles, which a shuffle distributes across tasks. Each task explodes its
    tiles into pairs and partially aggregates them, so only partial counts are shuffled.
    """
    tiles = (
        baskets.selectExpr(
            "items", f"explode(sequence(1, size(items), {TILE_WIDTH})) AS low"
        )
        .selectExpr("*", f"explode(sequence(low, size(items), {TILE_WIDTH})) AS high")
        .selectExpr(
            f"slice(items, low, {TILE_WIDTH}) AS lower",
            f"slice(items, high, {TILE_WIDTH}) AS upper",
        )
        .groupBy("lower", "upper")
        .agg(F.count("*").alias("weight"))
    )
    return (
        tiles.selectExpr("explode(lower) AS a", "upper", "weight")
        .selectExpr("a", "explode(upper) AS b", "weight")
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("n_baskets"))
    )


def _count_missed_baskets(
    pairs: DataFrame, excluded_items: DataFrame, bulk_items: DataFrame
) -> DataFrame:
    """Return the bulk baskets that contain each pair but were not counted because one of its items was excluded."""
    # Each item is excluded from fewer than `min_count` baskets, which bounds the size of these lists.
    exclusions_by_item = excluded_items.groupBy("item").agg(F.collect_list("basket"))
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, exclusions_by_item.toDF(side, f"without_{side}"), [side], "inner"
        )
    missed_baskets = pairs.selectExpr(
        "a", "b", "explode(array_union(without_a, without_b)) AS basket"
    )
    for side in ("a", "b"):
        missed_baskets = lookup_join(
            missed_baskets,
            bulk_items.selectExpr("basket", f"item AS {side}"),
            ["basket", side],
            "left_semi",
        )
    return missed_baskets


def _extend_itemsets(projected_baskets: DataFrame) -> DataFrame:
    """Extend each itemset by each item of `rest` except the last, keeping the later items as the new `rest`."""
    exploded = projected_baskets.selectExpr(
        "*", "posexplode(slice(rest, 1, size(rest) - 1)) AS (at, item)"
    )
    return exploded.selectExpr(
        "array_append(itemset, item) AS itemset",
        "slice(rest, at + 2, size(rest)) AS rest",
        "weight",
    )
