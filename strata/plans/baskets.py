"""Market basket analysis. A basket is the set of products in a cart's latest snapshot."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators import graph, itemsets
from strata.operators.joins import lookup_join
from strata.operators.ranking import get_top_ranked_per_key
from strata.scratch import materialize_with_metrics


def find_product_pairs(items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least `min_baskets` baskets, with confidence (a -> b) and lift."""
    basket_items, n_baskets = _materialize_basket_items(items)
    item_counts = itemsets.count_frequent_items(basket_items, min_baskets)
    pairs = itemsets.count_frequent_pairs(basket_items, min_baskets).toDF(
        "product_a", "product_b", "n_both"
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, item_counts.toDF(f"product_{side}", f"n_{side}"), [f"product_{side}"]
        )
    return pairs.withColumns(
        {
            "confidence": F.col("n_both") / F.col("n_a"),
            "lift": F.col("n_both")
            * float(n_baskets)
            / (F.col("n_a").cast("double") * F.col("n_b")),
        }
    )


def frequent_sets(
    items: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find all itemsets of two or more products that meet both the `min_baskets` and `min_support` thresholds."""
    basket_items, n_baskets = _materialize_basket_items(items)
    return itemsets.find_frequent_itemsets(
        basket_items, max(min_baskets, math.ceil(min_support * n_baskets))
    ).select(
        F.array_join(F.col("itemset").cast("array<string>"), ",").alias("product_ids"),
        F.size("itemset").alias("set_size"),
        "n_baskets",
        F.try_divide("n_baskets", F.lit(n_baskets)).alias("support"),
    )


def compute_copurchase_pagerank(items: DataFrame) -> DataFrame:
    """Compute each product's degree and PageRank in the co-purchase graph."""
    memberships = _materialize_basket_items(items)[0].toDF("group", "node")
    ranked = graph.count_neighbours(memberships).join(
        graph.page_rank(memberships), "node"
    )
    return ranked.withColumnRenamed("node", "product_id")


def _materialize_basket_items(items: DataFrame) -> tuple[DataFrame, int]:
    """Return the (`basket`, `item`) rows, materialized for repeated reads, and the basket count."""
    is_first = F.col("product_id") == F.min("product_id").over(
        Window.partitionBy("cart_id")
    )
    latest_items = get_top_ranked_per_key(
        items, ["cart_id"], "snapshot_date DESC"
    ).withColumn("is_first", is_first)
    basket_items = latest_items.selectExpr(
        "cart_id AS basket", "product_id AS item", "is_first"
    )
    basket_items, metrics = materialize_with_metrics(
        basket_items, n_baskets=F.count_if("is_first")
    )
    return basket_items.drop("is_first"), metrics["n_baskets"]
