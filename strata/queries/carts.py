"""Entry points for cart and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import baskets, carts
from strata.queries.common import Source, get_layers
from strata.session import entry_point


@entry_point
def cart_size_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly distribution of carts by product count, including empty carts."""
    return carts.compute_size_distribution(
        get_layers(spark, source, "carts").cart_versions
    )


@entry_point
def cart_edits(spark: SparkSession, source: Source) -> DataFrame:
    """List the items added, removed or changed in each cart since its previous snapshot."""
    return carts.detect_cart_changes(get_layers(spark, source, "carts").cart_versions)


@entry_point
def basket_product_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find product pairs that are bought together, with support, confidence and lift."""
    return baskets.find_product_pairs(get_layers(spark, source, "carts").cart_items)


@entry_point
def frequent_product_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Find all frequent itemsets of any size across carts."""
    return baskets.frequent_sets(get_layers(spark, source, "carts").cart_items)


@entry_point
def product_copurchase_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products by PageRank in the co-purchase graph."""
    return baskets.compute_copurchase_pagerank(
        get_layers(spark, source, "carts").cart_items
    )
