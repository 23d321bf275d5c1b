"""Sales and assortment analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import products, sales
from strata.queries.common import Source, get_layers, write_and_read_back
from strata.session import entry_point
from strata.sources.tables import BUYER_SKETCHES


@entry_point
def sales_latest_in_month(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly sales by category, counting each cart once per month."""
    return sales.aggregate_month_end_sales(
        get_layers(spark, source, "products", "carts").month_end_lines, ["category"]
    )


@entry_point
def monthly_basket_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Report the average basket value per month, counting each cart once across categories and snapshots."""
    return sales.aggregate_month_end_sales(
        get_layers(spark, source, "products", "carts").month_end_lines
    )


@entry_point
def sales_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a sales cube over month, category and region, with exact distinct counts."""
    return sales.cube(get_layers(spark, source).fact)


@entry_point
def top_products_per_category(spark: SparkSession, source: Source) -> DataFrame:
    """List the top five products by revenue for each category and month."""
    return sales.top_products_per_category(
        get_layers(spark, source, "products", "carts").priced_lines
    )


@entry_point
def revenue_price_volume_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each category's monthly revenue change into volume, price, new-product and lost-product effects."""
    return sales.compute_price_volume_bridge(
        get_layers(spark, source, "products", "carts").priced_lines
    )


@entry_point
def approx_distinct_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct carts and customers at four aggregation levels by storing sketches per category and month."""
    lines = get_layers(spark, source, "products", "carts").priced_lines
    return sales.estimate_distinct_buyers(
        write_and_read_back(BUYER_SKETCHES, sales.build_buyer_sketches(lines), source)
    )


@entry_point
def approx_cart_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of cart value per month and region."""
    return sales.estimate_cart_value_quantiles(get_layers(spark, source).fact)


@entry_point
def approx_best_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Find the products that account for approximately 1% or more of a month's cart lines."""
    return sales.estimate_best_sellers(get_layers(spark, source, "carts").cart_items)


@entry_point
def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify products by cumulative revenue share: A (first 80%), B (next 15%) or C (remainder)."""
    return products.assign_abc_classes(
        get_layers(spark, source, "products", "carts").priced_lines
    )


@entry_point
def price_promotions(spark: SparkSession, source: Source) -> DataFrame:
    """Detect single-snapshot price promotions and report the product's cart units before, during and after each."""
    layers = get_layers(spark, source, "products", "carts")
    return products.detect_promotions(layers.cart_items, layers.products)
