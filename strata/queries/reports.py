"""Standard reports for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import reports
from strata.queries.common import Source, get_layers
from strata.session import entry_point


@entry_point
def layer_previews(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the first rows of three Silver and two Gold tables."""
    return reports.build_previews(get_layers(spark, source))


@entry_point
def gold_product_listing(
    spark: SparkSession, source: Source, k: int | None = None
) -> DataFrame:
    """List products by category, with their price, historical averages and first and last seen dates."""
    return reports.list_products(get_layers(spark, source, "products").dim_products, k)


@entry_point
def gold_fact_listing(
    spark: SparkSession, source: Source, k: int | None = None
) -> DataFrame:
    """List the sales lines, latest month first, with customer, product, price and revenue."""
    return reports.list_fact_lines(get_layers(spark, source).fact, k)


@entry_point
def customer_directory(spark: SparkSession, source: Source) -> DataFrame:
    """List all customers by region, with their city and an email validity flag."""
    return reports.customer_directory(get_layers(spark, source, "users").dim_users)


@entry_point
def category_sales_listing(spark: SparkSession, source: Source) -> DataFrame:
    """List cart counts, units and revenue, ordered by month and category."""
    return reports.category_sales_listing(
        get_layers(spark, source, "products", "carts").category_sales
    )


@entry_point
def cross_domain_lines(spark: SparkSession, source: Source) -> DataFrame:
    """List the top 40 cart lines by recency and size, with product and customer details."""
    layers = get_layers(spark, source)
    return reports.get_top_recent_lines(
        layers.cart_items, layers.products, layers.users, layers.snapshots
    )


@entry_point
def top_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the ten customers with the highest revenue."""
    layers = get_layers(spark, source)
    return reports.get_top_customers(layers.cart_items, layers.products, layers.users)


@entry_point
def revenue_by_category_region(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue and units by product category and customer region."""
    return reports.compute_revenue_by_category_region(get_layers(spark, source).fact)


@entry_point
def category_price_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise current prices and historical average ratings per category."""
    return reports.compute_category_price_stats(
        get_layers(spark, source, "products").dim_products
    )


@entry_point
def monthly_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up category sales to monthly revenue, units and average basket value."""
    return reports.monthly_revenue_trend(
        get_layers(spark, source, "products", "carts").category_sales
    )


@entry_point
def category_revenue_delta(spark: SparkSession, source: Source) -> DataFrame:
    """Report each category's monthly revenue and month-over-month change."""
    return reports.compute_category_revenue_delta(
        get_layers(spark, source, "products", "carts").category_sales
    )


@entry_point
def region_revenue_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Rank regions by revenue within each month."""
    return reports.rank_regions_by_revenue(get_layers(spark, source).region_sales)


@entry_point
def top_price_movers(spark: SparkSession, source: Source) -> DataFrame:
    """Find the 15 products with the largest change in average monthly price."""
    return reports.top_price_movers(get_layers(spark, source, "products").price_history)
