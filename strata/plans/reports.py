"""Standard analyst reports over Silver and Gold."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import money
from strata.functions.dates import month_text
from strata.operators.joins import lookup_join, union_all
from strata.operators.ranking import (
    with_global_row_number,
    top_k,
    top_k_by_latest_period,
)
from strata.plans.layers import Layers
from strata.scratch import materialized
from strata.session import run_concurrently

_PREVIEW_KEYS = ("snapshot_date", "cart_id", "product_id", "user_id")
_PREVIEW_COLUMNS = (
    *_PREVIEW_KEYS,
    "full_name",
    "us_region",
    "category",
    "price",
    "quantity",
    "line_revenue",
)


def build_previews(layers: Layers) -> DataFrame:
    """Return the top rows of five Silver and Gold tables, each in its usual inspection order."""
    periods = {
        "snapshot_date": layers.snapshots,
        "snapshot_month": sorted(set(map(month_text, layers.snapshots))),
    }

    def build_preview(
        name: str, table: DataFrame, period_col: str | None, order_by: list[str], k: int
    ) -> DataFrame:
        selected = table.select(
            *[
                column
                for column in table.columns
                if column in (*_PREVIEW_COLUMNS, period_col)
            ]
        )
        if period_col:
            top_rows = top_k_by_latest_period(
                selected.where, period_col, periods[period_col], order_by, k
            )
        else:
            top_rows = materialized(top_k(selected, order_by, k))
        return top_rows.withColumn("listing", F.lit(name))

    line_keys = ["cart_id", "product_id"]
    tasks = [
        partial(
            build_preview,
            "silver_products",
            layers.products,
            "snapshot_date",
            ["product_id"],
            25,
        ),
        partial(
            build_preview,
            "silver_users",
            layers.users,
            "snapshot_date",
            ["user_id"],
            25,
        ),
        partial(
            build_preview,
            "silver_cart_items",
            layers.cart_items,
            "snapshot_date",
            line_keys,
            30,
        ),
        partial(
            build_preview,
            "gold_dim_products",
            layers.dim_products,
            None,
            ["category NULLS LAST", "product_id"],
            25,
        ),
        partial(
            build_preview,
            "gold_fact_cart_items",
            layers.fact,
            "snapshot_month",
            [*line_keys, "snapshot_date"],
            30,
        ),
    ]
    previews = union_all(run_concurrently(layers.fact.sparkSession, tasks))
    return previews.select("listing", "row_rank", *_PREVIEW_COLUMNS)


def preview_raw_table(raw: DataFrame, n_rows: int = 20) -> DataFrame:
    """Return up to `n_rows` arbitrary Bronze rows, nested columns intact. There is no sort, so the scan stops early."""
    return raw.limit(n_rows)


def list_products(product_dimension: DataFrame, k: int | None = 25) -> DataFrame:
    """List the first `k` products by category (all if None), with long-term averages and first and last seen dates."""
    metric_cols = ["price", "avg_price_6m", "avg_rating_6m"]
    date_cols = ["first_seen_date", "last_seen_date"]
    selected = product_dimension.select(
        "product_id", "title", "category", *metric_cols, *date_cols
    )
    return with_global_row_number(
        selected, ["category NULLS LAST", "product_id"], k
    ).select("row_rank", *selected.columns)


def list_fact_lines(fact: DataFrame, k: int | None = 30) -> DataFrame:
    """List the first `k` sales lines (all if None), latest month first."""
    line_keys = ["snapshot_date", "cart_id", "product_id"]
    detail_cols = ["product_title", "category", "quantity", "unit_price"]
    selected = fact.select(
        "snapshot_month",
        *line_keys,
        "user_id",
        "us_region",
        *detail_cols,
        "line_revenue",
    )
    order_by = ["snapshot_month DESC", "cart_id", "product_id", "snapshot_date"]
    return with_global_row_number(selected, order_by, k).select(
        "row_rank", *selected.columns
    )


def customer_directory(user_dimension: DataFrame) -> DataFrame:
    """List all customers with their location and email validity, sorted by region and id."""
    selected = user_dimension.select(
        "user_id", "full_name", "city", "us_region", "email_is_valid"
    )
    return selected.orderBy("us_region", "user_id")


def category_sales_listing(category_sales: DataFrame) -> DataFrame:
    """List cart counts, units sold and revenue, sorted by month and category."""
    selected = category_sales.select(
        "snapshot_month",
        "category",
        "n_carts",
        "units_sold",
        "revenue",
        "revenue_per_cart",
    )
    return selected.orderBy("snapshot_month", F.asc_nulls_last("category"))


def get_top_recent_lines(
    items: DataFrame,
    products: DataFrame,
    users: DataFrame,
    snapshots: Sequence[date],
    k: int = 40,
) -> DataFrame:
    """Return the highest-value lines of the latest snapshots, with point-in-time product and customer attributes."""

    def build_lines(is_recent: Column) -> DataFrame:
        lines = _join_snapshot_dimensions(
            items.where(is_recent), products.where(is_recent), users.where(is_recent)
        )
        return lines.withColumn("line_amount", money.line_amount("quantity", "price"))

    top_rows = top_k_by_latest_period(
        build_lines,
        "snapshot_date",
        snapshots,
        ["line_amount DESC", "cart_id", "product_id"],
        k,
    )
    id_cols = ["row_rank", "snapshot_date", "cart_id", "product_id"]
    return top_rows.select(
        *id_cols,
        "full_name",
        "us_region",
        "title",
        "category",
        "quantity",
        "price",
        "line_amount",
    )


def get_top_customers(
    items: DataFrame, products: DataFrame, users: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` customers by revenue, grouped by point-in-time name and region.

    Customers with the same name and region are merged, and a customer who changes region is split across rows.
    """
    customers = (
        _join_snapshot_dimensions(items, products, users)
        .groupBy("full_name", "us_region")
        .agg(
            F.count_distinct("cart_id").alias("n_carts"),
            F.sum("quantity").alias("units_bought"),
            money.total_of_products("quantity", "price").alias("revenue"),
        )
    )
    return top_k(customers, ["revenue DESC", "full_name", "us_region"], k).select(
        "row_rank", *customers.columns
    )


def compute_revenue_by_category_region(fact: DataFrame) -> DataFrame:
    """Sum revenue and units by category and region across all snapshots."""
    return fact.groupBy("category", "us_region").agg(
        money.total("line_revenue").alias("revenue"), F.sum("quantity").alias("units")
    )


def compute_category_price_stats(product_dimension: DataFrame) -> DataFrame:
    """Summarize current prices and long-term ratings per category, weighting each product equally."""
    return product_dimension.groupBy("category").agg(
        F.count("*").alias("n_products"),
        money.mean("price").alias("avg_price"),
        money.mean("avg_rating_6m").alias("avg_rating"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def monthly_revenue_trend(category_sales: DataFrame) -> DataFrame:
    """Roll up category sales by month. A cart is counted once per category it contains, including in `avg_basket`."""
    return (
        category_sales.groupBy("snapshot_month")
        .agg(
            money.total("revenue").alias("revenue"),
            F.sum("units_sold").alias("units_sold"),
            F.sum("n_carts").alias("cart_category_count"),
        )
        .withColumn(
            "avg_basket", money.divide_by_count("revenue", "cart_category_count")
        )
    )


def compute_category_revenue_delta(category_sales: DataFrame) -> DataFrame:
    """Return each category's monthly revenue and its change from the most recent prior month with sales."""
    prev_revenue = F.lag("revenue").over(
        Window.partitionBy("category").orderBy("snapshot_month")
    )
    with_previous = category_sales.select(
        "category", "snapshot_month", "revenue", prev_revenue.alias("prev_revenue")
    )
    return with_previous.withColumn(
        "delta", money.difference("revenue", "prev_revenue")
    )


def rank_regions_by_revenue(region_sales: DataFrame) -> DataFrame:
    """Rank regions by revenue within each month."""
    window = Window.partitionBy("snapshot_month").orderBy(
        F.desc("revenue"), F.asc_nulls_last("us_region")
    )
    rank = F.row_number().over(window).alias("month_rank")
    return region_sales.select(
        "snapshot_month", "us_region", rank, "revenue", "units_sold", "n_customers"
    )


def top_price_movers(price_history: DataFrame, k: int = 15) -> DataFrame:
    """Return the `k` products with the widest range of monthly average prices."""
    price_ranges = (
        price_history.groupBy("product_id")
        .agg(
            F.min("avg_price").alias("min_avg_price"),
            F.max("avg_price").alias("max_avg_price"),
            money.difference("max(avg_price)", "min(avg_price)").alias("amplitude"),
            F.max(F.abs("price_change_pct")).alias("max_abs_change_pct"),
        )
        .where(F.col("amplitude") > 0)
    )
    return top_k(price_ranges, ["amplitude DESC", "product_id"], k).select(
        "product_id", "row_rank", *price_ranges.columns[1:]
    )


def _join_snapshot_dimensions(
    items: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Inner join cart lines to the users and products of the same snapshot."""
    customers = users.select("user_id", "snapshot_date", "full_name", "us_region")
    catalog = products.select(
        "product_id", "snapshot_date", "title", "category", "price"
    )
    with_customer = lookup_join(items, customers, ["user_id", "snapshot_date"], "inner")
    return lookup_join(with_customer, catalog, ["product_id", "snapshot_date"], "inner")
