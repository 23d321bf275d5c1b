"""Entry points for Gold table builds, views and ad hoc SQL."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs import gold, views
from strata.plans.gold import build_fact_cart_items
from strata.plans.layers import Layers
from strata.queries.common import (
    MARCH_START,
    get_layers,
    build_silver_warehouse,
    write_and_read_back,
)
from strata.session import entry_point
from strata.sources import tables
from strata.sources.dataset import read_raw
from strata.sources.warehouse import Warehouse

# Pre-aggregate entries and lines by product so that only the counts are shuffled for the category join.
CATEGORY_SCORECARD_SQL = """
    WITH delivered AS (
        SELECT category, sum(n_entries) AS n_entries_delivered
        FROM (
            SELECT entry.productid AS product_id, count(*) AS n_entries
            FROM (SELECT explode(products) AS entry FROM {bronze.carts_raw})
            GROUP BY entry.productid
        )
        LEFT JOIN {gold.dim_products} USING (product_id)
        GROUP BY category
    ), kept AS (
        SELECT category, sum(n_lines) AS n_lines_kept
        FROM (SELECT product_id, count(*) AS n_lines FROM {silver.cart_items} GROUP BY product_id)
        LEFT JOIN {gold.dim_products} USING (product_id)
        GROUP BY category
    ), sold AS (
        SELECT category, sum(units_sold) AS units_sold, max(revenue) AS best_month_revenue
        FROM {gold.sales_trend}
        GROUP BY category
    )
    SELECT delivered.category, n_entries_delivered, n_lines_kept, units_sold, best_month_revenue
    FROM delivered
    LEFT JOIN kept ON kept.category <=> delivered.category
    LEFT JOIN sold ON sold.category <=> delivered.category
"""


@entry_point
def gold_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: current state, first and last seen dates, average price and rating."""
    return write_and_read_back(
        tables.DIM_PRODUCTS, get_layers(spark, data_dir, "products").dim_products
    )


@entry_point
def gold_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: each user's latest known state."""
    return write_and_read_back(
        tables.DIM_USERS, get_layers(spark, data_dir, "users").dim_users
    )


@entry_point
def gold_fact_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: cart lines enriched with product attributes, customer location and revenue."""
    return write_and_read_back(tables.FACT, get_layers(spark, data_dir).fact)


@entry_point
def gold_sales_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly carts, customers, units and revenue by product category."""
    return write_and_read_back(
        tables.CATEGORY_SALES,
        get_layers(spark, data_dir, "products", "carts").category_sales,
    )


@entry_point
def gold_sales_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly carts, customers, units and revenue by customer region."""
    return write_and_read_back(
        tables.REGION_SALES, get_layers(spark, data_dir).region_sales
    )


@entry_point
def gold_product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's monthly price and rating history, with the change from its previous month."""
    return write_and_read_back(
        tables.PRICE_HISTORY, get_layers(spark, data_dir, "products").price_history
    )


@entry_point
def gold_build_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver, rebuild all Gold tables from it, and return control totals."""
    warehouse = build_silver_warehouse(spark, read_raw(spark, data_dir))
    gold.rebuild(warehouse)
    return gold.compute_control_totals(warehouse)


@entry_point
def gold_month_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = MARCH_START
) -> DataFrame:
    """Write category sales for carts loaded before `cutoff`, then refresh only the months affected by later loads."""
    warehouse = Warehouse.scratch(spark)
    layers = get_layers(spark, data_dir, "products", "carts")
    carts = layers.raw["carts"]
    is_before_cutoff = F.col("loaded_at") < cutoff
    warehouse.replace(
        tables.CATEGORY_SALES,
        Layers({**layers.raw, "carts": carts.where(is_before_cutoff)}).category_sales,
    )
    affected_months = gold.get_snapshot_months(carts.where(~is_before_cutoff))
    gold.refresh_category_months(
        warehouse, affected_months, layers.cart_items, layers.price_list
    )
    return warehouse.read(tables.CATEGORY_SALES).withColumn(
        "is_refreshed", F.col("snapshot_month").isin(affected_months)
    )


@entry_point
def view_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the customer 360 view: name, region, carts and revenue for each customer with purchases."""
    warehouse = Warehouse.scratch(spark)
    layers = get_layers(spark, data_dir)
    warehouse.replace(tables.DIM_USERS, layers.dim_users)
    dim_users = warehouse.read(tables.DIM_USERS)
    warehouse.replace(
        tables.FACT,
        build_fact_cart_items(layers.cart_items, layers.price_list, dim_users),
    )
    return views.read_view(warehouse, views.CUSTOMER_360)


@entry_point
def view_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the dashboard view of monthly category sales."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        tables.CATEGORY_SALES,
        get_layers(spark, data_dir, "products", "carts").category_sales,
    )
    return views.read_view(warehouse, views.SALES_TREND)


@entry_point
def adhoc_sql_over_layers(
    spark: SparkSession, data_dir: str, query: str = CATEGORY_SCORECARD_SQL
) -> DataFrame:
    """Write all three layers and run SQL over them. The default query traces each category from ingestion to revenue."""
    warehouse = build_silver_warehouse(
        spark, read_raw(spark, data_dir), with_bronze=True
    )
    gold.rebuild(warehouse)
    return views.run_sql(warehouse, query)
