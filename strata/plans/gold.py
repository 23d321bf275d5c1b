"""Gold layer: two dimension tables, the sales fact table and three monthly aggregates.

The time axis is the snapshot date. A cart that appears in several snapshots of a month counts as one cart,
but contributes units and revenue each time; `strata.plans.sales.aggregate_month_end_sales` counts it once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import money
from strata.functions.dates import month_of
from strata.operators.counting import (
    distinct_counts,
    distinct_counts_cube,
    rebalance_by_keys,
)
from strata.operators.joins import lookup_join
from strata.operators.ranking import latest_per
from strata.sources.warehouse import is_large_load

USER_ATTRIBUTES = (
    "full_name",
    "email",
    "email_is_valid",
    "city",
    "zipcode",
    "us_region",
    "latitude",
    "longitude",
    "phone",
)
FACT_COLUMNS = (
    "cart_id",
    "product_id",
    "snapshot_date",
    "snapshot_month",
    "cart_date",
    "cart_month_native",
    "user_id",
    "us_region",
    "city",
    "product_title",
    "category",
    "quantity",
    "unit_price",
    "line_revenue",
)
_PRODUCT_ATTRIBUTES = (
    "title",
    "category",
    "price",
    "price_band",
    "rating_rate",
    "rating_count",
    "image_url",
)
# Maps denormalized product attributes to their column names in the fact table.
_PRODUCT_TO_FACT_COLUMNS = {
    "title": "product_title",
    "category": "category",
    "price": "unit_price",
}


def partition_by_product(products: DataFrame) -> DataFrame:
    """Select the Silver product columns that Gold needs, repartitioned by product and sorted by product and date."""
    projected = products.select("product_id", "snapshot_date", *_PRODUCT_ATTRIBUTES)
    return projected.repartition("product_id").sortWithinPartitions(
        "product_id", "snapshot_date"
    )


def dim_products(products: DataFrame) -> DataFrame:
    """Return each product's latest attributes, first and last seen dates, and mean price and rating over all snapshots."""
    return products.groupBy("product_id").agg(
        *[
            F.expr(f"max_by({name}, snapshot_date) AS {name}")
            for name in _PRODUCT_ATTRIBUTES
        ],
        F.min("snapshot_date").alias("first_seen_date"),
        F.max("snapshot_date").alias("last_seen_date"),
        money.mean("price").alias("avg_price_6m"),
        money.mean("rating_rate").alias("avg_rating_6m"),
    )


def dim_users(users: DataFrame) -> DataFrame:
    """Return the latest record for each user. Nulls are not forward-filled from older snapshots."""
    return latest_per(users, ["user_id"], ["snapshot_date"]).selectExpr(
        "user_id", *USER_ATTRIBUTES
    )


def price_list(products: DataFrame) -> DataFrame:
    """Build one row per product with its current title, category and price, each with a map of differing values by date.

    This lets cart lines use one join and one shuffle instead of separate joins to the snapshot and the
    current state. The lookup is also much smaller than the snapshots, since values rarely change.
    Silver has one row per product and day, so each map has at most one entry per day.
    """
    agg_exprs, select_exprs = [], []
    for name in _PRODUCT_TO_FACT_COLUMNS:
        agg_exprs.append(f"max_by({name}, snapshot_date) AS current_{name}")
        agg_exprs.append(
            f"map_from_entries(collect_list(struct(snapshot_date, {name}))) AS past_{name}"
        )
        differs_from_current = (
            f"value IS NOT NULL AND value IS DISTINCT FROM current_{name}"
        )
        select_exprs += [
            f"current_{name}",
            f"map_filter(past_{name}, (day, value) -> {differs_from_current}) AS past_{name}",
        ]
    return (
        products.groupBy("product_id")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr("product_id", *select_exprs)
    )


def priced_lines(items: DataFrame, prices: DataFrame) -> DataFrame:
    """Enrich cart lines with month columns, product attributes from `price_list`, and revenue.

    Title, category and price come from the line's snapshot, each falling back to the product's current
    value if missing. Product and category reports can use this instead of the full fact table.
    """
    product_exprs = [
        f"{_build_snapshot_lookup_sql(name)} AS {alias}"
        for name, alias in _PRODUCT_TO_FACT_COLUMNS.items()
    ]
    return (
        lookup_join(items, prices, ["product_id"])
        .selectExpr(*items.columns, *product_exprs)
        .withColumns(
            {
                "snapshot_month": month_of("snapshot_date"),
                "cart_month_native": month_of("cart_date"),
                "line_revenue": money.line_amount("quantity", "unit_price"),
            }
        )
    )


def build_fact_cart_items(
    items: DataFrame, prices: DataFrame, user_dimension: DataFrame
) -> DataFrame:
    """Build the fact table from `priced_lines` and the customer's current region and city (null for unknown users).

    Users are joined first so that the wider product columns go through one fewer shuffle.
    """
    items_with_location = lookup_join(
        items, user_dimension.selectExpr("user_id", "us_region", "city"), ["user_id"]
    )
    return priced_lines(items_with_location, prices).selectExpr(*FACT_COLUMNS)


def find_stale_product_months(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the `snapshot_month` of fact rows whose title, category or price no longer matches `price_list`."""
    fact_products = fact.select(
        "snapshot_month",
        "snapshot_date",
        "product_id",
        *_PRODUCT_TO_FACT_COLUMNS.values(),
    ).distinct()
    is_stale = " OR ".join(
        f"{_build_snapshot_lookup_sql(name)} IS DISTINCT FROM {alias}"
        for name, alias in _PRODUCT_TO_FACT_COLUMNS.items()
    )
    return (
        lookup_join(fact_products, prices.hint("merge"), ["product_id"])
        .where(is_stale)
        .select("snapshot_month")
    )


def find_stale_location_months(fact: DataFrame, user_dimension: DataFrame) -> DataFrame:
    """Return the `snapshot_month` of fact rows whose region or city no longer matches the user dimension."""
    fact_locations = fact.select(
        "snapshot_month", "user_id", "us_region", "city"
    ).distinct()
    current_locations = user_dimension.selectExpr(
        "user_id", "us_region AS region_now", "city AS city_now"
    )
    is_stale = "us_region IS DISTINCT FROM region_now OR city IS DISTINCT FROM city_now"
    return (
        lookup_join(fact_locations, current_locations.hint("merge"), ["user_id"])
        .where(is_stale)
        .select("snapshot_month")
    )


def aggregate_sales(
    lines: DataFrame,
    keys: Sequence[str],
    subtotals: bool = False,
    stored: bool = False,
    **extra_sums: Column,
) -> DataFrame:
    """Aggregate fact rows by `keys` into distinct cart and customer counts, units, revenue and any `extra_sums`.

    With `subtotals`, compute a cube over the keys, with each grouping set identified by `rollup_level`.

    Large inputs are rebalanced by key first; otherwise each join task would hold the IDs of every group alongside
    its sorted rows. Rows read from a `stored` fact table already arrive in bounded monthly partitions.
    """
    if not stored and is_large_load(lines):
        lines = rebalance_by_keys(lines, keys)
    id_columns = {"n_carts": "cart_id", "n_customers": "user_id"}
    revenue_parts = money.split_by_magnitude("line_revenue")
    count_fn = distinct_counts_cube if subtotals else distinct_counts
    totals = count_fn(
        lines,
        keys,
        id_columns,
        {"units_sold": F.col("quantity"), **revenue_parts, **extra_sums},
    )
    return totals.select(
        *totals.drop(*revenue_parts, *extra_sums).columns,
        money.combine_partial_sums().alias("revenue"),
        *extra_sums,
    )


def sales_by_category_month(lines: DataFrame, stored: bool = False) -> DataFrame:
    """Aggregate sales by category and month. Null and empty categories form separate groups."""
    is_priced = F.expr("int(line_revenue IS NOT NULL)")
    sales = aggregate_sales(
        lines, ["category", "snapshot_month"], stored=stored, n_priced=is_priced
    )
    averages = {
        "avg_line_revenue": money.divide_by_count("revenue", "n_priced"),
        "revenue_per_cart": money.divide_by_count("revenue", "n_carts"),
    }
    return sales.withColumns(averages).drop("n_priced")


def sales_by_region_month(fact: DataFrame, stored: bool = False) -> DataFrame:
    """Aggregate sales by region and month. Unknown users (null) and invalid zipcodes ('Unknown') form separate groups."""
    return aggregate_sales(fact, ["us_region", "snapshot_month"], stored=stored)


def build_product_price_history(products: DataFrame) -> DataFrame:
    """Aggregate each product's price and rating by month, with the price change from its previous available month."""
    monthly = products.groupBy(
        "product_id", month_of("snapshot_date").alias("snapshot_month")
    ).agg(
        money.mean("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        money.mean("rating_rate").alias("avg_rating"),
        F.max("rating_count").alias("rating_count"),
    )
    previous_price = F.lag("avg_price").over(
        Window.partitionBy("product_id").orderBy("snapshot_month")
    )
    with_previous = monthly.withColumn("prev_avg_price", previous_price)
    return with_previous.withColumn(
        "price_change_pct", money.percent_change("avg_price", "prev_avg_price")
    )


def _build_snapshot_lookup_sql(name: str) -> str:
    return f"coalesce(past_{name}[snapshot_date], current_{name})"
