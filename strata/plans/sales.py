"""Sales analyses over fact lines: subtotals, rankings, price-volume analysis and sketch-based estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import money
from strata.functions.dates import month_of
from strata.operators.joins import lookup_join
from strata.operators.periods import with_previous_period
from strata.operators.ranking import top_k_per_group
from strata.plans.gold import aggregate_sales
from strata.scratch import materialized

_MONTH_AND_CATEGORY = ["snapshot_month", "category"]
_CUBE_DIMENSIONS = [*_MONTH_AND_CATEGORY, "us_region"]
_CUBE_MEASURES = ["n_lines", "n_carts", "n_customers", "units_sold", "revenue"]
# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14
# Maximum rank error of an approximate quantile, as a fraction of the group size.
_QUANTILE_ERROR = 1e-4


def aggregate_month_end_sales(
    month_end_lines: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `Layers.month_end_lines` by `group_cols` and month. Each cart counts once per month."""
    return aggregate_sales(month_end_lines, [*group_cols, "snapshot_month"]).withColumn(
        "revenue_per_cart", money.divide_by_count("revenue", "n_carts")
    )


def aggregate_by_month_category_region(fact: DataFrame) -> DataFrame:
    """Aggregate lines, carts, customers, units and revenue at the finest grain of the `cube`."""
    return aggregate_sales(fact, _CUBE_DIMENSIONS, n_lines=F.lit(1)).select(
        *_CUBE_DIMENSIONS, *_CUBE_MEASURES
    )


def cube(fact: DataFrame) -> DataFrame:
    """Aggregate sales with exact distinct counts for every grouping set of month, category and region.

    `rollup_level` is a bitmask of the rolled-up dimensions (month = 4, category = 2, region = 1). It
    distinguishes a subtotal from a group whose dimension value is null.
    """
    return aggregate_sales(
        fact, _CUBE_DIMENSIONS, subtotals=True, n_lines=F.lit(1)
    ).select("rollup_level", *_CUBE_DIMENSIONS, *_CUBE_MEASURES)


def top_products_per_category(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` products by revenue per month and category, with their revenue share."""
    sales = materialized(_aggregate_product_sales(lines))
    total_revenue = money.total_of_cents(F.col("cents"), F.col("revenue"))
    totals = sales.groupBy(*_MONTH_AND_CATEGORY).agg(total_revenue.alias("all_revenue"))
    top_products = top_k_per_group(
        sales, _MONTH_AND_CATEGORY, ["revenue DESC", "cents DESC", "product_id"], k
    )
    return lookup_join(top_products, totals, _MONTH_AND_CATEGORY).select(
        *_MONTH_AND_CATEGORY,
        "row_rank",
        "product_id",
        F.col("units").alias("units_sold"),
        "revenue",
        F.try_divide("revenue", "all_revenue").alias("revenue_share"),
    )


def compute_price_volume_bridge(lines: DataFrame) -> DataFrame:
    """Split each category's month-over-month revenue change into volume, price, new-product and lost-product effects.

    The volume effect is the change in units at the previous month's average price. The price effect is the
    residual, so the effects reconcile to the cent.
    """
    sales = materialized(_aggregate_product_sales(lines))
    measures = ["units", "cents", "revenue"]
    month_over_month = with_previous_period(
        sales, "snapshot_month", ["category", "product_id"], measures
    )
    volume_cents = money.divide_rounded(
        "try_multiply(cast(new.units - old.units AS decimal(19,0)), old.cents)",
        "old.units",
    )
    exact_effects = _compute_bridge_effects("cents", F.col("volume_cents"))
    approx_effects = _compute_bridge_effects(
        "revenue", F.expr("try_divide(new.units - old.units, old.units) * old.revenue")
    )
    return (
        month_over_month.where(~F.col("is_first"))
        .withColumn("volume_cents", volume_cents)
        .groupBy(*_MONTH_AND_CATEGORY)
        .agg(
            *[
                money.total_of_cents(exact_effects[name], approx_effects[name]).alias(
                    name
                )
                for name in exact_effects
            ]
        )
    )


def build_buyer_sketches(lines: DataFrame) -> DataFrame:
    """Build line counts and mergeable HyperLogLog sketches of carts and customers per month and category."""
    return lines.groupBy(*_MONTH_AND_CATEGORY).agg(
        F.count("*").alias("n_lines"),
        F.hll_sketch_agg("cart_id", _SKETCH_BITS).alias("carts"),
        F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("customers"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct carts and customers using only the output of `build_buyer_sketches`.

    `rollup_level` is 0 for month and category, 1 for month, 2 for category and 3 for the grand total.
    """
    return (
        sketches.cube(*_MONTH_AND_CATEGORY)
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            F.sum("n_lines").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("carts")).alias("approx_carts"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
        .select(
            "rollup_level",
            *_MONTH_AND_CATEGORY,
            "n_lines",
            "approx_carts",
            "approx_customers",
        )
    )


def estimate_cart_value_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of cart value per month and region."""
    group_cols = ["snapshot_month", "us_region"]
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    cart_values = fact.groupBy(*group_cols, "cart_id", "snapshot_date").agg(
        money.total("line_revenue").alias("value")
    )
    return (
        cart_values.where(F.col("value").isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx(
                "value", list(quantiles.values()), round(1 / _QUANTILE_ERROR)
            ).alias("found"),
        )
        .select(
            *group_cols,
            "n_values",
            *[F.col("found")[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def estimate_best_sellers(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find products with roughly `min_share` or more of each month's lines, using a frequent-items sketch.

    The sketch error is below 4% of `min_share`, so a threshold of 75% of `min_share` includes every
    product that reaches `min_share` and excludes any below half of it.
    """
    top_items = F.call_function(
        "approx_top_k",
        F.col("product_id"),
        F.lit(round(2 / min_share)),
        F.lit(round(100 / min_share)),
    )
    return (
        items.groupBy(month_of("snapshot_date").alias("snapshot_month"))
        .agg(F.count("*").alias("month_lines"), top_items.alias("leaders"))
        .select(
            "snapshot_month",
            F.inline("leaders").alias("product_id", "approx_lines"),
            "month_lines",
        )
        .where(F.col("approx_lines") >= F.col("month_lines") * (0.75 * min_share))
    )


def _aggregate_product_sales(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("unit_price").isNotNull())
        .groupBy(*_MONTH_AND_CATEGORY, "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            money.total_cents("line_revenue").alias("cents"),
            money.total("line_revenue").alias("revenue"),
        )
    )


def _compute_bridge_effects(measure: str, volume_effect: Column) -> dict[str, Column]:
    """Return a product's contribution to each bridge column, using `measure` from its `old` and `new` structs."""
    old, new = (
        F.expr(f"if({period} IS NULL, 0, {period}.{measure})")
        for period in ("old", "new")
    )
    return {
        "volume_effect": volume_effect,
        "price_effect": new - old - volume_effect,
        "new_effect": F.when(F.col("old").isNull(), new),
        "lost_effect": F.when(F.col("new").isNull(), -old),
        "revenue_change": new - old,
    }
