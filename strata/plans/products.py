"""Product analytics: ABC classification by revenue and the sales impact of short promotions."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import money
from strata.operators.joins import lookup_join
from strata.operators.running import add_preceding_aggregate
from strata.scratch import materialize_with_metrics

# Classes keyed by their upper bound on cumulative revenue percentage. Remaining products get the default class.
ABC_CLASSES = {80: "A", 95: "B"}
DEFAULT_ABC_CLASS = "C"


def assign_abc_classes(lines: DataFrame) -> DataFrame:
    """Return each priced product's revenue, the revenue share of higher-earning products, and the resulting ABC class.

    Products with equal revenue get the same class. The running total is computed in blocks, so no single task
    sorts the whole catalog. It is exact to the cent, unless a product's revenue overflows the decimal type.
    """
    totals = money.total_cents("line_revenue").alias("cents"), money.total(
        "line_revenue"
    ).alias("revenue")
    product_revenue, metrics = materialize_with_metrics(
        lines.groupBy("product_id").agg(*totals).where(F.col("revenue").isNotNull()),
        cents=F.zeroifnull(F.sum("cents")),
        revenue=F.sum("revenue"),
        n_too_large=F.count_if(F.col("cents").isNull()),
    )
    measure = "revenue" if metrics["n_too_large"] else "cents"
    product_revenue = product_revenue.withColumn(
        "level", money.amount_sort_key("revenue")
    )
    revenue_levels = product_revenue.groupBy("level").agg(
        F.sum(measure).alias("earned")
    )
    running_totals = add_preceding_aggregate(
        revenue_levels, "ahead", F.sum, F.col("earned"), F.bitwise_not("level")
    )
    preceding_total = F.zeroifnull("ahead")
    grand_total = F.lit(metrics[measure])
    classes = [
        F.when(preceding_total * 100 < grand_total * max_pct, name)
        for max_pct, name in ABC_CLASSES.items()
    ]
    return lookup_join(product_revenue, running_totals, ["level"]).select(
        "product_id",
        "revenue",
        F.try_divide(preceding_total.cast("double"), grand_total.cast("double")).alias(
            "share_ahead"
        ),
        F.coalesce(*classes, F.lit(DEFAULT_ABC_CLASS)).alias("abc_class"),
    )


def detect_promotions(
    items: DataFrame, products: DataFrame, min_discount_pct: float = 5.0
) -> DataFrame:
    """Find single-snapshot promotions, with the product's units in carts before, during and after each one.

    A promotion is a price at least `min_discount_pct` below that of the product's previous snapshot, followed
    by a return to that price or higher. Lines are aggregated per product and snapshot before the join.
    """
    join_keys = ["product_id", "snapshot_date"]
    units = items.groupBy(*join_keys).agg(F.sum("quantity").alias("units"))
    timeline = (
        products.select(*join_keys, "category", "price")
        .join(units, join_keys, "left")
        .fillna({"units": 0})
    )
    window = Window.partitionBy("product_id").orderBy("snapshot_date")
    with_adjacent = timeline.select(
        *join_keys,
        "category",
        F.lag("price").over(window).alias("regular_price"),
        F.col("price").alias("offer_price"),
        F.lead("price").over(window).alias("later_price"),
        F.lag("units").over(window).alias("units_before"),
        F.col("units").alias("units_during"),
        F.lead("units").over(window).alias("units_after"),
    )
    # Use exact arithmetic: in floating point, 8.55 is slightly greater than 95% of 9.
    max_ratio = 1 - Fraction(str(min_discount_pct)) / 100
    scaled_price = money.exact_product(str(max_ratio.denominator), "offer_price")
    scaled_limit = money.exact_product(str(max_ratio.numerator), "regular_price")
    is_discounted = F.coalesce(
        scaled_price <= scaled_limit,
        F.col("offer_price") <= F.col("regular_price") * float(max_ratio),
    )
    is_promotion = (
        is_discounted
        & (F.col("regular_price") > 0)
        & (F.col("later_price") >= F.col("regular_price"))
    )
    return with_adjacent.where(is_promotion).drop("later_price")
