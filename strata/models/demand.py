"""Demand forecasting and price elasticity per category.

Both models are closed-form least-squares regressions, so all categories are fitted in the same aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.operators.ranking import get_top_ranked_per_key


def forecast(
    lines: DataFrame, weeks: Sequence[date], horizon: int = 4, decay: float = 0.85
) -> DataFrame:
    """Return forecast and actual units for the last `horizon` of `weeks`, training on the earlier weeks.

    Fits a linear trend per category. Each week has `decay` times the weight of the next, which discounts an early
    ramp-up. Weeks with no line items count as 0, and categories with no training data are excluded.
    """
    n_train = len(weeks) - horizon
    if horizon < 1 or n_train < 2:
        raise ValueError(
            "a forecast needs at least two weeks to learn from and one to predict"
        )
    weights = [decay ** (n_train - week) for week in range(n_train)]
    mean_week = sum(weight * week for week, weight in enumerate(weights)) / sum(weights)
    sxx = sum(weight * (week - mean_week) ** 2 for week, weight in enumerate(weights))

    def sum_weighted_units(coefficients: list[float]) -> Column:
        coefficient_by_date = F.map_from_arrays(
            F.lit(list(weeks[:n_train])), F.lit(coefficients)
        )
        return F.sum(F.col("units") * coefficient_by_date[F.col("snapshot_date")])

    trends = (
        lines.where(F.col("snapshot_date").isin(list(weeks)))
        .groupBy("category", "snapshot_date")
        .agg(F.sum("quantity").alias("units"))
        .groupBy("category")
        .agg(
            sum_weighted_units([weight / sum(weights) for weight in weights]).alias(
                "level"
            ),
            sum_weighted_units(
                [
                    weight * (week - mean_week) / sxx
                    for week, weight in enumerate(weights)
                ]
            ).alias("slope"),
            F.map_from_entries(
                F.collect_list(F.struct("snapshot_date", "units"))
            ).alias("actuals"),
        )
        .where(F.col("level").isNotNull())
    )
    projected = F.col("level") + F.col("slope") * (F.col("ahead") + n_train - mean_week)
    return trends.select(
        "*", F.posexplode(F.lit(list(weeks[n_train:]))).alias("ahead", "snapshot_date")
    ).select(
        "category",
        "snapshot_date",
        F.zeroifnull(F.col("actuals")[F.col("snapshot_date")]).alias("actual_units"),
        F.greatest(projected, F.lit(0.0)).alias("forecast_units"),
    )


def price_elasticity(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the within-product slope of log quantity on log price per category, or null if no price varied.

    Uses each cart's first snapshot, when its quantities were chosen. Product fixed effects prevent differences
    between cheap and expensive products from confounding the price effect.
    """
    prices = products.where(F.col("price") > 0).select(
        "product_id", "snapshot_date", "category", "price"
    )
    lines = lookup_join(
        get_top_ranked_per_key(items, ["cart_id"], "snapshot_date"),
        prices,
        ["product_id", "snapshot_date"],
        "inner",
    )
    log_price = F.log("price")
    log_quantity = F.log("quantity")
    price_varies = F.max("price") > F.min("price")
    return (
        lines.groupBy("category", "product_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.when(price_varies, F.regr_sxy(log_quantity, log_price)).alias("xy"),
            F.when(price_varies, F.regr_sxx(log_quantity, log_price)).alias("xx"),
        )
        .groupBy("category")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count("*").alias("n_products"),
            F.try_divide(F.sum("xy"), F.sum("xx")).alias("elasticity"),
        )
    )
