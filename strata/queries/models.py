"""ML queries: customer segmentation, product recommendations, category prediction and demand modelling."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.models import categories, demand, recommendations, segments
from strata.plans.customers import compute_rfm_metrics
from strata.queries.common import SCHEDULE, Source, get_layers, write_and_read_back
from strata.scratch import materialized
from strata.session import entry_point
from strata.sources.tables import SEGMENT_MODEL

log = logging.getLogger(__name__)

HOLDOUT_START_DATE = date(2026, 3, 1)


@entry_point
def customer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Fit and save a five-segment model, then use the saved model to assign each customer a segment."""
    rfm_metrics = compute_rfm_metrics(
        get_layers(spark, source, "products", "carts").priced_lines
    )
    return segments.assign_segments(
        rfm_metrics,
        write_and_read_back(SEGMENT_MODEL, segments.fit(rfm_metrics), source),
    )


@entry_point
def product_recommendations(
    spark: SparkSession, source: Source, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Recommend five new products per customer from carts before `cutoff`, and log holdout hits against a baseline."""
    cart_items = get_layers(spark, source, "carts").cart_items
    is_train = F.col("snapshot_date") < cutoff
    recommender = recommendations.ProductRecommender(cart_items.where(is_train))
    predictions = materialized(recommender.recommend())
    hits = recommendations.count_hits(
        cart_items.where(~is_train),
        model=predictions,
        baseline=recommender.most_popular,
    )
    log.info(
        "recommendations had %(model)d hits; offering the most popular products had %(baseline)d",
        hits,
    )
    return predictions


@entry_point
def product_category_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each product's category from its text alone, and log the leave-one-out accuracy."""
    predictions = materialized(
        categories.predict(get_layers(spark, source, "products").products)
    )
    log.info("leave-one-out accuracy: %s", categories.accuracy(predictions))
    return predictions


@entry_point
def category_demand_forecast(
    spark: SparkSession, source: Source, weeks: Sequence[date] = SCHEDULE
) -> DataFrame:
    """Return forecast and actual units per category for the last four weeks."""
    return demand.forecast(
        get_layers(spark, source, "products", "carts").priced_lines, weeks
    )


@entry_point
def category_price_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the price elasticity of demand per category from cart quantities."""
    layers = get_layers(spark, source, "products", "carts")
    return demand.price_elasticity(layers.cart_items, layers.products)
