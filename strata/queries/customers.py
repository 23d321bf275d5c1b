"""Entry points for customer analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import customers
from strata.queries.common import Source, get_layers
from strata.session import entry_point


@entry_point
def customer_rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        customers.compute_rfm_metrics(
            get_layers(spark, source, "products", "carts").priced_lines
        )
    )


@entry_point
def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute customer retention for cohorts defined by first-purchase month."""
    return customers.compute_cohort_retention(
        get_layers(spark, source, "carts").cart_items
    )


@entry_point
def customer_lifecycle(spark: SparkSession, source: Source) -> DataFrame:
    """Count new, retained, reactivated and churned customers per month."""
    return customers.compute_lifecycle_counts(
        get_layers(spark, source, "carts").cart_items
    )


@entry_point
def customer_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve identities by clustering accounts linked transitively by shared email addresses or phone numbers."""
    return customers.resolve_identities(get_layers(spark, source, "users").dim_users)
