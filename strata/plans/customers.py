"""Customer analytics: RFM scoring, retention and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import money
from strata.functions.dates import month_of
from strata.functions.text import extract_digits
from strata.operators.graph import connected_components
from strata.operators.joins import lookup_join
from strata.operators.ranking import get_earliest_per_key, latest_per
from strata.operators.running import add_preceding_aggregate
from strata.scratch import materialized, materialize_with_metrics

MIN_PHONE_DIGITS = 7


def compute_rfm_metrics(lines: DataFrame) -> DataFrame:
    """Compute each customer's recency in days, cart count and revenue from the latest snapshot of each cart."""
    carts = lines.groupBy("cart_id", "snapshot_date", "user_id").agg(
        money.total("line_revenue").alias("value")
    )
    customers = (
        latest_per(carts, ["cart_id"], ["snapshot_date"])
        .groupBy("user_id")
        .agg(
            F.max("snapshot_date").alias("last_seen"),
            F.count("*").alias("n_carts"),
            F.zeroifnull(money.total("value")).alias("revenue"),
        )
    )
    customers, metrics = materialize_with_metrics(
        customers, newest=F.max(F.unix_date("last_seen"))
    )
    recency = F.lit(metrics["newest"]) - F.unix_date("last_seen")
    return customers.select(
        "user_id", recency.alias("recency_days"), "n_carts", "revenue"
    )


def compute_rfm_scores(customers: DataFrame) -> DataFrame:
    """Add quintile scores (1-5) to `compute_rfm_metrics` output, based on the share of customers ranked strictly lower.

    Customers are counted per distinct value and the counts are accumulated in blocks to avoid a global sort.
    """
    sort_keys = {
        "r_score": -F.col("recency_days").cast("bigint"),
        "f_score": F.col("n_carts"),
        "m_score": money.amount_sort_key("revenue"),
    }
    unpivoted = customers.withColumns(sort_keys).unpivot(
        customers.columns, list(sort_keys), "measure", "merit"
    )
    value_counts = unpivoted.groupBy("measure", "merit").agg(
        F.count("*").alias("n_equal")
    )
    ranked = add_preceding_aggregate(
        value_counts, "n_worse", F.sum, F.col("n_equal"), F.col("merit"), ["measure"]
    )
    quintile = F.call_function(
        "div", F.zeroifnull("n_worse") * 5, customers.agg(F.count("*")).scalar()
    )
    scores = ranked.select(
        "measure", "merit", (quintile + 1).cast("int").alias("score")
    )
    return (
        lookup_join(unpivoted, scores, ["measure", "merit"])
        .groupBy(*customers.columns)
        .agg(
            *[
                F.max(F.when(F.col("measure") == name, F.col("score"))).alias(name)
                for name in sort_keys
            ]
        )
    )


def compute_cohort_retention(items: DataFrame) -> DataFrame:
    """Compute new carts and the share of the cohort that created one, by first-purchase month and months elapsed."""
    monthly = _count_new_carts(items).withColumn(
        "cohort", F.min("month").over(Window.partitionBy("user_id"))
    )
    cohorts = monthly.groupBy(
        month_of("cohort").alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
    ).agg(F.sum("n_carts").alias("n_carts"), F.count("*").alias("n_active"))
    cohort_size = F.first("n_active").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohorts.withColumn("cohort_size", cohort_size).withColumn(
        "retention", F.col("n_active") / F.col("cohort_size")
    )


def compute_lifecycle_counts(items: DataFrame) -> DataFrame:
    """Count monthly active customers (those with a new cart) as new, retained from the previous month, or reactivated.

    `n_lapsed` counts the previous month's active customers with no new cart. It is derived from monthly totals, so
    inactive customers need no rows. Every month from the first snapshot to the last has a row, even with no activity.
    """
    gap_months = (
        F.months_between(
            "month", F.lag("month").over(Window.partitionBy("user_id").orderBy("month"))
        )
        - 1
    )
    monthly_counts = materialized(
        _count_new_carts(items)
        .withColumn("pause", gap_months)
        .groupBy("month")
        .agg(
            F.count("*").alias("n_active"),
            F.count_if(F.col("pause").isNull()).alias("n_new"),
            F.count_if(F.col("pause") == 0).alias("n_retained"),
            F.count_if(F.col("pause") > 0).alias("n_won_back"),
        )
    )
    previous_counts = monthly_counts.select(
        F.add_months("month", 1).alias("month"), F.col("n_active").alias("n_before")
    )
    month_range = F.expr(
        "sequence(trunc(min(snapshot_date), 'month'), max(snapshot_date), INTERVAL 1 MONTH) AS span"
    )
    calendar = items.agg(month_range).select(F.explode("span").alias("month"))
    totals = (
        calendar.join(monthly_counts, "month", "left")
        .join(previous_counts, "month", "left")
        .fillna(0)
    )
    return totals.select(
        month_of("month").alias("snapshot_month"),
        *monthly_counts.columns[1:],
        F.expr("n_before - n_retained AS n_lapsed"),
    )


def resolve_identities(user_dimension: DataFrame) -> DataFrame:
    """Cluster accounts into connected components linked by shared valid email addresses or phone numbers.

    Short and all-zero phone numbers are ignored as placeholders. The cluster ID is its smallest user ID.
    """
    digits = extract_digits("phone")
    contacts = materialized(
        user_dimension.select(
            F.col("user_id").alias("node"),
            F.when(F.col("email_is_valid"), F.col("email")).alias("email"),
            F.when(
                (F.length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]"), digits
            ).alias("phone"),
        )
    )
    memberships = contacts.select(
        F.explode(F.array("email", "phone")).alias("group"), "node"
    ).dropna()
    return contacts.join(connected_components(memberships), "node", "left").select(
        F.col("node").alias("user_id"),
        F.coalesce("component", "node").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def _count_new_carts(items: DataFrame) -> DataFrame:
    """Count carts per customer by the `month` in which they first appeared."""
    return (
        get_earliest_per_key(items, ["cart_id"], ["snapshot_date"])
        .groupBy("user_id", F.trunc("snapshot_date", "month").alias("month"))
        .agg(F.count("*").alias("n_carts"))
    )
