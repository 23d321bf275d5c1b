"""Historical queries: point-in-time state and changes between snapshots, loads and branches.

Windows here run over one entity's snapshots, so each partition has at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import money
from strata.functions.dates import to_utc_date
from strata.functions.records import fingerprint
from strata.operators.joins import as_of_join
from strata.operators.periods import with_previous_period
from strata.operators.ranking import latest_per
from strata.plans.gold import aggregate_sales
from strata.plans.quality import union_domains
from strata.plans.silver import filter_valid_records, get_version_columns
from strata.sources.schemas import get_stored_schema

_ADDRESS_COLUMNS = ("city", "street", "street_number", "zipcode")
_TRACKED_COLUMNS = ("title", "category", "price")
_LINE_KEY = ["cart_id", "product_id", "snapshot_date"]


def get_catalog_as_of(products: DataFrame, as_of_date: date) -> DataFrame:
    """Return each product's latest record on or before `as_of_date`, with its age. Includes discontinued products."""
    latest = latest_per(
        products.where(F.col("snapshot_date") <= as_of_date),
        ["product_id"],
        ["snapshot_date"],
    )
    age_days = F.datediff(F.lit(as_of_date), "snapshot_date").alias("age_days")
    return latest.select(
        "product_id",
        "snapshot_date",
        *_TRACKED_COLUMNS,
        "price_band",
        "rating_rate",
        age_days,
    )


def build_load_history(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """List each domain's batches in commit order, with rows added and the cumulative row count."""
    batches = (
        union_domains(raw_tables, "batch_id", "loaded_at", "snapshot_date")
        .groupBy("source_domain", "batch_id")
        .agg(
            F.max("loaded_at").alias("committed_at"),
            F.count("*").alias("n_added"),
            F.count_distinct("snapshot_date").alias("n_snapshots"),
            F.min("snapshot_date").alias("first_snapshot"),
            F.max("snapshot_date").alias("last_snapshot"),
        )
    )
    commit_window = Window.partitionBy("source_domain").orderBy(
        "committed_at", "batch_id"
    )
    return batches.select(
        "source_domain",
        "batch_id",
        F.row_number().over(commit_window).alias("version_no"),
        F.lag("batch_id").over(commit_window).alias("parent_batch_id"),
        "committed_at",
        "n_added",
        F.sum("n_added").over(commit_window).alias("n_total"),
        "n_snapshots",
        "first_snapshot",
        "last_snapshot",
    )


def summarize_batch_changes(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count entity changes per domain and batch, with the age in days of the oldest corrected snapshot.

    A batch's highest-ranked valid version per entity and snapshot is classified as new, stale, unchanged
    or a correction. Versions are deduplicated to one per batch before the window is applied.
    """
    versions = {
        domain: filter_valid_records(records, domain).withColumn(
            "offer",
            F.struct(
                *get_version_columns(records),
                fingerprint(get_stored_schema(domain)).alias("content"),
            ),
        )
        for domain, records in raw_tables.items()
    }
    entity_key = ["id", "snapshot_date", "source_domain"]
    batch_versions = (
        union_domains(versions, "id", "snapshot_date", "batch_id", "loaded_at", "offer")
        .groupBy(*entity_key, "batch_id")
        .agg(F.max("offer").alias("offer"), F.max("loaded_at").alias("loaded_at"))
    )
    preceding_window = (
        Window.partitionBy(*entity_key)
        .orderBy("loaded_at", "batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_newer = F.col("offer") > F.col("held")
    is_unchanged = F.col("offer.content") == F.col("held.content")
    age_days = F.datediff(to_utc_date("loaded_at"), "snapshot_date")
    return (
        batch_versions.withColumn("held", F.max("offer").over(preceding_window))
        .groupBy("source_domain", "batch_id")
        .agg(
            F.count_if(F.col("held").isNull()).alias("n_first"),
            F.count_if(~is_newer).alias("n_stale"),
            F.count_if(is_newer & is_unchanged).alias("n_unchanged"),
            F.count_if(is_newer & ~is_unchanged).alias("n_corrected"),
            F.max(F.when(is_newer & ~is_unchanged, age_days)).alias(
                "max_correction_days"
            ),
        )
    )


def build_address_history(users: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of user addresses. `valid_to` is exclusive, and null for the current version."""
    user_window = Window.partitionBy("user_id").orderBy("snapshot_date")
    address = F.struct(*_ADDRESS_COLUMNS)
    versions = (
        users.withColumn(
            "_moved", ~address.eqNullSafe(F.lag(address).over(user_window))
        )
        .withColumn("version_no", F.count_if("_moved").over(user_window).cast("int"))
        .groupBy("user_id", "version_no", *_ADDRESS_COLUMNS, "us_region")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.count("*").alias("n_snapshots"),
        )
    )
    valid_to = (
        F.lead("valid_from")
        .over(Window.partitionBy("user_id").orderBy("version_no"))
        .alias("valid_to")
    )
    return versions.select(
        "user_id",
        "version_no",
        *_ADDRESS_COLUMNS,
        "us_region",
        "valid_from",
        valid_to,
        "n_snapshots",
    )


def detect_catalog_changes(products: DataFrame) -> DataFrame:
    """Detect products added, removed, or changed in title, category or price in each snapshot."""
    with_previous = with_previous_period(
        products, "snapshot_date", ["product_id"], _TRACKED_COLUMNS
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    value_columns = [
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in _TRACKED_COLUMNS
        for side in ("old", "new")
    ]
    changes = with_previous.where(~old.eqNullSafe(new))
    return changes.select(
        "snapshot_date", "product_id", change_type.alias("change_type"), *value_columns
    )


def build_point_in_time_fact(
    items: DataFrame,
    products: DataFrame,
    users: DataFrame,
    snapshot_dates: Sequence[date],
) -> DataFrame:
    """Join cart lines to the price and region as of their snapshot date. Later snapshots never change a row."""
    lines = items.select(*_LINE_KEY, "user_id", "quantity")
    prices = products.select(
        "product_id", "snapshot_date", F.col("price").alias("unit_price")
    )
    regions = users.select("user_id", "snapshot_date", "us_region")
    with_price = as_of_join(
        lines, prices, ["product_id"], "snapshot_date", snapshot_dates, "price_date"
    )
    with_region = as_of_join(
        with_price, regions, ["user_id"], "snapshot_date", snapshot_dates, "user_date"
    )
    return with_region.withColumn(
        "line_revenue", money.line_amount("quantity", "unit_price")
    )


def compute_region_shifts(
    fact: DataFrame, users: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Aggregate monthly sales attributed to a customer's current region that differs from their region at the time."""
    regions = users.select(
        "user_id", "snapshot_date", F.col("us_region").alias("region_then")
    )
    lines = fact.withColumnRenamed("us_region", "region_now")
    with_region = as_of_join(
        lines, regions, ["user_id"], "snapshot_date", snapshot_dates, "user_date"
    )
    return aggregate_sales(
        with_region.where("region_then != region_now"),
        ["snapshot_month", "region_then", "region_now"],
    )


def diff_fact_tables(main: DataFrame, branch: DataFrame) -> DataFrame:
    """Count a branch's added, removed, changed and unchanged fact rows per snapshot, with revenue on both sides.

    To avoid shuffling string columns, each row is reduced to its key, revenue and a 128-bit hash of its values.
    """
    digest = F.unhex(F.substring(fingerprint(main.drop(*_LINE_KEY).schema), 1, 32))
    values = F.struct("line_revenue", digest.alias("digest"))
    joined = main.select(*_LINE_KEY, values.alias("main")).join(
        branch.select(*_LINE_KEY, values.alias("branch")), _LINE_KEY, "full"
    )
    change_type = (
        F.when(F.col("main").isNull(), "added")
        .when(F.col("branch").isNull(), "removed")
        .when(F.col("main").eqNullSafe(F.col("branch")), "same")
        .otherwise("changed")
    )
    return joined.groupBy("snapshot_date", change_type.alias("change_type")).agg(
        F.count("*").alias("n_lines"),
        F.zeroifnull(money.total("main.line_revenue")).alias("main_revenue"),
        F.zeroifnull(money.total("branch.line_revenue")).alias("branch_revenue"),
    )
