"""Data quality checks for the warehouse tables and pipeline stages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strata.jobs import checks, gold
from strata.plans import quality
from strata.queries.common import SCHEDULE, Source, get_layers, build_silver_warehouse
from strata.session import entry_point, create_literal_df
from strata.sources import tables
from strata.sources.dataset import read_raw


@entry_point
def smoke_check_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all 13 tables exist and are non-empty, before and after Gold is built."""
    warehouse = build_silver_warehouse(
        spark, read_raw(spark, data_dir), with_bronze=True
    )
    statuses = [
        ("before_gold", *status) for status in checks.get_table_statuses(warehouse)
    ]
    gold.rebuild(warehouse)
    statuses += [
        ("after_gold", *status) for status in checks.get_table_statuses(warehouse)
    ]
    schema_ddl = "stage string, layer string, table_name string, status string, n_rows bigint, is_error boolean"
    return create_literal_df(spark, statuses, schema_ddl)


@entry_point
def silver_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate Silver validation rules in both the raw and the stored Silver tables."""
    raw_dfs = read_raw(spark, data_dir)
    silver_dfs = map(
        build_silver_warehouse(spark, raw_dfs).read,
        (tables.PRODUCTS, tables.CART_ITEMS, tables.USERS),
    )
    return quality.count_raw_rule_violations(raw_dfs).unionByName(
        quality.count_rule_violations("silver", *silver_dfs)
    )


@entry_point
def bronze_volumetry(spark: SparkSession, source: Source) -> DataFrame:
    """Count the loaded rows per domain and snapshot."""
    return quality.count_rows_per_snapshot(get_layers(spark, source).raw)


@entry_point
def snapshot_coverage(
    spark: SparkSession, source: Source, schedule: Sequence[date] = SCHEDULE
) -> DataFrame:
    """Check for missing, unscheduled or late snapshots against the weekly schedule."""
    return quality.check_snapshot_coverage(get_layers(spark, source).raw, schedule)


@entry_point
def snapshot_volume_alerts(
    spark: SparkSession, source: Source, schedule: Sequence[date] = SCHEDULE
) -> DataFrame:
    """Flag snapshots whose entity count deviates by more than 25% from the median of the previous four."""
    layers = get_layers(spark, source)
    return quality.detect_volume_anomalies(layers.raw, layers.entities, schedule)


@entry_point
def raw_field_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count null, blank and padded values per source field and snapshot to detect data quality drift."""
    return quality.profile_fields(get_layers(spark, source).raw)


@entry_point
def layer_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile row counts by classifying each raw row as duplicate, rejected, superseded, emptied or kept."""
    layers = get_layers(spark, source)
    return quality.reconcile_row_counts(layers.raw, layers.entities)


@entry_point
def referential_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find products and users that are referenced by cart lines but missing from the same snapshot."""
    layers = get_layers(spark, source)
    return quality.check_referential_integrity(
        layers.cart_items, layers.products, layers.users
    )
