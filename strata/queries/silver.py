"""Silver layer loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs import silver
from strata.queries.common import FEBRUARY_START, build_silver_warehouse
from strata.scratch import materialized
from strata.session import entry_point
from strata.sources import tables
from strata.sources.dataset import read_raw, read_table
from strata.sources.warehouse import Warehouse


@entry_point
def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one cleaned row per product and snapshot, with a price band."""
    return _load_silver_table(spark, data_dir, "products", tables.PRODUCTS)


@entry_point
def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one cleaned row per user and snapshot, with an email validity flag and a region."""
    return _load_silver_table(spark, data_dir, "users", tables.USERS)


@entry_point
def silver_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the carts and return one line item per cart, product and snapshot."""
    return _load_silver_table(spark, data_dir, "carts", tables.CART_ITEMS)


@entry_point
def silver_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the carts and return one header row per cart and snapshot."""
    return _load_silver_table(spark, data_dir, "carts", tables.CARTS)


@entry_point
def silver_incremental_upsert(
    spark: SparkSession, data_dir: str, cutoff: datetime = FEBRUARY_START
) -> DataFrame:
    """Seed Silver with the products loaded before `cutoff`, upsert the rest, and report the action for each row."""
    raw_products = read_table(spark, data_dir, "products_raw")
    is_before_cutoff = F.col("loaded_at") < cutoff
    key_cols = list(tables.PRODUCTS.key)
    warehouse = build_silver_warehouse(
        spark, {"products": raw_products.where(is_before_cutoff)}
    )
    before = warehouse.read(tables.PRODUCTS).selectExpr(
        *key_cols, "record_no AS previous_record", "price AS previous_price"
    )
    before = materialized(before)
    silver.upsert_records(warehouse, "products", raw_products.where(~is_before_cutoff))
    action = (
        F.when(F.col("previous_record").isNull(), "inserted")
        .when(F.col("previous_record") == F.col("record_no"), "kept")
        .otherwise("updated")
    )
    after = warehouse.read(tables.PRODUCTS).join(before, key_cols, "left")
    return after.select(
        *key_cols,
        "title",
        "category",
        "price",
        "ingestion_ts",
        action.alias("action"),
        "previous_price",
    )


@entry_point
def silver_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records and cart entries that fail Silver validation, with the rejection reason and batch ID."""
    warehouse = Warehouse.scratch(spark)
    silver.quarantine(warehouse, read_raw(spark, data_dir))
    return warehouse.read(tables.QUARANTINE).select(
        "source_domain",
        F.col("record_key").alias("record_no"),
        "entry_no",
        "reason",
        "id",
        "snapshot_date",
        "batch_id",
    )


def _load_silver_table(
    spark: SparkSession, data_dir: str, domain: str, table: tables.Table
) -> DataFrame:
    return (
        build_silver_warehouse(spark, read_raw(spark, data_dir, domain))
        .read(table)
        .drop("record_no", "processed_at")
    )
