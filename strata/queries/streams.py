"""Queries that replay the full history through the streaming jobs in batches, restarting after each batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strata.jobs import views
from strata.plans import quality
from strata.queries.common import RUN_TIME, create_scratch_zone, build_silver_warehouse
from strata.session import entry_point, create_literal_df
from strata.sources import tables
from strata.sources.dataset import read_raw, read_table
from strata.sources.warehouse import Warehouse
from strata.streaming import layers, traffic
from strata.streaming.runner import split_into_batches, replay

N_BATCHES = 3


@entry_point
def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw files into Bronze as they arrive, and count the stored records per domain and snapshot."""
    warehouse = Warehouse.scratch(spark)
    raw_zone = create_scratch_zone(spark)
    for batch in _read_arrival_batches(
        spark, data_dir, "landing_objects", "last_modified"
    ):
        raw_zone.put(batch)
        layers.start_bronze_stream(warehouse, raw_zone, RUN_TIME).awaitTermination()
    empty_dfs = dict.fromkeys(
        tables.BRONZE, create_literal_df(spark, [], "id bigint, snapshot_date date")
    )
    bronze_dfs = {
        domain: warehouse.read(table)
        for domain, table in tables.BRONZE.items()
        if warehouse.exists(table)
    }
    return quality.profile_ids(empty_dfs | bronze_dfs)


@entry_point
def stream_payload_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the API response stream by payload, expiring state after 30 days."""
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(traffic.start_payload_dedupe, warehouse),
        _read_arrival_batches(spark, data_dir, "api_responses", "received_at"),
    )
    accepted_responses = warehouse.read(tables.ACCEPTED_RESPONSES)
    return accepted_responses.select(
        "response_id", "source_domain", "snapshot_date", "received_at", "payload_sha256"
    )


@entry_point
def stream_silver_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update Silver cart lines, replacing the whole cart on a late-arriving correction."""
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(layers.start_cart_items, warehouse),
        _read_arrival_batches(spark, data_dir, "carts_raw", "loaded_at"),
    )
    return warehouse.read(tables.CART_ITEMS).select(
        *tables.CART_ITEMS.key, "user_id", "cart_date", "quantity"
    )


@entry_point
def stream_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the customer dimension from the stream of user records."""
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(layers.start_dim_users, warehouse),
        _read_arrival_batches(spark, data_dir, "users_raw", "loaded_at"),
    )
    return views.read_view(warehouse, views.LIVE_DIM_USERS)


@entry_point
def stream_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly category sales, retracting the previous contributions of corrected carts."""
    warehouse = build_silver_warehouse(spark, read_raw(spark, data_dir, "products"))
    replay(
        partial(layers.start_category_sales, warehouse),
        _read_arrival_batches(spark, data_dir, "carts_raw", "loaded_at"),
    )
    sales = warehouse.read(tables.CATEGORY_SALES)
    return sales.select(
        "category", "snapshot_month", "n_carts", "n_customers", "units_sold", "revenue"
    )


@entry_point
def stream_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate responses, errors and bytes per domain over a five-minute window that slides every minute."""
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(traffic.start_response_rates, warehouse),
        _read_arrival_batches(spark, data_dir, "api_responses", "received_at"),
    )
    return warehouse.read(tables.RESPONSE_RATES).drop(
        tables.RESPONSE_RATES.partition_by
    )


@entry_point
def stream_request_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the request and response streams, and report requests with no successful response within ten minutes."""
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(traffic.start_request_matching, warehouse),
        _read_arrival_batches(spark, data_dir, "ingest_requests", "requested_at"),
        _read_arrival_batches(spark, data_dir, "api_responses", "received_at"),
    )
    return views.read_view(warehouse, views.REQUEST_MATCHES)


@entry_point
def stream_service_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current status of each service: up, down or no longer reporting."""
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(traffic.start_service_board, warehouse),
        _read_arrival_batches(spark, data_dir, "metric_samples", "sampled_at"),
    )
    return warehouse.read(tables.SERVICE_BOARD)


def _read_arrival_batches(
    spark: SparkSession, data_dir: str, table: str, arrival: str
) -> list[DataFrame]:
    return split_into_batches(read_table(spark, data_dir, table), arrival, N_BATCHES)
