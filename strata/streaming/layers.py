"""Streaming jobs that incrementally update Bronze, Silver and Gold.

Late corrections can arrive for any past snapshot, so no watermark could bound a state store here. The
partitioned tables serve as the state instead: each micro-batch is merged idempotently into the affected
partitions, using the same code as batch loads.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.dates import month_text
from strata.jobs.bronze import LoadReport, load_objects
from strata.jobs.gold import read_items_for_months, refresh_category_months
from strata.jobs.progress import changed_partitions
from strata.jobs.silver import upsert_records
from strata.operators.ranking import latest_per
from strata.plans import gold, silver
from strata.plans.bronze import parse_key_domain
from strata.scratch import persisted
from strata.session import run_concurrently
from strata.sources import tables
from strata.sources.merges import filter_newer_rows
from strata.sources.raw_zone import RawZone, is_json_object, build_listing_metrics
from strata.sources.schemas import DOMAINS
from strata.sources.warehouse import Warehouse, get_partition_values
from strata.streaming.runner import run_periodically, start

log = logging.getLogger(__name__)


def start_bronze_stream(
    warehouse: Warehouse,
    raw_zone: RawZone,
    run_time: datetime | None = None,
    interval: timedelta | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Load the raw zone's JSON files into the three Bronze tables as they arrive, reading each file once.

    Tasks list the raw zone at startup and after every `interval`, and record new files in manifests. The stream
    consumes those manifests, and each micro-batch reads the files they list.
    """
    manifest_dir = warehouse.folder("bronze_notices")
    write_manifests = partial(raw_zone.announce, manifest_dir, max_files_per_batch)

    def process_batch(listing_df: DataFrame, batch_id: int) -> None:
        def load_domain(
            domain: str, n_files: int, n_bytes: int
        ) -> tuple[str, LoadReport]:
            objects_df = raw_zone.read_listed(
                listing_df.where(is_json_object(domain)),
                n_files,
                n_bytes,
                missing_ok=True,
            )
            return domain, load_objects(
                warehouse, domain, objects_df, f"stream-{batch_id}", run_time
            )

        with persisted(listing_df):
            sizes_df = (
                listing_df.where(parse_key_domain().isin(*DOMAINS))
                .groupBy(parse_key_domain())
                .agg(*build_listing_metrics().values())
            )
            reports = run_concurrently(
                warehouse.spark,
                [partial(load_domain, *row) for row in sizes_df.collect()],
            )
        log.info("batch %s: %s", batch_id, dict(reports))

    write_manifests()
    query = start(
        raw_zone.stream(manifest_dir, 1 if max_files_per_batch else None),
        process_batch,
        warehouse,
        "arrivals",
        interval,
    )
    if interval:
        run_periodically(query, write_manifests, interval)
    return query


def start_cart_items(
    warehouse: Warehouse, carts: DataFrame, interval: timedelta | None = None
) -> StreamingQuery:
    """Upsert a stream of cart records into the Silver cart item and header tables."""
    return start(
        carts,
        lambda batch_df, _: upsert_records(warehouse, "carts", batch_df),
        warehouse,
        "cart_items",
        interval,
    )


def start_category_sales(
    warehouse: Warehouse, carts: DataFrame, interval: timedelta | None = None
) -> StreamingQuery:
    """Upsert carts like `start_cart_items`, then refresh category sales for the months whose items changed.

    Prices come from the Silver products table as of each micro-batch. The price list is materialized, and is rebuilt
    only when the products change.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        snapshot_dates = get_partition_values(tables.CART_ITEMS, batch_df)
        upsert_records(warehouse, "carts", batch_df, snapshot_dates)
        with changed_partitions(
            warehouse, tables.CART_ITEMS, tables.CATEGORY_SALES, snapshot_dates
        ) as changed_dates:
            if changed_dates or not warehouse.exists(tables.CATEGORY_SALES):
                months = set(map(month_text, changed_dates))
                refresh_category_months(
                    warehouse,
                    months,
                    read_items_for_months(warehouse, months),
                    _read_price_list(warehouse),
                )

    return start(carts, process_batch, warehouse, "category_sales", interval)


def start_dim_users(
    warehouse: Warehouse,
    users: DataFrame,
    interval: timedelta | None = None,
    n_buckets: int = 16,
    fold_every: int = 32,
) -> StreamingQuery:
    """Maintain each user's latest state from a stream of user records, exposed through the `live.dim_users` view.

    Each micro-batch appends only states newer than the stored ones. Every `fold_every` batches, one hash bucket, chosen
    round-robin, is compacted to drop superseded states. `n_buckets` must not change for the lifetime of the table.
    """
    table = tables.USER_STATES
    version = F.struct("snapshot_date", *silver.get_version_columns(users)).alias(
        "version"
    )
    bucket = F.pmod(F.hash("user_id"), F.lit(n_buckets)).alias("bucket")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = silver.get_current_users(batch_df).select(
            "user_id", "snapshot_date", *gold.USER_ATTRIBUTES, version, bucket
        )
        if warehouse.exists(table):
            existing_df = warehouse.read(table).join(
                batch_df.selectExpr("id AS user_id"), "user_id", "left_semi"
            )
            latest_df = filter_newer_rows(
                latest_df, existing_df, table.key, ["version"]
            )
        warehouse.append(table, latest_df)
        n_compactions, batches_since_compaction = divmod(batch_id + 1, fold_every)
        if not batches_since_compaction:
            bucket_df = warehouse.read(table, [n_compactions % n_buckets])
            warehouse.overwrite_partitions(
                table, latest_per(bucket_df, table.key, ["version"])
            )

    return start(users, process_batch, warehouse, "dim_users", interval)


def _read_price_list(warehouse: Warehouse) -> DataFrame:
    with changed_partitions(
        warehouse, tables.PRODUCTS, tables.PRICE_LIST
    ) as changed_dates:
        if changed_dates or not warehouse.exists(tables.PRICE_LIST):
            warehouse.replace(
                tables.PRICE_LIST, gold.price_list(warehouse.read(tables.PRODUCTS))
            )
    return warehouse.read(tables.PRICE_LIST)
