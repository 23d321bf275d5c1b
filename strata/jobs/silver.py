"""Silver upserts.

Rows store their source version, so out-of-order and duplicate records are safe: a
late-arriving correction replaces the stored row, and a stale record is ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.jobs.progress import changed_partitions
from strata.plans import quality, silver
from strata.session import run_concurrently
from strata.sources import tables
from strata.sources.merges import insert_missing, upsert
from strata.sources.tables import Table
from strata.sources.warehouse import Warehouse, is_large_load, get_partition_values

DOMAIN_TABLES = {
    "products": (tables.PRODUCTS,),
    "users": (tables.USERS,),
    "carts": (tables.CART_ITEMS, tables.CARTS),
}
# For each domain, the table of latest record versions and the transform that builds it from raw records.
_VERSIONED_TABLES = {
    "products": (tables.PRODUCTS, silver.products),
    "users": (tables.USERS, silver.users),
    "carts": (tables.CART_VERSIONS, silver.cart_versions),
}


def catch_up(warehouse: Warehouse, domain: str) -> None:
    """Upsert the Bronze snapshots that have changed since the last call. Unchanged snapshots are not read."""
    source = tables.BRONZE[domain]
    with changed_partitions(
        warehouse, source, _VERSIONED_TABLES[domain][0]
    ) as snapshots:
        if not _domain_tables_exist(warehouse, domain):
            records = warehouse.read(source)
            upsert_records(
                warehouse,
                domain,
                records,
                uncontested=silver.find_duplicate_free_snapshots(records, domain),
            )
        elif snapshots:
            upsert_records(
                warehouse, domain, warehouse.read(source, snapshots), snapshots
            )


def upsert_records(
    warehouse: Warehouse,
    domain: str,
    records: DataFrame,
    snapshots: Collection | None = None,
    uncontested: Collection = (),
) -> None:
    """Clean a batch of a domain's raw records and upsert them into its Silver tables.

    Only snapshots with inserts or updates are rewritten. Pass the records' `snapshots`, if known, to save a scan,
    and list snapshots without duplicate keys in `uncontested` to skip their shuffle. A large initial load shuffles
    little more than the records with duplicate keys.
    """
    table, clean_fn = _VERSIONED_TABLES[domain]
    if not _domain_tables_exist(warehouse, domain):
        snapshots = None
    elif snapshots is None:
        snapshots = get_partition_values(
            table, silver.filter_valid_records(records, domain)
        )
    use_prefilter = snapshots is None and is_large_load(records)
    rows = clean_fn(records, uncontested=uncontested, sieve=use_prefilter).withColumn(
        "processed_at", F.current_timestamp()
    )
    upsert(warehouse, table, rows, silver.get_version_columns(records), snapshots)
    if domain == "carts":
        _unnest_carts(warehouse, snapshots)


def get_row_counts(warehouse: Warehouse, domain: str) -> dict[str, int]:
    """Return the row count of each of a domain's Silver tables."""
    return {str(table): warehouse.count(table) for table in DOMAIN_TABLES[domain]}


def quarantine(warehouse: Warehouse, raw: Mapping[str, DataFrame]) -> int:
    """Quarantine the records and cart items that fail Silver validation, and return the number of new rows."""
    return insert_missing(warehouse, tables.QUARANTINE, quality.get_rejected_rows(raw))


def quarantine_incremental(warehouse: Warehouse) -> int:
    """Run `quarantine` on the Bronze snapshots that have changed since the last call."""
    with ExitStack() as stack:
        raw = {}
        for domain, table in tables.BRONZE.items():
            snapshots = stack.enter_context(
                changed_partitions(warehouse, table, tables.QUARANTINE)
            )
            raw[domain] = warehouse.read(table, snapshots)
        return quarantine(warehouse, raw)


def _domain_tables_exist(warehouse: Warehouse, domain: str) -> bool:
    return all(map(warehouse.exists, DOMAIN_TABLES[domain]))


def _unnest_carts(warehouse: Warehouse, snapshots: Collection | None) -> None:
    """Rebuild cart items and headers from the stored cart versions, for any of the given snapshots that changed.

    This lets the latest version replace its whole cart without a shuffle, and a partially failed load
    can be repaired by rerunning it.
    """

    def refresh_table(table: Table, unnest_fn: Callable[..., DataFrame]) -> None:
        with changed_partitions(
            warehouse, tables.CART_VERSIONS, table, snapshots
        ) as changed:
            if changed or not warehouse.exists(table):
                versions = warehouse.read(tables.CART_VERSIONS, changed)
                warehouse.overwrite_partitions(
                    table, unnest_fn(versions, ["processed_at"]), changed
                )

    steps = [
        partial(refresh_table, tables.CART_ITEMS, silver.cart_items),
        partial(refresh_table, tables.CARTS, silver.carts),
    ]
    run_concurrently(warehouse.spark, steps)
