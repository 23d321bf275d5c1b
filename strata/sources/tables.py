"""Warehouse table definitions: layers, keys and partition columns."""

from __future__ import annotations

import dataclasses
import re
import zlib
from dataclasses import dataclass

from strata.sources.schemas import DOMAINS


@dataclass(frozen=True)
class Table:
    """A warehouse table. Its schema comes from the first DataFrame written to it.

    Rows are shuffled by partition column before writing. A table derived row by row from an identically
    partitioned table already has that layout, and disables `rebalance`. Merges compare keys with null-safe
    equality. Disabling `nullable_key` lets them reuse the shuffle that deduplicated the source rows.

    A `bulky` table is about as large as its input. Large loads into it are written without rebalancing,
    which produces one file per task and partition but avoids another full shuffle.
    """

    layer: str
    name: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    rebalance: bool = True
    nullable_key: bool = True
    bulky: bool = False

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @staticmethod
    def named(qualified_name: str) -> Table:
        """Resolve `layer.name` to a declared table, a schemaless Bronze table, or a file-tracking table."""
        layer, name = qualified_name.split(".")
        fallback = (
            dataclasses.replace(BRONZE["products"], name=name)
            if layer == "bronze"
            else Table(layer, name)
        )
        return TABLES_BY_NAME.get(qualified_name, fallback)


_RECORD_KEY = ("record_hash", "snapshot_date")
BRONZE = {
    domain: Table(
        "bronze",
        f"{domain}_raw",
        _RECORD_KEY,
        "snapshot_date",
        nullable_key=False,
        bulky=True,
    )
    for domain in DOMAINS
}

PRODUCTS = Table(
    "silver", "products", ("product_id", "snapshot_date"), "snapshot_date", bulky=True
)
USERS = Table(
    "silver", "users", ("user_id", "snapshot_date"), "snapshot_date", bulky=True
)
# The latest version of each cart with nested line items, including emptied carts. Items and headers derive from it.
CART_VERSIONS = Table(
    "silver", "cart_versions", ("cart_id", "snapshot_date"), "snapshot_date", bulky=True
)
CARTS = Table(
    "silver", "carts", ("cart_id", "snapshot_date"), "snapshot_date", rebalance=False
)
CART_ITEMS = Table(
    "silver",
    "cart_items",
    ("cart_id", "product_id", "snapshot_date"),
    "snapshot_date",
    rebalance=False,
)
SILVER = (PRODUCTS, USERS, CARTS, CART_ITEMS)

DIM_PRODUCTS = Table("gold", "dim_products", ("product_id",))
DIM_USERS = Table("gold", "dim_users", ("user_id",))
FACT = Table("gold", "fact_cart_items", CART_ITEMS.key, "snapshot_month", bulky=True)
CATEGORY_SALES = Table(
    "gold",
    "agg_sales_by_category_month",
    ("category", "snapshot_month"),
    "snapshot_month",
)
REGION_SALES = Table(
    "gold",
    "agg_sales_by_region_month",
    ("us_region", "snapshot_month"),
    "snapshot_month",
)
PRICE_HISTORY = Table(
    "gold",
    "agg_product_price_history",
    ("product_id", "snapshot_month"),
    "snapshot_month",
)
GOLD = (DIM_PRODUCTS, DIM_USERS, FACT, CATEGORY_SALES, REGION_SALES, PRICE_HISTORY)

# The 13 tables that post-load validation expects.
MEDALLION = (*BRONZE.values(), *SILVER, *GOLD)

BUYER_SKETCHES = Table(
    "gold", "buyer_sketches", ("snapshot_month", "category"), "snapshot_month"
)
SEGMENT_MODEL = Table("gold", "segment_model", ("segment",))

# Tables maintained by streams. `USER_STATES` holds each user's latest state, plus older ones until compaction.
USER_STATES = Table("live", "user_states", ("user_id",), "bucket")
RESPONSE_RATES = Table(
    "live", "response_rates", ("window_start", "source_domain"), "window_day"
)
SERVICE_BOARD = Table("live", "service_board", ("job", "instance"), "status")
ACCEPTED_RESPONSES = Table(
    "live", "passed_responses", ("response_id",), "received_month"
)
REJECTED_RESPONSES = Table(
    "live", "refused_responses", ("response_id",), "received_month"
)
# All requests and all successful responses. Request rows have a null `response_id`.
TRAFFIC = Table("live", "traffic", ("request_id", "response_id"), "day")
ANSWERS = Table("live", "answers", ("request_id", "response_id"), "day")
PRICE_LIST = Table("live", "price_list", ("product_id",))
LIVE = (
    USER_STATES,
    RESPONSE_RATES,
    SERVICE_BOARD,
    ACCEPTED_RESPONSES,
    REJECTED_RESPONSES,
    TRAFFIC,
    ANSWERS,
    PRICE_LIST,
)

# Operational tables for quarantined records and load tracking.
QUARANTINE = Table(
    "ops",
    "quarantine",
    ("source_domain", "snapshot_date", "record_key", "entry_no"),
    "snapshot_date",
)
RAW_ZONE_POLLS = Table("ops", "raw_zone_polls", ("poll_at",))
LANDED_RESPONSES = Table("ops", "landed_responses", ("response_id",), "received_month")
RESPONSE_ERRORS = Table("ops", "response_errors", ("response_id",), "received_month")
RESPONSE_RETRIES = Table("ops", "response_retries", ("response_id",), "received_month")
OPS = (QUARANTINE, RAW_ZONE_POLLS, LANDED_RESPONSES, RESPONSE_ERRORS, RESPONSE_RETRIES)

ALL_TABLES = (
    *BRONZE.values(),
    CART_VERSIONS,
    *SILVER,
    *GOLD,
    BUYER_SKETCHES,
    SEGMENT_MODEL,
    *LIVE,
    *OPS,
)
TABLES_BY_NAME = {str(table): table for table in ALL_TABLES}


def open_records(domain: str) -> Table:
    """Return the Bronze table for a schemaless domain. A checksum suffix avoids collisions between sanitized names."""
    name = re.sub("[^a-z0-9]", "_", domain.lower())
    checksum = "" if name == domain else f"_{zlib.crc32(domain.encode()):x}"
    return Table.named(f"bronze.{name}{checksum}_open")


def get_loaded_files_table(bronze_table: Table) -> Table:
    """Return the table tracking files loaded into a Bronze table. Domains load concurrently, so each has its own."""
    return Table("ops", f"{bronze_table.name}_files")


def get_unreadable_files_table(bronze_table: Table) -> Table:
    """Return the table tracking loaded files that contained no readable JSON."""
    return Table("ops", f"{bronze_table.name}_unreadable", ("source_file",))
