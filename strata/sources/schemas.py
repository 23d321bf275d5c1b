"""Declared schemas of the shop's records and of the source tables."""

from __future__ import annotations

from pyspark.sql.types import DataType, StructType

SOURCE_SYSTEM = "shop"
DOMAINS = ("products", "users", "carts")

# Record fields for each domain, in the shop API's casing. Tables use lowercase names.
RECORD_FIELDS = {
    "products": (
        "id bigint, title string, price double, category string, description string, image string, "
        "rating struct<rate: double, count: bigint>"
    ),
    "users": (
        "id bigint, email string, username string, phone string, name struct<firstname: string, lastname: string>, "
        "address struct<city: string, street: string, number: bigint, zipcode: string, "
        "geolocation: struct<lat: string, long: string>>"
    ),
    "carts": "id bigint, userId bigint, date string, products array<struct<productId: bigint, quantity: bigint>>",
}

_LOAD_COLUMNS_DDL = (
    "snapshot_date date, ingestion_ts timestamp, batch_id string, loaded_at timestamp"
)

SOURCE_TABLES = {
    **{
        f"{domain}_raw": f"record_no bigint, {RECORD_FIELDS[domain].lower()}, {_LOAD_COLUMNS_DDL}"
        for domain in DOMAINS
    },
    "landing_objects": "object_key string, last_modified timestamp, body string",
    "ingest_requests": (
        "request_id bigint, requested_at timestamp, snapshot_date string, domains string, cart_limit string, "
        "notify_run boolean"
    ),
    "api_responses": (
        "response_id bigint, request_id bigint, source_domain string, snapshot_date string, requested_at timestamp, "
        "received_at timestamp, status_code int, content_type string, body string"
    ),
    "metric_samples": (
        "metric string, job string, instance string, label_set string, sampled_at timestamp, reading double"
    ),
}


def get_api_schema(domain: str) -> StructType:
    """Return a domain's record schema as it appears in JSON files."""
    return DataType.fromDDL(RECORD_FIELDS[domain])


def get_stored_schema(domain: str) -> StructType:
    """Return a domain's record schema as it is stored in tables."""
    return DataType.fromDDL(RECORD_FIELDS[domain].lower())
