"""Builders for small source rows used in tests. All people, addresses and payloads are synthetic."""

from __future__ import annotations

import itertools
import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from strata.session import create_literal_df
from strata.sources.schemas import SOURCE_TABLES
from strata.sources.tables import Table
from strata.sources.warehouse import Warehouse

MONDAY = date(2026, 1, 5)
NOON = datetime(2026, 1, 5, 12, tzinfo=timezone.utc)
_record_counter = itertools.count(1)


def week(number: int) -> date:
    return MONDAY + timedelta(weeks=number)


def noon_plus(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def _make_load_metadata(day: date, fetched: int) -> dict:
    return {
        "record_no": next(_record_counter),
        "snapshot_date": day,
        "ingestion_ts": noon_plus(hours=fetched),
        "batch_id": "weekly",
        "loaded_at": noon_plus(days=1),
    }


def make_product(
    id: int | None,
    price: float | None = 10.0,
    day: date = MONDAY,
    fetched: int = 0,
    **overrides,
) -> dict:
    return {
        "id": id,
        "price": price,
        "title": f"item {id}",
        "category": "tools",
        **_make_load_metadata(day, fetched),
        **overrides,
    }


def make_user(
    id: int | None,
    zipcode: str | None = "10001",
    day: date = MONDAY,
    fetched: int = 0,
    **overrides,
) -> dict:
    return {
        "id": id,
        "address": {"city": "testville", "zipcode": zipcode},
        **_make_load_metadata(day, fetched),
        **overrides,
    }


def make_cart(
    id: int | None,
    items: list | None,
    day: date = MONDAY,
    fetched: int = 0,
    **overrides,
) -> dict:
    """Build a cart row from `items`, a list of (product ID, quantity) pairs."""
    products = items and [
        item and {"productid": item[0], "quantity": item[1]} for item in items
    ]
    return {
        "id": id,
        "userid": 1,
        "date": "2026-01-02",
        "products": products,
        **_make_load_metadata(day, fetched),
        **overrides,
    }


def make_response(
    response_id: int,
    received_at: datetime,
    body: str | None = '[{"id": 1}]',
    **overrides,
) -> dict:
    return {
        "response_id": response_id,
        "request_id": 1,
        "source_domain": "products",
        "snapshot_date": "2026-01-05",
        "requested_at": received_at - timedelta(seconds=1),
        "received_at": received_at,
        "status_code": 200,
        "content_type": "application/json",
        "body": body,
        **overrides,
    }


def sample(
    instance: str,
    sampled_at: datetime,
    reading: float | None,
    metric: str = "up",
    label_set: str = "",
) -> dict:
    series = {
        "metric": metric,
        "job": "api",
        "instance": instance,
        "label_set": label_set,
    }
    return {**series, "sampled_at": sampled_at, "reading": reading}


def make_raw_object(
    domain: str,
    records: list | dict | str,
    day: date | str = MONDAY,
    millis: int = 1000,
    **overrides,
) -> dict:
    """Build a raw-zone object. A string `records` is used as the body; anything else is serialized to JSON."""
    return {
        "object_key": f"shop/{domain}/snapshot_date={day}/ingestion_ts={millis}/{domain}_{day}_{millis}.json",
        "last_modified": NOON,
        "body": records if isinstance(records, str) else json.dumps(records),
        **overrides,
    }


def make_source_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with a source table's schema. Columns missing from a row are null."""
    column_names = DataType.fromDDL(SOURCE_TABLES[table]).names
    return create_literal_df(
        spark, [tuple(map(row.get, column_names)) for row in rows], SOURCE_TABLES[table]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(directory: str, pattern: str = "*.parquet") -> set[tuple[str, int]]:
    """Recursively list matching files with their modification times, so tests can detect rewrites."""
    return {
        (str(path), path.stat().st_mtime_ns)
        for path in Path(directory).rglob(pattern)
        if path.is_file()
    }


def list_active_files(
    warehouse: Warehouse, table: Table, *partitions: date | str
) -> set[str]:
    """Return the current data files of a table or the given partitions. Rewriting rows produces new files."""
    files = set(warehouse.read(table, partitions or None).inputFiles())
    assert files
    return files
