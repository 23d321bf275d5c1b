"""Post-load health checks and control totals. Every table must exist, and Silver and Gold must not be empty."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import money
from strata.operators.joins import union_all
from strata.plans.bronze import parse_key_date
from strata.sources import tables
from strata.sources.warehouse import Warehouse

PREVIEW_ROWS = 24


class HealthCheckError(RuntimeError):
    """Raised when required tables are missing or empty."""


class TableStatus(NamedTuple):
    """A table's status ('missing', 'empty' or 'ok'), its row count if it exists, and whether the status is an error."""

    layer: str
    table_name: str
    status: str
    n_rows: int | None
    is_error: bool


def get_table_statuses(warehouse: Warehouse) -> list[TableStatus]:
    """Return the status of all 13 tables. Existing tables are counted in a single job that reads no columns."""
    existing_tables = [table for table in tables.MEDALLION if warehouse.exists(table)]
    counts = dict.fromkeys(map(str, existing_tables), 0)
    if existing_tables:
        tagged_rows = union_all(
            warehouse.read(table).select(F.lit(str(table)).alias("table"))
            for table in existing_tables
        )
        counts.update(tagged_rows.groupBy("table").count().collect())
    statuses = []
    for table in tables.MEDALLION:
        n_rows = counts.get(str(table))
        status = {None: "missing", 0: "empty"}.get(n_rows, "ok")
        is_error = status == "missing" or (
            status == "empty" and table.layer != "bronze"
        )
        statuses.append(TableStatus(table.layer, table.name, status, n_rows, is_error))
    return statuses


def validate_tables(warehouse: Warehouse) -> dict[str, int]:
    """Return the row count of every table, or raise `HealthCheckError` listing all failures."""
    statuses = {
        f"{result.layer}.{result.table_name}": result
        for result in get_table_statuses(warehouse)
    }
    errors = [
        f"{name} is {result.status}"
        for name, result in statuses.items()
        if result.is_error
    ]
    if errors:
        raise HealthCheckError("; ".join(errors))
    return {name: result.n_rows for name, result in statuses.items()}


def preview_sales(warehouse: Warehouse) -> DataFrame:
    """Return the first rows of the category sales table for a post-load spot check."""
    return (
        warehouse.read(tables.CATEGORY_SALES)
        .orderBy("snapshot_month", "category")
        .limit(PREVIEW_ROWS)
    )


def compute_batch_totals(warehouse: Warehouse, batch_id: str) -> DataFrame:
    """Return a batch's file and Bronze row counts per domain, with current Silver counts and total fact revenue."""
    parts = []
    for domain, table in tables.BRONZE.items():
        rows_by_metric = {
            "n_files": warehouse.read(tables.get_loaded_files_table(table)).where(
                F.col("batch_id") == batch_id
            ),
            "n_inserted": warehouse.read(table).where(F.col("batch_id") == batch_id),
            "n_silver": warehouse.read(tables.TABLES_BY_NAME[f"silver.{domain}"]),
        }
        parts += [
            rows.selectExpr(f"'{domain}' AS source_domain", f"1 AS {name}")
            for name, rows in rows_by_metric.items()
        ]
    (revenue,) = (
        warehouse.read(tables.FACT)
        .agg(F.zeroifnull(money.total("line_revenue")))
        .first()
    )
    counts = [
        F.count(name).alias(name) for name in ("n_files", "n_inserted", "n_silver")
    ]
    totals = (
        union_all(parts)
        .groupBy("source_domain", F.lit(batch_id).alias("batch_id"))
        .agg(*counts)
    )
    return totals.withColumn("revenue", F.lit(revenue))


def compute_snapshot_totals(warehouse: Warehouse, default_date: date) -> DataFrame:
    """Return loaded file counts, Bronze and Silver row counts, and sales totals per snapshot.

    `default_date` is the snapshot date that the loads assigned to files with no date in their object key.
    """
    snapshot_date = F.coalesce(parse_key_date(), F.lit(default_date)).alias(
        "snapshot_date"
    )
    parts = [
        warehouse.read(tables.FACT).select("snapshot_date", "quantity", "line_revenue")
    ]
    for domain, table in tables.BRONZE.items():
        parts += [
            warehouse.read(tables.get_loaded_files_table(table)).select(
                snapshot_date, F.lit(1).alias("n_files")
            ),
            warehouse.read(table).selectExpr("snapshot_date", "1 AS n_records"),
            warehouse.read(tables.TABLES_BY_NAME[f"silver.{domain}"]).selectExpr(
                "snapshot_date", f"1 AS n_{domain}"
            ),
        ]
    return (
        union_all(parts)
        .groupBy("snapshot_date")
        .agg(
            *[
                F.count(f"n_{name}").alias(f"n_{name}")
                for name in ("files", "records", *tables.BRONZE)
            ],
            F.zeroifnull(F.sum("quantity")).alias("units_sold"),
            F.zeroifnull(money.total("line_revenue")).alias("revenue"),
        )
    )


def compare_product_prices(
    warehouse: Warehouse, previous_products: DataFrame
) -> DataFrame:
    """Compare Silver product prices with an earlier copy of the table, including lineage, version count and revenue.

    Every join input has a row per product and snapshot, so none is broadcast.
    """
    join_keys = list(tables.PRODUCTS.key)
    bronze_products = warehouse.read(tables.BRONZE["products"]).withColumnRenamed(
        "id", "product_id"
    )
    batches = bronze_products.select("record_hash", "snapshot_date", "batch_id")
    product_revenue = (
        warehouse.read(tables.FACT)
        .groupBy(join_keys)
        .agg(money.total("line_revenue").alias("revenue"))
    )
    return (
        warehouse.read(tables.PRODUCTS)
        .join(batches.hint("merge"), ["record_hash", "snapshot_date"])
        .join(
            bronze_products.groupBy(join_keys)
            .agg(F.count("*").alias("n_versions"))
            .hint("merge"),
            join_keys,
        )
        .join(
            previous_products.selectExpr(*join_keys, "price AS previous_price").hint(
                "merge"
            ),
            join_keys,
            "left",
        )
        .join(product_revenue.hint("merge"), join_keys, "left")
        .select(
            *join_keys,
            "source_file",
            "batch_id",
            "previous_price",
            "price",
            "n_versions",
            "revenue",
        )
        .fillna({"revenue": 0})
    )
