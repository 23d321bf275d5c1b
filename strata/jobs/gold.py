"""Full rebuilds and incremental per-month refreshes of Gold from the Silver tables."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import money
from strata.functions.dates import in_months, month_of, month_text
from strata.jobs.progress import changed_partitions, get_partition_fingerprints
from strata.operators.joins import union_all
from strata.plans import gold
from strata.scratch import materialized, scratch_scope
from strata.session import run_concurrently
from strata.sources import tables
from strata.sources.tables import Table
from strata.sources.warehouse import Warehouse, is_large_load, get_partition_values

_SALES_AGGREGATIONS = {
    tables.CATEGORY_SALES: gold.sales_by_category_month,
    tables.REGION_SALES: gold.sales_by_region_month,
}
_REVENUE_COLUMNS = {
    tables.FACT: "line_revenue",
    tables.CATEGORY_SALES: "revenue",
    tables.REGION_SALES: "revenue",
}


def catch_up(warehouse: Warehouse) -> None:
    """Incrementally refresh Gold after a Silver load, writing only the tables and months whose rows change."""
    if not all(map(warehouse.exists, tables.GOLD)):
        rebuild(warehouse)
        return
    with _track_silver_changes(warehouse) as (product_days, user_days, cart_days):
        products = warehouse.read(tables.PRODUCTS)
        users = warehouse.read(tables.USERS)
        updates = [
            (tables.DIM_USERS, gold.dim_users(users), user_days),
            (tables.DIM_PRODUCTS, gold.dim_products(products), product_days),
            (
                tables.PRICE_HISTORY,
                gold.build_product_price_history(products),
                product_days,
            ),
        ]
        steps = [
            partial(_overwrite_changed_months, warehouse, table, rows)
            for table, rows, changed in updates
            if changed
        ]
        run_concurrently(warehouse.spark, steps)

        months = set(map(month_text, cart_days))
        if product_days or user_days:
            stored_months = set(warehouse.partitions(tables.FACT))
            # Backfill missing months: an overwrite can fail after removing a partition but before replacing it.
            months |= (
                set(
                    map(
                        month_text,
                        get_partition_fingerprints(warehouse, tables.CART_ITEMS),
                    )
                )
                - stored_months
            )
            fact = warehouse.read(tables.FACT, stored_months - months)
            stale_months = (
                [gold.find_stale_product_months(fact, gold.price_list(products))]
                if product_days
                else []
            )
            stale_months += (
                [
                    gold.find_stale_location_months(
                        fact, warehouse.read(tables.DIM_USERS)
                    )
                ]
                if user_days
                else []
            )
            months.update(get_partition_values(tables.FACT, union_all(stale_months)))
        refresh_months(warehouse, months)


def rebuild(warehouse: Warehouse) -> dict[str, int]:
    """Replace all six Gold tables and return their row counts. Each keeps its old rows until its write completes."""
    counts = {}

    def replace_table(table: Table, rows: DataFrame) -> None:
        counts[table] = warehouse.replace(table, rows)

    def build_aggregate(table: Table) -> None:
        with changed_partitions(warehouse, tables.FACT, table):
            replace_table(
                table,
                _SALES_AGGREGATIONS[table](warehouse.read(tables.FACT), stored=True),
            )

    def build_sales(products: DataFrame) -> None:
        replace_table(tables.DIM_USERS, gold.dim_users(warehouse.read(tables.USERS)))
        replace_table(
            tables.FACT,
            _build_fact(warehouse, warehouse.read(tables.CART_ITEMS), products),
        )
        run_concurrently(
            warehouse.spark,
            [partial(build_aggregate, table) for table in _SALES_AGGREGATIONS],
        )

    with _track_silver_changes(warehouse), scratch_scope(warehouse.spark):
        products = warehouse.read(tables.PRODUCTS)
        if is_large_load(products):
            # Products are stored by snapshot. Repartition once, or all three tables that group by product shuffle them.
            products = materialized(gold.partition_by_product(products))
        run_concurrently(
            warehouse.spark,
            [
                partial(build_sales, products),
                lambda: replace_table(tables.DIM_PRODUCTS, gold.dim_products(products)),
                lambda: replace_table(
                    tables.PRICE_HISTORY, gold.build_product_price_history(products)
                ),
            ],
        )
    return {str(table): counts[table] for table in tables.GOLD}


def refresh_months(warehouse: Warehouse, months: Collection[str]) -> dict[str, int]:
    """Overwrite the given months of the fact table and both sales aggregates, and return the rows written to each."""
    if not all(map(warehouse.exists, tables.GOLD)):
        return rebuild(warehouse)
    fact = _build_fact(
        warehouse,
        read_items_for_months(warehouse, months),
        warehouse.read(tables.PRODUCTS),
    )
    counts = {
        str(tables.FACT): (
            warehouse.overwrite_partitions(tables.FACT, fact, months) if months else 0
        )
    }
    return counts | {
        str(table): _follow_fact(warehouse, table) for table in _SALES_AGGREGATIONS
    }


def refresh_category_months(
    warehouse: Warehouse, months: Collection[str], items: DataFrame, prices: DataFrame
) -> None:
    """Recompute category sales for the given months from all their line items, leaving other partitions untouched.

    Distinct counts are not additive, so a month is the smallest unit that can be refreshed exactly.
    """
    lines = gold.priced_lines(items.where(in_months("snapshot_date", months)), prices)
    warehouse.overwrite_partitions(
        tables.CATEGORY_SALES, gold.sales_by_category_month(lines), months
    )


def get_snapshot_months(records: DataFrame) -> list[str]:
    """Return the distinct months of the records' snapshot dates."""
    return [
        month
        for (month,) in records.select(month_of("snapshot_date")).distinct().collect()
    ]


def read_items_for_months(warehouse: Warehouse, months: Collection[str]) -> DataFrame:
    """Read the Silver cart items for the given months."""
    snapshots = warehouse.partitions(tables.CART_ITEMS)
    return warehouse.read(
        tables.CART_ITEMS, [day for day in snapshots if month_text(day) in months]
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, month count and revenue of each Gold table. The three revenue totals must reconcile."""
    return union_all(
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("n_rows"),
            (
                F.count_distinct("snapshot_month")
                if table.partition_by
                else F.lit(None)
            ).alias("n_months"),
            (
                money.total(_REVENUE_COLUMNS[table])
                if table in _REVENUE_COLUMNS
                else F.lit(None)
            ).alias("revenue"),
        )
        for table in tables.GOLD
    )


@contextmanager
def _track_silver_changes(warehouse: Warehouse) -> Iterator[list[list[str]]]:
    """Yield the product, user and cart item snapshots that have changed since the last Gold refresh."""
    with ExitStack() as stack:
        sources = (tables.PRODUCTS, tables.USERS, tables.CART_ITEMS)
        yield [
            stack.enter_context(changed_partitions(warehouse, source, tables.FACT))
            for source in sources
        ]


def _follow_fact(warehouse: Warehouse, table: Table) -> int:
    with changed_partitions(warehouse, tables.FACT, table) as months:
        sales = _SALES_AGGREGATIONS[table](
            warehouse.read(tables.FACT, months), stored=True
        )
        return warehouse.overwrite_partitions(table, sales, months) if months else 0


def _overwrite_changed_months(
    warehouse: Warehouse, table: Table, rows: DataFrame
) -> None:
    """Overwrite only the months that differ from `rows`. An unpartitioned table is replaced if any row differs."""
    with scratch_scope(warehouse.spark):
        rows = materialized(rows)
        combined = rows.unionByName(warehouse.read(table).select(rows.columns))
        changed_rows = combined.groupBy(rows.columns).count().where("count = 1")
        if not table.partition_by:
            if not changed_rows.isEmpty():
                warehouse.replace(table, rows)
        elif months := get_partition_values(table, changed_rows):
            warehouse.overwrite_partitions(
                table, rows.where(F.col(table.partition_by).isin(months)), months
            )


def _build_fact(
    warehouse: Warehouse, items: DataFrame, products: DataFrame
) -> DataFrame:
    return gold.build_fact_cart_items(
        items, gold.price_list(products), warehouse.read(tables.DIM_USERS)
    )
