"""SQL interface to the warehouse: published views and ad hoc queries."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame

from strata.functions import money
from strata.sources import tables
from strata.sources.tables import Table
from strata.sources.warehouse import MAIN_BRANCH, TableNotFoundError, Warehouse

SALES_TREND = Table("gold", "sales_trend")
CUSTOMER_360 = Table("gold", "customer_360")
REQUEST_MATCHES = Table("live", "request_matches")
LIVE_DIM_USERS = Table("live", "dim_users")

VIEW_QUERIES = {
    SALES_TREND: """
        SELECT snapshot_month, category, revenue, units_sold, n_carts FROM {gold.agg_sales_by_category_month}
    """,
    # Aggregate the fact table to one row per customer before the join, so the guest account does not cause skew.
    CUSTOMER_360: f"""
        SELECT user_id, full_name, us_region, n_carts, revenue
        FROM {{gold.dim_users}}
        JOIN (
            SELECT user_id, count(DISTINCT cart_id) AS n_carts, {money.total_sql("line_revenue")} AS revenue
            FROM {{gold.fact_cart_items}}
            GROUP BY user_id
        ) USING (user_id)
    """,
    REQUEST_MATCHES: """
        SELECT request_id, response_id, requested_at, source_domain, latency_ms
        FROM (SELECT request_id, happened_at AS requested_at FROM {live.traffic} WHERE response_id IS NULL)
        LEFT JOIN (SELECT * EXCEPT (requested_at, day) FROM {live.answers}) USING (request_id)
    """,
    LIVE_DIM_USERS: """
        SELECT * EXCEPT (version, bucket, place)
        FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY version DESC) AS place FROM {live.user_states})
        WHERE place = 1
    """,
}


def publish_view(warehouse: Warehouse, view: Table) -> str:
    """Create or replace a view and return its name. It is not materialized, so it reflects every Gold rebuild."""
    return warehouse.create_view(
        view, _resolve_table_names(warehouse, VIEW_QUERIES[view])
    )


def register_all(warehouse: Warehouse) -> list[str]:
    """Register the stored tables, and the views whose source tables exist, in the session catalog."""
    stored_tables = dict.fromkeys(
        [*warehouse.main.written_tables(), *warehouse.written_tables()]
    )
    names = list(map(warehouse.qualified_name, stored_tables))
    for view in VIEW_QUERIES:
        with suppress(TableNotFoundError):
            names.append(publish_view(warehouse, view))
    return names


def run_sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run Spark SQL over the tables and views.

    Use plain names such as `silver.products` for main, and branch-qualified names such as `silver__work.products`
    for a branch. A name in braces is resolved using the warehouse's branch and prefix.
    """
    register_all(warehouse.main)
    if warehouse.branch != MAIN_BRANCH:
        register_all(warehouse)
    return warehouse.spark.sql(_resolve_table_names(warehouse, query))


def read_view(warehouse: Warehouse, view: Table) -> DataFrame:
    """Publish a view and return its rows."""
    return warehouse.spark.table(publish_view(warehouse, view))


def _resolve_table_names(warehouse: Warehouse, query: str) -> str:
    for table in (*tables.ALL_TABLES, *VIEW_QUERIES):
        if f"{{{table}}}" in query:
            name = (
                publish_view(warehouse, table)
                if table in VIEW_QUERIES
                else warehouse.qualified_name(table)
            )
            query = query.replace(f"{{{table}}}", name)
    return query
