"""Bronze, Silver and Gold tables as lazy DataFrames, derived from raw records or read from a warehouse.

Reports use this interface, so the same report runs against either source.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import union_all
from strata.operators.ranking import get_top_ranked_per_key
from strata.plans import gold, silver
from strata.sources import tables
from strata.sources.warehouse import Warehouse


class Layers:
    """Lazy definitions of the tables that loading `raw` (records by domain) would write.

    No table is materialized or cached here. Catalyst optimizes the layers that a report uses as a single plan and
    prunes unused source columns.
    """

    def __init__(self, raw: Mapping[str, DataFrame]) -> None:
        self.raw = raw

    def loaded_before(self, cutoff: datetime) -> Layers:
        """Return the layers built only from records loaded before `cutoff`."""
        return Layers(
            {
                domain: records.where(F.col("loaded_at") < cutoff)
                for domain, records in self.raw.items()
            }
        )

    @property
    def entities(self) -> dict[str, DataFrame]:
        """Each domain's Silver table with one row per entity and snapshot."""
        return {"products": self.products, "users": self.users, "carts": self.carts}

    @cached_property
    def snapshots(self) -> list[date]:
        """The distinct snapshot dates across all domains, in ascending order."""
        dates = union_all(
            records.select("snapshot_date") for records in self.raw.values()
        ).distinct()
        return sorted(day for (day,) in dates.collect())

    @cached_property
    def products(self) -> DataFrame:
        return silver.products(self.raw["products"])

    @cached_property
    def users(self) -> DataFrame:
        return silver.users(self.raw["users"])

    @cached_property
    def cart_versions(self) -> DataFrame:
        return silver.cart_versions(self.raw["carts"])

    @cached_property
    def cart_items(self) -> DataFrame:
        return silver.cart_items(self.cart_versions)

    @cached_property
    def carts(self) -> DataFrame:
        return silver.carts(self.cart_versions)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.products)

    @cached_property
    def dim_users(self) -> DataFrame:
        return silver.get_current_users(self.raw["users"]).selectExpr(
            "user_id", *gold.USER_ATTRIBUTES
        )

    @cached_property
    def price_list(self) -> DataFrame:
        return gold.price_list(self.products)

    @cached_property
    def priced_lines(self) -> DataFrame:
        return gold.priced_lines(self.cart_items, self.price_list)

    @cached_property
    def month_end_lines(self) -> DataFrame:
        """The `priced_lines` at each cart's last snapshot of a month. Carts are filtered before they are exploded."""
        return gold.priced_lines(
            silver.cart_items(silver.get_month_end_versions(self.cart_versions)),
            self.price_list,
        )

    @cached_property
    def fact(self) -> DataFrame:
        return gold.build_fact_cart_items(
            self.cart_items, self.price_list, self.dim_users
        )

    @cached_property
    def category_sales(self) -> DataFrame:
        return gold.sales_by_category_month(self.priced_lines)

    @cached_property
    def region_sales(self) -> DataFrame:
        return gold.sales_by_region_month(self.fact)

    @cached_property
    def price_history(self) -> DataFrame:
        return gold.build_product_price_history(self.products)


def _stored_table_property(table: tables.Table) -> cached_property:
    return cached_property(lambda layers: layers.warehouse.read(table))


class StoredLayers(Layers):
    """Layers backed by warehouse tables, so monthly sales reports read aggregates instead of scanning every cart."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    @cached_property
    def raw(self) -> Mapping[str, DataFrame]:
        return {
            domain: self.warehouse.read(table)
            for domain, table in tables.BRONZE.items()
        }

    @cached_property
    def snapshots(self) -> list[date]:
        partitions = map(self.warehouse.partitions, tables.SILVER)
        return sorted(map(date.fromisoformat, set().union(*partitions)))

    @cached_property
    def month_end_lines(self) -> DataFrame:
        return get_top_ranked_per_key(
            self.fact, ["cart_id", "snapshot_month"], "snapshot_date DESC"
        )

    products = _stored_table_property(tables.PRODUCTS)
    users = _stored_table_property(tables.USERS)
    cart_versions = _stored_table_property(tables.CART_VERSIONS)
    cart_items = _stored_table_property(tables.CART_ITEMS)
    carts = _stored_table_property(tables.CARTS)
    dim_products = _stored_table_property(tables.DIM_PRODUCTS)
    dim_users = _stored_table_property(tables.DIM_USERS)
    priced_lines = _stored_table_property(tables.FACT)
    fact = _stored_table_property(tables.FACT)
    category_sales = _stored_table_property(tables.CATEGORY_SALES)
    region_sales = _stored_table_property(tables.REGION_SALES)
    price_history = _stored_table_property(tables.PRICE_HISTORY)
