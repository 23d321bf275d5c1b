"""Record-level lineage from sales lines to their source records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import money
from strata.operators.joins import lookup_join
from strata.operators.ranking import latest_per
from strata.plans import silver


def build_line_lineage(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return each fact line with the `record_no` and `batch_id` of its cart, price and customer records.

    `price_source` indicates whether the line uses its snapshot's price, the product's current price, or none.
    Each product's records are aggregated into one row, bounded in size by the number of snapshot dates, so each
    dimension is joined only once.
    """
    lines = silver.cart_items(
        silver.cart_versions(raw["carts"], ["batch_id"]), ["record_no", "batch_id"]
    )
    price_struct = "struct(price, record_no, batch_id)"
    prices = (
        silver.get_latest_valid_records(raw["products"], "products")
        .groupBy(F.col("id").alias("product_id"))
        .agg(
            F.expr(
                f"map_from_entries(collect_list(struct(snapshot_date, {price_struct}))) AS dated"
            ),
            F.expr(f"max_by({price_struct}, snapshot_date) AS newest"),
        )
    )
    order_by = ["snapshot_date", *silver.get_version_columns(raw["users"])]
    users = latest_per(
        silver.filter_valid_records(raw["users"], "users"), ["id"], order_by
    ).selectExpr(
        "id AS user_id", "record_no AS user_record_no", "batch_id AS user_batch_id"
    )
    joined = lookup_join(lookup_join(lines, users, ["user_id"]), prices, ["product_id"])
    source = "CASE WHEN newest IS NULL THEN 'none' WHEN dated[snapshot_date] IS NULL THEN 'current' ELSE 'snapshot' END"
    return joined.withColumn(
        "priced", F.expr("coalesce(dated[snapshot_date], newest)")
    ).select(
        "cart_id",
        "product_id",
        "snapshot_date",
        money.line_amount("quantity", "priced.price").alias("line_revenue"),
        F.col("record_no").alias("cart_record_no"),
        F.col("batch_id").alias("cart_batch_id"),
        F.expr(source).alias("price_source"),
        F.col("priced.record_no").alias("price_record_no"),
        F.col("priced.batch_id").alias("price_batch_id"),
        "user_record_no",
        "user_batch_id",
    )
