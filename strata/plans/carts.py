"""Cart-level analytics: size distribution and changes between consecutive snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import month_of
from strata.plans import silver

# Band labels keyed by inclusive upper bound on distinct products. Larger carts fall into TOP_SIZE_BAND.
SIZE_BANDS = {0: "empty", 1: "1", 4: "2-4", 9: "5-9"}
TOP_SIZE_BAND = "10+"


def compute_size_distribution(cart_versions: DataFrame) -> DataFrame:
    """Compute cart count (once per snapshot), units and share of the month's carts per month and size band.

    Carts with no valid lines are included: no other report covers them, and an increase indicates a source issue.
    """
    band_cases = [
        F.when(F.col("n_distinct_products") <= upper_bound, band)
        for upper_bound, band in SIZE_BANDS.items()
    ]
    band = F.coalesce(*band_cases, F.lit(TOP_SIZE_BAND))
    return (
        silver.carts(cart_versions, keep_empty=True)
        .groupBy(
            month_of("snapshot_date").alias("snapshot_month"), band.alias("size_band")
        )
        .agg(F.count("*").alias("n_carts"), F.sum("total_quantity").alias("units"))
        .withColumn(
            "cart_share",
            F.col("n_carts")
            / F.sum("n_carts").over(Window.partitionBy("snapshot_month")),
        )
    )


def detect_cart_changes(cart_versions: DataFrame) -> DataFrame:
    """Detect products added, removed or changed in quantity since each cart's previous snapshot.

    The nested line arrays are compared first, so only changed carts are exploded. A cart has at most
    one version per calendar day, which bounds the window partition size.
    """
    cart_window = Window.partitionBy("cart_id").orderBy("snapshot_date")
    changed_carts = cart_versions.withColumns(
        {
            "previous_date": F.lag("snapshot_date").over(cart_window),
            "previous": F.lag("lines").over(cart_window),
        }
    ).where(F.col("lines") != F.col("previous"))
    exploded_lines = changed_carts.selectExpr(
        "*", "posexplode(concat(previous, lines)) AS (at, line)"
    )
    old = F.col("old_quantity")
    new = F.col("new_quantity")
    change_type = (
        F.when(old == 0, "added")
        .when(new == 0, "removed")
        .when(new > old, "increased")
        .otherwise("decreased")
    )
    return (
        exploded_lines.groupBy(
            "cart_id", "snapshot_date", "previous_date", "line.product_id"
        )
        .agg(
            F.expr("sum(if(at < size(previous), line.quantity, 0)) AS old_quantity"),
            F.expr("sum(if(at < size(previous), 0, line.quantity)) AS new_quantity"),
        )
        .where(old != new)
        .withColumn("edit", change_type)
    )
