"""Entry points for branching, time travel, lineage and snapshot history."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import money
from strata.jobs.publish import audit_and_publish
from strata.operators.joins import union_all
from strata.plans import history, lineage
from strata.queries.common import (
    FEBRUARY_START,
    MARCH_START,
    RUN_TIME,
    Source,
    get_layers,
    utc_midnight,
)
from strata.session import entry_point, run_concurrently, create_literal_df
from strata.sources.dataset import read_raw
from strata.sources.tables import FACT, PRODUCTS
from strata.sources.warehouse import Warehouse

CATALOG_AS_OF = date(2026, 1, 15)
FACT_COMMIT_TIMES = (utc_midnight(2026, 1, 1), MARCH_START, RUN_TIME)
FACT_AS_OF = utc_midnight(2026, 4, 15)


@entry_point
def branch_audit_publish(
    spark: SparkSession, data_dir: str, cutoff: datetime = FEBRUARY_START
) -> DataFrame:
    """Run write-audit-publish for raw and then cleaned products on separate branches, and return both audit results."""
    main = Warehouse.scratch(spark)
    layers = get_layers(spark, data_dir, "products")
    main.replace(PRODUCTS, layers.loaded_before(cutoff).products)
    candidates = {
        "unchecked": layers.raw["products"].withColumnRenamed("id", "product_id"),
        "cleaned": layers.products,
    }
    attempts = []
    for attempt, (branch_name, df) in enumerate(candidates.items(), start=1):
        branch = main.on_branch(branch_name)
        branch.replace(PRODUCTS, df)
        n_before = main.count(PRODUCTS)
        audit = audit_and_publish(branch)[PRODUCTS]
        attempts.append(
            (
                attempt,
                branch_name,
                audit.n_rows,
                audit.n_violations,
                audit.passed,
                n_before,
                main.count(PRODUCTS),
            )
        )
    return create_literal_df(
        spark,
        attempts,
        "attempt int, branch string, n_branch_rows bigint, n_violations bigint, is_published boolean, "
        "n_main_before bigint, n_main_after bigint",
    )


@entry_point
def branch_compare(
    spark: SparkSession, data_dir: str, cutoff: datetime = MARCH_START
) -> DataFrame:
    """Diff the fact table between main (loads before `cutoff`) and a work branch (all loads)."""
    main = Warehouse.scratch(spark)
    layers = get_layers(spark, data_dir)
    branch = main.on_branch("work")
    run_concurrently(
        spark,
        [
            lambda: main.replace(FACT, layers.loaded_before(cutoff).fact),
            lambda: branch.replace(FACT, layers.fact),
        ],
    )
    return history.diff_fact_tables(main.read(FACT), branch.read(FACT))


@entry_point
def time_travel_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit three versions of the fact table, then read it by version number, by timestamp and at its latest version."""
    warehouse = Warehouse.scratch(spark)
    layers = get_layers(spark, data_dir)
    for committed_at in FACT_COMMIT_TIMES:
        warehouse.replace(FACT, layers.loaded_before(committed_at).fact, committed_at)
    versions_by_mode = {
        "by_version": warehouse.version(FACT, version_no=1),
        "by_time": warehouse.version(FACT, as_of=FACT_AS_OF),
        "current": warehouse.version(FACT),
    }
    lines = union_all(
        warehouse.read(FACT, version=version).withColumns(
            {"read_as": F.lit(read_mode), "version_no": F.lit(version.version_no)}
        )
        for read_mode, version in versions_by_mode.items()
    )
    return lines.groupBy("read_as", "snapshot_month", "version_no").agg(
        F.count("*").alias("n_lines"),
        F.sum("quantity").alias("units_sold"),
        money.total("line_revenue").alias("revenue"),
    )


@entry_point
def fact_line_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each sales line to its source cart, product and user records and their batches."""
    return lineage.build_line_lineage(read_raw(spark, data_dir))


@entry_point
def catalog_as_of_date(
    spark: SparkSession, source: Source, day: date = CATALOG_AS_OF
) -> DataFrame:
    """Return the product catalog as of `day`, which may fall between snapshots."""
    return history.get_catalog_as_of(
        get_layers(spark, source, "products").products, day
    )


@entry_point
def table_load_history(spark: SparkSession, source: Source) -> DataFrame:
    """List each raw table's loads in order, with a summary of the records each one added."""
    return history.build_load_history(get_layers(spark, source).raw)


@entry_point
def load_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Count new, late-arriving, unchanged and corrected records per load, to show how long past data keeps changing."""
    return history.summarize_batch_changes(get_layers(spark, source).raw)


@entry_point
def region_attribution_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Report historical sales reattributed to another region after customer address changes."""
    layers = get_layers(spark, source)
    return history.compute_region_shifts(layers.fact, layers.users, layers.snapshots)


@entry_point
def user_address_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an address history with validity periods (SCD Type 2) from the weekly user snapshots."""
    return history.build_address_history(get_layers(spark, source, "users").users)


@entry_point
def catalog_change_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Derive added, removed and changed products from consecutive catalog snapshots."""
    return history.detect_catalog_changes(
        get_layers(spark, source, "products").products
    )


@entry_point
def fact_point_in_time(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each cart line with the product price and customer location as of its snapshot date."""
    layers = get_layers(spark, source)
    return history.build_point_in_time_fact(
        layers.cart_items, layers.products, layers.users, layers.snapshots
    )
