"""End-to-end loads to Gold: full load, restart, scheduled loads, API ingestion and backfill."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import money
from strata.jobs import backfill, checks, medallion
from strata.jobs.landing import IncompleteRawZoneError
from strata.operators.joins import union_all
from strata.plans import sales
from strata.plans.backfill import compute_weekly_totals
from strata.queries.common import (
    INITIAL_FILES_CUTOFF,
    RUN_TIME,
    SCHEDULE,
    utc_midnight,
    create_scratch_zone,
)
from strata.session import entry_point, create_literal_df
from strata.sources import tables
from strata.sources.dataset import read_raw, read_table
from strata.sources.warehouse import Warehouse

POLL_TIMES = tuple(utc_midnight(2026, month, 1) for month in (2, 3, 4, 5))


@entry_point
def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files through all layers and aggregate the fact table by month, category and region."""
    warehouse = Warehouse.scratch(spark)
    raw_zone = create_scratch_zone(spark)
    raw_zone.put(read_table(spark, data_dir, "landing_objects"))
    medallion.run(raw_zone, warehouse, run_time=RUN_TIME)
    return sales.aggregate_by_month_category_region(warehouse.read(tables.FACT))


@entry_point
def medallion_restart(
    spark: SparkSession, data_dir: str, cutoff: datetime = INITIAL_FILES_CUTOFF
) -> DataFrame:
    """Run one load, interrupt a second after Bronze and Silver products, resume it, and count rows per table."""
    warehouse = Warehouse.scratch(spark)
    raw_zone = create_scratch_zone(spark)
    landing_objects = read_table(spark, data_dir, "landing_objects")
    is_before_cutoff = F.col("last_modified") < cutoff
    raw_zone.put(landing_objects.where(is_before_cutoff))
    medallion.run(raw_zone, warehouse, "first", RUN_TIME)
    raw_zone.put(landing_objects.where(~is_before_cutoff))
    with suppress(medallion.RunStoppedError):
        medallion.run(
            raw_zone,
            warehouse,
            "second",
            RUN_TIME,
            lambda step: step in ("silver.users", "silver.carts"),
        )
    medallion.run(raw_zone, warehouse, "second", RUN_TIME)

    n_first_batch = F.count_if(F.col("batch_id") == "first")
    return union_all(
        warehouse.read(table).agg(
            F.lit(table.layer).alias("layer"),
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("n_rows"),
            (n_first_batch if table.layer == "bronze" else F.lit(None)).alias(
                "n_first_batch"
            ),
            (
                money.total("line_revenue") if table == tables.FACT else F.lit(None)
            ).alias("revenue"),
        )
        for table in tables.MEDALLION
    )


@entry_point
def medallion_scheduled_loads(
    spark: SparkSession, data_dir: str, polls: Sequence[datetime] = POLL_TIMES
) -> DataFrame:
    """Load the new files from each poll as a separate batch and report the totals per run."""
    warehouse = Warehouse.scratch(spark)
    raw_zone = create_scratch_zone(spark)
    landing_objects = read_table(spark, data_dir, "landing_objects")
    run_totals = []
    first_poll_index = sum(
        ((F.col("last_modified") > poll_time).cast("int") for poll_time in polls[:-1]),
        F.lit(0),
    )
    for poll_index, run_at in enumerate(polls):
        raw_zone.put(landing_objects.where(first_poll_index == poll_index))
        with suppress(IncompleteRawZoneError):
            if batch_id := medallion.poll(raw_zone, warehouse, run_time=run_at):
                run_totals += [
                    (run_at, *row)
                    for row in checks.compute_batch_totals(
                        warehouse, batch_id
                    ).collect()
                ]
    totals_ddl = "n_files bigint, n_inserted bigint, n_silver bigint, revenue double"
    return create_literal_df(
        spark,
        run_totals,
        f"run_at timestamp, source_domain string, batch_id string, {totals_ddl}",
    )


@entry_point
def ingest_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the API responses, load the files through all layers, and return control totals per snapshot."""
    warehouse = Warehouse.scratch(spark)
    responses = read_table(spark, data_dir, "api_responses")
    medallion.land_and_run(
        responses, create_scratch_zone(spark), warehouse, run_time=RUN_TIME
    )
    return checks.compute_snapshot_totals(warehouse, RUN_TIME.date())


@entry_point
def backfill_weekly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 26 weekly snapshots from the current state and return the totals per week."""
    warehouse = Warehouse.scratch(spark)
    limits = backfill.run(
        read_raw(spark, data_dir),
        create_scratch_zone(spark),
        warehouse,
        SCHEDULE[-1],
        len(SCHEDULE),
    )
    return compute_weekly_totals(
        limits,
        *map(
            warehouse.read, (tables.PRODUCTS, tables.USERS, tables.CARTS, tables.FACT)
        ),
    )
