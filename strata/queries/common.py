"""Default dates and shared setup helpers for the query entry points."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strata.functions.dates import weekly_dates
from strata.jobs.silver import upsert_records
from strata.plans.layers import Layers, StoredLayers
from strata.scratch import new_scratch_path
from strata.session import run_concurrently
from strata.sources.dataset import read_raw
from strata.sources.raw_zone import RawZone
from strata.sources.tables import BRONZE, Table
from strata.sources.warehouse import Warehouse

# Report input: a directory of source tables or a populated warehouse.
Source = str | Warehouse


def utc_midnight(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime(year, month, day, tzinfo=timezone.utc)


# Expected weekly snapshot dates.
SCHEDULE = tuple(weekly_dates(date(2026, 3, 30), 26))
# Fixed run time, so files with no date in their key are assigned to the same snapshot on every run.
RUN_TIME = utc_midnight(2026, 5, 1)
# Cutoffs for two-step incremental loads: two load times and one file modification time.
FEBRUARY_START = utc_midnight(2026, 2, 1)
MARCH_START = utc_midnight(2026, 3, 1)
INITIAL_FILES_CUTOFF = utc_midnight(2026, 3, 10)


def get_layers(spark: SparkSession, source: Source, *domains: str) -> Layers:
    """Return a warehouse's stored layers, or lazy layers over a directory's records for `domains` (default: all)."""
    return (
        StoredLayers(source)
        if isinstance(source, Warehouse)
        else Layers(read_raw(spark, source, *domains))
    )


def create_scratch_zone(spark: SparkSession) -> RawZone:
    """Create an empty raw zone under the shared directory."""
    return RawZone(spark, new_scratch_path(spark, "raw"))


def write_and_read_back(
    table: Table, df: DataFrame, source: Source | None = None
) -> DataFrame:
    """Overwrite a table and read it back, using `source` if it is a warehouse and a scratch warehouse otherwise."""
    warehouse = (
        source if isinstance(source, Warehouse) else Warehouse.scratch(df.sparkSession)
    )
    warehouse.replace(table, df)
    return warehouse.read(table)


def build_silver_warehouse(
    spark: SparkSession,
    raw_by_domain: Mapping[str, DataFrame],
    with_bronze: bool = False,
) -> Warehouse:
    """Load raw records into Silver in a scratch warehouse, optionally also writing them unchanged to Bronze."""
    warehouse = Warehouse.scratch(spark)
    tasks = [
        partial(upsert_records, warehouse, domain, records)
        for domain, records in raw_by_domain.items()
    ]
    if with_bronze:
        tasks += [
            partial(warehouse.replace, BRONZE[domain], records)
            for domain, records in raw_by_domain.items()
        ]
    run_concurrently(spark, tasks)
    return warehouse
