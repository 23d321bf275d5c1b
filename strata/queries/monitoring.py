"""Queries for the platform's monitoring dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import monitoring
from strata.session import entry_point
from strata.sources.dataset import read_table


@entry_point
def metric_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute rates of the byte and request counters at one-minute intervals."""
    return monitoring.compute_counter_rates(
        read_table(spark, data_dir, "metric_samples")
    )


@entry_point
def metric_gauge_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute time series by label for the targets-up, queued-files and bucket-objects gauges."""
    return monitoring.compute_gauge_series(
        read_table(spark, data_dir, "metric_samples")
    )


@entry_point
def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outage periods from each service's up/down samples."""
    return monitoring.detect_outages(read_table(spark, data_dir, "metric_samples"))


@entry_point
def service_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target's hourly availability (share of up samples) and flag whether it met the SLO."""
    return monitoring.compute_availability(
        read_table(spark, data_dir, "metric_samples")
    )
