"""Entry points for API ingestion and raw zone monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs import landing as landing_job
from strata.plans import ingestion, landing
from strata.queries.common import RUN_TIME, create_scratch_zone
from strata.scratch import materialized
from strata.session import entry_point
from strata.sources.dataset import read_table
from strata.sources.tables import RAW_ZONE_POLLS
from strata.sources.warehouse import Warehouse


@entry_point
def ingest_request_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each ingestion request into one API call per domain."""
    return ingestion.build_api_calls(read_table(spark, data_dir, "ingest_requests"))


@entry_point
def ingest_land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land new payloads in a raw zone, route failures and retries separately, and return each response's outcome."""
    responses = read_table(spark, data_dir, "api_responses")
    return landing_job.land_responses(
        Warehouse.scratch(spark), create_scratch_zone(spark), responses
    )


@entry_point
def request_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the retries and final outcome of each API call."""
    requests = read_table(spark, data_dir, "ingest_requests")
    return ingestion.summarize_call_outcomes(
        requests, read_table(spark, data_dir, "api_responses")
    )


@entry_point
def api_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p95 and p99 latency to a successful response, per month and domain."""
    return ingestion.compute_latency_percentiles(
        read_table(spark, data_dir, "api_responses")
    )


@entry_point
def landing_notification_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group landed files into bins with a maximum age of 20 seconds, producing one notification per bin."""
    validated = materialized(
        ingestion.validate_responses(read_table(spark, data_dir, "api_responses"))
    )
    landed = materialized(ingestion.deduplicate_payloads(validated))
    return ingestion.build_notification_bins(
        landed, read_table(spark, data_dir, "ingest_requests")
    )


@entry_point
def landing_completeness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count JSON files per expected domain. A load starts only if every domain has at least one."""
    return landing.count_files_per_domain(
        read_table(spark, data_dir, "landing_objects")
    )


@entry_point
def landing_scan_new_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the raw zone every 15 minutes against a stored watermark, and list the polls that trigger a load."""
    warehouse = Warehouse.scratch(spark)
    landing_job.scan_new_objects(
        warehouse, read_table(spark, data_dir, "landing_objects")
    )
    return warehouse.read(RAW_ZONE_POLLS)


@entry_point
def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw zone's files, bytes, records, unreadable files and duplicates per domain and snapshot."""
    return landing.build_file_inventory(read_table(spark, data_dir, "landing_objects"))


@entry_point
def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and JSON type in the raw files, with the first and last snapshot in which it appears."""
    return landing.profile_schema_drift(
        read_table(spark, data_dir, "landing_objects"), RUN_TIME
    )
