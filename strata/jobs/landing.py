"""Jobs that land API responses in the raw zone and poll it for new files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import EPOCH, month_of, to_utc_date
from strata.operators.joins import union_all
from strata.operators.ranking import latest_per
from strata.plans import ingestion, landing
from strata.scratch import (
    materialized,
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
)
from strata.session import run_concurrently
from strata.sources.merges import insert_missing
from strata.sources.raw_zone import RawZone
from strata.sources.schemas import DOMAINS
from strata.sources.tables import (
    LANDED_RESPONSES,
    RAW_ZONE_POLLS,
    RESPONSE_ERRORS,
    RESPONSE_RETRIES,
    Table,
)
from strata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class IncompleteRawZoneError(RuntimeError):
    """Raised when an expected domain has no JSON files."""


def validate_raw_zone(listing: DataFrame, domains: Sequence[str] = DOMAINS) -> None:
    """Raise `IncompleteRawZoneError` naming any domains that have no JSON files in the listing."""
    missing = [
        row.source_domain
        for row in landing.count_files_per_domain(listing, domains).collect()
        if not row.is_present
    ]
    if missing:
        raise IncompleteRawZoneError(f"no JSON files for: {', '.join(missing)}")


def scan_new_objects(
    warehouse: Warehouse,
    listing: DataFrame,
    load_fn: Callable[[], object] | None = None,
) -> bool:
    """Return whether any listed JSON file is newer than the watermark. If so, call `load_fn` and advance the watermark.

    The watermark is the latest one in the poll log. It is written after the load, so a failed load is retried.
    """
    watermark = EPOCH
    if warehouse.exists(RAW_ZONE_POLLS):
        (watermark_us,) = (
            warehouse.read(RAW_ZONE_POLLS).agg(F.max(F.unix_micros("new_mark"))).first()
        )
        watermark += timedelta(microseconds=watermark_us or 0)
    with scratch_scope(warehouse.spark):
        polls, n_polls = materialize_with_count(
            landing.find_triggering_polls(listing, watermark)
        )
        if n_polls and load_fn:
            load_fn()
        if n_polls or not warehouse.exists(RAW_ZONE_POLLS):
            warehouse.append(RAW_ZONE_POLLS, polls)
    return n_polls > 0


def land_responses(
    warehouse: Warehouse, zone: RawZone, responses: DataFrame
) -> DataFrame:
    """Write new payloads to the raw zone, record errors and retries, and return each response's outcome."""
    responses = with_received_month(responses)
    rejected = ingestion.get_rejected_responses(responses)
    is_retry = F.col("outcome") == "retry"
    retries = rejected.where(is_retry).withColumn(
        "due_at", F.col("received_at") + F.lit(ingestion.RETRY_DELAY)
    )
    validated, recently_landed = check_against_ledger(
        warehouse, LANDED_RESPONSES, responses
    )
    run_concurrently(
        warehouse.spark,
        [
            lambda: _land(warehouse, zone, responses, validated, recently_landed),
            lambda: insert_missing(
                warehouse, RESPONSE_ERRORS, rejected.where(~is_retry)
            ),
            lambda: insert_missing(warehouse, RESPONSE_RETRIES, retries),
        ],
    )
    return ingestion.classify_responses(validated, warehouse.read(LANDED_RESPONSES))


def with_received_month(responses: DataFrame) -> DataFrame:
    """Add `received_month`, the partition column of the response tables."""
    return responses.withColumn("received_month", month_of(to_utc_date("received_at")))


def check_against_ledger(
    warehouse: Warehouse, ledger: Table, responses: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the validated responses and the ledger entries within their deduplication window.

    Entries more than 30 days before the earliest response are ignored, and files in older partitions are never listed.
    """
    earliest = F.min(F.unix_micros("received_at"))
    validated, metrics = materialize_with_metrics(
        ingestion.validate_responses(responses), earliest=earliest
    )
    if metrics["earliest"] is None or not warehouse.exists(ledger):
        return validated, None
    cutoff = (
        EPOCH + timedelta(microseconds=metrics["earliest"]) - ingestion.DEDUP_WINDOW
    )
    months = [
        month for month in warehouse.partitions(ledger) if month >= f"{cutoff:%Y-%m}"
    ]
    return validated, warehouse.read(ledger, months).where(
        F.col("received_at") > cutoff
    )


def _land(
    warehouse: Warehouse,
    zone: RawZone,
    responses: DataFrame,
    validated: DataFrame,
    recently_landed: DataFrame | None,
) -> None:
    """Write new payloads, then update the ledger. If a run fails in between, the retry rewrites the same files."""
    new_payloads = materialized(
        ingestion.deduplicate_payloads(validated, recently_landed)
    )
    candidates = [new_payloads.withColumn("is_fresh", F.lit(True))] + (
        [] if recently_landed is None else [recently_landed]
    )
    payloads_to_write = latest_per(
        union_all(candidates), ["object_key"], ["received_at", "response_id"]
    ).where("is_fresh")
    # Deduplicate before the join: duplicates compress so well that AQE would not detect their partition as skewed.
    successes = responses.where(F.col("status_code") == 200)
    bodies = latest_per(successes, ["response_id"], ["received_at"]).select(
        "response_id", "body"
    )
    n_files = zone.put(bodies.join(payloads_to_write.hint("merge"), "response_id"))
    n_landed = warehouse.append(LANDED_RESPONSES, new_payloads)
    log.info("landed %d responses in %d files", n_landed, n_files)
