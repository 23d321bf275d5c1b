"""End-to-end pipeline: raw zone to Bronze, Silver and Gold, followed by a health check.

Every step is idempotent and derives its pending work from stored files and tables. To resume an
interrupted run, start it again.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame

from strata.jobs import bronze, checks, gold, landing, silver
from strata.operators.joins import union_all
from strata.scratch import materialized, scratch_scope
from strata.session import run_concurrently
from strata.sources import files, tables
from strata.sources.raw_zone import RawZone, is_json_object
from strata.sources.schemas import DOMAINS
from strata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RunStoppedError(RuntimeError):
    """Raised when a stop is requested before a pipeline step."""


def new_batch_id(run_time: datetime) -> str:
    """Generate a unique batch ID for a run."""
    return (
        f"run-{run_time.astimezone(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )


def run(
    zone: RawZone,
    warehouse: Warehouse,
    batch_id: str | None = None,
    run_time: datetime | None = None,
    should_stop: Callable[[str], bool] = lambda step: False,
) -> dict[str, int]:
    """Load everything in the raw zone and return the row count of each table.

    A `batch_id` is generated if none is given. Layers run sequentially, and the domains within a layer load
    concurrently. `should_stop` is called before each step (`bronze.<domain>`, `silver.<domain>`, `gold`). If it returns
    True, running steps finish and `RunStoppedError` is raised, which allows a graceful shutdown ahead of a maintenance
    window.
    """
    run_time = run_time or datetime.now(timezone.utc)
    batch_id = batch_id or new_batch_id(run_time)

    def run_step(name: str, step: Callable[[], object]) -> None:
        if should_stop(name):
            raise RunStoppedError(f"batch {batch_id} stopped before {name}")
        step()

    def load_layer(layer: str, load_fn: Callable[[str], object]) -> None:
        steps = [
            partial(run_step, f"{layer}.{domain}", partial(load_fn, domain))
            for domain in DOMAINS
        ]
        run_concurrently(warehouse.spark, steps)

    with scratch_scope(warehouse.spark):
        listing = materialized(zone.listing())
        landing.validate_raw_zone(listing)
        load_layer(
            "bronze",
            lambda domain: bronze.ingest(
                warehouse, zone, domain, batch_id, run_time, listing
            ),
        )
    load_layer("silver", partial(silver.catch_up, warehouse))
    run_step("gold", partial(gold.catch_up, warehouse))
    counts = checks.validate_tables(warehouse)
    log.info("batch %s is loaded: %s", batch_id, counts)
    return counts


def poll(
    zone: RawZone,
    warehouse: Warehouse,
    batch_id: str | None = None,
    run_time: datetime | None = None,
) -> str | None:
    """Call `run` if files are pending or the last poll's run did not finish. Return its batch ID, or None if skipped."""
    run_time = run_time or datetime.now(timezone.utc)
    state_path = warehouse.folder("last_poll.json")
    with scratch_scope(warehouse.spark):
        listing = materialized(zone.listing())
        pending_files = union_all(
            bronze.find_pending_files(
                warehouse, table, listing.where(is_json_object(domain))
            )
            for domain, table in tables.BRONZE.items()
        )
        if pending_files.isEmpty() and all(
            line["finished"]
            for line in files.read_json_lines(warehouse.spark, state_path)
        ):
            return None
        landing.validate_raw_zone(listing)
    batch_id = batch_id or new_batch_id(run_time)
    files.write_json_lines(
        warehouse.spark, state_path, [{"batch_id": batch_id, "finished": False}]
    )
    run(zone, warehouse, batch_id, run_time)
    files.write_json_lines(
        warehouse.spark, state_path, [{"batch_id": batch_id, "finished": True}]
    )
    return batch_id


def land_and_run(
    responses: DataFrame,
    zone: RawZone,
    warehouse: Warehouse,
    batch_id: str | None = None,
    run_time: datetime | None = None,
) -> dict[str, int]:
    """Validate API responses, land the new payloads as files, then call `run`. A rerun lands and loads nothing."""
    with scratch_scope(warehouse.spark):
        landing.land_responses(warehouse, zone, responses)
    return run(zone, warehouse, batch_id, run_time)
