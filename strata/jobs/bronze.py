"""Bronze ingestion. Tables are append-only, and a redelivered record keeps its original lineage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.ranking import with_global_row_number
from strata.plans import bronze, open_schema
from strata.scratch import materialized, materialize_with_metrics, scratch_scope
from strata.session import run_concurrently
from strata.sources import tables
from strata.sources.merges import insert_missing
from strata.sources.raw_zone import RawZone, is_json_object, build_listing_metrics
from strata.sources.tables import Table
from strata.sources.warehouse import Warehouse, get_partition_values

log = logging.getLogger(__name__)

MANUAL_BATCH = "manual"
# Large loads commit their progress in chunks of this many files.
FILES_PER_ROUND = 50_000
# Columns that identify a specific version of a file.
_FILE_VERSION_COLUMNS = ("object_key", "modified_us", "n_bytes")


@dataclass(frozen=True)
class LoadReport:
    """Counts of distinct input records, inserted records, unreadable files, and table rows after the load."""

    n_candidates: int = 0
    n_inserted: int = 0
    n_unreadable: int = 0
    n_stored: int = 0

    def followed_by(self, next_report: LoadReport) -> LoadReport:
        """Combine this report with the report of a subsequent load."""
        return LoadReport(
            self.n_candidates + next_report.n_candidates,
            self.n_inserted + next_report.n_inserted,
            self.n_unreadable + next_report.n_unreadable,
            self.n_stored + next_report.n_inserted,
        )


def ingest(
    warehouse: Warehouse,
    zone: RawZone,
    domain: str,
    batch_id: str = MANUAL_BATCH,
    run_time: datetime | None = None,
    listing: DataFrame | None = None,
) -> LoadReport:
    """Load a domain's new and modified JSON files using its declared schema. A missing or empty folder is a no-op.

    Columns added to the table are populated from JSON fields of the same name. Pass an existing `listing` to avoid
    listing the raw zone again.
    """
    load_fn = partial(
        load_objects,
        warehouse,
        domain,
        batch_id=batch_id,
        run_time=run_time or datetime.now(timezone.utc),
    )
    files = (zone.listing(domain) if listing is None else listing).where(
        is_json_object(domain)
    )
    return _ingest(warehouse, zone, tables.BRONZE[domain], files, batch_id, load_fn)


def ingest_schemaless(
    warehouse: Warehouse,
    zone: RawZone,
    domain: str | None = None,
    batch_id: str = MANUAL_BATCH,
    run_time: datetime | None = None,
) -> dict[str, LoadReport]:
    """Like `ingest`, but without a declared schema. Loads the given domain, or by default every domain with files.

    Each domain has its own table, which gains a column for every new field; see `strata.plans.open_schema`.
    """
    run_time = run_time or datetime.now(timezone.utc)

    def ingest_domain(name: str) -> LoadReport:
        def load_chunk(objects: DataFrame) -> LoadReport:
            rows = open_schema.parse_schemaless_records(objects, batch_id, run_time)
            return _load(
                warehouse, table, rows, partial(_evolve_schema, warehouse, table)
            )

        table = tables.open_records(name)
        return _ingest(
            warehouse,
            zone,
            table,
            listing.where(is_json_object(name)),
            batch_id,
            load_chunk,
        )

    with scratch_scope(warehouse.spark):
        listing = materialized(
            zone.listing(domain).where(
                is_json_object() & F.col("object_key").like("%/%/%")
            )
        )
        domains = sorted(
            name
            for (name,) in listing.select(bronze.parse_key_domain())
            .distinct()
            .collect()
        )
        return dict(
            zip(
                domains,
                run_concurrently(
                    warehouse.spark, [partial(ingest_domain, name) for name in domains]
                ),
            )
        )


def find_pending_files(
    warehouse: Warehouse, table: Table, listing: DataFrame
) -> DataFrame:
    """Return listed files whose current version is not in the Bronze table's ledger. Does not rely on a time cutoff."""
    files = listing.withColumn("modified_us", F.unix_micros("last_modified"))
    ledger = tables.get_loaded_files_table(table)
    if not warehouse.exists(ledger):
        return files
    return files.join(
        warehouse.read(ledger).hint("merge"), list(_FILE_VERSION_COLUMNS), "left_anti"
    )


def load_objects(
    warehouse: Warehouse,
    domain: str,
    objects: DataFrame,
    batch_id: str,
    run_time: datetime | None = None,
) -> LoadReport:
    """Insert new records from a domain's objects and quarantine unreadable files. Does not populate `n_stored`."""
    table = tables.BRONZE[domain]
    stored_columns = warehouse.version(table).schema if warehouse.exists(table) else ()
    rows = bronze.parse_declared_records(
        objects,
        domain,
        batch_id,
        run_time or datetime.now(timezone.utc),
        stored_columns,
    )
    return _load(warehouse, table, rows)


def merge_parsed_records(warehouse: Warehouse, domain: str, raw: DataFrame) -> int:
    """Insert new records from an already parsed DataFrame and return the number inserted."""
    table = tables.BRONZE[domain]
    snapshots = get_partition_values(table, raw) if warehouse.exists(table) else None
    packed_keys = {"record_hash": F.unhex("record_hash")}
    return insert_missing(
        warehouse,
        table,
        bronze.deduplicate_raw_records(raw, domain),
        snapshots,
        packed=packed_keys,
    )


def _ingest(
    warehouse: Warehouse,
    zone: RawZone,
    table: Table,
    listing: DataFrame,
    batch_id: str,
    load_fn: Callable[[DataFrame], LoadReport],
) -> LoadReport:
    """Load pending files in chunks. The ledger is updated after each chunk is written, so a failed load can resume."""
    report = LoadReport(n_stored=warehouse.count(table))
    with scratch_scope(warehouse.spark):
        for chunk, metrics in _iter_file_chunks(
            find_pending_files(warehouse, table, listing).select(
                "path", *_FILE_VERSION_COLUMNS
            )
        ):
            report = report.followed_by(load_fn(zone.read_listed(chunk, **metrics)))
            loaded_files = chunk.select(
                *_FILE_VERSION_COLUMNS, F.lit(batch_id).alias("batch_id")
            )
            warehouse.append(
                tables.get_loaded_files_table(table), loaded_files.coalesce(1)
            )
    log.info("%s: %s", table, report)
    return report


def _iter_file_chunks(files: DataFrame) -> Iterator[tuple[DataFrame, dict[str, int]]]:
    """Yield file chunks and their metrics in fetch order, so records get the same lineage as in an unchunked load."""
    files, metrics = materialize_with_metrics(files, **build_listing_metrics())
    if metrics["n_files"] > FILES_PER_ROUND:
        timestamped_files = files.withColumn("fetched_at", bronze.parse_key_timestamp())
        ranked_files = materialized(
            with_global_row_number(
                timestamped_files, ["fetched_at NULLS LAST", "object_key"]
            )
        )
        for offset in range(0, metrics["n_files"], FILES_PER_ROUND):
            chunk = ranked_files.where(
                F.col("row_rank").between(offset + 1, offset + FILES_PER_ROUND)
            )
            yield materialize_with_metrics(chunk, **build_listing_metrics())
    elif metrics["n_files"]:
        yield files, metrics


def _load(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> LoadReport:
    """Deduplicate and insert rows. They are staged so each file is parsed once; duplicates are found by hash alone."""
    is_record = F.col("record_hash").isNotNull()

    def insert_records(records: DataFrame) -> tuple[int, int]:
        counts = (
            records.groupBy("snapshot_date")
            .agg(F.count("*"), F.count_distinct(F.unhex("record_hash")))
            .collect()
        )
        distinct_counts = {day: n_distinct for day, _, n_distinct in counts}
        if not distinct_counts:
            return 0, 0
        days_with_duplicates = {
            day for day, n_rows, n_distinct in counts if n_rows > n_distinct
        }
        deduplicated = bronze.deduplicate_file_records(
            records, days_with_duplicates, distinct_counts.keys() - days_with_duplicates
        )
        return sum(distinct_counts.values()), insert_missing(
            warehouse, table, transform(deduplicated), list(distinct_counts)
        )

    def quarantine_files(staged: DataFrame, n_unreadable: int) -> None:
        if n_unreadable:
            unreadable = staged.where(~is_record).select(
                "source_file", "source_domain", "batch_id", "loaded_at"
            )
            insert_missing(
                warehouse,
                tables.get_unreadable_files_table(table),
                unreadable.distinct(),
            )

    with scratch_scope(warehouse.spark):
        staged, metrics = materialize_with_metrics(
            rows, n_unreadable=F.count_if(~is_record)
        )
        steps = [
            partial(insert_records, staged.where(is_record)),
            partial(quarantine_files, staged, metrics["n_unreadable"]),
        ]
        (n_records, n_inserted), _ = run_concurrently(warehouse.spark, steps)
    return LoadReport(n_records, n_inserted, metrics["n_unreadable"])


def _evolve_schema(warehouse: Warehouse, table: Table, records: DataFrame) -> DataFrame:
    """Add a column to a schemaless table for each new field, and return the records with all the table's columns."""
    stored_schema = warehouse.version(table).schema if warehouse.exists(table) else []
    known_columns = [
        column for column in stored_schema if column.name not in records.columns
    ]
    new_columns = open_schema.infer_new_columns(records, known_columns)
    if new_columns and stored_schema:
        warehouse.add_columns(table, *new_columns)
    return open_schema.with_typed_columns(records, [*known_columns, *new_columns])
