"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField

from strata.jobs import (
    backfill,
    bronze,
    checks,
    gold,
    landing,
    medallion,
    publish,
    silver,
    views,
)
from strata.jobs.bronze import MANUAL_BATCH
from strata.plans.history import diff_fact_tables
from strata.plans.reports import preview_raw_table
from strata.queries.registry import get_all_queries, get_warehouse_reports
from strata.scratch import scratch_scope
from strata.sources import tables
from strata.sources.dataset import read_raw, read_table, stream_table
from strata.sources.raw_zone import RawZone
from strata.sources.warehouse import Warehouse
from strata.streaming import layers, traffic

# Stream name -> (start function, source tables). Each source directory is read as a Parquet file stream.
STREAMS = {
    "cart-items": (layers.start_cart_items, ["carts_raw"]),
    "category-sales": (layers.start_category_sales, ["carts_raw"]),
    "dim-users": (layers.start_dim_users, ["users_raw"]),
    "payload-dedupe": (traffic.start_payload_dedupe, ["api_responses"]),
    "response-rates": (traffic.start_response_rates, ["api_responses"]),
    "request-matching": (
        traffic.start_request_matching,
        ["ingest_requests", "api_responses"],
    ),
    "service-board": (traffic.start_service_board, ["metric_samples"]),
}
MAX_DISPLAY_ROWS = 50


def land(spark: SparkSession, options: Namespace) -> None:
    """Validate API responses, write new payloads to the raw zone and quarantine failures."""
    responses_df = read_table(spark, options.data_dir, "api_responses")
    with scratch_scope(spark):
        outcomes_df = landing.land_responses(
            _get_warehouse(spark, options), RawZone(spark, options.raw), responses_df
        )
        _print_metrics(dict(outcomes_df.groupBy("outcome").count().collect()))


def unpack(spark: SparkSession, options: Namespace) -> None:
    """Write the landing_objects source table to the raw zone as individual files."""
    _print_metrics(
        {
            "n_files": RawZone(spark, options.raw).put(
                read_table(spark, options.data_dir, "landing_objects")
            )
        }
    )


def gate(spark: SparkSession, options: Namespace) -> None:
    """Validate that the raw zone has JSON files for every domain."""
    landing.validate_raw_zone(RawZone(spark, options.raw).listing(), options.domains)


def scan(spark: SparkSession, options: Namespace) -> None:
    """Run the full pipeline if the raw zone has unprocessed files."""
    warehouse = _get_warehouse(spark, options)
    if batch_id := medallion.poll(
        RawZone(spark, options.raw), warehouse, options.batch_id
    ):
        _print_metrics({"batch_id": batch_id, **checks.validate_tables(warehouse)})
        views.register_all(warehouse)
    else:
        print("no new files")


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Land API responses in the raw zone, then run the full pipeline."""
    responses_df = read_table(spark, options.data_dir, "api_responses")
    warehouse = _get_warehouse(spark, options)
    _print_metrics(
        medallion.land_and_run(
            responses_df, RawZone(spark, options.raw), warehouse, options.batch_id
        )
    )
    views.register_all(warehouse)


def run(spark: SparkSession, options: Namespace) -> None:
    """Load the raw zone through Bronze, Silver and Gold, validate the result and register the views."""
    warehouse = _get_warehouse(spark, options)
    _print_metrics(
        medallion.run(RawZone(spark, options.raw), warehouse, options.batch_id)
    )
    views.register_all(warehouse)


def load_bronze(spark: SparkSession, options: Namespace) -> None:
    """Load one domain's JSON files into Bronze."""
    zone = RawZone(spark, options.raw)
    _print_metrics(
        vars(
            bronze.ingest(
                _get_warehouse(spark, options),
                zone,
                options.domain,
                options.batch_id or MANUAL_BATCH,
            )
        )
    )


def load_open_bronze(spark: SparkSession, options: Namespace) -> None:
    """Load JSON files into Bronze without a schema, keeping every field."""
    zone = RawZone(spark, options.raw)
    _print_metrics(
        bronze.ingest_schemaless(
            _get_warehouse(spark, options),
            zone,
            options.domain,
            options.batch_id or MANUAL_BATCH,
        )
    )


def load_silver(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load one domain's Silver tables from Bronze."""
    warehouse = _get_warehouse(spark, options)
    silver.catch_up(warehouse, options.domain)
    _print_metrics(silver.get_row_counts(warehouse, options.domain))


def quarantine(spark: SparkSession, options: Namespace) -> None:
    """Quarantine Bronze records and cart items that fail Silver validation, with the rejection reason."""
    _print_metrics(
        {"n_new": silver.quarantine_incremental(_get_warehouse(spark, options))}
    )


def build_gold(spark: SparkSession, options: Namespace) -> None:
    """Rebuild Gold from Silver, register its views and show its control totals."""
    warehouse = _get_warehouse(spark, options)
    _print_metrics(
        gold.refresh_months(warehouse, options.months)
        if options.months
        else gold.rebuild(warehouse)
    )
    views.register_all(warehouse)
    gold.compute_control_totals(warehouse).show(truncate=False)


def check(spark: SparkSession, options: Namespace) -> None:
    """Validate that all 13 tables exist and that the Silver and Gold tables are not empty."""
    warehouse = _get_warehouse(spark, options)
    if warehouse.exists(tables.CATEGORY_SALES):
        checks.preview_sales(warehouse).show(checks.PREVIEW_ROWS, truncate=False)
    _print_metrics(checks.validate_tables(warehouse))


def compare(spark: SparkSession, options: Namespace) -> None:
    """Diff the sales fact table on a work branch against main, per snapshot."""
    branch = _get_warehouse(spark, options)
    diff_df = diff_fact_tables(branch.main.read(tables.FACT), branch.read(tables.FACT))
    _write_or_show(
        diff_df.orderBy("snapshot_date", "change_type", ascending=False), options
    )


def publish_branch(spark: SparkSession, options: Namespace) -> int:
    """Audit a work branch and publish its tables to main if they pass."""
    audits = publish.audit_and_publish(_get_warehouse(spark, options))
    _print_metrics(audits)
    return 0 if all(audit.passed for audit in audits.values()) else 1


def run_backfill(spark: SparkSession, options: Namespace) -> None:
    """Generate weekly snapshots from the current state, land them in the raw zone and load them."""
    raw_dfs = read_raw(spark, options.data_dir)
    zone = RawZone(spark, options.raw)
    warehouse = _get_warehouse(spark, options)
    _print_metrics(
        backfill.run(
            raw_dfs,
            zone,
            warehouse,
            options.end_date,
            options.weeks,
            options.cart_total,
        )
    )


def history(spark: SparkSession, options: Namespace) -> None:
    """List a table's versions."""
    for version in _get_warehouse(spark, options).history(options.table):
        print(
            f"{version.version_no}: {version.n_rows} rows in {version.build} at {version.committed_at}"
        )


def read(spark: SparkSession, options: Namespace) -> None:
    """Read a table's latest version, or time travel to an earlier version or timestamp."""
    warehouse = _get_warehouse(spark, options)
    table = options.table
    _write_or_show(
        warehouse.read(
            table, version=warehouse.version(table, options.version, options.as_of)
        ),
        options,
    )


def add_column(spark: SparkSession, options: Namespace) -> None:
    """Add a column to a table without rewriting files. Bronze loads populate it from the field of the same name."""
    _get_warehouse(spark, options).add_columns(
        options.table, StructField(options.column, DataType.fromDDL(options.type))
    )


def preview(spark: SparkSession, options: Namespace) -> None:
    """Show 20 rows of each Bronze table without flattening nested columns."""
    for table in tables.BRONZE.values():
        print(table)
        preview_raw_table(_get_warehouse(spark, options).read(table)).show(
            truncate=False
        )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL against the warehouse's tables and views."""
    _write_or_show(
        views.run_sql(_get_warehouse(spark, options), options.statement), options
    )


def report(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in report against the warehouse tables."""
    with scratch_scope(spark):
        _write_or_show(
            get_warehouse_reports()[options.query](
                spark, _get_warehouse(spark, options)
            ),
            options,
        )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query against the source tables."""
    with scratch_scope(spark):
        _write_or_show(
            get_all_queries()[options.query](spark, options.data_dir), options
        )


def stream_bronze(spark: SparkSession, options: Namespace) -> None:
    """Stream raw files into Bronze as they arrive."""
    warehouse = _get_warehouse(spark, options)
    zone = RawZone(spark, options.raw)
    streaming_query = layers.start_bronze_stream(
        warehouse, zone, interval=options.every, max_files_per_batch=options.max_files
    )
    streaming_query.awaitTermination()


def stream(spark: SparkSession, options: Namespace) -> None:
    """Update a table by streaming Parquet files from the source table directories."""
    start_stream, source_tables = STREAMS[options.stream]
    source_dfs = [stream_table(spark, options.data_dir, name) for name in source_tables]
    stream_kwargs = (
        {"max_lateness": options.max_lateness}
        if options.stream == "response-rates"
        else {}
    )
    start_stream(
        _get_warehouse(spark, options),
        *source_dfs,
        interval=options.every,
        **stream_kwargs,
    ).awaitTermination()


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.branch, options.prefix)


def _print_metrics(metrics: Mapping) -> None:
    for name, value in metrics.items():
        print(f"{name}: {value}")


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.format(options.format).option("header", True).save(options.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
