"""Command-line interface with one subcommand per job. Exits with 1 if a validation, audit or health check fails."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from strata import commands
from strata.functions.dates import parse_instant
from strata.jobs.backfill import DEFAULT_WEEKS
from strata.jobs.checks import HealthCheckError
from strata.jobs.landing import IncompleteRawZoneError
from strata.queries.registry import get_all_queries, get_warehouse_reports
from strata.session import build_session
from strata.sources.schemas import DOMAINS
from strata.sources.tables import Table
from strata.sources.warehouse import MAIN_BRANCH, TableNotFoundError


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.name == "list":
        print(format_query_catalog())
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("strata").setLevel(logging.INFO)
    try:
        return options.command(build_session(f"strata {options.name}"), options) or 0
    except (IncompleteRawZoneError, HealthCheckError, TableNotFoundError) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1


def format_query_catalog() -> str:
    """List the built-in queries, one per line. An asterisk marks reports that also run on a warehouse."""
    reports = get_warehouse_reports()
    return "\n".join(
        f"{'*' if name in reports else ' '} {name:30} {inspect.getdoc(query)}"
        for name, query in get_all_queries().items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="command")

    warehouse, raw, batch, data, table, output, trigger = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    warehouse.add_argument(
        "--branch", default=MAIN_BRANCH, help="branch to read and write"
    )
    warehouse.add_argument(
        "--prefix", default="", help="start of the warehouse's namespace names"
    )
    raw.add_argument("--raw", required=True, help="root folder of the raw zone")
    batch.add_argument(
        "--batch-id",
        help="stored with every new Bronze row; a whole load makes its own by default",
    )
    data.add_argument(
        "--data-dir",
        required=True,
        help="folder of the source tables, as <table>.parquet",
    )
    table.add_argument("table", type=Table.named, metavar="LAYER.TABLE")
    output.add_argument(
        "--output",
        help="write the result to this new folder instead of showing its start",
    )
    output.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "json", "csv"],
        help="of the output",
    )
    trigger.add_argument(
        "--every",
        type=_parse_seconds,
        metavar="SECONDS",
        help="keep running; by default, catch up and stop",
    )

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, parents=list(parents), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("land", commands.land, warehouse, raw, data)
    add_command("unpack", commands.unpack, raw, data)
    add_command("gate", commands.gate, raw).add_argument(
        "--domains", nargs="+", default=DOMAINS
    )
    add_command("scan", commands.scan, warehouse, raw, batch)
    add_command("run", commands.run, warehouse, raw, batch)
    add_command("ingest", commands.ingest, warehouse, raw, data, batch)
    add_command("bronze", commands.load_bronze, warehouse, raw, batch).add_argument(
        "--domain", required=True, choices=DOMAINS
    )
    add_command(
        "bronze-open", commands.load_open_bronze, warehouse, raw, batch
    ).add_argument("--domain", help="by default, all")
    add_command("silver", commands.load_silver, warehouse).add_argument(
        "--domain", required=True, choices=DOMAINS
    )
    add_command("quarantine", commands.quarantine, warehouse)
    gold = add_command("gold", commands.build_gold, warehouse)
    gold.add_argument(
        "--months",
        nargs="+",
        type=_parse_month,
        metavar="YYYY-MM",
        help="refresh only these months' sales",
    )
    add_command("check", commands.check, warehouse)
    add_command("compare", commands.compare, warehouse, output)
    add_command("publish", commands.publish_branch, warehouse)
    backfill = add_command("backfill", commands.run_backfill, warehouse, raw, data)
    backfill.add_argument("--weeks", type=int, default=DEFAULT_WEEKS)
    backfill.add_argument(
        "--end-date", type=date.fromisoformat, default=datetime.now(timezone.utc).date()
    )
    backfill.add_argument(
        "--cart-total",
        type=int,
        help="carts in the last week; by default, all current ones",
    )

    add_command("history", commands.history, warehouse, table)
    read = add_command("read", commands.read, warehouse, table, output)
    read.add_argument("--version", type=int, help="a number from `history`")
    read.add_argument(
        "--as-of",
        type=parse_instant,
        metavar="TIME",
        help="ISO 8601, in UTC unless it has an offset",
    )
    add_column = add_command("add-column", commands.add_column, warehouse, table)
    add_column.add_argument("column")
    add_column.add_argument("type", help="a Spark SQL type, such as double")
    add_command("preview", commands.preview, warehouse)
    add_command("sql", commands.sql, warehouse, output).add_argument("statement")
    add_command("report", commands.report, warehouse, output).add_argument(
        "query", choices=get_warehouse_reports(), metavar="NAME"
    )
    add_command("query", commands.query, data, output).add_argument(
        "query", choices=get_all_queries(), metavar="NAME"
    )
    subparsers.add_parser(
        "list",
        help="List the names for `query`; a star marks those that `report` takes too.",
    )

    stream_bronze = add_command(
        "stream-bronze", commands.stream_bronze, warehouse, raw, trigger
    )
    stream_bronze.add_argument("--max-files", type=int, help="per batch")
    stream = add_command("stream", commands.stream, warehouse, data, trigger)
    stream.add_argument("stream", choices=commands.STREAMS)
    stream.add_argument(
        "--max-lateness",
        type=_parse_seconds,
        metavar="SECONDS",
        help="for response-rates: drop rows later than this",
    )
    return parser


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_month(text: str) -> str:
    return date.fromisoformat(f"{text}-01").strftime("%Y-%m")
