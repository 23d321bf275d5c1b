"""Run one corpus operator over a folder of tables: `python -m strata.llm NAME DATA_DIR OUTPUT_DIR`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from strata.llm import queries
from strata.scratch import scratch_scope
from strata.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the named query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m strata.llm", description="Run one corpus operator."
    )
    commands = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(
        queries, lambda member: hasattr(member, "__wrapped__")
    ):
        command = commands.add_parser(name, help=inspect.getdoc(query))
        command.add_argument(
            "data_dir", help="folder of the tables, as <table>.parquet"
        )
        command.add_argument("output_dir", help="new folder for the result")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(args.query.__name__)
    with scratch_scope(spark):
        args.query(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
