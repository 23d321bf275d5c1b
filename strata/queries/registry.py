"""Registry for looking up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.queries import (
    bronze,
    carts,
    customers,
    gold,
    history,
    ingestion,
    loads,
    models,
    monitoring,
    quality,
    reports,
    sales,
    silver,
    streams,
)
from strata.queries.common import Source

_LOAD_MODULES = (ingestion, bronze, silver, gold, loads, streams)
_ANALYSIS_MODULES = (
    quality,
    history,
    reports,
    sales,
    carts,
    customers,
    models,
    monitoring,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (*_LOAD_MODULES, *_ANALYSIS_MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_warehouse_reports() -> dict[str, Callable[[SparkSession, Source], DataFrame]]:
    """Return the queries that take a `source` parameter and so can also run against a loaded warehouse."""
    return {
        name: query
        for name, query in get_all_queries().items()
        if "source" in inspect.signature(query).parameters
    }
