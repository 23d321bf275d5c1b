"""Run an operator in materialized steps, so that losing an executor recomputes at most the current step."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strata.scratch import materialized, scratch_scope

_STEP_SETTINGS = {
    # Each step's result is written to shared storage, so its shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A materialized row may hold a whole document, so the default batch size of 4,096 can exhaust a small heap.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes an operator's result. Other data the block materializes is deleted on exit."""
    materialize_result = partial(copy_context().run, materialized)
    unset_keys = [key for key in _STEP_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STEP_SETTINGS[key])
    try:
        with scratch_scope(spark):
            yield materialize_result
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
