"""SparkSession setup with the library's default settings, and helpers for multi-step jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

T = TypeVar("T")
Job = TypeVar("Job", bound=Callable)

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tasks are sized by compressed bytes, and cart lines expand tenfold when sorted and grouped.
    # These four settings limit each task to a few million lines, even for a hot key such as a best seller.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Keep small incremental loads parallel: their cost comes from file writes and exploded rows, not bytes read.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Avoid sorting by partition columns when a task writes to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Raw files are small. With the default open cost a task would read only 32, and startup overhead would dominate.
    "spark.sql.files.openCostInBytes": "512k",
    # Use the JVM's Unicode case mappings. ICU's take seconds to initialize on every new executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Accept JSON objects with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike legacy INT96, this encoding has Parquet statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Snappy cannot compress hex-encoded hashes, which make up most of a Bronze row.
    "spark.sql.parquet.compression.codec": "zstd",
}
# On a cluster, streaming state may exceed the executor heap, so store it in RocksDB and upload only the changelog.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Settings that only take effect when a session is created.
_STARTUP_SETTINGS = {
    # A load generates several hundred classes and reuses them in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "strata", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from the cluster config or `settings`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_default_settings(builder.getOrCreate())


def apply_default_settings(
    spark: SparkSession, extra_settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Apply `DEFAULT_SETTINGS`, `extra_settings` and, on a cluster, `CLUSTER_SETTINGS`, skipping keys already set.

    A local session instead uses one shuffle partition per core, since streams keep a state store per partition,
    and lists directories on the driver, which on one machine is much faster than launching listing jobs.
    """
    defaults = {**DEFAULT_SETTINGS, **(extra_settings or {})}
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        defaults["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "10000"
    else:
        defaults.update(CLUSTER_SETTINGS)
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def make_entry_point(settings: Mapping[str, str]) -> Callable[[Job], Job]:
    """Return a decorator that calls `apply_default_settings` on a job's session, its first argument, before it runs."""

    def decorator(job: Job) -> Job:
        @wraps(job)
        def wrapper(spark: SparkSession, *args, **kwargs):
            return job(apply_default_settings(spark, settings), *args, **kwargs)

        return wrapper

    return decorator


entry_point = make_entry_point({})


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. They are embedded in the plan, so no Python worker is started."""
    schema = DataType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently. Once all have finished, return their results or raise the first error."""

    def run_with_active_session(step: Callable[[], T]) -> T:
        # A thread without an active session plans with Spark's default settings, which causes cache misses.
        spark._jsparkSession.setActiveSession(spark._jsparkSession)
        return step()

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_with_active_session),
                step,
            )
            for step in steps
        ]
    return [future.result() for future in futures]
