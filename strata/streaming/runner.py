"""Helpers for starting streaming queries and replaying stored tables through them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta
from threading import Thread
from time import sleep

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.scratch import new_scratch_path
from strata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `process_batch`, resuming from the checkpoint for `name`.

    Without an `interval`, the query stops after processing all available data. A micro-batch interrupted by a
    failure is reprocessed, so `process_batch` must be idempotent.
    """
    trigger = (
        {"processingTime": _to_interval_string(interval)}
        if interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", warehouse.folder("checkpoints", name)
    ).start()


def run_periodically(
    query: StreamingQuery, callback: Callable[[], object], interval: timedelta
) -> None:
    """Run `callback` after every `interval` while the query is active. Failures are logged and retried."""

    def run_loop() -> None:
        sleep(interval.total_seconds())
        while query.isActive:
            try:
                callback()
            except Exception:
                log.exception(
                    "a step beside a stream failed, and is tried again in %s", interval
                )
            sleep(interval.total_seconds())

    Thread(target=run_loop, daemon=True).start()


def apply_watermark(
    stream: DataFrame, event_time_col: str, max_lateness: timedelta | None
) -> DataFrame:
    """Apply a watermark if `max_lateness` is set. Spark can then evict old state, but drops rows that arrive too late."""
    return (
        stream
        if max_lateness is None
        else stream.withWatermark(event_time_col, _to_interval_string(max_lateness))
    )


def deduplicate_stream(
    stream: DataFrame, id_col: str, event_time_col: str, max_lateness: timedelta | None
) -> DataFrame:
    """Remove duplicate rows from the stream. Rows with the same `id_col` value must be exact duplicates.

    Streaming deduplication has no partial aggregation, so every duplicate of a hot key would go to one
    task. To limit that skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    partially_deduplicated_df = stream.mapInArrow(deduplicate_batches, stream.schema)
    return apply_watermark(
        partially_deduplicated_df, event_time_col, max_lateness
    ).dropDuplicates([id_col, event_time_col])


def split_into_batches(
    df: DataFrame, arrival_time_col: str, n_batches: int
) -> list[DataFrame]:
    """Split `df` into consecutive batches of similar size by a non-null timestamp column."""
    arrival_micros = F.unix_micros(arrival_time_col)
    quantiles = [index / n_batches for index in range(1, n_batches)]
    boundaries = (
        df.agg(F.percentile_approx(arrival_micros, quantiles, 100)).first()[0]
        if quantiles
        else None
    ) or []
    batch_index = sum(
        ((arrival_micros > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    return [df.where(batch_index == index) for index in range(n_batches)]


def replay(
    start_job: Callable[..., StreamingQuery], *inputs: Sequence[DataFrame]
) -> None:
    """Replay historical data through a streaming job, simulating scheduled incremental runs.

    Each of `inputs` is a sequence of batches and becomes one file stream, passed to `start_job`.
    After each batch is written, the job resumes from its checkpoint, processes the available data, and stops.
    """
    spark = inputs[0][0].sparkSession
    input_dirs = [new_scratch_path(spark, "inbox") for _ in inputs]
    for batches in zip(*inputs, strict=True):
        for df, input_dir in zip(batches, input_dirs):
            df.write.mode("append").parquet(input_dir)
        streams = [
            spark.readStream.schema(df.schema).parquet(input_dir)
            for df, input_dir in zip(batches, input_dirs)
        ]
        start_job(*streams).awaitTermination()


def _to_interval_string(duration: timedelta) -> str:
    return f"{duration // timedelta(milliseconds=1)} milliseconds"
