"""Streaming jobs for the platform's own traffic: API requests, their responses and monitoring samples.

Late rows are never dropped by default, so the response-rate state grows without bound. If the source guarantees a
maximum delay, pass it as `max_lateness` to keep that state bounded.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.dates import EPOCH, millis_between, to_utc_date
from strata.jobs.landing import check_against_ledger, with_received_month
from strata.operators.joins import lookup_join
from strata.plans import ingestion, monitoring
from strata.scratch import materialize_with_metrics, persisted, scratch_scope
from strata.session import run_concurrently
from strata.sources import tables
from strata.sources.merges import insert_missing, upsert
from strata.sources.warehouse import Warehouse
from strata.streaming.runner import start, deduplicate_stream

RATE_WINDOW_SECONDS = 300
RATE_SLIDE_SECONDS = 60
RESPONSE_TIMEOUT = timedelta(minutes=10)


def start_payload_dedupe(
    warehouse: Warehouse, responses: DataFrame, interval: timedelta | None = None
) -> StreamingQuery:
    """Deduplicate payloads over 30 days and quarantine rejected responses. Batches must be in `received_at` order.

    `dropDuplicatesWithinWatermark` evicts state as the watermark advances, so its result depends on
    batch boundaries. This job deduplicates against exactly the last 30 days of the output table instead.
    """

    def write_accepted(batch_df: DataFrame) -> None:
        with scratch_scope(warehouse.spark):
            checked_df, ledger_df = check_against_ledger(
                warehouse, tables.ACCEPTED_RESPONSES, batch_df
            )
            warehouse.append(
                tables.ACCEPTED_RESPONSES,
                ingestion.deduplicate_payloads(checked_df, ledger_df),
            )

    def write_rejected(batch_df: DataFrame) -> None:
        insert_missing(
            warehouse,
            tables.REJECTED_RESPONSES,
            ingestion.get_rejected_responses(batch_df),
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with persisted(batch_df):
            run_concurrently(
                warehouse.spark,
                [lambda: write_accepted(batch_df), lambda: write_rejected(batch_df)],
            )

    return start(
        with_received_month(responses),
        write_batch,
        warehouse,
        "payload_dedupe",
        interval,
    )


def start_response_rates(
    warehouse: Warehouse,
    responses: DataFrame,
    interval: timedelta | None = None,
    max_lateness: timedelta | None = None,
) -> StreamingQuery:
    """Upsert response, error and byte counts per domain over five-minute windows that slide every minute."""
    metrics_df = responses.select(
        "response_id",
        "received_at",
        "source_domain",
        (~F.col("status_code").eqNullSafe(200)).alias("is_error"),
        F.zeroifnull(F.octet_length("body")).alias("n_bytes"),
    )
    window = F.window(
        "received_at", f"{RATE_WINDOW_SECONDS} seconds", f"{RATE_SLIDE_SECONDS} seconds"
    )
    rates_df = (
        deduplicate_stream(metrics_df, "response_id", "received_at", max_lateness)
        .groupBy(window, "source_domain")
        .agg(
            F.count("*").alias("n_responses"),
            F.count_if("is_error").alias("n_errors"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "source_domain",
            "n_responses",
            "n_errors",
            "n_bytes",
            (F.col("n_responses") / RATE_WINDOW_SECONDS).alias("per_second"),
            to_utc_date("window.start").alias("window_day"),
        )
    )

    def write_batch(updates_df: DataFrame, _: int) -> None:
        # A window's count only increases, so it serves as the row version for the upsert.
        upsert(warehouse, tables.RESPONSE_RATES, updates_df, ["n_responses"])

    return start(rates_df, write_batch, warehouse, "response_rates", interval, "update")


def start_request_matching(
    warehouse: Warehouse,
    requests: DataFrame,
    responses: DataFrame,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Join each request to its successful responses in the next ten minutes; see the view `live.request_matches`.

    A stream-stream join would keep all history in state and cannot split a skewed join key. Instead, both streams are
    logged by day, and each batch is joined with the logged events within ten minutes of its time range.
    """
    request_events_df = requests.selectExpr("request_id", "requested_at AS happened_at")
    successful_df = responses.where(F.col("status_code") == 200)
    response_events_df = successful_df.selectExpr(
        "request_id", "response_id", "source_domain", "received_at AS happened_at"
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(warehouse.spark):
            event_micros = F.unix_micros("happened_at")
            metric_exprs = {
                "first": F.min(event_micros),
                "last": F.max(event_micros),
                "days": F.collect_set("day"),
            }
            deduplicated_df, metrics = materialize_with_metrics(
                batch_df.distinct(), **metric_exprs
            )
            min_time, max_time = (
                EPOCH + timedelta(microseconds=metrics[bound] or 0)
                for bound in ("first", "last")
            )
            days = {
                day + timedelta(days=offset)
                for day in metrics["days"]
                for offset in (-1, 0, 1)
            }

            def in_time_range(time_column: str) -> Column:
                return F.col(time_column).between(
                    min_time - RESPONSE_TIMEOUT, max_time + RESPONSE_TIMEOUT
                )

            insert_missing(
                warehouse,
                tables.TRAFFIC,
                deduplicated_df,
                days,
                in_time_range("happened_at"),
            )
            traffic_df = warehouse.read(tables.TRAFFIC, days).where(
                in_time_range("happened_at")
            )
            affected_df = lookup_join(
                traffic_df,
                deduplicated_df.select("request_id").distinct(),
                ["request_id"],
                "left_semi",
            )
            insert_missing(
                warehouse,
                tables.ANSWERS,
                _match_responses_to_requests(affected_df),
                days,
                in_time_range("requested_at"),
            )

    events_df = response_events_df.unionByName(
        request_events_df, allowMissingColumns=True
    ).withColumn("day", to_utc_date("happened_at"))
    return start(events_df, write_batch, warehouse, "request_matching", interval)


def start_service_board(
    warehouse: Warehouse, samples: DataFrame, interval: timedelta | None = None
) -> StreamingQuery:
    """Maintain the service board, which marks each target as up, down or stale. The state is one row per target.

    One new sample can make any other target stale, so each batch overwrites the whole board.
    """

    def write_batch(heartbeats_df: DataFrame, _: int) -> None:
        with persisted(heartbeats_df):
            board_df = monitoring.build_service_board(heartbeats_df)
            warehouse.overwrite_partitions(
                tables.SERVICE_BOARD, board_df, ("up", "down", "stale")
            )

    return start(
        monitoring.get_latest_heartbeats(samples),
        write_batch,
        warehouse,
        "service_board",
        interval,
        "complete",
    )


def _match_responses_to_requests(traffic_df: DataFrame) -> DataFrame:
    requests_df = traffic_df.where("response_id IS NULL").selectExpr(
        "request_id", "happened_at AS requested_at", "day"
    )
    joined_df = lookup_join(
        traffic_df.where("response_id IS NOT NULL").drop("day"),
        requests_df,
        ["request_id"],
        "inner",
    )
    within_timeout = F.col("happened_at").between(
        F.col("requested_at"), F.col("requested_at") + F.lit(RESPONSE_TIMEOUT)
    )
    latency = millis_between("requested_at", "happened_at")
    return (
        joined_df.where(within_timeout)
        .withColumn("latency_ms", latency)
        .drop("happened_at")
    )
