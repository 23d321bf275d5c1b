"""Platform monitoring: counter rates, gauge values, outages and the status board.

The table may be heavily skewed toward one series, so windows are also partitioned by time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import micros, ceil_timestamp, seconds_between
from strata.operators.running import TIME_BLOCK_BITS, add_preceding_aggregate

SERIES_KEY = ["metric", "job", "instance", "label_set"]
TARGET_KEY = ["job", "instance"]
LOOKBACK_MINUTES = 5
STALE_AFTER = timedelta(minutes=LOOKBACK_MINUTES)
_BLOCK_MINUTES = 60


def compute_counter_rates(samples: DataFrame) -> DataFrame:
    """Compute the increase and per-second rate for each counter and minute over a five-minute lookback window.

    A decrease between readings is treated as a counter reset to 0. Results are not extrapolated.
    """
    start, end = _get_lookback_bounds("first_at")
    # Replicate each summary to every hourly block with a lookback window covering it, so blocks are independent.
    replicated = _aggregate_counters_by_minute(samples).withColumn(
        "block", F.explode(F.sequence(_get_block_index(start), _get_block_index(end)))
    )
    window = Window.partitionBy(*SERIES_KEY, "block").orderBy("first_at")
    with_boundaries = replicated.withColumns(
        {
            "bridge": _compute_counter_increase(
                F.lag("last_reading").over(window), F.col("first_reading")
            ),
            "bridge_seen_until": F.lag(end).over(window),
        }
    )
    exploded = with_boundaries.withColumn("minute", F.explode(F.sequence(start, end)))
    boundary_increase = F.when(
        F.col("minute") <= F.col("bridge_seen_until"), F.col("bridge")
    ).otherwise(0.0)
    return (
        exploded.where(_get_block_index(F.col("minute")) == F.col("block"))
        .groupBy(*SERIES_KEY, "block", "minute")
        .agg(
            F.sum("n_samples").alias("n_samples"),
            F.sum(boundary_increase + F.col("rise")).alias("increase"),
            seconds_between(F.min("first_at"), F.max("last_at")).alias("seconds"),
        )
        .where(F.col("n_samples") >= 2)
        .withColumn("per_second", F.try_divide("increase", "seconds"))
        .select(
            *SERIES_KEY,
            _get_evaluation_timestamp(),
            "n_samples",
            "increase",
            "per_second",
        )
    )


def compute_gauge_series(samples: DataFrame) -> DataFrame:
    """For each gauge, label set and minute, sum the latest reading of each series if it is under five minutes old."""
    latest_aggs = [
        F.max_by("reading", "sampled_at").alias("reading"),
        F.max("sampled_at").alias("sampled_at"),
    ]
    start, end = _get_lookback_bounds("sampled_at")
    per_minute = (
        _filter_finite_samples(samples)
        .where(~_is_counter())
        .groupBy(*SERIES_KEY, start)
        .agg(*latest_aggs)
    )
    return (
        per_minute.withColumn("minute", F.explode(F.sequence(start, end)))
        .groupBy(*SERIES_KEY, "minute")
        .agg(*latest_aggs)
        .groupBy("metric", "label_set", _get_evaluation_timestamp())
        .agg(F.count("*").alias("n_series"), F.sum("reading").alias("total"))
    )


def detect_outages(samples: DataFrame) -> DataFrame:
    """Group each target's consecutive down samples into outages, keyed by the timestamp of the next up sample."""
    up_at = F.when(F.col("is_up"), F.col("sampled_at"))
    descending_time = F.bitwise_not(F.unix_micros("sampled_at"))
    return (
        add_preceding_aggregate(
            _get_target_states(samples),
            "recovered_at",
            F.min,
            up_at,
            descending_time,
            TARGET_KEY,
            TIME_BLOCK_BITS,
        )
        .where(~F.col("is_up"))
        .groupBy(*TARGET_KEY, "recovered_at")
        .agg(F.min("sampled_at").alias("started_at"), F.count("*").alias("n_samples"))
        .select(*TARGET_KEY, "started_at", "recovered_at", "n_samples")
        .withColumn("duration_seconds", seconds_between("started_at", "recovered_at"))
    )


def compute_availability(samples: DataFrame, objective: float = 0.99) -> DataFrame:
    """Compute the fraction of up samples per target and UTC hour, and whether it meets the SLO `objective`."""
    hour_start = F.timestamp_seconds(
        F.floor(F.unix_seconds("sampled_at") / 3600) * 3600
    ).alias("hour_start")
    return (
        _get_target_states(samples)
        .groupBy(*TARGET_KEY, hour_start)
        .agg(F.count("*").alias("n_samples"), F.count_if("is_up").alias("n_up"))
        .withColumn("availability", F.col("n_up") / F.col("n_samples"))
        .withColumn("meets_objective", F.col("availability") >= objective)
    )


def get_latest_heartbeats(samples: DataFrame) -> DataFrame:
    """Return the timestamps of each target's latest sample and latest up sample.

    Duplicate and out-of-order samples do not affect `max`, so this also works on streaming input.
    """
    return (
        _filter_heartbeats(samples)
        .groupBy(*TARGET_KEY)
        .agg(
            F.max("sampled_at").alias("last_sample_at"),
            F.max(F.when(F.col("reading") == 1, F.col("sampled_at"))).alias(
                "last_up_at"
            ),
        )
    )


def build_service_board(heartbeats: DataFrame) -> DataFrame:
    """Extend `get_latest_heartbeats` output with the status as of the latest sample and the number of targets up."""
    latest_micros = heartbeats.agg(F.max(F.unix_micros("last_sample_at"))).scalar()
    status = (
        F.when(
            latest_micros - F.unix_micros("last_sample_at") >= micros(STALE_AFTER),
            "stale",
        )
        .when(F.col("last_up_at") == F.col("last_sample_at"), "up")
        .otherwise("down")
    )
    board = heartbeats.withColumn("status", status)
    return board.withColumn(
        "n_up", board.agg(F.count_if(F.col("status") == "up")).scalar()
    )


def _aggregate_counters_by_minute(samples: DataFrame) -> DataFrame:
    """Summarize each counter by minute: sample count, first and last samples, and total increase (`rise`)."""
    readings = (
        _filter_finite_samples(samples)
        .where(_is_counter())
        .select(*SERIES_KEY, "sampled_at", "reading")
        .distinct()
    )
    window = Window.partitionBy("own_minute", *SERIES_KEY).orderBy("sampled_at")
    return (
        readings.withColumn("own_minute", _get_lookback_bounds("sampled_at")[0])
        .withColumn(
            "rise",
            _compute_counter_increase(F.lag("reading").over(window), F.col("reading")),
        )
        .groupBy("own_minute", *SERIES_KEY)
        .agg(
            F.count("*").alias("n_samples"),
            F.min("sampled_at").alias("first_at"),
            F.max("sampled_at").alias("last_at"),
            F.min_by("reading", "sampled_at").alias("first_reading"),
            F.max_by("reading", "sampled_at").alias("last_reading"),
            F.zeroifnull(F.sum("rise")).alias("rise"),
        )
    )


def _compute_counter_increase(previous: Column, current: Column) -> Column:
    return F.when(current < previous, current).otherwise(current - previous)


def _filter_heartbeats(samples: DataFrame) -> DataFrame:
    return samples.where(
        (F.col("metric") == "up")
        & (F.col("label_set") == "")
        & F.col("reading").isNotNull()
    )


def _get_target_states(samples: DataFrame) -> DataFrame:
    return (
        _filter_heartbeats(samples)
        .select(*TARGET_KEY, "sampled_at", (F.col("reading") == 1).alias("is_up"))
        .distinct()
    )


def _filter_finite_samples(samples: DataFrame) -> DataFrame:
    return samples.where(F.abs("reading") < float("inf"))


def _is_counter() -> Column:
    return F.col("metric").endswith("_total")


def _get_lookback_bounds(timestamp_col: str) -> tuple[Column, Column]:
    """Return the first and last epoch minutes whose lookback windows include the timestamp."""
    start = (
        F.unix_seconds(ceil_timestamp(timestamp_col, timedelta(minutes=1))) / 60
    ).cast("bigint")
    return start, start + (LOOKBACK_MINUTES - 1)


def _get_block_index(minute: Column) -> Column:
    return F.floor(minute / _BLOCK_MINUTES)


def _get_evaluation_timestamp() -> Column:
    return F.timestamp_seconds(F.col("minute") * 60).alias("evaluated_at")
