"""Group events into fixed-duration spans, where the first event after one span starts the next.

Each span start depends on all earlier ones, so neither window functions nor session windows can identify them.
Both operators are exact and never process all of a key's events in one task. The number of iterations is linear
in the spans per key for `get_first_event_per_span` and logarithmic for `add_span_start`. The input shrinks
with each iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import micros
from strata.operators.joins import lookup_join, union_all
from strata.operators.running import TIME_BLOCK_BITS, add_preceding_aggregate
from strata.scratch import materialize_with_count, materialize_with_metrics

_N_SALTS = 256


def get_first_event_per_span(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    duration: timedelta,
) -> DataFrame:
    """Return the ids of the events that start a span for their key, breaking timestamp ties by smallest id.

    Each iteration takes the earliest event per key and drops the events within its span. This suits long
    spans, where each key has few. The join is salted because the rows of a hot key compress so well that adaptive
    query execution (AQE) may not detect the skew. Each key is replicated only for the salts present in its events.
    Both sides grow with the number of events, so neither is broadcast.
    """
    salt = f"pmod(hash({id_col}), {_N_SALTS}) AS _salt"
    pending = events.selectExpr(*keys, f"unix_micros({time_col}) AS _at", id_col, salt)
    first_events = []
    n_pending = None
    while n_pending != 0:
        key_bounds = pending.groupBy(*keys).agg(
            F.expr(f"min(struct(_at, {id_col})) AS _first"),
            F.expr("max(_at) AS _last"),
            F.expr("collect_set(_salt) AS _salts"),
        )
        first_events.append(key_bounds.select(f"_first.{id_col}"))
        pending_keys = (
            key_bounds.withColumn("_closes", F.col("_first._at") + micros(duration))
            .where("_last >= _closes")
            .selectExpr(*keys, "_closes", "explode(_salts) AS _salt")
        )
        remaining_events = lookup_join(
            pending, pending_keys.hint("merge"), [*keys, "_salt"], "inner"
        ).where("_at >= _closes")
        pending, n_pending = materialize_with_count(remaining_events.drop("_closes"))
    return union_all(first_events)


def add_span_start(
    events: DataFrame, time_col: str, duration: timedelta, output_col: str
) -> DataFrame:
    """Add `output_col`, the start timestamp of the span containing each event."""
    width = micros(duration)
    span_starts = _find_span_starts(
        events.select(F.unix_micros(time_col).alias("at")).distinct(), width
    )

    def bucket_sql(ts: str) -> str:
        return f"({ts} - pmod({ts}, {width})) DIV {width}"

    # Starts are at least `width` apart, so an event has at most two candidates: in its bucket and the previous one.
    candidates = span_starts.selectExpr(
        "at AS _start",
        f"explode(array({bucket_sql('at')}, {bucket_sql('at')} + 1)) AS _slot",
    )
    return (
        lookup_join(
            events.selectExpr(
                "*", f"{bucket_sql(f'unix_micros({time_col})')} AS _slot"
            ),
            candidates,
            ["_slot"],
            "inner",
        )
        .where(f"unix_micros({time_col}) - _start BETWEEN 0 AND {width - 1}")
        .selectExpr(*events.columns, f"timestamp_micros(_start) AS {output_col}")
    )


def _find_span_starts(timestamps: DataFrame, width: int) -> DataFrame:
    """Filter the distinct timestamps `at` to those that start a span.

    A timestamp preceded by a gap of at least `width` always starts a span, and the next start is the first
    timestamp after that span. These links are traversed by pointer jumping: each iteration doubles the number
    of known starts in a burst, so a year of continuous 20-second spans takes 21 iterations.
    """
    is_start_with_next = F.col("opens") & F.col("next").isNotNull()
    links, metrics = materialize_with_metrics(
        _link_timestamps(timestamps, width), n_leads=F.count_if(is_start_with_next)
    )
    span_starts = [links.where("opens").select("at")]
    while metrics["n_leads"]:
        span_starts.append(links.where(is_start_with_next).selectExpr("next AS at"))
        links, metrics = materialize_with_metrics(
            _apply_pointer_jumping(links), n_leads=F.count_if(is_start_with_next)
        )
    return union_all(span_starts)


def _link_timestamps(timestamps: DataFrame, width: int) -> DataFrame:
    """Link each timestamp `at` to its candidate `next` span start, and flag those after a full-span gap (`opens`)."""
    probe_offsets = f"map('self', 0, 'behind', {1 - width}, 'ahead', {width})"
    probes = timestamps.selectExpr("at", f"explode({probe_offsets}) AS (probe, shift)")
    is_original = F.col("probe") == "self"
    # Shift probes one microsecond earlier so that the exclusive lookahead also finds exact timestamp matches.
    position = F.col("at") + F.col("shift") - (~is_original).cast("int")
    matches = add_preceding_aggregate(
        probes,
        "found",
        F.min,
        F.when(is_original, F.col("at")),
        F.bitwise_not(position),
        block_bits=TIME_BLOCK_BITS,
    )
    links = matches.groupBy("at").agg(
        F.expr("bool_or(probe = 'behind' AND found = at) AS opens"),
        F.expr("max(found) FILTER (WHERE probe = 'ahead') AS next"),
    )
    # Links to known span starts are redundant. Without them, the iteration count depends only on the longest burst.
    unresolved = links.where("NOT opens").selectExpr("at AS next", "at AS target")
    return lookup_join(links, unresolved, ["next"]).selectExpr(
        "at", "opens", "target AS next"
    )


def _apply_pointer_jumping(links: DataFrame) -> DataFrame:
    """Mark the successors of known span starts as starts, and point each link to its successor's successor.

    An unmarked timestamp with no incoming link cannot be a span start, so it is dropped.
    """
    active_links = links.where("next IS NOT NULL")
    targets = active_links.groupBy(F.col("next").alias("at")).agg(
        F.bool_or("opens").alias("reached")
    )
    candidates = active_links.join(targets, "at", "left").where(
        "opens OR reached IS NOT NULL"
    )
    next_hops = active_links.selectExpr("at AS next", "next AS target")
    return lookup_join(candidates, next_hops, ["next"]).selectExpr(
        "at", "opens OR reached AS opens", "target AS next"
    )
