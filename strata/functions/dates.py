"""Date and timestamp helpers. All results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def parse_instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def month_of(day: Column | str) -> Column:
    """Format a date column as yyyy-MM."""
    return F.date_format(day, "yyyy-MM")


def month_text(day: date | str) -> str:
    """Format a Python date or ISO 8601 date string as yyyy-MM, like `month_of`."""
    return str(day).rpartition("-")[0]


def in_months(day: str, months: Collection[str]) -> Column:
    """Check whether a date is in any of the yyyy-MM months. Uses range predicates so scans can skip row groups."""
    month_starts = [f"DATE '{date.fromisoformat(f'{month}-01')}'" for month in months]
    return F.expr(
        " OR ".join(
            f"{day} BETWEEN {start} AND last_day({start})" for start in month_starts
        )
        or "false"
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def ceil_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp up to a multiple of `interval` since the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros + F.pmod(-epoch_micros, F.lit(micros(interval)))
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds between two timestamps, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed milliseconds between two timestamps, each truncated to epoch milliseconds first."""
    return F.unix_millis(end) - F.unix_millis(start)


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the leading date of an ISO 8601 string, ignoring any offset; null for other formats or invalid dates."""
    return F.regexp_extract(text, r"\A(\d{4}-\d{2}-\d{2})(?:[T ]|\z)", 1).try_cast(
        "date"
    )


def weekly_dates(end_date: date, weeks: int) -> list[date]:
    """Return `weeks` dates at seven-day intervals ending on `end_date`, oldest first."""
    if weeks < 1:
        raise ValueError(f"a schedule needs at least one week, not {weeks}")
    return [end_date - timedelta(weeks=offset) for offset in reversed(range(weeks))]
