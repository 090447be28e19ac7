"""UTC date arithmetic on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc, when, year

SECONDS_PER_DAY = 86_400

# Valid range for rating timestamps, in epoch seconds. Excludes zeros and millisecond timestamps.
MIN_VALID_TS = 1
MAX_VALID_TS = 4_000_000_000


def is_valid_timestamp(ts: str = "ts") -> Column:
    """Return whether a timestamp is in the valid range, or null if it is null."""
    return expr(f"{ts} >= {MIN_VALID_TS} AND {ts} <= {MAX_VALID_TS}")


def utc_day(ts: str = "ts") -> Column:
    """Return the UTC date of an epoch timestamp, or null if it is invalid."""
    return when(
        is_valid_timestamp(ts), expr(f"date_from_unix_date({ts} div {SECONDS_PER_DAY})")
    )


def utc_month(ts: str = "ts") -> Column:
    """Return the first day of an epoch timestamp's UTC month, or null if it is invalid."""
    return trunc(utc_day(ts), "month")


def utc_year(ts: str = "ts") -> Column:
    """Return the UTC year of an epoch timestamp, or null if it is invalid."""
    return year(utc_day(ts))


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(
        f"date_from_unix_date(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY}))"
    )


def utc_week(timestamp: str) -> Column:
    """Return the Monday that starts the UTC week of a timestamp column."""
    return trunc(utc_date(timestamp), "week")


def is_late_arrival(
    max_delay_seconds: int, received_at: str = "received_at", ts: str = "ts"
) -> Column:
    """Return true if an event arrived more than ``max_delay_seconds`` after its event time, to the microsecond."""
    return expr(
        f"(unix_micros({received_at}) + 999999) div 1000000 - {max_delay_seconds} > {ts}"
    )
