"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Spark's `date_trunc` and `date_format` use the session time zone and would shift timestamps that fall in a
daylight-saving gap. These expressions are independent of the session time zone.
"""

from __future__ import annotations

_ORIGIN = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def to_utc(timestamp: str) -> str:
    """Convert a time-zone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"


def seconds_since_origin(time: str) -> str:
    """Return the number of seconds since 0001-01-01, discarding fractional seconds."""
    return f"CAST(CAST({time} AS TIMESTAMP_NTZ) - {_ORIGIN} AS BIGINT)"


def truncate_to_second(time: str) -> str:
    """Truncate `time` to whole seconds."""
    return f"({_ORIGIN} + CAST({seconds_since_origin(time)} AS INTERVAL SECOND))"


def hour_number(time: str) -> str:
    """Return the number of whole hours since 0001-01-01."""
    return f"({seconds_since_origin(time)} DIV 3600)"


def hour_number_to_timestamp(hours: str) -> str:
    """Convert an `hour_number` to the timestamp at the start of that hour."""
    return f"({_ORIGIN} + CAST({hours} AS INTERVAL HOUR))"


def truncate_to_hour(time: str) -> str:
    """Truncate `time` to the start of its hour."""
    return hour_number_to_timestamp(hour_number(time))


def to_date(time: str) -> str:
    """Return the calendar date of `time`."""
    return f"CAST({time} AS DATE)"


def truncate_to_month(time: str) -> str:
    """Truncate `time` to the first day of its month."""
    return f"trunc({to_date(time)}, 'MONTH')"


def format_month(time: str) -> str:
    """Format `time` as YYYY-MM, or 'none' if it is null."""
    return f"coalesce(substring_index(CAST({to_date(time)} AS STRING), '-', 2), 'none')"


def hours_between(start_time: str, end_time: str) -> str:
    """Return the hours elapsed between two timestamps, with microsecond precision."""
    return (
        f"(CAST(CAST({end_time} - {start_time} AS DECIMAL(18, 6)) AS DOUBLE) / 3600D)"
    )
