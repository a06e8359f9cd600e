"""UTC time arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from flatdock.functions.sql import Sql

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
# 2099-12-31 23:59:59. Larger values, such as millisecond timestamps, are treated as invalid.
MAX_EPOCH_SECONDS = 4_102_444_799


def utc_day(epoch_seconds: Sql) -> Sql:
    """Convert epoch seconds to a UTC date, or null outside the years 1970 to 2099."""
    day = f"date_from_unix_date(int({epoch_seconds} DIV {SECONDS_PER_DAY}))"
    return f"if({epoch_seconds} BETWEEN 0 AND {MAX_EPOCH_SECONDS}, {day}, NULL)"


def epoch_hour(timestamp: Sql) -> Sql:
    """Convert a ``TIMESTAMP_NTZ``, read as UTC, to epoch seconds, truncated to the hour."""
    days = f"bigint(unix_date(date({timestamp})))"
    return f"({days} * {SECONDS_PER_DAY} + hour({timestamp}) * {SECONDS_PER_HOUR})"


def epoch_second(timestamp: Sql) -> Sql:
    """Convert a ``TIMESTAMP_NTZ``, read as UTC, to epoch seconds, rounded down."""
    return f"({epoch_hour(timestamp)} + minute({timestamp}) * 60 + second({timestamp}))"
