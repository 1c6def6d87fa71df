"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def today() -> date:
    """Return the current UTC date."""
    return datetime.now(timezone.utc).date()


def periods_since_epoch(timestamp: str, period_micros: int) -> str:
    """Return the number of ``period_micros`` periods from the epoch to the timestamp, rounded down."""
    epoch_micros = f"unix_micros({timestamp})"
    return f"(({epoch_micros} - pmod({epoch_micros}, {period_micros})) DIV {period_micros})"


def utc_hour(timestamp: str) -> str:
    """Truncate the timestamp to the UTC hour."""
    return f"timestamp_micros({periods_since_epoch(timestamp, MICROS_PER_HOUR)} * {MICROS_PER_HOUR})"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of the timestamp."""
    return f"date_from_unix_date(CAST({periods_since_epoch(timestamp, MICROS_PER_DAY)} AS int))"


def utc_week(timestamp: str) -> str:
    """Return the Monday of the timestamp's UTC week."""
    return f"trunc({utc_day(timestamp)}, 'week')"


def micros_between(start: str, end: str) -> str:
    """Return the elapsed microseconds, negative if ``end`` precedes ``start``."""
    return f"(unix_micros({end}) - unix_micros({start}))"
