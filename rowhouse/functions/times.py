"""Wall-clock timestamp arithmetic that is independent of the session time zone.

``timestampdiff``, ``date_trunc`` and ``date_format`` first convert to the session time zone, which
shifts timestamps that fall in a daylight saving time (DST) gap.
"""

from __future__ import annotations

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE

UNKNOWN_MONTH = "unknown"


def epoch_micros(timestamp: str) -> str:
    """Return the microseconds since 1970-01-01 00:00:00, without time zone conversion."""
    return f"bigint(CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6)) * 1000000)"


def floor_div(dividend: str, divisor: int) -> str:
    """Perform exact integer division, rounding toward negative infinity."""
    return f"((({dividend}) - pmod({dividend}, {divisor})) div {divisor})"


def millis_between(start: str, end: str) -> str:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return floor_div(f"{epoch_micros(end)} - {epoch_micros(start)}", 1000)


def month_start(timestamp: str) -> str:
    return f"trunc(date({timestamp}), 'month')"


def month_label(timestamp: str) -> str:
    """Return the ``yyyy-MM`` partition value, or ``UNKNOWN_MONTH`` for a null timestamp."""
    return f"coalesce(substring_index(string(date({timestamp})), '-', 2), '{UNKNOWN_MONTH}')"
