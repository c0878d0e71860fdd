"""Event-time column expressions over epoch numbers.

Event times arrive as epoch milliseconds in ``bigint`` columns. The unit is an
argument wherever a function takes a raw epoch value, because feeding
milliseconds where seconds are expected silently moves events by decades.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of an event time: UTC, millisecond precision.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(epoch: Column | str, unit: str = "ms") -> Column:
    """Epoch number to a timestamp; null stays null."""
    if unit == "ms":
        return F.timestamp_millis(_c(epoch).cast("long"))
    if unit == "s":
        return F.timestamp_seconds(_c(epoch).cast("long"))
    raise ValueError(f"unknown epoch unit {unit!r}")


def truncate_to_second(ts: Column | str) -> Column:
    return F.date_trunc("second", _c(ts))


def format_timestamp(ts: Column | str) -> Column:
    """Timestamp as text in the session zone (UTC in this library)."""
    return F.date_format(_c(ts), TIMESTAMP_TEXT_FORMAT)


def window_start_ms(ts_ms: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned tumbling window ``[start, start + size)`` holding ``ts_ms``."""
    t = _c(ts_ms).cast("long")
    return t - F.pmod(t - F.lit(offset_ms), F.lit(size_ms))


def window_end_ms(ts_ms: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    return window_start_ms(ts_ms, size_ms, offset_ms) + F.lit(size_ms)


def duration(ms: int) -> str:
    """A duration in milliseconds as the interval text Spark's window functions take."""
    return f"{int(ms)} milliseconds"
