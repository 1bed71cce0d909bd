"""Epoch-aligned tumbling windows as plain column arithmetic.

``window_start(ts, "1 minute")`` equals ``F.window(ts, "1 minute").start``:
windows are half-open ``[start, start + width)`` and aligned to 1970-01-01
00:00:00 UTC, whatever the session time zone. Written as integer arithmetic
on microseconds it stays inside whole-stage code generation and works the
same in batch and streaming plans.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_US = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def duration_us(text: str) -> int:
    """Microseconds in a duration string such as ``"10 minutes"`` or ``"1 day"``."""
    total = 0
    parts = re.findall(r"(\d+)\s*([a-z]+?)s?\b", text.strip().lower())
    if not parts:
        raise ValueError(f"not a duration: {text!r}")
    for amount, unit in parts:
        if unit not in _UNITS_US:
            raise ValueError(f"unknown unit {unit!r} in {text!r}")
        total += int(amount) * _UNITS_US[unit]
    return total


def window_start(ts: Column | str, width: str = "1 minute") -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts`` (null for null)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(ts)
    w = F.lit(duration_us(width))
    return F.timestamp_micros(us - F.pmod(us, w))


def window_end(start: Column | str, width: str = "1 minute") -> Column:
    """End (exclusive) of the window that starts at ``start``."""
    start = F.col(start) if isinstance(start, str) else start
    return F.timestamp_micros(F.unix_micros(start) + F.lit(duration_us(width)))


def shift(ts: Column | str, by: str) -> Column:
    """``ts`` moved by a signed duration string, e.g. ``shift(c, "-1 day")``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    sign = -1 if by.strip().startswith("-") else 1
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(sign * duration_us(by.lstrip("+- "))))


def truncate_ms(ts: Column | str) -> Column:
    """``ts`` truncated to whole milliseconds, as event-time watermarks are."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(1000)))
