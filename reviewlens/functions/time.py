"""Time helpers: explicit as-of instants, floored day ages and micro-second keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def as_instant(value: str | dt.datetime) -> dt.datetime:
    """Parse an as-of argument such as ``2024-05-31`` or ``2024-05-31 00:00`` as UTC."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    text = value.strip().replace("T", " ").rstrip("Z")
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc)
        except ValueError:
            continue
    raise ValueError(f"not a timestamp: {value!r}")


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal for an as-of instant (session time zone is UTC)."""
    inst = as_instant(value)
    return F.lit(inst.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def micros(c: str | Column) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def micros_of(value: str | dt.datetime) -> int:
    inst = as_instant(value)
    return int(inst.timestamp()) * MICROS_PER_SECOND + inst.microsecond


def floor_div(num: Column, den: int) -> Column:
    """Integer division rounding toward negative infinity, exactly."""
    return ((num - F.pmod(num, F.lit(den))) / F.lit(den)).cast("long")


def age_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, floored (negative when end is earlier)."""
    return floor_div(micros(end) - micros(start), MICROS_PER_DAY).cast("int")


def duration_micros(text: str) -> int:
    """Parse durations such as ``7 days``, ``24 hours``, ``30 minutes`` or ``2h``."""
    t = text.strip().lower()
    units = {
        "microsecond": 1, "millisecond": 1000, "second": MICROS_PER_SECOND, "minute": MICROS_PER_MINUTE,
        "min": MICROS_PER_MINUTE, "hour": MICROS_PER_HOUR, "h": MICROS_PER_HOUR, "day": MICROS_PER_DAY,
        "d": MICROS_PER_DAY, "week": 7 * MICROS_PER_DAY, "m": MICROS_PER_MINUTE, "s": MICROS_PER_SECOND,
    }
    num = ""
    i = 0
    while i < len(t) and (t[i].isdigit() or t[i] == "."):
        num += t[i]
        i += 1
    unit = t[i:].strip().rstrip("s") or "second"
    if unit not in units:
        unit = unit + "s" if unit + "s" in units else unit
    if unit not in units:
        raise ValueError(f"unknown duration unit in {text!r}")
    return int(float(num) * units[unit])
