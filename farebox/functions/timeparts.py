"""Calendar keys, durations, speeds and midpoints on wall-clock stamps.

Stamps are TIMESTAMP_NTZ. All arithmetic here works on the wall-clock fields
(date, hour, minute, second), never through the session time zone, so a trip
across a daylight-saving change keeps its metered length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_keys(ts: Column | str, prefix: str = "") -> list[Column]:
    """Hour 0-23, weekday 1 = Sunday, day of year, ISO week and month of ``ts``."""
    ts = _col(ts)
    return [
        F.hour(ts).alias(f"{prefix}hour"),
        F.dayofweek(ts).alias(f"{prefix}weekday"),
        F.dayofyear(ts).alias(f"{prefix}day"),
        F.weekofyear(ts).alias(f"{prefix}week"),
        F.month(ts).alias(f"{prefix}month"),
    ]


def _since_epoch(ts: Column) -> Column:
    """Day-time interval from 1970-01-01 00:00:00 to the wall-clock value: plain arithmetic, no zone."""
    return ts - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def week_start(ts: Column | str) -> Column:
    """Monday of the ISO week of the wall-clock value, as a date (a week key that keeps the year)."""
    ts = _col(ts)
    return F.date_sub(F.to_date(ts), ((F.dayofweek(ts) + 5) % 7).cast("int"))


def wall_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of the wall-clock value (fraction dropped, i.e. floored).

    Casting the interval truncates toward zero, which is the floor except
    for stamps before 1970 with a fraction; those step down one second.
    """
    iv = _since_epoch(_col(ts))
    secs = iv.cast("bigint")
    before_epoch_with_fraction = (secs <= 0) & (iv.cast("decimal(24,6)") < secs.cast("decimal(24,6)"))
    return F.when(before_epoch_with_fraction, secs - 1).otherwise(secs)


def wall_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of the wall-clock value."""
    return (_since_epoch(_col(ts)).cast("decimal(24,6)") * 1_000_000).cast("bigint")


def duration_s(start: Column | str, end: Column | str) -> Column:
    """Absolute difference in whole seconds, each stamp first truncated to its second.

    Reversed trips count positively; 00:00:00.9 to 00:00:01.1 is one second.
    """
    return F.abs(wall_seconds(end) - wall_seconds(start))


def speed_mph(distance: Column | str, seconds: Column | str) -> Column:
    """``3600 * distance / seconds``; null at zero seconds, NaN for a NaN distance."""
    return F.try_divide(F.lit(3600.0) * _col(distance), _col(seconds))


def midpoint(start: Column | str, end: Column | str) -> Column:
    """Start plus half the signed duration, truncated to microseconds toward ``start``.

    The result lies between the stamps even for reversed trips. Everything is
    day-time interval arithmetic, which on TIMESTAMP_NTZ works on the stored
    microseconds with no time zone: the interval is halved (the division may
    round an odd microsecond away from zero), and when twice the half
    overshoots the whole, the half steps back one microsecond toward zero.
    """
    a, b = _col(start), _col(end)
    delta = b - a
    half = delta / 2
    one = F.expr("INTERVAL '0.000001' SECOND")
    overshoot = F.abs(half + half) > F.abs(delta)
    toward_start = F.when(delta > F.expr("INTERVAL '0' SECOND"), half - one).otherwise(half + one)
    return a + F.when(overshoot, toward_start).otherwise(half)
