"""Zone-free date and time arithmetic on ``timestamp_ntz`` columns.

Tap times are wall-clock times without a zone.  Spark's ``date_trunc`` turns
such values into zoned timestamps, so the helpers here work on whole
microseconds since 1970-01-01 instead and never depend on the session zone.
"""

import datetime as _dt

from pyspark.sql import Column, functions as F

from tapline.functions._cols import col


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-less timestamp literal."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_MINUTE = 60 * _MICROS_PER_SECOND


def ntz_literal(value) -> Column:
    """A zone-less timestamp (or date) literal from a Python value.

    ``F.lit`` turns a ``datetime`` into a zoned timestamp, which then shifts
    by the session zone when compared with zone-less columns; going through
    the ISO text keeps the wall-clock value whatever the session zone.
    """
    if isinstance(value, _dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(value, _dt.date):
        return F.lit(value.isoformat()).cast("date")
    return F.lit(value)


def micros_since_epoch(ts) -> Column:
    """Whole microseconds from 1970-01-01 00:00:00 to a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), col(ts))


def floor_div(c, divisor: int) -> Column:
    """Integer division rounding toward minus infinity, exact for longs."""
    x = col(c)
    d = F.lit(divisor)
    return ((x - F.pmod(x, d)) / d).cast("long")


def minutes_between(start, end) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the minute first, so 10:00:59 to 10:01:01
    gives 1.  Negative when ``end`` precedes ``start``.
    """
    return floor_div(micros_since_epoch(end), _MICROS_PER_MINUTE) - floor_div(
        micros_since_epoch(start), _MICROS_PER_MINUTE
    )


def days_between(start, end) -> Column:
    """Midnights crossed from ``start`` to ``end`` (both truncated to the day)."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start))).cast("long")


def epoch_seconds(ts) -> Column:
    """Whole seconds since the epoch, the zone-less time read as UTC,
    fractions dropped toward the earlier second."""
    return floor_div(micros_since_epoch(ts), _MICROS_PER_SECOND)


def from_epoch_seconds(seconds) -> Column:
    """Zone-less UTC wall-clock time of an epoch second count."""
    return F.timestamp_add("SECOND", col(seconds), epoch_ntz())


def round_to_midnight(ts) -> Column:
    """Nearest midnight as a zone-less timestamp; noon rounds up."""
    return F.to_date(F.timestamp_add("HOUR", F.lit(12), col(ts))).cast("timestamp_ntz")


def iso_day_of_week(d) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(col(d)) + 1).cast("int")


def week_start_sunday(d) -> Column:
    """The Sunday on or before a date."""
    return F.date_sub(F.to_date(col(d)), F.dayofweek(col(d)) - 1)


def iso_week_start(d) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(F.to_date(col(d)), F.weekday(col(d)))


_UNIT_MICROS = {"second": 1_000_000, "millisecond": 1_000, "microsecond": 1}


def to_epoch(ts, unit: str = "second") -> Column:
    """Whole seconds, milliseconds or microseconds since the epoch (the
    zone-less time read as UTC), rounded toward the earlier instant."""
    return floor_div(micros_since_epoch(ts), _UNIT_MICROS[unit])


def from_epoch(value, unit: str = "second") -> Column:
    """Zone-less UTC time of an epoch count in seconds, milliseconds or microseconds."""
    return F.timestamp_add("MICROSECOND", col(value).cast("long") * F.lit(_UNIT_MICROS[unit]), epoch_ntz())


def periods_between(start, end, period: str = "day") -> Column:
    """Whole ``period`` boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the period first (so a tap at 23:59 is one
    day before the next midnight).  Weeks count Monday boundaries.
    """
    s, e = col(start), col(end)
    if period in ("second", "minute", "hour"):
        size = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000}[period]
        return floor_div(micros_since_epoch(e), size) - floor_div(micros_since_epoch(s), size)
    if period == "day":
        return days_between(s, e)
    if period == "week":
        return (F.datediff(iso_week_start(e), iso_week_start(s)) / 7).cast("long")
    months = (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)
    if period == "month":
        return months.cast("long")
    if period == "quarter":
        return ((F.year(e) - F.year(s)) * 4 + F.quarter(e) - F.quarter(s)).cast("long")
    if period == "year":
        return (F.year(e) - F.year(s)).cast("long")
    raise ValueError(f"unknown period: {period}")


def localize(ts, target_zone: str, source_zone: str = "UTC") -> Column:
    """Wall-clock time in ``source_zone`` rewritten as wall-clock time in ``target_zone``."""
    return F.convert_timezone(F.lit(source_zone), F.lit(target_zone), col(ts))
