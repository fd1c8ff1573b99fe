"""Time arithmetic on timestamp_ntz columns that never depends on a time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a timestamp_ntz, as bigint."""
    ts = _c(ts)
    minutes = F.unix_date(ts.cast("date")).cast("bigint") * 1440 + F.hour(ts) * 60 + F.minute(ts)
    seconds = F.extract(F.lit("SECOND"), ts)
    return minutes * 60_000_000 + (seconds * 1_000_000).cast("bigint")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return micros(end) - micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end``, rounded down (towards minus infinity)."""
    d = micros_between(start, end)
    return F.floor(d / F.lit(1_000_000)).cast("bigint")


def whole_millis_between(start: Column | str, end: Column | str) -> Column:
    """Milliseconds from ``start`` to ``end``, rounded down (towards minus infinity)."""
    d = micros_between(start, end)
    return F.floor(d / F.lit(1_000)).cast("bigint")


def hour_of(ts: Column | str) -> Column:
    """The timestamp truncated to its clock hour, still timestamp_ntz."""
    ts = _c(ts)
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), zero, zero)
