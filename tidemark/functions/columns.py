"""Column expressions shared by the operators.

Everything here builds a ``Column`` from built-in Spark functions, so it stays
inside whole-stage code generation. Times are ``TIMESTAMP_NTZ`` throughout:
wall-clock instants with no zone, so daylight-saving changes can never create or
remove an hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: str | dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from ISO text or a naive datetime."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.expr(f"TIMESTAMP_NTZ'{value}'")


def as_datetime(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


def micros(delta: dt.timedelta | int) -> int:
    """Microseconds in a duration given as a timedelta or an int of microseconds."""
    if isinstance(delta, dt.timedelta):
        return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds
    return int(delta)


def interval(us: int) -> Column:
    """A day-time interval literal of ``us`` microseconds."""
    return F.expr(f"INTERVAL '{us / MICROS_PER_SECOND:.6f}' SECOND")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 for a ``TIMESTAMP_NTZ`` column.

    Built from the date and the wall-clock fields, so it never passes through a
    zoned timestamp and cannot depend on the session time zone.
    """
    ts = col(ts)
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400 * MICROS_PER_SECOND)
        + F.hour(ts).cast("long") * F.lit(MICROS_PER_HOUR)
        + F.minute(ts).cast("long") * F.lit(60 * MICROS_PER_SECOND)
        + (seconds * F.lit(MICROS_PER_SECOND)).cast("long")
    )


def micros_between(earlier: str | Column, later: str | Column) -> Column:
    """``later - earlier`` in microseconds, as BIGINT; null if either is null."""
    return epoch_micros(later) - epoch_micros(earlier)


def bucket_of(ts: str | Column, width_us: int) -> Column:
    """Index of the fixed-width time bucket holding ``ts`` (floor division)."""
    us = epoch_micros(ts)
    return ((us - F.pmod(us, F.lit(width_us))) / F.lit(width_us)).cast("long")


def on_step(ts: str | Column, origin: str | dt.datetime, step_us: int) -> Column:
    """True when ``ts`` lies a whole number of steps from ``origin``."""
    return F.pmod(micros_between(ntz(origin), ts), F.lit(step_us)) == 0


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; every other value, infinities included, is kept."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def finite_or_null(c: str | Column) -> Column:
    """Null unless the value is a finite double."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def is_non_finite(c: str | Column) -> Column:
    """True for NaN, +infinity and -infinity; false for null and finite values."""
    c = col(c)
    return F.coalesce(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(False))


def trim_space(c: str | Column) -> Column:
    """Strip leading and trailing white space, no-break space included."""
    return F.regexp_replace(col(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def hour_grid(start: str | dt.datetime, end: str | dt.datetime, step_us: int) -> Column:
    """Array of the instants ``start, start + step, ...`` up to ``end`` inclusive."""
    if as_datetime(start) > as_datetime(end):
        raise ValueError(f"reporting range is reversed: {start} > {end}")
    return F.sequence(ntz(start), ntz(end), interval(step_us))
