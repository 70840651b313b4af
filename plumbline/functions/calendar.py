"""UTC calendar arithmetic from epoch values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(_DAY_US)).cast("int"))


def month_start(day: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_c(day), "month")


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_US)))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds, rounded down."""
    return F.floor((F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(1_000_000)).cast("bigint")
