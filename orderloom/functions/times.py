"""Parsing and arithmetic for UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
_ZONE_PATTERN = r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])"

# Accepted timestamp formats. Group 1 captures the timestamp without its time zone suffix.
ISO_TIMESTAMP_PATTERN = (
    rf"^({_DATE_PATTERN}(?:\z|{_TIME_PATTERN}(?:\.[0-9]+)?)){_ZONE_PATTERN}?\z"
)
FEED_TIMESTAMP_PATTERN = rf"^({_DATE_PATTERN}(?:\z|{_TIME_PATTERN})){_ZONE_PATTERN}?\z"
EXPORT_TIMESTAMP_PATTERN = rf"^({_DATE_PATTERN}{_TIME_PATTERN})Z?\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_MICROS_PER_SECOND = 1_000_000


def parse_timestamp(text: Column, pattern: str = ISO_TIMESTAMP_PATTERN) -> Column:
    """Parse ``text`` as a UTC timestamp; return null if invalid or not matched by ``pattern``."""
    local_ts = F.regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")
    suffix = F.substring(text, -6, 6)
    has_offset = (
        F.octet_length(text) >= len("2000-01-01 00:00:00+00:00")
    ) & suffix.rlike("^[+-]")
    offset = F.when(has_offset, suffix.try_cast("interval hour to minute"))
    return local_ts - F.coalesce(offset, F.expr("INTERVAL '0:00' HOUR TO MINUTE"))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * F.unix_micros(timestamp)


def _interval_to_micros(interval: Column) -> Column:
    return F.call_function("div", interval, F.expr(_MICROSECOND))


def micros_between(start: str, end: str) -> Column:
    """Return the signed number of whole microseconds from ``start`` to ``end``."""
    return F.expr(f"({end} - {start}) div {_MICROSECOND}")


def hours_between(start: str, end: str) -> Column:
    """Return the signed fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / (3600 * _MICROS_PER_SECOND)


def days_between(start: Column, end: Column) -> Column:
    """Return the number of elapsed 24-hour periods, rounded down (-1 hour gives -1)."""
    return F.floor(_interval_to_micros(end - start) / (86400 * _MICROS_PER_SECOND))


def is_after(timestamp: str, deadline: str) -> Column:
    """Check whether ``timestamp`` is strictly after ``deadline``; false if either is null."""
    return F.coalesce(F.col(timestamp) > F.col(deadline), F.lit(False))


def add_micros_and_round(timestamp: Column, micros: Column) -> Column:
    """Add ``micros`` to ``timestamp`` and round half-even to the nearest second.

    The sum is computed in half microseconds because a median duration can end in .5.
    """
    units_per_second = 2 * _MICROS_PER_SECOND
    half_micros = _interval_to_micros(timestamp - F.expr(_EPOCH)) * 2 + (
        micros * 2
    ).cast("bigint")
    remainder = F.pmod(half_micros, F.lit(2 * units_per_second))
    even_seconds = F.call_function(
        "div", half_micros - remainder, F.lit(units_per_second)
    )
    rounded_seconds = even_seconds + F.rint(remainder / units_per_second).cast("bigint")
    return F.expr(_EPOCH) + F.expr("INTERVAL '1' SECOND") * rounded_seconds


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def calendar_parts(date_col: str) -> dict[str, Column]:
    """Return a date's calendar attributes keyed by name. Weekdays start at 0 for Monday."""
    return {
        "date_key": date_key(date_col),
        "day": F.dayofmonth(date_col),
        "month": F.month(date_col),
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "day_of_week": F.weekday(date_col),
        "is_weekend": F.weekday(date_col) >= 5,
    }


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def month_label(date_col: str) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(date_col, "yyyy-MM")
