"""Date and timestamp helpers. All results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the month. This is a cheap grouping key; format it after aggregating."""
    return F.trunc(date_col, "month")


def date_array(dates: Sequence[date]) -> Column:
    """Build a date array literal. Casts from strings because `lit` rejects years before 1000."""
    return F.lit([day.isoformat() for day in dates]).cast("array<date>")


def in_months(date_col: str, month_starts: Sequence[date]) -> Column:
    """Check whether a date falls in any of the given months, each identified by its first day.

    The leading lower-bound predicate lets Spark skip files that contain only earlier dates.
    """
    starts = date_array(month_starts)
    return (F.col(date_col) >= F.array_min(starts)) & F.array_contains(
        starts, month_start(date_col)
    )


def month_label(date_col: Column | str) -> Column:
    """Format a date as a yyyyMM string."""
    return F.date_format(date_col, "yyyyMM")


def month_number(date_col: Column | str) -> Column:
    """Return a month index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a `timestamp_ntz` column to microseconds since the Unix epoch."""
    return F.expr(f"({timestamp_col} - {_EPOCH}) div INTERVAL '0.000001' SECOND")


def from_epoch_micros(micros: int) -> Column:
    """Build a `timestamp_ntz` constant from microseconds since the Unix epoch."""
    return F.expr(f"{_EPOCH} + INTERVAL '0.000001' SECOND * {micros}L")


def bucket_from_micros(micros: Column, width: timedelta) -> Column:
    """Return the fixed-width time bucket index: `micros // to_micros(width)`."""
    width_micros = F.lit(to_micros(width))
    return F.call_function("div", micros - F.pmod(micros, width_micros), width_micros)


def time_bucket(timestamp_col: str, width: timedelta) -> Column:
    return bucket_from_micros(epoch_micros(timestamp_col), width)


def hour_start(timestamp_col: str) -> Column:
    """Truncate a `timestamp_ntz` to the hour. `date_trunc` would use the session time zone."""
    offset_micros = F.pmod(
        epoch_micros(timestamp_col), F.lit(to_micros(timedelta(hours=1)))
    )
    return F.col(timestamp_col) - F.lit(timedelta(microseconds=1)) * offset_micros
