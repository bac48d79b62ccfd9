"""Calendar arithmetic in whole months. A month is represented by its first day."""

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallycast.functions.stats import snap_to_zero


def month_start(timestamp: Column) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def month_index(date_col: Column) -> Column:
    """Return the number of months since year 0, for use in range-based window frames."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return month_index(end) - month_index(start)


def month_range(start: Column, end: Column) -> Column:
    """Return an array of month starts from ``start`` through ``end``, independent of time zone."""
    offsets = F.sequence(F.lit(0), calendar_months_between(start, end), F.lit(1))
    return F.transform(offsets, lambda offset: F.add_months(start, offset))


def seasonal_encoding(date_col: Column) -> tuple[Column, Column]:
    """Encode the month cyclically as sine and cosine, so December is adjacent to January."""
    angle = F.month(date_col) * (2 * math.pi) / 12
    return snap_to_zero(F.sin(angle)), snap_to_zero(F.cos(angle))


def shift_month(day: date, months: int) -> date:
    """Shift ``day`` by ``months`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_label(day: date) -> str:
    """Format a date as ``YYYY-MM`` for use in column and directory names."""
    return f"{day.year:04d}-{day.month:02d}"
