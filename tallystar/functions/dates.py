"""Date keys, period labels and date ranges. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    explode,
    floor,
    lit,
    make_date,
    month,
    quarter,
    sequence,
    substring,
    when,
    year,
)

GRAINS = ("day", "month", "quarter", "year")


def date_key(date: Column | str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return (year(date) * 10000 + month(date) * 100 + dayofmonth(date)).cast("bigint")


def key_to_date(key: Column) -> Column:
    """Convert an integer key in yyyymmdd format to a date."""
    return make_date(floor(key / 10000), floor(key / 100) % 100, key % 100)


def month_index(date: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return year(date) * 12 + month(date) - 1


def period_label(date: Column, grain: str) -> Column:
    """Format a date at the given grain: ``2021-03-05``, ``2021-03``, ``2021-Q1`` or ``2021``."""
    if grain not in GRAINS:
        raise ValueError(f"Unknown grain {grain!r}; choose from {GRAINS}")
    iso_date = date.cast("string")
    if grain == "quarter":
        return concat(substring(iso_date, 1, 4), lit("-Q"), quarter(date))
    return substring(iso_date, 1, {"day": 10, "month": 7, "year": 4}[grain])


def explode_range(start: Column, end: Column) -> Column:
    """Generate one row per date or integer from ``start`` to ``end`` inclusive, or no rows if the range is empty."""
    return explode(when(start <= end, sequence(start, end)))
