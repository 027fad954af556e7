"""Calendar buckets used by the weekly series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_week(ts: Column) -> Column:
    """ISO-8601 week number (1-53) of a timestamp."""
    return F.weekofyear(ts).cast("int")


def calendar_year(ts: Column) -> Column:
    """Calendar year, not the ISO week-numbering year: 2019-12-30 is in 2019."""
    return F.year(ts).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds, with fractions, from one wall-clock time to another, whatever the session's time zone."""
    gap = end - start
    parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    return sum(F.extract(F.lit(unit), gap).cast("double") * seconds for unit, seconds in parts.items())


def timeline_date(year: Column, week: Column) -> Column:
    """1 January of the year plus seven days per week number.

    This is the date the volume charts plot; it is not the first day of the
    ISO week.  NULL year or week gives NULL.
    """
    return F.date_add(F.make_date(year, F.lit(1), F.lit(1)), week * 7)
