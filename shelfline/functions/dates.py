"""Reading sale dates delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sale date is readable only in one of these two exact layouts.
ISO_DAY_OR_SECOND = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"


def parse_sale_ts(text: Column) -> Column:
    """Sale date text to a timestamp without time zone.

    Accepts exactly ``YYYY-MM-DD`` (midnight) or ``YYYY-MM-DD HH:MM:SS`` naming a
    real calendar date and time; anything else (other layouts, impossible
    dates, blanks around the text, empty text) becomes null.  Never fails.
    """
    return F.when(text.rlike(ISO_DAY_OR_SECOND), text.try_cast("timestamp_ntz"))


def weekday_number(day: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(day) + 1


def micros_between(start: Column, end: Column) -> Column:
    """end - start in microseconds, for timestamps without time zone."""
    return F.timestamp_diff("MICROSECOND", start, end)
