"""Time helpers.  All of them are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
SECONDS_TEXT = r"^[0-9]+(\.[0-9]+)?\z"
# The last millisecond of the year 9999, the end of the date range.
LAST_MILLIS = 253_402_300_799_999


def seconds_text_to_millis(col: Column) -> Column:
    """Exact floor(seconds * 1000) of a decimal text such as ``1539825800.145``.

    Done on the digits, so ``1.001`` gives 1001 exactly.  Null when the text is
    not digits with an optional fraction, or the time lies beyond the year 9999.
    Pass a column reference: the argument is used several times.
    """
    whole = F.regexp_extract(col, r"^([0-9]+)", 1)
    frac = F.regexp_extract(col, r"\.([0-9]+)\z", 1)
    millis = F.concat(whole, F.rpad(frac, 3, "0")).try_cast("long")
    return F.when(col.rlike(SECONDS_TEXT) & (millis <= LAST_MILLIS), millis)


def utc_day(millis: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    days = F.floor(millis / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_text_to_millis(col: Column) -> Column:
    """Epoch milliseconds of a ``yyyy-MM-dd HH:mm:ss`` text read as UTC.

    Null for any other shape or an impossible date.
    """
    shaped = col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    ts = F.try_to_timestamp(F.concat(col, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(shaped, F.unix_millis(ts))


def sunday_week_of_year(date: Column) -> Column:
    """Week number with weeks starting on Sunday and week 1 holding 1 January.

    The week of a date is numbered by the Saturday that ends it: a week that
    crosses New Year is week 1 of the new year.
    """
    saturday = F.date_add(date, 7 - F.dayofweek(date))
    return ((F.dayofyear(saturday) - 1) / 7).cast("int") + 1
