"""Turning exported epoch text and score text into typed values.

Nothing here reads the session time zone: calendar parts come from the
number of whole UTC days since 1970-01-01, which is zone-free.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z, the range of
# instants a calendar year from 1 to 9999 can hold.
EPOCH_MIN = -62135596800
EPOCH_MAX = 253402300799

SECONDS_PER_DAY = 86400

# An optional minus sign followed by one or more ASCII digits, nothing else.
INTEGER_TEXT = r"\A-?[0-9]+\z"


def integer_from_text(text: Column) -> Column:
    """The integer written in ``text`` after trimming blanks, else NULL.

    Only an optional '-' and digits are accepted: '007' is 7 and ' 12' is 12,
    while '1.2k', 'NaN', '1.6e9', '' and NULL give NULL, as does a value too
    large for a 64-bit integer.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("bigint"))


def epoch_from_text(text: Column) -> Column:
    """Epoch seconds written in ``text``, NULL when unreadable or out of range."""
    value = integer_from_text(text)
    return F.when(value.between(F.lit(EPOCH_MIN), F.lit(EPOCH_MAX)), value)


def utc_day(epoch: Column) -> Column:
    """The UTC calendar date of an epoch second, independent of any session zone."""
    days = F.floor(epoch / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(epoch: Column) -> Column:
    return F.year(utc_day(epoch))


def utc_month(epoch: Column) -> Column:
    return F.month(utc_day(epoch))


def as_timestamp(epoch: Column) -> Column:
    """The instant of an epoch second as a Spark timestamp."""
    return F.timestamp_seconds(epoch)


def period_label(year: Column, month: Column) -> Column:
    """``YYYY-MM`` for a year and month, such as ``2021-03``."""
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))
