"""Date and time columns from the text and display forms the sources use.

Mainframe layouts keep dates as ``YYYYMMDD`` and times as ``HHMMSS`` text or
display numbers, without a zone; card transactions carry
``yyyy-MM-dd HH:mm:ss`` text.  These helpers turn them into Spark dates and
zone-less timestamps, giving null (or, for the strict card rule, failing the
job) when the text is not a real calendar date or time.  None of them depends
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Card transaction date-time text: a date, optionally followed by a space or
# 'T' and a time.
CARD_DATETIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"


def card_date(text: Column) -> Column:
    """Lenient rule: the calendar date at the start of the text, else null."""
    shaped = text.rlike(CARD_DATETIME_PATTERN)
    return F.when(shaped, F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def card_date_strict(text: Column) -> Column:
    """Strict rule: null stays null, and any other unreadable text fails the job."""
    parsed = card_date(text)
    return F.when(text.isNull(), F.lit(None).cast("date")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unreadable transaction date: "), text)).cast("date")
    )


def card_date_time_fields(text: Column) -> tuple[Column, Column]:
    """(YYYYMMDD, HHMMSS) text of a card date-time, as written; a bare date has time 000000."""
    shaped = text.rlike(CARD_DATETIME_PATTERN)
    date_digits = F.regexp_replace(F.substring(text, 1, 10), "-", "")
    time_digits = F.when(F.length(text) == 10, F.lit("000000")).otherwise(
        F.regexp_replace(F.substring(text, 12, 8), ":", "")
    )
    return F.when(shaped, date_digits), F.when(shaped, time_digits)


def yyyymmdd_to_date(value: Column) -> Column:
    """A ``YYYYMMDD`` text or number as a date; null unless it is a real calendar date."""
    text = value.cast("string")
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def is_hhmmss(value: Column) -> Column:
    """True when six digits form a time of day 00:00:00 to 23:59:59."""
    text = value.cast("string")
    return (
        text.rlike(r"^[0-9]{6}$")
        & (F.substring(text, 1, 2).cast("int") <= 23)
        & (F.substring(text, 3, 2).cast("int") <= 59)
        & (F.substring(text, 5, 2).cast("int") <= 59)
    )


def display_timestamp(date_value: Column, time_value: Column) -> Column:
    """A zone-less timestamp from display numbers ``YYYYMMDD`` and ``HHMMSS``.

    Null when either is null, the date is not a real calendar date, or the
    time is outside 00:00:00-23:59:59.  The parts are taken with integer
    arithmetic, so a display value that lost its leading zeros (``1510`` for
    ``001510``) reads correctly.
    """
    d = date_value.cast("int")
    t = time_value.cast("int")
    hour, minute, second = F.floor(t / 10000), F.floor(t / 100) % 100, t % 100
    ok = (d >= 0) & (t >= 0) & (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            F.floor(d / 10000).cast("int"),
            (F.floor(d / 100) % 100).cast("int"),
            (d % 100).cast("int"),
            hour.cast("int"),
            minute.cast("int"),
            second.cast("int"),
        ),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (zone-less timestamps); may be negative."""

    def seconds(ts: Column) -> Column:
        days = F.unix_date(ts.cast("date")).cast("bigint")
        return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)

    return seconds(end) - seconds(start)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
