"""Strict parsing of the shop's text dates and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def date_prefix(text: Column) -> Column:
    """The date written as ``yyyy-MM-dd`` in the first ten characters, else NULL.

    Anything after the ten characters (a time of day) is ignored.  Other forms
    (``dd.MM.yyyy``, unpadded ``yyyy-M-d``, ``yyyy/MM/dd``, empty text) and
    impossible calendar dates give NULL.  The pattern check comes first
    because a plain cast also accepts unpadded months and days.
    """
    head = F.substring(text, 1, 10)
    return F.when(text.rlike(ISO_DATE_PREFIX), head.try_cast("date"))


def strict_datetime(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp without zone, else NULL."""
    return F.when(text.rlike(ISO_DATETIME), text.try_cast("timestamp_ntz"))


def month_text(day: Column) -> Column:
    """``yyyy-MM`` of a date; NULL stays NULL."""
    return F.date_format(day, "yyyy-MM")


def seconds_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss``, fractions of a second dropped."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def plain_date(text: Column) -> Column:
    """The date that ``date_prefix`` finds, or that the whole text clearly means, else NULL.

    Accepted besides ``yyyy-MM-dd`` are ``dd.MM.yyyy``, ``yyyy/MM/dd`` and
    ``yyyy-M-d`` without padding, if the calendar has that day.
    """
    dotted = F.regexp_replace(text, r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1")
    dashed = F.regexp_replace(dotted, r"^([0-9]{4})/([0-9]{2})/([0-9]{2})\z", "$1-$2-$3")
    unpadded = text.rlike(r"^[0-9]{4}-[1-9][0-9]?-[1-9][0-9]?\z")
    return F.coalesce(date_prefix(text), F.when((dashed != text) | unpadded, dashed.try_cast("date")))
