"""Business date keys: ``yyyyMMdd`` integers, seconds-of-day times, and their forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.columns import col_of

# Smallest and greatest integers with exactly eight decimal digits.
_MIN_KEY = 10000101
_MAX_KEY = 99991231


def date_from_key(key: Column | str) -> Column:
    """Read a ``yyyyMMdd`` integer strictly as a calendar day.

    Anything that is not eight digits naming a real Gregorian day (0, 20260231,
    20261332, 2026011) gives null instead of failing, so the row stays in the feed
    with a null date.
    """
    k = col_of(key)
    parsed = F.try_to_date(k.cast("string"), "yyyyMMdd")
    return F.when(k.between(_MIN_KEY, _MAX_KEY), parsed)


def iso_text(day: Column | str) -> Column:
    """Render a date as ``yyyy-MM-dd`` text; null stays null."""
    return F.date_format(col_of(day), "yyyy-MM-dd")


def key_text(day: Column | str) -> Column:
    """Render a date back to the compact ``yyyyMMdd`` text a cursor stores."""
    return F.date_format(col_of(day), "yyyyMMdd")


def month_text(day: Column | str) -> Column:
    """Render a date as its ``yyyy-MM`` month; null stays null."""
    return F.date_format(col_of(day), "yyyy-MM")


def key_of_date(day: Column | str) -> Column:
    """The ``yyyyMMdd`` integer of a date (or of a timestamp's UTC day)."""
    d = col_of(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def business_moment_seconds(date_key: Column | str, time_of_day: Column | str) -> Column:
    """Seconds since the epoch of a row's business moment, read as UTC.

    Null when the date is null or impossible, or the time is null.
    """
    day = date_from_key(date_key)
    return F.unix_date(day).cast("long") * 86400 + col_of(time_of_day).cast("long")


def lag_hours(loaded_at: Column | str, date_key: Column | str, time_of_day: Column | str) -> Column:
    """Hours from a row's business moment until it reached the landing copy."""
    moment = business_moment_seconds(date_key, time_of_day)
    return (F.unix_micros(col_of(loaded_at)) - moment * 1_000_000) / 3.6e9
