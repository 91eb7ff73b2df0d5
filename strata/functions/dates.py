"""Date rules: integer dates, reference time comparisons, calendar-year gaps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions._util import col


def timestamp_literal(as_of: _dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal for a reference time such as 2025-01-01 00:00:00."""
    text = as_of if isinstance(as_of, str) else as_of.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(text).cast("timestamp_ntz")


def int_to_date(c: Column | str, strict: bool = False) -> Column:
    """Convert a ``yyyyMMdd`` integer into a date.

    NULL, 0, values of any length other than eight characters (a minus sign
    counts) and impossible calendar days give NULL.  The date is assembled
    from the integer's digits with arithmetic and checked against the
    month's length, which avoids parsing text for every row.  With
    ``strict=True`` an eight-digit value that is not a real date raises.
    """
    c = col(c)
    year = F.call_function("div", c, F.lit(10000)).cast("int")
    month = (F.call_function("div", c, F.lit(100)) % 100).cast("int")
    day = (c % 100).cast("int")
    eight_digits = c.between(10000000, 99999999)
    if strict:
        return F.when(eight_digits, F.to_date(c.cast("string"), "yyyyMMdd"))
    month_ok = month.between(1, 12)
    first = F.make_date(year, F.when(month_ok, month).otherwise(F.lit(1)), F.lit(1))
    day_ok = (day >= 1) & (day <= F.dayofmonth(F.last_day(first)))
    return F.when(eight_digits & month_ok & day_ok, F.make_date(year, month, day))


def null_if_after(c: Column | str, as_of: _dt.datetime | str) -> Column:
    """NULL for dates later than the reference time; the reference day itself is kept."""
    c = col(c)
    return F.when(c.cast("timestamp_ntz") <= timestamp_literal(as_of), c)


def day_before(c: Column | str) -> Column:
    """The previous calendar day, as a date."""
    return F.date_sub(col(c), 1)


def years_between(start: Column | str, end: Column | str) -> Column:
    """Calendar-year boundaries crossed: 2010-12-31 to 2011-01-01 gives 1."""
    return (F.year(col(end)) - F.year(col(start))).cast("int")


def full_years(start: Column | str, end: Column | str) -> Column:
    """Completed years, as in an age: one less before the anniversary in the last year."""
    s, e = col(start), col(end)
    day = lambda c: F.month(c) * 100 + F.dayofmonth(c)
    return (F.year(e) - F.year(s) - (day(e) < day(s)).cast("int")).cast("int")


def months_between_calendar(start: Column | str, end: Column | str) -> Column:
    """Calendar-month boundaries crossed: 2020-01-31 to 2020-02-01 gives 1."""
    s, e = col(start), col(end)
    return ((F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))).cast("int")
