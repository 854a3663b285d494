"""Listing-date parsing and calendar attributes.

Accepted date texts, after trimming spaces: ``y-M-d``, ``y-M-d H:m:s`` (time
dropped), ``M/d/y`` and ``d-MMM-y`` with an English three-letter month in any
case.  The year has four digits, the other fields one or two, and the date must
exist.  Only text that matches the pattern of a plain ``y-M-d`` is cast; of the other forms
the parts are pulled out with regular expressions and validated before ``make_date``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from domus.functions.text import trim_spaces

ISO_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
ISO_DATETIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
NAMED_MONTH_DATE = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})\z"

# English three-letter month names, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).cast("int")


def _valid_date(y: Column, m: Column, d: Column) -> Column:
    """make_date(y, m, d) when the three parts form a real calendar date, else NULL."""
    month_ok = m.between(1, 12) & y.between(1, 9999)
    first = F.when(month_ok, F.make_date(y, m, F.lit(1)))
    days = F.dayofmonth(F.last_day(first))
    return F.when(month_ok & (d >= 1) & (d <= days), F.make_date(y, m, d))


def parse_listing_date(c) -> Column:
    """Parse a listing date in one of the accepted formats; anything else is NULL."""
    t = trim_spaces(c)
    # Nearly all dates have this form.  The pattern has been checked by then, so a cast reads them as strictly, and faster.
    iso = F.when(~t.startswith("0000"), t.try_cast("date"))
    time_ok = (_part(t, ISO_DATETIME, 4).between(0, 23)
               & _part(t, ISO_DATETIME, 5).between(0, 59)
               & _part(t, ISO_DATETIME, 6).between(0, 59))
    iso_time = F.when(time_ok, _valid_date(
        _part(t, ISO_DATETIME, 1), _part(t, ISO_DATETIME, 2), _part(t, ISO_DATETIME, 3)))
    us = _valid_date(_part(t, US_DATE, 3), _part(t, US_DATE, 1), _part(t, US_DATE, 2))
    month_no = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
        F.lower(F.regexp_extract(t, NAMED_MONTH_DATE, 2))).cast("int")
    named = _valid_date(_part(t, NAMED_MONTH_DATE, 3), month_no, _part(t, NAMED_MONTH_DATE, 1))
    return (F.when(t.rlike(ISO_DATE), iso)
            .when(t.rlike(ISO_DATETIME), iso_time)
            .when(t.rlike(US_DATE), us)
            .when(t.rlike(NAMED_MONTH_DATE), named))


def date_key(c) -> Column:
    """The date as the integer YYYYMMDD."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week_sunday0(c) -> Column:
    """Day of the week counted from Sunday = 0 to Saturday = 6."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def is_weekend(c) -> Column:
    return day_of_week_sunday0(c).isin(0, 6)


def month_name(c) -> Column:
    """English three-letter month name, e.g. 'Jan'."""
    return F.date_format(_col(c), "MMM")


def day_name(c) -> Column:
    """English three-letter day name, e.g. 'Sun'."""
    return F.date_format(_col(c), "EEE")


def days_between(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative when ``earlier`` is after)."""
    return F.datediff(_col(later), _col(earlier)).cast("int")
