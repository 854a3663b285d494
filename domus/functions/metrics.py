"""Derived listing measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from domus.functions.dates import days_between
from domus.functions.numbers import round_half_up
from domus.schema import PRICE_SEGMENTS, TOP_SEGMENT


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_per_m2(price, surface) -> Column:
    """Price over surface, rounded half away from zero to 2 places; NULL for a zero surface."""
    s = _col(surface)
    return round_half_up(_col(price) / F.when(s != 0, s))


def property_age(year_built, as_of: dt.date) -> Column:
    """Run year minus the build year; fractional when the year is an imputed median."""
    return (F.lit(as_of.year) - _col(year_built)).cast("double")


def days_on_market(listing_date, as_of: dt.date) -> Column:
    return days_between(F.lit(as_of), listing_date)


def price_segment(price, segments=PRICE_SEGMENTS, top: str = TOP_SEGMENT) -> Column:
    """Segment label by price: each label covers prices below its bound."""
    p = _col(price)
    expr = None
    for bound, label in segments:
        cond = p < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(top))
