"""Row-wise cleaning of bronze rows: text standardisation and typed parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from domus.functions import dates, numbers, text
from domus.functions.metrics import days_on_market, price_per_m2, property_age

TITLE_FIELDS = ["country", "city", "neighborhood"]
LOWER_FIELDS = ["condition", "heating_type"]


def standardize_text(df: DataFrame) -> DataFrame:
    """Standardise the descriptive text fields in place.

    Trim spaces, blanks to NULL; property type lower-cased with synonyms mapped;
    place names title-cased; condition and heating lower-cased; energy rating
    upper-cased; parking to YES / NO / NULL.
    """
    exprs = {"property_type": text.normalize_property_type("property_type")}
    for c in TITLE_FIELDS:
        exprs[c] = text.normalize_title(c)
    for c in LOWER_FIELDS:
        exprs[c] = text.normalize_lower(c)
    exprs["energy_rating"] = text.normalize_upper("energy_rating")
    exprs["parking"] = text.normalize_yes_no("parking")
    return df.withColumns(exprs)


def parse_values(df: DataFrame, price_parser=numbers.parse_price) -> DataFrame:
    """Parse measures, price and date in place; invalid text becomes NULL.

    Rooms, bathrooms, floor and year are rounded half away from zero.  All measures
    are doubles, so that absurd numbers count as out of range and not as missing.
    """
    exprs = {"surface_m2": numbers.safe_double("surface_m2")}
    for c in ["num_rooms", "num_bathrooms", "floor", "year_built"]:
        exprs[c] = numbers.safe_whole(c)
    exprs["price"] = price_parser("price")
    exprs["listing_date"] = dates.parse_listing_date("listing_date")
    return df.withColumns(exprs)


def clean_rows(df: DataFrame) -> DataFrame:
    """Standardise and parse: the typed, not yet imputed form of each row."""
    return parse_values(standardize_text(df))


def derive_metrics(df: DataFrame, as_of: dt.date) -> DataFrame:
    """Price per square metre, property age and days on market from parsed values."""
    return df.withColumns({
        "price_per_m2": price_per_m2("price", "surface_m2"),
        "property_age": property_age("year_built", as_of),
        "days_on_market": days_on_market("listing_date", as_of),
    })
