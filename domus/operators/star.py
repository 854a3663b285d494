"""Star-schema builders over the cleaned listings layer.

Each table is read from the cleaned layer alone, never from another gold table;
the fact recomputes its foreign keys with the same expressions the dimensions
use, so no join is needed to build it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domus.functions import dates
from domus.functions.keys import surrogate_key
from domus.functions.metrics import price_segment
from domus.functions.numbers import exact_mean_rounded

LOCATION = ["country", "city", "neighborhood"]
CITY = ["country", "city"]


def _stamp(run_ts: dt.datetime):
    return F.lit(run_ts).cast("timestamp")


def location_key():
    return surrogate_key(*LOCATION)


def city_stats(clean: DataFrame) -> DataFrame:
    """Listing count, mean price and mean surface per (country, city), means rounded to 2 places."""
    return clean.groupBy(*CITY).agg(
        F.count(F.lit(1)).alias("listing_count_city"),
        exact_mean_rounded("price").alias("avg_price_city"),
        exact_mean_rounded("surface_m2").alias("avg_surface_city"))


def neighborhood_stats(clean: DataFrame) -> DataFrame:
    """Listing count per (country, city, neighborhood)."""
    return clean.groupBy(*LOCATION).agg(F.count(F.lit(1)).alias("listing_count_neighborhood"))


def _rounded_ratio(total, count):
    """total / count at ten decimal places, then rounded half away from zero to two."""
    return F.round(total.cast("decimal(38,10)") / count.cast("decimal(38,0)"), 2).cast("double")


def location_totals(clean: DataFrame) -> DataFrame:
    """Per location: number of listings, and exact sums of price and surface, which can be added to and taken from."""
    return clean.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum(F.col("price").cast("decimal(38,6)")).alias("price_sum"),
        F.sum(F.col("surface_m2").cast("decimal(38,0)")).alias("surface_sum"))


def dim_location_of_totals(totals: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The location dimension from ``location_totals``; city figures are window sums over that small table."""
    per_city = Window.partitionBy(*CITY)
    city_n = F.sum("listings").over(per_city)
    return totals.select(
        location_key().alias("location_key"), *LOCATION, F.col("listings").alias("listing_count_neighborhood"),
        city_n.alias("listing_count_city"),
        _rounded_ratio(F.sum("price_sum").over(per_city), city_n).alias("avg_price_city"),
        _rounded_ratio(F.sum("surface_sum").over(per_city), city_n).alias("avg_surface_city"),
        _stamp(run_ts).alias("created_at"))


def dim_location(clean: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One row per location: surrogate key, neighborhood and city counts, city means.

    The cleaned layer is scanned and shuffled once, and no join is needed.
    """
    return dim_location_of_totals(location_totals(clean), run_ts)


def dim_property(clean: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Descriptive attributes of each cleaned listing, keyed by its listing id."""
    return clean.select(
        F.col("listing_id").alias("property_key"), "property_type", "surface_m2", "num_rooms",
        "num_bathrooms", "floor", "year_built", "property_age", "condition", "heating_type",
        "parking", "energy_rating", _stamp(run_ts).alias("created_at"))


def dim_time(clean: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Calendar attributes of each distinct listing date (dates without listings are absent)."""
    days = clean.where(F.col("listing_date").isNotNull()).select("listing_date").distinct()
    d = F.col("listing_date")
    return days.select(
        dates.date_key(d).alias("time_key"), d,
        F.year(d).alias("listing_year"), F.quarter(d).alias("listing_quarter"),
        F.month(d).alias("listing_month"), dates.month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"), dates.day_of_week_sunday0(d).alias("day_of_week"),
        dates.day_name(d).alias("day_name"), dates.is_weekend(d).alias("is_weekend"),
        _stamp(run_ts).alias("created_at"))


def fact_listings(clean: DataFrame, run_ts: dt.datetime, carry: Sequence[str] = ()) -> DataFrame:
    """One row per cleaned listing: four keys, four measures and the price segment; ``carry`` names further columns to keep."""
    return clean.select(
        F.col("listing_id").alias("listing_key"), location_key().alias("location_key"),
        F.col("listing_id").alias("property_key"), dates.date_key("listing_date").alias("time_key"),
        "price", "price_per_m2", "surface_m2", "days_on_market",
        price_segment("price").alias("price_segment"), _stamp(run_ts).alias("created_at"), *carry)


def build_star(clean: DataFrame, run_ts: dt.datetime) -> dict[str, DataFrame]:
    """All four star tables, each built from the cleaned layer."""
    return {
        "dim_location": dim_location(clean, run_ts),
        "dim_property": dim_property(clean, run_ts),
        "dim_time": dim_time(clean, run_ts),
        "fact_listings": fact_listings(clean, run_ts),
    }
