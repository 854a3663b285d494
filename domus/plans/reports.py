"""Reports over a stored cleaned listings layer and the star schema built from it.

Every job takes the Spark session and the folder holding the input tables
(``listing_clean.parquet`` and, for layer counts, ``listing_feed.parquet``) and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from domus.operators import analytics, star
from domus.schema import DEFAULT_RUN_TS
from domus.sources.tables import read_table

CLEAN = "listing_clean"
FEED = "listing_feed"


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CLEAN)


def listings_by_country(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Listings per country through the fact and the location dimension, largest first."""
    clean = cleaned(spark, data_dir)
    return analytics.listings_by_country(star.fact_listings(clean, run_ts), star.dim_location(clean, run_ts))


def avg_price_by_property_type(spark: SparkSession, data_dir: str,
                               run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Mean price per property type through the fact and the property dimension."""
    clean = cleaned(spark, data_dir)
    return analytics.avg_price_by_property_type(star.fact_listings(clean, run_ts),
                                                star.dim_property(clean, run_ts))


def layer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rows of the cleaned layer with the smallest listing ids."""
    return analytics.layer_preview(cleaned(spark, data_dir))


def segment_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.segment_mix_by_country(cleaned(spark, data_dir))


def monthly_listing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_listing_trend(cleaned(spark, data_dir))


def weekend_listing_share(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    clean = cleaned(spark, data_dir)
    return analytics.weekend_listing_share(clean, star.dim_time(clean, run_ts))


def days_on_market_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.days_on_market_by_segment(cleaned(spark, data_dir))


def median_price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.median_price_by_city(cleaned(spark, data_dir))


def approx_median_price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_median_price_by_city(cleaned(spark, data_dir))


def neighborhood_share_of_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.neighborhood_share_of_city(cleaned(spark, data_dir))


def top_cities_by_price_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_cities_by_price_per_m2(cleaned(spark, data_dir))


def price_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.price_segment_counts(cleaned(spark, data_dir))


def city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.city_stats(cleaned(spark, data_dir))


def neighborhood_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.neighborhood_stats(cleaned(spark, data_dir))


def impossible_location_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.impossible_location_pairs(cleaned(spark, data_dir))


def location_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.location_surrogate_keys(cleaned(spark, data_dir))


def layer_row_counts(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rows of the bronze feed, the cleaned layer and the fact built from it."""
    clean = cleaned(spark, data_dir)
    bronze = read_table(spark, data_dir, FEED, ["load_id"])
    return analytics.layer_row_counts(bronze, clean, star.fact_listings(clean, run_ts))
