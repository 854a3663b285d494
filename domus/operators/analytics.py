"""Analytic queries over the cleaned layer and the star schema.

Where a query joins the fact to a dimension, the fact is first aggregated to
the join key when the key repeats (location, date), so the join sees one row
per key instead of one per listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domus.functions.dates import date_key
from domus.functions.keys import surrogate_key
from domus.functions.metrics import price_segment
from domus.operators.stats import approx_medians_long, exact_medians_long, join_null_safe, widen

CITY = ["country", "city"]
LOCATION = ["country", "city", "neighborhood"]


def _count():
    return F.count(F.lit(1))


def listings_by_country(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Listings per country through the location dimension, largest first."""
    per_key = fact.groupBy("location_key").agg(_count().alias("n"))
    joined = per_key.join(dim_location.select("location_key", "country"), "location_key")
    return (joined.groupBy("country").agg(F.sum("n").cast("bigint").alias("listings"))
            .orderBy(F.col("listings").desc(), F.col("country").asc()))


def avg_price_by_property_type(fact: DataFrame, dim_property: DataFrame) -> DataFrame:
    """Mean price and listing count per property type, through the property dimension."""
    joined = (fact.select("property_key", "price")
              .join(dim_property.select("property_key", "property_type"), "property_key"))
    return joined.groupBy("property_type").agg(
        F.avg("price").alias("avg_price"), _count().alias("listings"))


def layer_preview(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest listing ids (NULL last), for a quick look."""
    return (clean.select("listing_id", "property_type", "country", "city", "price", "listing_date")
            .orderBy(F.col("listing_id").asc_nulls_last()).limit(n))


def with_segment(clean: DataFrame) -> DataFrame:
    return clean.withColumn("price_segment", price_segment("price"))


def segment_mix_by_country(clean: DataFrame) -> DataFrame:
    """Share of each price segment among a country's listings."""
    counts = with_segment(clean).groupBy("country", "price_segment").agg(_count().alias("listings"))
    total = F.sum("listings").over(Window.partitionBy("country"))
    return counts.withColumn("share", F.col("listings") / total)


def monthly_listing_trend(clean: DataFrame) -> DataFrame:
    """Listings, mean price per m2 and mean price per calendar month of listing."""
    d = F.col("listing_date")
    return (clean.where(d.isNotNull())
            .groupBy(F.year(d).alias("listing_year"), F.month(d).alias("listing_month"))
            .agg(_count().alias("listings"), F.avg("price_per_m2").alias("avg_price_per_m2"),
                 F.avg("price").alias("avg_price")))


def weekend_listing_share(clean: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Share of each country's listings dated on a weekend, using the time dimension."""
    per_day = (clean.groupBy("country", date_key("listing_date").alias("time_key"))
               .agg(_count().alias("n")))
    joined = per_day.join(dim_time.select("time_key", "is_weekend"), "time_key", "left")
    return joined.groupBy("country").agg(
        F.sum("n").cast("bigint").alias("listings"),
        F.sum(F.when(F.col("is_weekend"), F.col("n")).otherwise(0)).cast("bigint").alias("weekend_listings"),
    ).withColumn("share", F.col("weekend_listings") / F.col("listings"))


def days_on_market_by_segment(clean: DataFrame) -> DataFrame:
    """Mean and largest days on market per price segment."""
    return with_segment(clean).groupBy("price_segment").agg(
        _count().alias("listings"), F.avg("days_on_market").alias("avg_days_on_market"),
        F.max("days_on_market").cast("int").alias("max_days_on_market"))


def price_segment_counts(clean: DataFrame) -> DataFrame:
    """Listings and price range per price segment."""
    return with_segment(clean).groupBy("price_segment").agg(
        _count().alias("listings"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def median_price_by_city(clean: DataFrame) -> DataFrame:
    """Exact median price and price per m2 per (country, city); hot cities are split into blocks."""
    medians = widen(exact_medians_long(clean, CITY, ["price", "price_per_m2"]), CITY,
                    {"price": "median_price", "price_per_m2": "median_price_per_m2"})
    counts = clean.groupBy(*CITY).agg(_count().alias("listings"))
    return join_null_safe(counts, medians, CITY, "left").select(
        *CITY, "listings", "median_price", "median_price_per_m2")


def approx_median_price_by_city(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median price per (country, city); rank error at most n / accuracy."""
    return (approx_medians_long(clean, CITY, ["price"], accuracy)
            .select(*CITY, F.col("n").alias("listings"), F.col("median").alias("approx_median_price")))


def neighborhood_share_of_city(clean: DataFrame) -> DataFrame:
    """Each neighborhood's share of its city's listings."""
    counts = clean.groupBy(*LOCATION).agg(_count().alias("listings"))
    city_total = F.sum("listings").over(Window.partitionBy(*CITY))
    return (counts.withColumn("city_listings", city_total)
            .withColumn("share", F.col("listings") / F.col("city_listings")))


def top_cities_by_price_per_m2(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cities with the highest mean price per m2, ties by country then city."""
    per_city = clean.groupBy(*CITY).agg(F.avg("price_per_m2").alias("avg_price_per_m2"),
                                        _count().alias("listings"))
    order = [F.col("avg_price_per_m2").desc_nulls_last(), F.col("country").asc(), F.col("city").asc()]
    top = per_city.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *CITY, "avg_price_per_m2", "listings")


def impossible_location_pairs(clean: DataFrame) -> DataFrame:
    """Cities filed under two or more countries, with the rows outside the main country."""
    pairs = clean.groupBy("city", "country").agg(_count().alias("n"))
    per_city = pairs.groupBy("city").agg(
        F.array_sort(F.collect_list("country")).alias("countries"),
        F.sum("n").cast("bigint").alias("listings"), F.max("n").alias("top"))
    return (per_city.where(F.size("countries") >= 2)
            .select("city", "countries", "listings",
                    (F.col("listings") - F.col("top")).cast("bigint").alias("minority_listings")))


def location_surrogate_keys(clean: DataFrame) -> DataFrame:
    """Each distinct location with its stable 64-bit key and listing count."""
    return (clean.groupBy(*LOCATION).agg(_count().alias("listings"))
            .select(*LOCATION, surrogate_key(*LOCATION).alias("location_key"), "listings"))


def layer_row_counts(bronze: DataFrame, silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts of the bronze, cleaned and fact layers."""
    def one(name: str, df: DataFrame) -> DataFrame:
        return df.agg(_count().alias("rows")).select(F.lit(name).alias("layer"), "rows")
    return one("bronze", bronze).unionByName(one("silver", silver)).unionByName(one("fact", fact))
