"""Jobs that place listings on the map: postal areas and comparable listings nearby."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus.operators import star
from domus.operators.places import POSITION, locate, nearest_listings, with_positions
from domus.schema import DEFAULT_RUN_TS
from domus.session import work_dir
from domus.sources.tables import new_run_id, read_table, write_snapshot


def located_fact(clean: DataFrame, points: DataFrame, areas: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The listings fact with each listing's coordinates and the key of the postal area that holds them."""
    fact = with_positions(star.fact_listings(clean, run_ts).withColumnRenamed("listing_key", "listing_id"), points)
    held = locate(fact, areas).withColumnRenamed("area_id", "postal_area_key")
    return fact.join(held, POSITION, "left").withColumnRenamed("listing_id", "listing_key")


def locate_listings(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                    output_root: str | None = None) -> DataFrame:
    """Store a postal dimension and the fact with its postal area key; return each listing's place."""
    root, run_id = output_root or work_dir(spark, "places"), new_run_id()
    areas = read_table(spark, data_dir, "postal_areas")
    dimension = areas.select(F.col("area_id").alias("postal_area_key"), "postal_code", F.lit(run_ts).alias("created_at"))
    dimension = spark.read.parquet(write_snapshot(dimension, root, "dim_postal_area", run_id))
    fact = located_fact(read_table(spark, data_dir, "listing_clean"), read_table(spark, data_dir, "listing_points"),
                        areas, run_ts)
    fact = spark.read.parquet(write_snapshot(fact, root, "fact_listings", run_id))
    return fact.join(dimension, "postal_area_key", "left").select(
        F.col("listing_key").alias("listing_id"), *POSITION, F.col("postal_area_key").alias("area_id"), "postal_code")


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each listing would cost at the median price per square metre of its nearest comparable listings."""
    clean = read_table(spark, data_dir, "listing_clean", ["listing_id", "property_type", "price", "surface_m2", "price_per_m2"])
    placed = with_positions(clean, read_table(spark, data_dir, "listing_points")).where(F.col("longitude_e6").isNotNull())
    compared = nearest_listings(placed, "property_type", "price_per_m2")
    prices = F.array_sort(F.filter(F.transform("nearest", lambda n: n["value"]), lambda v: v.isNotNull()))
    middle = lambda k: F.try_element_at(F.col("prices"), F.floor((F.size("prices") + k) / 2).cast("int"))
    return (compared.withColumn("prices", prices)
            .withColumn("estimated_price", F.when(F.size("prices") > 0, (middle(1) + middle(2)) / 2 * F.col("surface_m2")))
            .select("listing_id", F.transform("nearest", lambda n: n["listing_id"]).alias("comparables"), "price",
                    "estimated_price", F.try_divide("price", "estimated_price").alias("price_ratio")))
