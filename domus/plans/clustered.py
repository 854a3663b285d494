"""The listings fact stored so that questions about a period or a place read few of its files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus.operators import star
from domus.operators.clustering import clustered, file_ranges, files_read
from domus.schema import DEFAULT_RUN_TS
from domus.session import work_dir
from domus.sources.tables import read_table, write_snapshot

CLUSTERED_BY = ["time_key", "location_key"]


def clustered_fact_listings(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                            files: int = 64, output_root: str | None = None) -> DataFrame:
    """Store the clustered fact; for each month and each location, how many listings it has and files it needs.

    Listings without a date belong to no month.
    """
    clean = read_table(spark, data_dir, "listing_clean")
    path = write_snapshot(clustered(star.fact_listings(clean, run_ts), CLUSTERED_BY, files),
                          output_root or work_dir(spark, "clustered"), "fact_listings")
    fact = spark.read.parquet(path)
    ranges = file_ranges(fact, CLUSTERED_BY).collect()  # one row for each of the files
    month = F.floor(F.col("time_key") / 100).cast("int")
    text = F.lit(None).cast("string")
    months = (fact.where(F.col("time_key").isNotNull()).groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("listings"))
              .select(F.format_string("%04d-%02d", F.floor(F.col("month") / 100), F.col("month") % 100).alias("listing_month"),
                      *[text.alias(c) for c in star.LOCATION], "listings",
                      files_read(ranges, "time_key", F.col("month") * 100 + 1, F.col("month") * 100 + 31).alias("files_read")))
    names = clean.select(*star.LOCATION).distinct().withColumn("location_key", star.location_key())
    key = F.col("location_key")
    places = (fact.groupBy("location_key").agg(F.count(F.lit(1)).alias("listings")).join(names, "location_key")
              .select(text.alias("listing_month"), *star.LOCATION, "listings",
                      files_read(ranges, "location_key", key, key).alias("files_read")))
    return months.unionByName(places)
