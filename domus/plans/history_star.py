"""A star schema with history: every delivered price, linked to the property as it was then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus.functions import numbers
from domus.operators.history import ORDER, deliveries
from domus.operators.property_versions import property_versions
from domus.operators.standardize import standardize_text
from domus.schema import INT_FIELDS
from domus.session import stage, work_dir
from domus.sources.tables import new_run_id, read_table, write_snapshot

PROPERTY = ["property_type", "surface_m2", *INT_FIELDS, "condition", "heating_type", "parking", "energy_rating"]
VERSION_KEY = ["listing_id", "version"]


def property_dimension(versions: DataFrame) -> DataFrame:
    """One row for each version of a property, valid from its first delivery until the next version's."""
    first = versions.where("starts").select(*VERSION_KEY, F.col("ingestion_timestamp").alias("valid_from"), *PROPERTY)
    # Joined by version, so that a listing with very many versions is no single task's work.
    following = first.select("listing_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return first.join(following, VERSION_KEY, "left").select(*VERSION_KEY, "valid_from", "valid_to", *PROPERTY)


def gold_history_star(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Store the property dimension and the price fact; return each price with its property's version."""
    feed = read_table(spark, data_dir, "listing_feed")
    parsed = standardize_text(deliveries(feed)).withColumns(
        {"surface_m2": numbers.safe_double("surface_m2"), "price": numbers.parse_price("price"),
         **{c: numbers.safe_int(c) for c in INT_FIELDS}})
    versions = stage(property_versions(parsed.select("listing_id", *ORDER, "price", *PROPERTY), PROPERTY))
    root, run_id = output_root or work_dir(spark, "history-star"), new_run_id()
    dimension = spark.read.parquet(write_snapshot(property_dimension(versions), root, "dim_property_version", run_id))
    fact = versions.select("source_file", "source_line", *VERSION_KEY, "price")
    fact = spark.read.parquet(write_snapshot(fact, root, "fact_prices", run_id))
    return fact.join(dimension, VERSION_KEY).select(
        "source_file", "source_line", "listing_id", "price", "version", "valid_from", "valid_to", *PROPERTY)
