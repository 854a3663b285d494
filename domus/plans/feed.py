"""Jobs over the bronze listings feed (``listing_feed.parquet`` in the data folder).

Feed rows that share a source position are copies of one delivered record;
jobs about single records work on one row per position, jobs about loads and
storage count every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus.functions import dates, numbers
from domus.operators import dedup, history, impute, profile
from domus.operators.filters import outlier_reasons, valid_row
from domus.operators.standardize import derive_metrics, parse_values, standardize_text
from domus.operators.stats import join_null_safe
from domus.plans import silver
from domus.schema import DEFAULT_AS_OF, DEFAULT_RUN_TS, FEED_COLUMNS
from domus.session import stage, work_dir
from domus.sources.tables import read_table, write_snapshot

FEED = "listing_feed"
POSITION = ["source_file", "source_line"]


def read_feed(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, FEED, columns)


def positions(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """One row per source position with the given columns (plus the position and id)."""
    cols = POSITION + ["listing_id"] + [c for c in columns if c not in POSITION + ["listing_id"]]
    return dedup.distinct_positions(read_feed(spark, data_dir, cols))


# --- deduplication -----------------------------------------------------------------

def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest row of each listing id, all columns."""
    return dedup.dedup_latest(read_feed(spark, data_dir)).select(*FEED_COLUMNS)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivered row of each listing id, all columns."""
    return dedup.dedup_keep_first(read_feed(spark, data_dir)).select(*FEED_COLUMNS)


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct listing content, the earliest loaded."""
    return dedup.dedup_exact(read_feed(spark, data_dir)).select(*FEED_COLUMNS)


def repeated_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored more than once, identical in every column, with their copies."""
    return dedup.repeated_rows(read_feed(spark, data_dir)).select(
        "source_file", "source_line", "listing_id", "copies")


# --- profiles ----------------------------------------------------------------------

def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile(read_feed(spark, data_dir))


def unparsed_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = positions(spark, data_dir, list(profile.PARSERS))
    return profile.unparsed_values(rows)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.load_summary(read_feed(spark, data_dir, ["load_id", "listing_id", "ingestion_timestamp"]))


def relisted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.relisted_listings(read_feed(spark, data_dir, ["listing_id", "load_id", "ingestion_timestamp"]))


def location_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.location_name_variants(read_feed(spark, data_dir, ["city"]))


def out_of_order_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads whose load time is earlier than that of a load delivered before them."""
    return profile.out_of_order_loads(read_feed(spark, data_dir, ["load_id", "ingestion_timestamp"]))


def listing_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: days from each row's listing date to its load time (one row per source position)."""
    rows = positions(spark, data_dir, ["load_id", "ingestion_timestamp", "listing_date"])
    return profile.arrival_delay(rows.withColumn("listing_date", dates.parse_listing_date("listing_date")))


# --- record-level parsing ------------------------------------------------------------

def standardize_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ["property_type", "country", "city", "neighborhood", "condition", "heating_type",
              "parking", "energy_rating"]
    return standardize_text(positions(spark, data_dir, fields)).select(*POSITION, "listing_id", *fields)


def parse_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = positions(spark, data_dir, ["surface_m2", "num_rooms", "num_bathrooms", "floor", "year_built"])
    return rows.select(*POSITION, "listing_id",
                       numbers.safe_double("surface_m2").alias("surface_m2"),
                       *[numbers.safe_int(c).alias(c)
                         for c in ["num_rooms", "num_bathrooms", "floor", "year_built"]])


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = positions(spark, data_dir, ["price"])
    return rows.select(*POSITION, "listing_id", F.col("price").alias("price_text"),
                       numbers.parse_price("price").alias("price"))


def parse_price_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = positions(spark, data_dir, ["price"])
    return rows.select(*POSITION, "listing_id", F.col("price").alias("price_text"),
                       numbers.parse_price_symbols("price").alias("price"))


def parse_listing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = positions(spark, data_dir, ["listing_date"])
    return rows.select(*POSITION, "listing_id", F.col("listing_date").alias("listing_date_text"),
                       dates.parse_listing_date("listing_date").alias("listing_date"))


_RANGE_INPUTS = ["surface_m2", "num_rooms", "num_bathrooms", "floor", "year_built", "price", "listing_date"]


def filter_valid_ranges(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Source positions whose parsed values all lie in the valid ranges (NULL fails)."""
    rows = parse_values(positions(spark, data_dir, _RANGE_INPUTS))
    return rows.where(valid_row(as_of)).select(*POSITION, "listing_id")


def future_dated_listings(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = positions(spark, data_dir, ["listing_date"]).select(
        *POSITION, "listing_id", dates.parse_listing_date("listing_date").alias("listing_date"))
    return rows.where(F.col("listing_date") > F.lit(as_of))


# --- deduplicated listings: statistics and imputation ---------------------------------

def deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.deduplicated_rows(read_feed(spark, data_dir))


def global_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.numeric_medians(deduplicated(spark, data_dir))


def approx_global_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.numeric_medians(deduplicated(spark, data_dir), exact=False)


def city_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.city_modes(deduplicated(spark, data_dir))


def global_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.global_modes(deduplicated(spark, data_dir))


def impute_categorical_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = impute.impute_categoricals(deduplicated(spark, data_dir))
    return filled.select("listing_id", "property_type", "country", "city", "neighborhood",
                         "condition", "heating_type", "energy_rating")


def impute_numeric_defaults(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    filled = impute.impute_numerics(deduplicated(spark, data_dir), as_of)
    return filled.select("listing_id", "surface_m2", "num_rooms", "num_bathrooms", "floor",
                         "year_built", "price", "parking", "listing_date")


def impute_listings(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every field of each deduplicated listing filled: categorical and numeric chains together."""
    rows = stage(deduplicated(spark, data_dir))
    filled = silver.impute_rows(rows, as_of, silver.imputation_statistics(rows))
    return filled.select("listing_id", "property_type", "country", "city", "neighborhood",
                         "surface_m2", "num_rooms", "num_bathrooms", "floor", "year_built", "price",
                         "listing_date", "condition", "heating_type", "parking", "energy_rating")


def derive_listing_metrics(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = derive_metrics(deduplicated(spark, data_dir), as_of)
    return rows.select("listing_id", "price_per_m2", "property_age", "days_on_market")


def flag_outliers(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Deduplicated listings with at least one implausible value, and the reasons."""
    rows = deduplicated(spark, data_dir).select("listing_id", outlier_reasons(as_of).alias("reasons"))
    return rows.where(F.size("reasons") > 0)


def lost_valid_duplicates(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Listings the cleaned layer drops because their newest row fails the range rules,
    although another delivery of the same listing would have passed.

    Every delivery is judged as the cleaned layer judges the survivor: parsed,
    missing measures filled with the run's medians, missing date set to the
    run date, then the range rules.
    """
    feed = read_feed(spark, data_dir)
    rows = silver.deduplicated_rows(feed)
    medians = impute.numeric_medians(rows).first().asDict()
    every = parse_values(feed.select("listing_id", "surface_m2", "num_rooms", "num_bathrooms", "floor",
                                     "year_built", "price", "listing_date", "parking", "ingestion_timestamp",
                                     *POSITION).dropDuplicates(POSITION))
    judged = impute.impute_numerics(every, as_of, medians).withColumns(
        {"__valid": valid_row(as_of), "__reasons": outlier_reasons(as_of)})
    newest = dedup.dedup_latest(judged).where(~F.col("__valid")).select(
        "listing_id", F.col("source_file").alias("newest_source_file"),
        F.col("source_line").alias("newest_source_line"),
        F.col("ingestion_timestamp").alias("newest_ingestion_timestamp"),
        F.col("__reasons").alias("newest_reasons"))
    valid = judged.where(F.col("__valid")).groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("valid_deliveries"),
        F.max(F.struct("ingestion_timestamp", "source_file", "source_line")).alias("__last"))
    valid = valid.select("listing_id", "valid_deliveries",
                         F.col("__last.ingestion_timestamp").alias("last_valid_ingestion_timestamp"),
                         F.col("__last.source_file").alias("last_valid_source_file"),
                         F.col("__last.source_line").alias("last_valid_source_line"))
    return join_null_safe(newest, valid, ["listing_id"])


# --- history ----------------------------------------------------------------------------

def listing_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.version_history(read_feed(spark, data_dir))


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.price_changes(read_feed(spark, data_dir))


# --- the cleaned layer -----------------------------------------------------------------

def silver_listings(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                    run_ts: dt.datetime = DEFAULT_RUN_TS, output_root: str | None = None) -> DataFrame:
    """Build the cleaned layer from the bronze feed, store it and return the stored table."""
    built = silver.build_silver(read_feed(spark, data_dir), as_of, run_ts)
    path = write_snapshot(built, output_root or work_dir(spark, "silver"), "stg_listings")
    return spark.read.parquet(path)
