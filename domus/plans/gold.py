"""Gold layer: store the star schema built from the cleaned layer, and check it.

Tables are stored as new snapshots below a work folder in the cluster's shared
checkpoint location (see ``domus.session.work_dir``) unless an output root is
given; the returned DataFrames read the stored tables back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus.operators import quality, star
from domus.operators.profile import column_catalog
from domus.operators.quality import Check
from domus.schema import DEFAULT_RUN_TS
from domus.session import work_dir
from domus.sources.tables import new_run_id, read_table, write_snapshot

STAR_TABLES = ["dim_location", "dim_property", "dim_time", "fact_listings"]

# The 17 declared checks: bronze ids, the four dimension/fact keys, the fact's
# foreign keys and price.  Bronze uniqueness fails on exactly the repeats the
# cleaned layer exists to remove, so it only warns.
DECLARED_CHECKS = [
    Check("listing_feed", "listing_id", "unique", severity="warn"),
    Check("listing_feed", "listing_id", "not_null"),
    Check("dim_location", "location_key", "unique"),
    Check("dim_location", "location_key", "not_null"),
    Check("dim_property", "property_key", "unique"),
    Check("dim_property", "property_key", "not_null"),
    Check("dim_time", "time_key", "unique"),
    Check("dim_time", "time_key", "not_null"),
    Check("fact_listings", "listing_key", "unique"),
    Check("fact_listings", "listing_key", "not_null"),
    Check("fact_listings", "location_key", "not_null"),
    Check("fact_listings", "property_key", "not_null"),
    Check("fact_listings", "time_key", "not_null"),
    Check("fact_listings", "price", "not_null"),
    Check("fact_listings", "location_key", "relationships", "dim_location", "location_key"),
    Check("fact_listings", "property_key", "relationships", "dim_property", "property_key"),
    Check("fact_listings", "time_key", "relationships", "dim_time", "time_key"),
]

FOREIGN_KEYS = [("location_key", "dim_location"), ("property_key", "dim_property"),
                ("time_key", "dim_time")]


def write_star(clean: DataFrame, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
               tables: list[str] | None = None, run_id: str | None = None) -> dict[str, str]:
    """Store the star tables (all, or the named ones) built from ``clean``; returns their paths."""
    built = star.build_star(clean, run_ts)
    run_id = run_id or new_run_id()
    return {name: write_snapshot(built[name], root, name, run_id) for name in (tables or STAR_TABLES)}


def read_star(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def _stored_table(spark: SparkSession, data_dir: str, name: str, run_ts: dt.datetime) -> DataFrame:
    clean = read_table(spark, data_dir, "listing_clean")
    paths = write_star(clean, work_dir(spark, "gold"), run_ts, [name])
    return spark.read.parquet(paths[name])


def gold_dim_location(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build and store the location dimension; returns the stored table."""
    return _stored_table(spark, data_dir, "dim_location", run_ts)


def gold_dim_property(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return _stored_table(spark, data_dir, "dim_property", run_ts)


def gold_dim_time(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return _stored_table(spark, data_dir, "dim_time", run_ts)


def gold_fact_listings(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return _stored_table(spark, data_dir, "fact_listings", run_ts)


def table_row_counts(stored: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of stored tables; Parquet answers counts from file footers."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in stored.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_star_build(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                    output_root: str | None = None) -> DataFrame:
    """Build and store all four star tables from the cleaned layer; report their row counts."""
    clean = read_table(spark, data_dir, "listing_clean")
    paths = write_star(clean, output_root or work_dir(spark, "gold"), run_ts)
    return table_row_counts(read_star(spark, paths))


def data_catalog(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Every column of every layer: position, type, missing and different values."""
    clean = read_table(spark, data_dir, "listing_clean")
    tables = {"bronze": read_table(spark, data_dir, "listing_feed"), "silver": clean, **star.build_star(clean, run_ts)}
    return reduce(DataFrame.unionByName, [column_catalog(table, name) for name, table in tables.items()])


def relationship_orphans(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact foreign-key values with no row in their dimension, per key, with the rows holding them."""
    out = None
    for fk, dim in FOREIGN_KEYS:
        part = quality.orphan_keys(fact, fk, dims[dim], fk).select(
            F.lit(fk).alias("fk_name"), F.col(fk).cast("string").alias("key_value"),
            F.col("orphan_rows").cast("bigint").alias("orphan_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def check_relationships(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    clean = read_table(spark, data_dir, "listing_clean")
    built = star.build_star(clean, run_ts)
    return relationship_orphans(built["fact_listings"], built)


def check_unique_bronze_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing ids held by two or more bronze rows (exact text; NULL ignored)."""
    feed = read_table(spark, data_dir, "listing_feed", ["listing_id"])
    return quality.duplicate_values(feed, "listing_id")


def check_not_null_bronze_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze source positions whose listing id is NULL, with their number of copies."""
    feed = read_table(spark, data_dir, "listing_feed", ["listing_id", "source_file", "source_line", "load_id"])
    return (quality.null_rows(feed, "listing_id").groupBy("source_file", "source_line")
            .agg(F.min("load_id").alias("load_id"), F.count(F.lit(1)).alias("copies")))


def check_positive_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings whose price or surface is not positive (NULL fails)."""
    clean = read_table(spark, data_dir, "listing_clean", ["listing_id", "price", "surface_m2"])
    return quality.failing_rows(clean, (F.col("price") > 0) & (F.col("surface_m2") > 0))


def checked_tables(spark: SparkSession, data_dir: str, run_ts: dt.datetime,
                   store_root: str | None = None) -> dict[str, DataFrame]:
    """Bronze feed plus the star tables; stored first when ``store_root`` is given."""
    clean = read_table(spark, data_dir, "listing_clean")
    if store_root:
        tables = read_star(spark, write_star(clean, store_root, run_ts))
    else:
        tables = star.build_star(clean, run_ts)
    tables["listing_feed"] = read_table(spark, data_dir, "listing_feed", ["listing_id"])
    return tables


def quality_report(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Run the 17 declared checks on bronze and the stored star schema; store and return the report."""
    root = work_dir(spark, "quality")
    report = quality.run_checks(DECLARED_CHECKS, checked_tables(spark, data_dir, run_ts, root))
    return spark.read.parquet(write_snapshot(report, root, "quality_report"))


def store_if_sound(tables: dict[str, DataFrame], clean: DataFrame, root: str, run_ts: dt.datetime) -> DataFrame:
    """Check ``tables`` before anything is stored; store the star schema only if no error-severity check fails.

    Returns the failed checks.  Below ``root`` they are stored as ``failed_checks``, and
    ``run_status`` says ``failed`` or ``passed``; warnings alone pass.
    """
    spark = clean.sparkSession
    failed = quality.failed_checks(quality.run_checks(DECLARED_CHECKS, tables))
    failed = spark.read.parquet(write_snapshot(failed, root, "failed_checks"))
    sound = failed.where(F.col("severity") == "error").isEmpty()
    write_snapshot(spark.range(1).select(F.lit("passed" if sound else "failed").alias("status")), root, "run_status")
    if sound:
        write_star(clean, root, run_ts)
    return failed


def quality_gate(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The failed checks of a run that stores the star schema only if none of them is an error."""
    clean = read_table(spark, data_dir, "listing_clean")
    return store_if_sound(checked_tables(spark, data_dir, run_ts), clean, work_dir(spark, "gate"), run_ts)
