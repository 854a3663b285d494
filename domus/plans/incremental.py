"""Refresh the cleaned layer with new loads only, instead of rebuilding it.

A full build takes medians and modes over every listing; an incremental run
keeps the statistics of the last full build frozen and reprocesses only the
listings that the new loads deliver a newer row for.  Their previous cleaned
rows are replaced (or dropped, when the newer row fails the range rules, as
a rebuild would do); all other rows are kept as stored.  ``latest`` holds the
load time and position of every listing's newest delivered row, including listings the
cleaned layer dropped, so an old row arriving late never revives one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus.operators.dedup import dedup_latest, newer_than
from domus.operators.stats import join_null_safe
from domus.plans import silver
from domus.schema import DEFAULT_AS_OF, DEFAULT_RUN_TS
from domus.sources.tables import read_table
from domus.session import stage


DELIVERY = ["ingestion_timestamp", "source_file", "source_line"]


def newest_deliveries(bronze: DataFrame) -> DataFrame:
    """Per listing id: the load time and source position of its newest delivered row."""
    return dedup_latest(bronze.select("listing_id", *DELIVERY))


def refresh_silver(previous: DataFrame, latest: DataFrame, new_bronze: DataFrame, statistics,
                   as_of: dt.date = DEFAULT_AS_OF, run_ts: dt.datetime = DEFAULT_RUN_TS
                   ) -> tuple[DataFrame, DataFrame]:
    """Apply new bronze rows to a cleaned layer; returns (refreshed layer, refreshed ``latest``)."""
    rows = silver.deduplicated_rows(new_bronze)
    known = latest.select("listing_id", F.struct(*DELIVERY).alias("__known"))
    newer = join_null_safe(rows, known, ["listing_id"], "left").where(newer_than("__known")).drop("__known")
    cleaned = silver.finalize(silver.impute_rows(newer, as_of, statistics), as_of, run_ts)
    touched = newer.select("listing_id")
    kept = join_null_safe(previous, touched, ["listing_id"], "left_anti")
    refreshed_latest = join_null_safe(latest, touched, ["listing_id"], "left_anti").unionByName(
        newer.select("listing_id", *DELIVERY))
    return kept.unionByName(cleaned.select(*previous.columns)), refreshed_latest


def incremental_silver_refresh(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                               run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build the cleaned layer from every load but the newest, then refresh it with the newest load."""
    feed = read_table(spark, data_dir, "listing_feed")
    newest_load = feed.agg(F.max("load_id")).first()[0]
    old = feed.where(F.col("load_id") < F.lit(newest_load))
    new = feed.where(F.col("load_id") == F.lit(newest_load))
    rows = stage(silver.deduplicated_rows(old))
    statistics = silver.imputation_statistics(rows)
    previous = stage(silver.finalize(silver.impute_rows(rows, as_of, statistics), as_of, run_ts))
    latest = stage(newest_deliveries(old))
    refreshed, _ = refresh_silver(previous, latest, new, statistics, as_of, run_ts)
    return refreshed
