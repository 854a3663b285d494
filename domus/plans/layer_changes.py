"""What the newest load changed in the cleaned layer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus.plans.silver import SILVER_COLUMNS, build_silver
from domus.schema import DEFAULT_AS_OF, DEFAULT_RUN_TS
from domus.session import work_dir
from domus.sources.tables import read_table, write_snapshot

#: Columns that change with every run or delivery, whatever the listing says.
NOT_COMPARED = ["listing_id", "ingestion_timestamp", "processed_at"]


def layer_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row for each listing id (NULL is one) that was added, removed or changed, with its changed columns."""
    compared = [c for c in SILVER_COLUMNS if c not in NOT_COMPARED]
    sides = [layer.select("listing_id", F.struct(*compared).alias(name)) for layer, name in ((old, "old"), (new, "new"))]
    # One shuffle by id and no join, so that a NULL id needs no case of its own.
    both = (sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("listing_id")
            .agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new")))
    differing = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in compared]),
                         lambda name: name.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (both.select("listing_id", change.alias("change"), differing.alias("changed_columns"))
            .where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
            .withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns"))
                        .otherwise(F.array().cast("array<string>"))))


def cleaned_layer_changes(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                          run_ts: dt.datetime = DEFAULT_RUN_TS, output_root: str | None = None) -> DataFrame:
    """Store the cleaned layer without and with the newest load, and compare the two."""
    feed = read_table(spark, data_dir, "listing_feed")
    newest = feed.agg(F.max("load_id")).first()[0]
    root = output_root or work_dir(spark, "layer-changes")
    old, new = (spark.read.parquet(write_snapshot(build_silver(rows, as_of, run_ts), root, "stg_listings"))
                for rows in (feed.where(~F.col("load_id").eqNullSafe(F.lit(newest))), feed))
    return layer_changes(old, new)
