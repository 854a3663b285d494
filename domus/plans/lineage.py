"""Where the values of the cleaned layer come from: their delivery, or the fallback that filled them in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus.operators.filters import valid_row
from domus.plans import silver
from domus.schema import CONTENT_FIELDS, DEFAULT_AS_OF
from domus.session import stage
from domus.sources.tables import read_table


def traced_rows(bronze: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The rows of the cleaned layer before their final casts, with source position, raw price text and origins."""
    rows = stage(silver.deduplicated_rows(bronze.withColumn("price_text", F.col("price")), carry=["price_text"]))
    return silver.impute_rows(rows, as_of, origins=True).where(valid_row(as_of))


def imputation_report(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per column and origin: how many listings of the cleaned layer have their value from there, and their share.

    Combinations of origins are counted first, so each listing is read once and only these few
    combinations are taken apart by column.
    """
    origins = [f"{c}_origin" for c in CONTENT_FIELDS]
    combined = traced_rows(read_table(spark, data_dir, "listing_feed"), as_of).groupBy(*origins).agg(
        F.count(F.lit(1)).alias("n"))
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_origin").alias("origin"))
                               for c in CONTENT_FIELDS]))
    counts = combined.select("n", each.alias("each")).groupBy("each.column_name", "each.origin").agg(
        F.sum("n").alias("listings"))
    # Every listing has one origin in each column.
    total = F.sum(F.when(F.col("column_name") == CONTENT_FIELDS[0], F.col("listings")))
    return counts.join(counts.agg(total.alias("total"))).select(
        "column_name", "origin", "listings", (F.col("listings") / F.col("total")).alias("share"))


def trace_listing_price(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per cleaned listing: the file and line of its delivery, the price as sent, and where its price comes from."""
    rows = traced_rows(read_table(spark, data_dir, "listing_feed"), as_of)
    origin = F.when(F.col("price_origin") == "own", F.lit("parsed")).otherwise(F.col("price_origin"))
    return rows.select("listing_id", "source_file", "source_line", "price_text", origin.alias("origin"), "price")
