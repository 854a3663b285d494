"""Profiles of the bronze feed: missing values, unparsable values, loads and repeats.

Each profile is one aggregate pass with map-side combining; per-column counts
are computed side by side in a single row and then unpivoted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus.functions import dates, numbers, text
from domus.operators.scan import blocked_prefix
from domus.operators.stats import exact_medians_long, join_null_safe, widen
from domus.schema import DATA_FIELDS


def _unpivot(row: DataFrame, names: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Turn a one-row table with ``<metric>__<name>`` columns into one row per name."""
    items = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"),
                 *[F.col(f"{m}__{n}").alias(m) for m in metrics]) for n in names]))
    return row.select(items.alias("__r")).select("__r.*")


def column_catalog(table: DataFrame, name: str) -> DataFrame:
    """Per column of ``table``: position, type, and exact numbers of rows, NULLs and different values.

    All columns go through one shuffle: each (column, value) is counted, and then each column's
    counts are added up.  A digest stands for a long text, so what is shuffled stays small.
    """
    def text(c: str, kind: str) -> Column:
        value = F.col(f"`{c}`")
        if kind == "string":
            return F.when(F.length(value) > 64, F.concat(F.lit("long "), F.sha2(value, 256))).otherwise(value)
        return (value + F.lit(0.0) if kind in ("double", "float") else value).cast("string")  # -0.0 is 0.0

    cells = F.posexplode(F.array(*[text(c, kind) for c, kind in table.dtypes])).alias("position", "value")
    counts = table.select(cells).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("position").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"))
    columns = F.posexplode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"))
                                     for c, kind in table.dtypes])).alias("position", "column")
    every = table.sparkSession.range(1).select(columns)  # a table without rows has columns too
    return every.join(found, "position", "left").select(
        F.lit(name).alias("table_name"), "column.column_name", (F.col("position") + 1).alias("position"), "column.data_type",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_count")])


def null_profile(feed: DataFrame, columns: Sequence[str] = DATA_FIELDS) -> DataFrame:
    """Per column: NULL values, blank values (empty after trimming spaces) and the row count."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_count__{c}"))
        aggs.append(F.count_if(F.trim(F.col(c)) == F.lit("")).alias(f"blank_count__{c}"))
    row = feed.agg(*aggs).withColumns({f"rows__{c}": F.col("rows") for c in columns})
    return _unpivot(row, columns, ["null_count", "blank_count", "rows"])


PARSERS: dict[str, callable] = {
    "surface_m2": numbers.safe_double,
    "num_rooms": numbers.safe_int,
    "num_bathrooms": numbers.safe_int,
    "floor": numbers.safe_int,
    "year_built": numbers.safe_int,
    "price": numbers.parse_price,
    "listing_date": dates.parse_listing_date,
    "parking": text.normalize_yes_no,
}


def unparsed_values(rows: DataFrame, parsers: dict = PARSERS) -> DataFrame:
    """Per typed column: values present (non-empty after trim) and those that fail to parse."""
    aggs = []
    for c, parse in parsers.items():
        present: Column = text.is_present(c)
        aggs.append(F.count_if(present).alias(f"present__{c}"))
        aggs.append(F.count_if(present & parse(c).isNull()).alias(f"unparsed__{c}"))
    return _unpivot(rows.agg(*aggs), list(parsers), ["present", "unparsed"])


def load_summary(feed: DataFrame) -> DataFrame:
    """Per load: first load time, rows, distinct ids and ids not seen in any earlier load."""
    per_load = feed.groupBy("load_id").agg(
        F.min("ingestion_timestamp").alias("ingestion_timestamp"), F.count(F.lit(1)).alias("rows"))
    pairs = feed.where(F.col("listing_id").isNotNull()).select("listing_id", "load_id").distinct()
    distinct_ids = pairs.groupBy("load_id").agg(F.count(F.lit(1)).alias("distinct_ids"))
    first_load = pairs.groupBy("listing_id").agg(F.min("load_id").alias("load_id"))
    new_ids = first_load.groupBy("load_id").agg(F.count(F.lit(1)).alias("new_ids"))
    return (per_load.join(distinct_ids, "load_id", "left").join(new_ids, "load_id", "left")
            .select("load_id", "ingestion_timestamp", "rows",
                    F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
                    F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids")))


def relisted_listings(feed: DataFrame) -> DataFrame:
    """Listing ids delivered in two or more loads, with row count and first / last load time."""
    return (feed.where(F.col("listing_id").isNotNull()).groupBy("listing_id")
            .agg(F.countDistinct("load_id").alias("loads"), F.count(F.lit(1)).alias("rows"),
                 F.min("ingestion_timestamp").alias("first_seen"),
                 F.max("ingestion_timestamp").alias("last_seen"))
            .where(F.col("loads") >= 2))


def location_name_variants(feed: DataFrame) -> DataFrame:
    """Per standardised city: how many distinct raw spellings map to it, and its rows."""
    std = feed.select(text.normalize_title("city").alias("std"), F.col("city").alias("raw"))
    per_raw = (std.where(F.col("std").isNotNull()).groupBy("std", "raw")
               .agg(F.count(F.lit(1)).alias("n")))
    return per_raw.groupBy(F.col("std").alias("city")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").cast("bigint").alias("rows"))


def out_of_order_loads(feed: DataFrame) -> DataFrame:
    """Per load: its load time and whether an earlier load (smaller load_id) carries a later time.

    Deduplication trusts load times, so a load stamped earlier than its
    predecessors loses ties it should win; this report finds such loads.  The
    running maximum over earlier loads is a blocked prefix scan over the
    per-load table, so it stays parallel however many loads there are.
    """
    loads = (feed.groupBy("load_id").agg(F.min("ingestion_timestamp").alias("ingestion_timestamp"),
                                        F.max("ingestion_timestamp").alias("__last"))
             .withColumn("__all", F.lit(0)))
    scanned = blocked_prefix(loads, ["__all"], "load_id", "__last", "latest_earlier_timestamp",
                             how="max", inclusive=False, block_size=4096)
    return (scanned
            .select("load_id", "ingestion_timestamp", "latest_earlier_timestamp",
                    F.coalesce(F.col("ingestion_timestamp") < F.col("latest_earlier_timestamp"),
                               F.lit(False)).alias("out_of_order")))


def arrival_delay(rows: DataFrame) -> DataFrame:
    """Per load: rows with a parsed listing date and the days from that date to the load time.

    ``rows`` carries ``load_id``, ``ingestion_timestamp`` and a parsed
    ``listing_date``; the median is exact.
    """
    dated = (rows.where(F.col("listing_date").isNotNull())
             .withColumn("delay_days", F.datediff(F.to_date("ingestion_timestamp"), "listing_date")))
    summary = dated.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("dated_rows"), F.min("delay_days").alias("min_delay_days"),
        F.avg("delay_days").alias("avg_delay_days"), F.max("delay_days").alias("max_delay_days"),
        F.count_if(F.col("delay_days") < 0).alias("dated_after_load"))
    medians = widen(exact_medians_long(dated, ["load_id"], ["delay_days"]), ["load_id"],
                    {"delay_days": "median_delay_days"})
    return join_null_safe(summary, medians, ["load_id"], "left").select(
        "load_id", "dated_rows", "min_delay_days", "median_delay_days", "avg_delay_days",
        "max_delay_days", "dated_after_load")
