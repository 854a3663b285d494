"""Deduplication of bronze rows.

Every "keep one row per key" here is ``row_number() == 1`` over a window.
Spark plans that shape with a partial group limit before the shuffle, so a hot
key (all NULL ids, say) sends at most one row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domus.schema import DATA_FIELDS, FEED_COLUMNS

_RN = "__rn"


def newest_first() -> list[Column]:
    """Order of the newest delivery: greatest load time, then earliest source position."""
    return [F.col("ingestion_timestamp").desc_nulls_last(),
            F.col("source_file").asc_nulls_last(), F.col("source_line").asc_nulls_last()]


def oldest_first() -> list[Column]:
    """Order of the first delivery: smallest load time, then earliest source position."""
    return [F.col("ingestion_timestamp").asc_nulls_last(),
            F.col("source_file").asc_nulls_last(), F.col("source_line").asc_nulls_last()]


def newer_than(known: str) -> Column:
    """Whether a row is newer than the delivery in the struct ``known``, or there is none.

    The order is that of ``newest_first``, so one delivery at a time leads to the same row as all at once.
    """
    position = lambda of: F.struct(F.col(f"{of}source_file"), F.col(f"{of}source_line"))
    later = F.col("ingestion_timestamp") > F.col(f"{known}.ingestion_timestamp")
    tie = F.col("ingestion_timestamp") == F.col(f"{known}.ingestion_timestamp")
    return F.col(known).isNull() | later | (tie & (position("") < position(f"{known}.")))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``.  NULL keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(_RN, F.row_number().over(w))
            .where(F.col(_RN) == 1).drop(_RN))


def dedup_latest(df: DataFrame, key: str = "listing_id") -> DataFrame:
    """Keep the newest row of each listing id (exact text; all NULL ids one group)."""
    return keep_first(df, [key], newest_first())


def dedup_keep_first(df: DataFrame, key: str = "listing_id") -> DataFrame:
    """Keep the first delivered row of each listing id."""
    return keep_first(df, [key], oldest_first())


def dedup_exact(df: DataFrame, data_columns: Sequence[str] = DATA_FIELDS) -> DataFrame:
    """Remove exact copies: one row per distinct content, the earliest loaded.

    Rows are copies when equal in every data column, NULL equal to NULL (window
    partitioning is null-safe).  A 64-bit hash of the content leads the
    partition key, so sorting compares one long before any long text; equality
    still rests on the columns themselves.  Rerunning on the output changes
    nothing.
    """
    hashed = df.withColumn("__content", F.xxhash64(*data_columns))
    return keep_first(hashed, ["__content", *data_columns], oldest_first()).drop("__content")


def repeated_rows(df: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Groups of rows identical in every column, with their number of copies."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per (source_file, source_line); rows sharing a position are copies."""
    return df.dropDuplicates(["source_file", "source_line"])
