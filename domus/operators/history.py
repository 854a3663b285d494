"""Change history of listings across deliveries.

Deliveries of a listing are ordered by load time, then source file, then line.
The previous delivery of each row is found with ``keyed_previous``, which
splits a listing's deliveries into blocks by (load time, file, line bucket);
a listing id delivered millions of times therefore never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domus.functions.numbers import parse_price
from domus.operators.dedup import distinct_positions
from domus.operators.scan import keyed_previous, keyed_running_sum, split_hot_keys
from domus.schema import CONTENT_FIELDS
from domus.session import stage

ORDER = ["ingestion_timestamp", "source_file", "source_line"]


def _blocks(line_bucket: int):
    return [F.col("ingestion_timestamp"), F.col("source_file"),
            F.floor(F.col("source_line") / F.lit(line_bucket))]


def deliveries(feed: DataFrame) -> DataFrame:
    """Rows with a listing id, one per source position (copies share a position)."""
    return distinct_positions(feed.where(F.col("listing_id").isNotNull()))


# Keys with more deliveries than this go through the blocked scans; the rest use one plain window.
HOT_KEY_ROWS = 100_000


def _changes(fields: Sequence[str], prev) -> object:
    same = F.lit(True)
    for f in fields:
        same = same & F.col(f).eqNullSafe(prev(f))
    return same


def _versions_plain(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    w = Window.partitionBy("listing_id").orderBy(*ORDER)
    starts = (F.row_number().over(w) == 1) | ~_changes(fields, lambda f: F.lag(f).over(w))
    flagged = rows.withColumn("__new", starts.cast("int"))
    return flagged.withColumn("version", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def _versions_blocked(rows: DataFrame, fields: Sequence[str], line_bucket: int) -> DataFrame:
    marked = rows.withColumn("__seen", F.lit(1))
    with_prev = keyed_previous(marked, ["listing_id"], ORDER, _blocks(line_bucket), ["__seen", *fields])
    starts = F.col("prev___seen").isNull() | ~_changes(fields, lambda f: F.col(f"prev_{f}"))
    flagged = with_prev.withColumn("__new", starts.cast("int"))
    return keyed_running_sum(flagged, ["listing_id"], ORDER, _blocks(line_bucket), "__new", "version")


def version_history(feed: DataFrame, fields: Sequence[str] = CONTENT_FIELDS,
                    line_bucket: int = 1 << 14, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """One row per version of each listing: a version starts when any field differs
    from the previous delivery (NULL equals NULL); valid until the next version.

    Ordinary listings are numbered with one window per listing; listings with
    more than ``hot_key_rows`` deliveries are cut into blocks first.
    """
    rows = stage(deliveries(feed).select("listing_id", *ORDER, *fields))
    cold, hot = split_hot_keys(rows, ["listing_id"], hot_key_rows)
    numbered = [_versions_plain(cold, fields)]
    if hot is not None:
        numbered.append(_versions_blocked(hot, fields, line_bucket))
    versions = None
    for part in numbered:
        v = part.where(F.col("__new") == 1).select(
            "listing_id", F.col("version").cast("int").alias("version"),
            F.col("ingestion_timestamp").alias("valid_from"), *fields)
        versions = v if versions is None else versions.unionByName(v)
    following = versions.select("listing_id", (F.col("version") - 1).alias("version"),
                                F.col("valid_from").alias("valid_to"))
    return (versions.join(following, ["listing_id", "version"], "left")
            .select("listing_id", "version", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), *fields))


def price_changes(feed: DataFrame, line_bucket: int = 1 << 14, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every delivery whose parsed price differs from the listing's previous priced delivery."""
    rows = stage(deliveries(feed).select("listing_id", *ORDER, parse_price("price").alias("price"))
                 .where(F.col("price").isNotNull()))
    cold, hot = split_hot_keys(rows, ["listing_id"], hot_key_rows)
    w = Window.partitionBy("listing_id").orderBy(*ORDER)
    with_prev = cold.withColumn("prev_price", F.lag("price").over(w))
    if hot is not None:
        blocked = keyed_previous(hot, ["listing_id"], ORDER, _blocks(line_bucket), ["price"])
        with_prev = with_prev.unionByName(blocked.select(*with_prev.columns))
    return (with_prev.where(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price")))
            .select("source_file", "source_line", "listing_id",
                    F.col("ingestion_timestamp").alias("changed_at"),
                    F.col("prev_price").alias("old_price"), F.col("price").alias("new_price")))
