"""An incremental refresh equals a full rebuild that uses the same frozen statistics."""

from __future__ import annotations

from pyspark.sql import functions as F

from domus.plans import incremental, silver
from domus.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda row: [(v is not None, str(v) if v is not None else "") for v in row])


def test_refresh_matches_rebuild_with_frozen_statistics(spark, sf001):
    feed = read_table(spark, sf001, "listing_feed")
    last = feed.agg(F.max("load_id")).first()[0]
    old, new = feed.where(F.col("load_id") < last), feed.where(F.col("load_id") == last)
    rows = silver.deduplicated_rows(old)
    stats = silver.imputation_statistics(rows)
    previous = silver.build_silver(old, statistics=stats)
    refreshed, latest = incremental.refresh_silver(previous, incremental.newest_deliveries(old), new, stats)
    rebuilt = silver.build_silver(feed, statistics=stats)
    assert _rows(refreshed.drop("processed_at")) == _rows(rebuilt.drop("processed_at"))
    assert _rows(latest) == _rows(incremental.newest_deliveries(feed))


def test_equal_load_times_go_by_source_position(spark, sf001):
    """The same listing again, made up at an earlier position of the same time, wins as in a rebuild."""
    feed = read_table(spark, sf001, "listing_feed").where("listing_id IS NOT NULL").limit(50)
    again = feed.withColumns({"source_file": F.lit("a"), "price": F.lit("300001")})
    stats = silver.imputation_statistics(silver.deduplicated_rows(feed))
    refreshed, _ = incremental.refresh_silver(silver.build_silver(feed, statistics=stats),
                                              incremental.newest_deliveries(feed), again, stats)
    assert _rows(refreshed) == _rows(silver.build_silver(feed.unionByName(again), statistics=stats))
    assert {r.price for r in refreshed.collect()} == {300001.0}


def test_old_rows_arriving_late_change_nothing(spark, sf001):
    feed = read_table(spark, sf001, "listing_feed")
    first = feed.agg(F.min("load_id")).first()[0]
    stats = silver.imputation_statistics(silver.deduplicated_rows(feed))
    current = silver.build_silver(feed, statistics=stats)
    late = feed.where(F.col("load_id") == first)
    refreshed, _ = incremental.refresh_silver(current, incremental.newest_deliveries(feed), late, stats)
    assert _rows(refreshed) == _rows(current)
