"""Laws of the layers: partitioning and reruns change nothing; counts line up; plans stay JVM-side."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from domus.operators import star
from domus.plans import feed, reports
from domus.plans.silver import build_silver
from domus.sources.tables import read_table

RUN_TS = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda row: [(v is not None, v if v is not None else "") for v in row])


def test_silver_ignores_partitioning_and_reruns(spark, sf0001):
    bronze = read_table(spark, sf0001, "listing_feed")
    a = _rows(build_silver(bronze))
    b = _rows(build_silver(bronze.repartition(7, "city")))
    c = _rows(build_silver(bronze.orderBy(F.rand(3))))
    assert a == b == c


def test_star_counts_line_up(spark, sf0001):
    clean = read_table(spark, sf0001, "listing_clean")
    tables = star.build_star(clean, RUN_TS)
    n = clean.count()
    assert tables["fact_listings"].count() == tables["dim_property"].count() == n
    loc = tables["dim_location"]
    sums = loc.groupBy("country", "city").agg(F.sum("listing_count_neighborhood").alias("s"),
                                             F.first("listing_count_city").alias("c"))
    assert sums.where(F.col("s") != F.col("c")).count() == 0
    assert loc.select("location_key").distinct().count() == loc.count()
    by_country = reports.listings_by_country(spark, sf0001)
    assert by_country.agg(F.sum("listings")).first()[0] == n


def test_location_keys_are_stable_across_runs(spark, sf0001):
    a = _rows(reports.location_surrogate_keys(spark, sf0001))
    b = _rows(reports.location_surrogate_keys(spark, sf0001))
    assert a == b
    assert len({r[3] for r in a}) == len(a)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [feed.dedup_latest, feed.global_medians, feed.city_modes,
                                 reports.median_price_by_city, reports.listings_by_country,
                                 feed.listing_version_history])
def test_plans_have_no_python_and_no_single_partition_window(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert not [w for w in windows if "], [], [" in w], windows


def test_dedup_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(feed.dedup_latest(spark, sf0001))
    assert "WindowGroupLimit" in plan


def _formatted(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan_and_columns_are_pruned(spark, sf0001):
    from domus.plans import gold
    plan = _formatted(gold.check_unique_bronze_ids(spark, sf0001))
    assert "PushedFilters: [IsNotNull(listing_id)]" in plan
    assert "ReadSchema: struct<listing_id:string>" in plan
    price_plan = _formatted(feed.parse_price(spark, sf0001))
    scans = [line for line in price_plan.splitlines() if "ReadSchema" in line]
    assert scans and all("description" not in s and "city" not in s for s in scans)
    country_plan = _formatted(reports.listings_by_country(spark, sf0001))
    assert all("price" not in s for s in country_plan.splitlines() if "ReadSchema" in s)
