"""Every job with a DuckDB statement of its result agrees with it on the sf0.01 tables."""

from __future__ import annotations

import pytest

from domus.plans import ( gold, reports,
                         )
from tests.compare import assert_same, duck_tables

TABLES = ["listing_feed", "listing_clean", "csv_lines"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


DIM_LOCATION_WITHOUT_KEY_SQL = """
SELECT country, city, neighborhood, count(*)::BIGINT AS listing_count_neighborhood,
       (sum(count(*)) OVER (PARTITION BY country, city))::BIGINT AS listing_count_city,
       round(sum(sum(price)) OVER (PARTITION BY country, city) / sum(count(*)) OVER (PARTITION BY country, city), 2)
         AS avg_price_city,
       round(sum(sum(surface_m2)) OVER (PARTITION BY country, city) / sum(count(*)) OVER (PARTITION BY country, city), 2)
         AS avg_surface_city,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS created_at
FROM listing_clean GROUP BY country, city, neighborhood
"""

FACT_WITHOUT_KEY_SQL = """
SELECT listing_id AS listing_key, listing_id AS property_key,
       (year(listing_date) * 10000 + month(listing_date) * 100 + day(listing_date))::INTEGER AS time_key,
       price, price_per_m2, surface_m2, days_on_market,
       CASE WHEN price < 100000 THEN 'BUDGET' WHEN price < 300000 THEN 'MID'
            WHEN price < 600000 THEN 'PREMIUM' ELSE 'LUXURY' END AS price_segment,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS created_at
FROM listing_clean
"""


def test_location_dimension_and_fact(spark, folder):
    con = duck_tables(folder, TABLES)
    dim = gold.gold_dim_location(spark, folder)
    fact = gold.gold_fact_listings(spark, folder)
    assert_same(dim.drop("location_key"), con, DIM_LOCATION_WITHOUT_KEY_SQL)
    assert_same(fact.drop("location_key"), con, FACT_WITHOUT_KEY_SQL)
    assert dim.select("location_key").distinct().count() == dim.count()
    clean = spark.read.parquet(f"{folder}/listing_clean.parquet")
    keyed = fact.join(clean.select(clean.listing_id.alias("listing_key"), "country", "city", "neighborhood"),
                      "listing_key")
    mismatched = keyed.join(dim, ["location_key"], "left_anti").count()
    assert mismatched == 0
    pairs = keyed.join(dim.select("location_key", dim.country.alias("c2"), dim.city.alias("t2"),
                                  dim.neighborhood.alias("n2")), "location_key")
    assert pairs.where((pairs.country != pairs.c2) | (pairs.city != pairs.t2) | (pairs.neighborhood != pairs.n2)).count() == 0


def test_approx_medians_within_rank_bound(spark, folder):
    got = {(r.country, r.city): (r.listings, r.approx_median_price)
           for r in reports.approx_median_price_by_city(spark, folder).collect()}
    clean = spark.read.parquet(f"{folder}/listing_clean.parquet").select("country", "city", "price").collect()
    by_city = {}
    for r in clean:
        by_city.setdefault((r.country, r.city), []).append(r.price)
    assert set(got) == set(by_city)
    for key, prices in by_city.items():
        n, value = got[key]
        prices.sort()
        assert n == len(prices)
        ranks = [i for i, p in enumerate(prices) if p == value]
        assert ranks and min(abs(i + 1 - n / 2) for i in ranks) <= max(1, 0.01 * n)
