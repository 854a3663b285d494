"""DuckDB SQL stating what the reports in ``domus.plans.reports`` return.

Each constant states what its report returns over the table ``listing_clean``
in plain SQL, written independently of the Spark plan, so tests can compare
the two.  Keys whose values are open (surrogate hashes) have no constant.
"""

SEGMENT = ("CASE WHEN price < 100000 THEN 'BUDGET' WHEN price < 300000 THEN 'MID' "
           "WHEN price < 600000 THEN 'PREMIUM' ELSE 'LUXURY' END")

LISTINGS_BY_COUNTRY_SQL = """
SELECT country, count(*)::BIGINT AS listings
FROM listing_clean
GROUP BY country
ORDER BY listings DESC, country
"""

AVG_PRICE_BY_PROPERTY_TYPE_SQL = """
SELECT property_type, avg(price) AS avg_price, count(*)::BIGINT AS listings
FROM listing_clean
WHERE listing_id IS NOT NULL
GROUP BY property_type
"""

LAYER_PREVIEW_SQL = """
SELECT listing_id, property_type, country, city, price, listing_date
FROM listing_clean
ORDER BY listing_id NULLS LAST
LIMIT 10
"""

SEGMENT_MIX_BY_COUNTRY_SQL = f"""
WITH s AS (SELECT country, {SEGMENT} AS price_segment FROM listing_clean)
SELECT country, price_segment, count(*)::BIGINT AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM s GROUP BY country, price_segment
"""

MONTHLY_LISTING_TREND_SQL = """
SELECT year(listing_date)::INTEGER AS listing_year, month(listing_date)::INTEGER AS listing_month,
       count(*)::BIGINT AS listings, avg(price_per_m2) AS avg_price_per_m2, avg(price) AS avg_price
FROM listing_clean
WHERE listing_date IS NOT NULL
GROUP BY 1, 2
"""

WEEKEND_LISTING_SHARE_SQL = """
SELECT country, count(*)::BIGINT AS listings,
       count(*) FILTER (WHERE dayofweek(listing_date) IN (0, 6))::BIGINT AS weekend_listings,
       count(*) FILTER (WHERE dayofweek(listing_date) IN (0, 6)) / count(*) AS share
FROM listing_clean
GROUP BY country
"""

DAYS_ON_MARKET_BY_SEGMENT_SQL = f"""
SELECT {SEGMENT} AS price_segment, count(*)::BIGINT AS listings,
       avg(days_on_market) AS avg_days_on_market, max(days_on_market)::INTEGER AS max_days_on_market
FROM listing_clean
GROUP BY 1
"""

MEDIAN_PRICE_BY_CITY_SQL = """
SELECT country, city, count(*)::BIGINT AS listings,
       median(price) AS median_price, median(price_per_m2) AS median_price_per_m2
FROM listing_clean
GROUP BY country, city
"""

NEIGHBORHOOD_SHARE_OF_CITY_SQL = """
SELECT country, city, neighborhood, count(*)::BIGINT AS listings,
       (sum(count(*)) OVER (PARTITION BY country, city))::BIGINT AS city_listings,
       count(*) / sum(count(*)) OVER (PARTITION BY country, city) AS share
FROM listing_clean
GROUP BY country, city, neighborhood
"""

TOP_CITIES_BY_PRICE_PER_M2_SQL = """
WITH c AS (
  SELECT country, city, avg(price_per_m2) AS avg_price_per_m2, count(*)::BIGINT AS listings
  FROM listing_clean GROUP BY country, city
), r AS (
  SELECT row_number() OVER (ORDER BY avg_price_per_m2 DESC NULLS LAST, country, city)::INTEGER AS rank, *
  FROM c
)
SELECT rank, country, city, avg_price_per_m2, listings FROM r WHERE rank <= 10
"""

PRICE_SEGMENT_COUNTS_SQL = f"""
SELECT {SEGMENT} AS price_segment, count(*)::BIGINT AS listings,
       min(price) AS min_price, max(price) AS max_price
FROM listing_clean
GROUP BY 1
"""

CITY_STATS_SQL = """
SELECT country, city, count(*)::BIGINT AS listing_count_city,
       round(avg(price), 2) AS avg_price_city, round(avg(surface_m2), 2) AS avg_surface_city
FROM listing_clean
GROUP BY country, city
"""

NEIGHBORHOOD_STATS_SQL = """
SELECT country, city, neighborhood, count(*)::BIGINT AS listing_count_neighborhood
FROM listing_clean
GROUP BY country, city, neighborhood
"""

IMPOSSIBLE_LOCATION_PAIRS_SQL = """
WITH p AS (SELECT city, country, count(*) AS n FROM listing_clean GROUP BY city, country)
SELECT city, list_sort(list(country)) AS countries, sum(n)::BIGINT AS listings,
       (sum(n) - max(n))::BIGINT AS minority_listings
FROM p
GROUP BY city
HAVING count(DISTINCT country) >= 2
"""

LAYER_ROW_COUNTS_SQL = """
SELECT 'bronze' AS layer, (SELECT count(*) FROM listing_feed)::BIGINT AS rows
UNION ALL SELECT 'silver', (SELECT count(*) FROM listing_clean)::BIGINT
UNION ALL SELECT 'fact', (SELECT count(*) FROM listing_clean)::BIGINT
"""
