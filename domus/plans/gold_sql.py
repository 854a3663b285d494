"""DuckDB SQL stating what the gold jobs and checks in ``domus.plans.gold`` return.

Surrogate location keys are open values, so the checks here use the
(country, city, neighborhood) triple they stand for; the tables named are
``listing_feed`` (bronze) and ``listing_clean`` (the cleaned layer).
"""

RUN_TS = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"

GOLD_DIM_PROPERTY_SQL = f"""
SELECT listing_id AS property_key, property_type, surface_m2, num_rooms, num_bathrooms, floor,
       year_built, property_age, condition, heating_type, parking, energy_rating,
       {RUN_TS} AS created_at
FROM listing_clean
"""

GOLD_DIM_TIME_SQL = f"""
SELECT DISTINCT
  (year(listing_date) * 10000 + month(listing_date) * 100 + day(listing_date))::INTEGER AS time_key,
  listing_date,
  year(listing_date)::INTEGER AS listing_year, quarter(listing_date)::INTEGER AS listing_quarter,
  month(listing_date)::INTEGER AS listing_month, strftime(listing_date, '%b') AS month_name,
  day(listing_date)::INTEGER AS day_of_month, dayofweek(listing_date)::INTEGER AS day_of_week,
  strftime(listing_date, '%a') AS day_name, dayofweek(listing_date) IN (0, 6) AS is_weekend,
  {RUN_TS} AS created_at
FROM listing_clean
WHERE listing_date IS NOT NULL
"""

GOLD_STAR_BUILD_SQL = """
SELECT 'dim_location' AS table_name,
       (SELECT count(*) FROM (SELECT DISTINCT country, city, neighborhood FROM listing_clean))::BIGINT AS row_count
UNION ALL SELECT 'dim_property', (SELECT count(*) FROM listing_clean)::BIGINT
UNION ALL SELECT 'dim_time',
       (SELECT count(DISTINCT listing_date) FROM listing_clean)::BIGINT
UNION ALL SELECT 'fact_listings', (SELECT count(*) FROM listing_clean)::BIGINT
"""

CHECK_RELATIONSHIPS_SQL = """
WITH fact AS (
  SELECT listing_id AS property_key, country, city, neighborhood,
         (year(listing_date) * 10000 + month(listing_date) * 100 + day(listing_date))::INTEGER AS time_key
  FROM listing_clean
), loc AS (SELECT DISTINCT country, city, neighborhood FROM listing_clean),
   tim AS (SELECT DISTINCT (year(listing_date) * 10000 + month(listing_date) * 100
                            + day(listing_date))::INTEGER AS time_key FROM listing_clean),
   prop AS (SELECT listing_id AS property_key FROM listing_clean)
SELECT 'property_key' AS fk_name, property_key AS key_value, count(*)::BIGINT AS orphan_rows
FROM fact WHERE property_key IS NOT NULL AND property_key NOT IN (SELECT property_key FROM prop WHERE property_key IS NOT NULL)
GROUP BY property_key
UNION ALL
SELECT 'time_key', time_key::VARCHAR, count(*)::BIGINT
FROM fact WHERE time_key IS NOT NULL AND time_key NOT IN (SELECT time_key FROM tim WHERE time_key IS NOT NULL)
GROUP BY time_key
"""

CHECK_UNIQUE_BRONZE_IDS_SQL = """
SELECT listing_id, count(*)::BIGINT AS occurrences
FROM listing_feed
WHERE listing_id IS NOT NULL
GROUP BY listing_id
HAVING count(*) > 1
"""

CHECK_NOT_NULL_BRONZE_IDS_SQL = """
SELECT source_file, source_line, min(load_id) AS load_id, count(*)::BIGINT AS copies
FROM listing_feed
WHERE listing_id IS NULL
GROUP BY source_file, source_line
"""

CHECK_POSITIVE_MEASURES_SQL = """
SELECT listing_id, price, surface_m2
FROM listing_clean
WHERE NOT coalesce(price > 0 AND surface_m2 > 0, false)
"""

_CHECK_COUNTS = """
WITH
bronze_dup AS (SELECT count(*) AS n FROM (SELECT listing_id FROM listing_feed WHERE listing_id IS NOT NULL
                                          GROUP BY listing_id HAVING count(*) > 1)),
bronze_null AS (SELECT count(*) FILTER (WHERE listing_id IS NULL) AS n FROM listing_feed),
prop_dup AS (SELECT count(*) AS n FROM (SELECT listing_id FROM listing_clean WHERE listing_id IS NOT NULL
                                        GROUP BY listing_id HAVING count(*) > 1)),
prop_null AS (SELECT count(*) FILTER (WHERE listing_id IS NULL) AS n FROM listing_clean),
price_null AS (SELECT count(*) FILTER (WHERE price IS NULL) AS n FROM listing_clean),
date_null AS (SELECT count(*) FILTER (WHERE listing_date IS NULL) AS n FROM listing_clean),
checks AS (
  SELECT 'listing_feed.listing_id.unique' AS check_name, (SELECT n FROM bronze_dup) AS failures, 'warn' AS severity
  UNION ALL SELECT 'listing_feed.listing_id.not_null', (SELECT n FROM bronze_null), 'error'
  UNION ALL SELECT 'dim_location.location_key.unique', 0, 'error'
  UNION ALL SELECT 'dim_location.location_key.not_null', 0, 'error'
  UNION ALL SELECT 'dim_property.property_key.unique', (SELECT n FROM prop_dup), 'error'
  UNION ALL SELECT 'dim_property.property_key.not_null', (SELECT n FROM prop_null), 'error'
  UNION ALL SELECT 'dim_time.time_key.unique', 0, 'error'
  UNION ALL SELECT 'dim_time.time_key.not_null', 0, 'error'
  UNION ALL SELECT 'fact_listings.listing_key.unique', (SELECT n FROM prop_dup), 'error'
  UNION ALL SELECT 'fact_listings.listing_key.not_null', (SELECT n FROM prop_null), 'error'
  UNION ALL SELECT 'fact_listings.location_key.not_null', 0, 'error'
  UNION ALL SELECT 'fact_listings.property_key.not_null', (SELECT n FROM prop_null), 'error'
  UNION ALL SELECT 'fact_listings.time_key.not_null', (SELECT n FROM date_null), 'error'
  UNION ALL SELECT 'fact_listings.price.not_null', (SELECT n FROM price_null), 'error'
  UNION ALL SELECT 'fact_listings.location_key.relationships', 0, 'error'
  UNION ALL SELECT 'fact_listings.property_key.relationships', 0, 'error'
  UNION ALL SELECT 'fact_listings.time_key.relationships', 0, 'error'
)
"""

QUALITY_REPORT_SQL = _CHECK_COUNTS + """
SELECT check_name, failures::BIGINT AS failures, failures = 0 AS passed, severity FROM checks
"""

QUALITY_GATE_SQL = _CHECK_COUNTS + """
SELECT check_name, failures::BIGINT AS failures, severity FROM checks WHERE failures > 0
"""
