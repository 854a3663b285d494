"""DuckDB statements of the incremental runs' results: one rebuild with the first run's statistics."""

from domus.plans import feed_sql

_LAST_TWO = "SELECT load_id FROM (SELECT DISTINCT load_id FROM listing_feed) ORDER BY load_id DESC LIMIT 2"


def _rebuilt(without: str) -> str:
    """SQL: the star schema over all loads but those of ``without``, filled as the first run would."""
    first, rows = "first_loads", "kept_loads"
    parsed = feed_sql.PARSED
    cleaned = feed_sql.SILVER_LISTINGS_SQL.replace("listing_feed", first).replace(
        f"p AS {parsed.replace('listing_feed', first)}", f"p AS {parsed.replace('listing_feed', rows)}")
    return f"""
WITH first_loads AS MATERIALIZED (SELECT * FROM listing_feed WHERE load_id NOT IN ({_LAST_TWO})),
kept_loads AS MATERIALIZED (SELECT * FROM listing_feed WHERE load_id NOT IN ({without})),
cleaned AS ({cleaned})
SELECT c.listing_id AS listing_key, country, city, neighborhood, property_type, condition, heating_type, energy_rating,
  (year(listing_date) * 10000 + month(listing_date) * 100 + day(listing_date))::INTEGER AS time_key,
  price, price_per_m2, surface_m2, days_on_market,
  CASE WHEN price < 100000 THEN 'BUDGET' WHEN price < 300000 THEN 'MID' WHEN price < 600000 THEN 'PREMIUM'
       ELSE 'LUXURY' END AS price_segment, n.load_id"""


_DELIVERY = f"""
FROM cleaned c JOIN {feed_sql.NEWEST.replace("listing_feed", "kept_loads").replace("SELECT * EXCLUDE (rn)", "SELECT listing_id, load_id")} n
  ON c.listing_id IS NOT DISTINCT FROM n.listing_id
"""

INCREMENTAL_MEDALLION_RUN_SQL = _rebuilt("SELECT NULL WHERE false") + _DELIVERY

WITHDRAW_LOAD_SQL = (_rebuilt(f"SELECT min(load_id) FROM ({_LAST_TWO})")
                     + ", count(*) OVER (PARTITION BY country, city, neighborhood)::BIGINT AS listing_count_neighborhood" + _DELIVERY)
