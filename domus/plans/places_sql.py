"""DuckDB statements of what the map jobs return; they compare everything with everything."""

_PLACED = """
placed AS (
  SELECT c.*, p.longitude_e6, p.latitude_e6
  FROM listing_clean c LEFT JOIN (
    SELECT * FROM listing_points
    WHERE longitude_e6 BETWEEN -180000000 AND 180000000 AND latitude_e6 BETWEEN -90000000 AND 90000000
      AND NOT (longitude_e6 = 0 AND latitude_e6 = 0)) p USING (listing_id))"""

LOCATE_LISTINGS_SQL = f"""
WITH {_PLACED},
corners AS (SELECT area_id, postal_code, border, unnest(range(1, len(border) + 1)) AS k FROM postal_areas
            WHERE len(border) >= 3 AND len(list_filter(border, lambda c: coalesce(
              abs(c.longitude_e6) <= 180000000 AND abs(c.latitude_e6) <= 90000000, false))) = len(border)),
sides AS (SELECT area_id, border[k].longitude_e6 AS px, border[k].latitude_e6 AS py,
                 border[k % len(border) + 1].longitude_e6 AS qx, border[k % len(border) + 1].latitude_e6 AS qy
          FROM corners),
boxes AS (SELECT area_id, min(px) AS x0, max(px) AS x1, min(py) AS y0, max(py) AS y1 FROM sides GROUP BY area_id),
spots AS (SELECT DISTINCT longitude_e6 AS x, latitude_e6 AS y FROM placed WHERE longitude_e6 IS NOT NULL),
tests AS (SELECT x, y, area_id, (qx - px) * (y - py) - (qy - py) * (x - px) AS turn, px, py, qx, qy
          FROM spots JOIN boxes ON x BETWEEN x0 AND x1 AND y BETWEEN y0 AND y1 JOIN sides USING (area_id)),
inside AS (SELECT x, y, area_id FROM tests GROUP BY x, y, area_id
           HAVING bool_or(turn = 0 AND x BETWEEN least(px, qx) AND greatest(px, qx) AND y BETWEEN least(py, qy) AND greatest(py, qy))
               OR count(*) FILTER (WHERE (py > y) <> (qy > y) AND (turn > 0) = (qy > py)) % 2 = 1),
held AS (SELECT x, y, min(area_id) AS area_id FROM inside GROUP BY x, y)
SELECT listing_id, longitude_e6, latitude_e6, area_id, postal_code
FROM placed LEFT JOIN held ON x = longitude_e6 AND y = latitude_e6 LEFT JOIN postal_areas USING (area_id)
"""

COMPARABLE_LISTINGS_SQL = f"""
WITH {_PLACED},
pairs AS (
  SELECT a.listing_id, b.listing_id AS other, b.price_per_m2,
         round(200.0 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians((a.latitude_e6 - b.latitude_e6) / 1e6) / 2), 2)
           + cos(radians(a.latitude_e6 / 1e6)) * cos(radians(b.latitude_e6 / 1e6))
           * pow(sin(radians((a.longitude_e6 - b.longitude_e6) / 1e6) / 2), 2)))))::BIGINT AS cm
  FROM placed a JOIN placed b ON a.property_type = b.property_type AND a.listing_id <> b.listing_id
  WHERE a.longitude_e6 IS NOT NULL AND b.longitude_e6 IS NOT NULL),
nearest AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY cm, other) <= 5),
compared AS (SELECT listing_id, list(other ORDER BY cm, other) AS comparables, median(price_per_m2) AS per_m2
             FROM nearest GROUP BY listing_id)
SELECT listing_id, coalesce(comparables, []) AS comparables, price, per_m2 * surface_m2 AS estimated_price,
       price / nullif(per_m2 * surface_m2, 0) AS price_ratio
FROM placed LEFT JOIN compared USING (listing_id) WHERE longitude_e6 IS NOT NULL
"""
