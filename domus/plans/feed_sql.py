"""DuckDB SQL stating what the feed jobs in ``domus.plans.feed`` return.

Each constant states what its job returns over the table ``listing_feed``,
written independently of the Spark plan, so tests can compare the two.  The
parsing rules are spelled once as SQL fragments below.
"""

AS_OF = "DATE '2026-07-01'"

# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
PLAIN_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# English three-letter month names, January first.
MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def as_double(text: str) -> str:
    """SQL: the text as a double when it is a plain decimal and finite, else NULL."""
    v = f"try_cast({text} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({text}, '{PLAIN_DECIMAL}') AND NOT isinf({v}) THEN {v} END)"


def num(col: str) -> str:
    return as_double(f"trim({col})")


def whole(col: str) -> str:
    """SQL: the plain decimal rounded half away from zero, NULL outside the int range."""
    return f"try_cast(round({num(col)}) AS INTEGER)"


def price(col: str, strip: str = "[A-Z ,]") -> str:
    return as_double(f"regexp_replace({col}, '{strip}', '', 'g')")


def blank(col: str) -> str:
    return f"nullif(trim({col}), '')"


def title(col: str) -> str:
    words = f"regexp_extract_all(lower({blank(col)}), '[^ _-]*[ _-]?')"
    return f"array_to_string(list_transform({words}, lambda w: upper(w[1]) || w[2:]), '')"


def listing_date(col: str) -> str:
    t = f"trim({col})"
    iso = r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    iso_t = r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
    us = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
    named = r"([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})"

    def g(p, i):
        return f"regexp_extract({t}, '^{p}$', {i})::INTEGER"

    def mk(y, m, d):
        return f"try(make_date({y}, {m}, {d}))"

    month = f"list_position({MONTHS}, lower(regexp_extract({t}, '^{named}$', 2)))"
    return f"""(CASE
      WHEN regexp_full_match({t}, '{iso}') THEN {mk(g(iso, 1), g(iso, 2), g(iso, 3))}
      WHEN regexp_full_match({t}, '{iso_t}') AND {g(iso_t, 4)} <= 23 AND {g(iso_t, 5)} <= 59
           AND {g(iso_t, 6)} <= 59 THEN {mk(g(iso_t, 1), g(iso_t, 2), g(iso_t, 3))}
      WHEN regexp_full_match({t}, '{us}') THEN {mk(g(us, 3), g(us, 1), g(us, 2))}
      WHEN regexp_full_match({t}, '{named}') THEN {mk(g(named, 3), month, g(named, 1))}
    END)"""


def yes_no(col: str) -> str:
    v = f"lower(trim({col}))"
    return f"(CASE WHEN {v} IN ('yes','true','1') THEN 'YES' WHEN {v} IN ('no','false','0') THEN 'NO' END)"


POSITIONS = "(SELECT DISTINCT ON (source_file, source_line) * FROM listing_feed)"

NEWEST = """(SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id
         ORDER BY ingestion_timestamp DESC, source_file, source_line) AS rn FROM listing_feed) WHERE rn = 1)"""

FEED_COLUMNS = ("listing_id, property_type, country, city, neighborhood, surface_m2, num_rooms, "
                "num_bathrooms, floor, year_built, price, listing_date, condition, heating_type, parking, "
                "energy_rating, description, ingestion_timestamp, load_id, source_file, source_line")

PARSED = f"""(SELECT listing_id, source_file, source_line, ingestion_timestamp,
  CASE WHEN lower({blank('property_type')}) = 'apt' THEN 'apartment' ELSE lower({blank('property_type')}) END
    AS property_type,
  {title('country')} AS country, {title('city')} AS city, {title('neighborhood')} AS neighborhood,
  lower({blank('condition')}) AS condition, lower({blank('heating_type')}) AS heating_type,
  upper({blank('energy_rating')}) AS energy_rating, {yes_no('parking')} AS parking,
  {num('surface_m2')} AS surface_m2, round({num('num_rooms')}) AS num_rooms,
  round({num('num_bathrooms')}) AS num_bathrooms, round({num('floor')}) AS floor,
  round({num('year_built')}) AS year_built,
  {price('price')} AS price, {listing_date('listing_date')} AS listing_date
FROM {NEWEST})"""

DEDUP_LATEST_SQL = f"SELECT {FEED_COLUMNS} FROM {NEWEST}"

DEDUP_KEEP_FIRST_SQL = f"""
SELECT {FEED_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id
         ORDER BY ingestion_timestamp, source_file, source_line) AS rn FROM listing_feed) WHERE rn = 1
"""

DEDUP_EXACT_SQL = f"""
SELECT {FEED_COLUMNS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY listing_id, property_type, country, city, neighborhood, surface_m2, num_rooms,
                 num_bathrooms, floor, year_built, price, listing_date, condition, heating_type,
                 parking, energy_rating, description
    ORDER BY ingestion_timestamp, source_file, source_line) AS rn FROM listing_feed) WHERE rn = 1
"""

REPEATED_ROW_COUNTS_SQL = f"""
SELECT source_file, source_line, listing_id, count(*)::BIGINT AS copies
FROM listing_feed GROUP BY {FEED_COLUMNS} HAVING count(*) > 1
"""

_NULL_PROFILE_COLUMNS = ["listing_id", "property_type", "country", "city", "neighborhood", "surface_m2",
                         "num_rooms", "num_bathrooms", "floor", "year_built", "price", "listing_date",
                         "condition", "heating_type", "parking", "energy_rating", "description"]

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, "
    f"count(*) FILTER (WHERE trim({c}) = '')::BIGINT AS blank_count, count(*)::BIGINT AS rows FROM listing_feed"
    for c in _NULL_PROFILE_COLUMNS)

_TYPED = {
    "surface_m2": num("surface_m2"), "num_rooms": whole("num_rooms"),
    "num_bathrooms": whole("num_bathrooms"), "floor": whole("floor"), "year_built": whole("year_built"),
    "price": price("price"), "listing_date": listing_date("listing_date"), "parking": yes_no("parking"),
}

UNPARSED_VALUES_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE coalesce(trim({c}) <> '', false))::BIGINT AS present, "
    f"count(*) FILTER (WHERE coalesce(trim({c}) <> '', false) AND {expr} IS NULL)::BIGINT AS unparsed "
    f"FROM {POSITIONS}"
    for c, expr in _TYPED.items())

LOAD_SUMMARY_SQL = """
WITH firsts AS (SELECT listing_id, min(load_id) AS first_load FROM listing_feed
                WHERE listing_id IS NOT NULL GROUP BY listing_id)
SELECT f.load_id, min(f.ingestion_timestamp) AS ingestion_timestamp, count(*)::BIGINT AS rows,
       count(DISTINCT f.listing_id)::BIGINT AS distinct_ids,
       (SELECT count(*) FROM firsts WHERE first_load = f.load_id)::BIGINT AS new_ids
FROM listing_feed f GROUP BY f.load_id
"""

RELISTED_LISTINGS_SQL = """
SELECT listing_id, count(DISTINCT load_id)::BIGINT AS loads, count(*)::BIGINT AS rows,
       min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen
FROM listing_feed WHERE listing_id IS NOT NULL
GROUP BY listing_id HAVING count(DISTINCT load_id) >= 2
"""

LOCATION_NAME_VARIANTS_SQL = f"""
SELECT city_std AS city, count(DISTINCT city)::BIGINT AS variants, count(*)::BIGINT AS rows
FROM (SELECT city, {title('city')} AS city_std FROM listing_feed)
WHERE city_std IS NOT NULL GROUP BY city_std
"""

STANDARDIZE_TEXT_FIELDS_SQL = f"""
SELECT source_file, source_line, listing_id,
  CASE WHEN lower({blank('property_type')}) = 'apt' THEN 'apartment' ELSE lower({blank('property_type')}) END
    AS property_type,
  {title('country')} AS country, {title('city')} AS city, {title('neighborhood')} AS neighborhood,
  lower({blank('condition')}) AS condition, lower({blank('heating_type')}) AS heating_type,
  {yes_no('parking')} AS parking, upper({blank('energy_rating')}) AS energy_rating
FROM {POSITIONS}
"""

PARSE_NUMERIC_FIELDS_SQL = f"""
SELECT source_file, source_line, listing_id, {num('surface_m2')} AS surface_m2,
  {whole('num_rooms')} AS num_rooms, {whole('num_bathrooms')} AS num_bathrooms,
  {whole('floor')} AS floor, {whole('year_built')} AS year_built
FROM {POSITIONS}
"""

PARSE_PRICE_SQL = f"""
SELECT source_file, source_line, listing_id, price AS price_text, {price('price')} AS price FROM {POSITIONS}
"""

PARSE_PRICE_SYMBOLS_SQL = f"""
SELECT source_file, source_line, listing_id, price AS price_text,
  {price('price', '[A-Z ,$€£¥₹₽₩₪₫₺₴₦₱₡₲₵₸₭₮]')} AS price
FROM {POSITIONS}
"""

PARSE_LISTING_DATE_SQL = f"""
SELECT source_file, source_line, listing_id, listing_date AS listing_date_text,
  {listing_date('listing_date')} AS listing_date
FROM {POSITIONS}
"""

_RANGE_OK = f"""price > 0 AND surface_m2 BETWEEN 20 AND 1000 AND num_rooms BETWEEN 1 AND 10
  AND num_bathrooms BETWEEN 1 AND 5 AND floor BETWEEN 0 AND 30 AND year_built BETWEEN 1850 AND 2026
  AND listing_date <= {AS_OF}"""

FILTER_VALID_RANGES_SQL = f"""
SELECT source_file, source_line, listing_id FROM (
  SELECT source_file, source_line, listing_id, {price('price')} AS price, {num('surface_m2')} AS surface_m2,
    {whole('num_rooms')} AS num_rooms, {whole('num_bathrooms')} AS num_bathrooms, {whole('floor')} AS floor,
    {whole('year_built')} AS year_built, {listing_date('listing_date')} AS listing_date
  FROM {POSITIONS})
WHERE {_RANGE_OK}
"""

FUTURE_DATED_LISTINGS_SQL = f"""
SELECT * FROM (SELECT source_file, source_line, listing_id, {listing_date('listing_date')} AS listing_date
               FROM {POSITIONS}) WHERE listing_date > {AS_OF}
"""

GLOBAL_MEDIANS_SQL = f"""
SELECT median(surface_m2)::DOUBLE AS median_surface, median(num_rooms)::DOUBLE AS median_rooms,
       median(num_bathrooms)::DOUBLE AS median_bathrooms, median(floor)::DOUBLE AS median_floor,
       median(year_built)::DOUBLE AS median_year, median(price)::DOUBLE AS median_price
FROM {PARSED}
"""


def _mode(col: str, group: str | None = None) -> str:
    by = f"PARTITION BY {group} " if group else ""
    key = f"{group}, " if group else ""
    return f"""(SELECT {key}{col} AS v FROM (
      SELECT {key}{col}, row_number() OVER ({by}ORDER BY count(*) DESC, {col}) AS r
      FROM {PARSED} WHERE {col} IS NOT NULL GROUP BY {key}{col}) WHERE r = 1)"""


GLOBAL_MODES_SQL = "SELECT " + ", ".join(
    f"(SELECT v FROM {_mode(c)}) AS mode_{c}"
    for c in ["property_type", "country", "city", "condition", "heating_type", "energy_rating"])

_CITY_MODE_FIELDS = ["property_type", "country", "neighborhood", "condition", "heating_type", "energy_rating"]

CITY_MODES_SQL = (
    "SELECT g.city, g.listings, " + ", ".join(f"m_{c}.v AS mode_{c}" for c in _CITY_MODE_FIELDS)
    + f" FROM (SELECT city, count(*)::BIGINT AS listings FROM {PARSED} GROUP BY city) g "
    + " ".join(f"LEFT JOIN {_mode(c, 'city')} m_{c} ON g.city IS NOT DISTINCT FROM m_{c}.city"
               for c in _CITY_MODE_FIELDS))

IMPUTE_CATEGORICAL_MODES_SQL = f"""
WITH p AS {PARSED}, cm AS ({CITY_MODES_SQL}), gm AS ({GLOBAL_MODES_SQL})
SELECT p.listing_id,
  coalesce(p.property_type, cm.mode_property_type, gm.mode_property_type, 'unknown') AS property_type,
  coalesce(p.country, cm.mode_country, gm.mode_country, 'UNKNOWN') AS country,
  coalesce(p.city, gm.mode_city, 'UNKNOWN') AS city,
  coalesce(p.neighborhood, cm.mode_neighborhood, 'UNKNOWN') AS neighborhood,
  coalesce(p.condition, cm.mode_condition, gm.mode_condition, 'unknown') AS condition,
  coalesce(p.heating_type, cm.mode_heating_type, gm.mode_heating_type, 'unknown') AS heating_type,
  coalesce(p.energy_rating, cm.mode_energy_rating, gm.mode_energy_rating, 'UNKNOWN') AS energy_rating
FROM p LEFT JOIN cm ON p.city IS NOT DISTINCT FROM cm.city CROSS JOIN gm
"""

IMPUTE_NUMERIC_DEFAULTS_SQL = f"""
WITH p AS {PARSED}, m AS ({GLOBAL_MEDIANS_SQL})
SELECT p.listing_id,
  coalesce(p.surface_m2, m.median_surface) AS surface_m2,
  coalesce(p.num_rooms::DOUBLE, m.median_rooms) AS num_rooms,
  coalesce(p.num_bathrooms::DOUBLE, m.median_bathrooms) AS num_bathrooms,
  coalesce(p.floor::DOUBLE, m.median_floor, 0) AS floor,
  coalesce(p.year_built::DOUBLE, m.median_year, 2000) AS year_built,
  coalesce(p.price, m.median_price, 100000) AS price,
  coalesce(p.parking, 'NO') AS parking,
  coalesce(p.listing_date, {AS_OF}) AS listing_date
FROM p CROSS JOIN m
"""

DERIVE_LISTING_METRICS_SQL = f"""
SELECT listing_id,
  round(price / CASE WHEN surface_m2 <> 0 THEN surface_m2 END, 2) AS price_per_m2,
  (2026 - year_built)::DOUBLE AS property_age,
  ({AS_OF} - listing_date)::INTEGER AS days_on_market
FROM {PARSED}
"""

FLAG_OUTLIERS_SQL = f"""
SELECT listing_id, reasons FROM (
  SELECT listing_id, list_filter([
    CASE WHEN price <= 0 THEN 'price' END,
    CASE WHEN NOT surface_m2 BETWEEN 20 AND 1000 THEN 'surface' END,
    CASE WHEN NOT num_rooms BETWEEN 1 AND 10 THEN 'rooms' END,
    CASE WHEN NOT num_bathrooms BETWEEN 1 AND 5 THEN 'bathrooms' END,
    CASE WHEN NOT floor BETWEEN 0 AND 30 THEN 'floor' END,
    CASE WHEN NOT year_built BETWEEN 1850 AND 2026 THEN 'year_built' END,
    CASE WHEN listing_date > {AS_OF} THEN 'listing_date' END], lambda r: r IS NOT NULL) AS reasons
  FROM {PARSED})
WHERE len(reasons) > 0
"""

_DELIVERIES = "(SELECT DISTINCT ON (source_file, source_line) * FROM listing_feed WHERE listing_id IS NOT NULL)"
_CONTENT = ["property_type", "country", "city", "neighborhood", "surface_m2", "num_rooms", "num_bathrooms",
            "floor", "year_built", "price", "listing_date", "condition", "heating_type", "parking",
            "energy_rating"]

LISTING_VERSION_HISTORY_SQL = f"""
WITH d AS (
  SELECT *, row_number() OVER w AS pos,
    CASE WHEN row_number() OVER w = 1 THEN 1
         WHEN {' AND '.join(f'{c} IS NOT DISTINCT FROM lag({c}) OVER w' for c in _CONTENT)} THEN 0
         ELSE 1 END AS starts
  FROM {_DELIVERIES}
  WINDOW w AS (PARTITION BY listing_id ORDER BY ingestion_timestamp, source_file, source_line)
), v AS (
  SELECT *, sum(starts) OVER (PARTITION BY listing_id ORDER BY pos) AS version FROM d
), firsts AS (SELECT * FROM v WHERE starts = 1)
SELECT listing_id, version::INTEGER AS version, ingestion_timestamp AS valid_from,
  lead(ingestion_timestamp) OVER (PARTITION BY listing_id ORDER BY version) AS valid_to,
  lead(ingestion_timestamp) OVER (PARTITION BY listing_id ORDER BY version) IS NULL AS is_current,
  {', '.join(_CONTENT)}
FROM firsts
"""

LISTING_PRICE_CHANGES_SQL = f"""
WITH d AS (
  SELECT source_file, source_line, listing_id, ingestion_timestamp, {price('price')} AS p
  FROM {_DELIVERIES}
), q AS (
  SELECT *, lag(p) OVER (PARTITION BY listing_id ORDER BY ingestion_timestamp, source_file, source_line) AS prev
  FROM d WHERE p IS NOT NULL
)
SELECT source_file, source_line, listing_id, ingestion_timestamp AS changed_at, prev AS old_price, p AS new_price
FROM q WHERE prev IS NOT NULL AND p <> prev
"""

_FILLED = f"""(
WITH p AS {PARSED}, cm AS ({CITY_MODES_SQL}), gm AS ({GLOBAL_MODES_SQL}), m AS ({GLOBAL_MEDIANS_SQL})
SELECT p.listing_id,
  coalesce(p.property_type, cm.mode_property_type, gm.mode_property_type, 'unknown') AS property_type,
  coalesce(p.country, cm.mode_country, gm.mode_country, 'UNKNOWN') AS country,
  coalesce(p.city, gm.mode_city, 'UNKNOWN') AS city,
  coalesce(p.neighborhood, cm.mode_neighborhood, 'UNKNOWN') AS neighborhood,
  coalesce(p.surface_m2, m.median_surface) AS surface_m2,
  coalesce(p.num_rooms::DOUBLE, m.median_rooms) AS num_rooms,
  coalesce(p.num_bathrooms::DOUBLE, m.median_bathrooms) AS num_bathrooms,
  coalesce(p.floor::DOUBLE, m.median_floor, 0) AS floor,
  coalesce(p.year_built::DOUBLE, m.median_year, 2000) AS year_built,
  coalesce(p.price, m.median_price, 100000) AS price,
  coalesce(p.listing_date, {AS_OF}) AS listing_date,
  coalesce(p.condition, cm.mode_condition, gm.mode_condition, 'unknown') AS condition,
  coalesce(p.heating_type, cm.mode_heating_type, gm.mode_heating_type, 'unknown') AS heating_type,
  coalesce(p.parking, 'NO') AS parking,
  coalesce(p.energy_rating, cm.mode_energy_rating, gm.mode_energy_rating, 'UNKNOWN') AS energy_rating,
  p.ingestion_timestamp
FROM p LEFT JOIN cm ON p.city IS NOT DISTINCT FROM cm.city CROSS JOIN gm CROSS JOIN m)"""

IMPUTE_LISTINGS_SQL = f"""
SELECT listing_id, property_type, country, city, neighborhood, surface_m2, num_rooms, num_bathrooms, floor,
       year_built, price, listing_date, condition, heating_type, parking, energy_rating
FROM {_FILLED}
"""

SILVER_LISTINGS_SQL = f"""
SELECT listing_id, property_type, country, city, neighborhood,
  round(surface_m2)::INTEGER AS surface_m2, round(num_rooms)::INTEGER AS num_rooms,
  round(num_bathrooms)::INTEGER AS num_bathrooms, round(floor)::INTEGER AS floor,
  round(year_built)::INTEGER AS year_built, price, listing_date, condition, heating_type, parking,
  energy_rating, year(listing_date)::INTEGER AS listing_year, month(listing_date)::INTEGER AS listing_month,
  quarter(listing_date)::INTEGER AS listing_quarter, round(price / surface_m2, 2) AS price_per_m2,
  (2026 - year_built)::DOUBLE AS property_age, ({AS_OF} - listing_date)::INTEGER AS days_on_market,
  ingestion_timestamp, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS processed_at
FROM {_FILLED}
WHERE {_RANGE_OK}
"""


OUT_OF_ORDER_LOADS_SQL = """
WITH l AS (SELECT load_id, min(ingestion_timestamp) AS ts, max(ingestion_timestamp) AS last
           FROM listing_feed GROUP BY load_id)
SELECT load_id, ts AS ingestion_timestamp,
       max(last) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS latest_earlier_timestamp,
       coalesce(ts < max(last) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false)
         AS out_of_order
FROM l
"""

LISTING_ARRIVAL_DELAY_SQL = f"""
WITH d AS (
  SELECT load_id, (ingestion_timestamp::DATE - {listing_date('listing_date')})::INTEGER AS delay
  FROM {POSITIONS}
)
SELECT load_id, count(*)::BIGINT AS dated_rows, min(delay)::INTEGER AS min_delay_days,
       median(delay)::DOUBLE AS median_delay_days, avg(delay) AS avg_delay_days,
       max(delay)::INTEGER AS max_delay_days, count(*) FILTER (WHERE delay < 0)::BIGINT AS dated_after_load
FROM d WHERE delay IS NOT NULL GROUP BY load_id
"""


def _origin(column: str, chain: dict[str, str]) -> str:
    """SQL: one of the labels of ``chain`` (source -> SQL of its value), the first whose value is not NULL."""
    tests = " ".join(f"WHEN {value} IS NOT NULL THEN '{name}'" for name, value in chain.items())
    return f"CASE {tests} ELSE 'default' END AS {column}"


_TRACED = f"""(
WITH p AS {PARSED}, cm AS ({CITY_MODES_SQL}), gm AS ({GLOBAL_MODES_SQL}), m AS ({GLOBAL_MEDIANS_SQL})
SELECT p.listing_id, p.source_file, p.source_line, {", ".join(
    [_origin(c, {"own": f"p.{c}", "city_mode": f"cm.mode_{c}", "global_mode": f"gm.mode_{c}"})
     for c in ["property_type", "country", "condition", "heating_type", "energy_rating"]]
    + [_origin("city", {"own": "p.city", "global_mode": "gm.mode_city"}),
       _origin("neighborhood", {"own": "p.neighborhood", "city_mode": "cm.mode_neighborhood"}),
       _origin("parking", {"own": "p.parking"}), _origin("listing_date", {"own": "p.listing_date"})]
    + [_origin(c, {"own": f"p.{c}", "median": f"m.median_{name}"}) for c, name in
       {"surface_m2": "surface", "num_rooms": "rooms", "num_bathrooms": "bathrooms", "floor": "floor",
        "year_built": "year", "price": "price"}.items()])}
FROM p LEFT JOIN cm ON p.city IS NOT DISTINCT FROM cm.city CROSS JOIN gm CROSS JOIN m)"""

_CLEANED = f"(SELECT * FROM {_FILLED} WHERE {_RANGE_OK})"

IMPUTATION_REPORT_SQL = f"""
WITH kept AS MATERIALIZED (SELECT t.* FROM {_TRACED} t JOIN {_CLEANED} f ON t.listing_id IS NOT DISTINCT FROM f.listing_id)
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS origin, count(*)::BIGINT AS listings, count(*) / (SELECT count(*) FROM kept) AS share "
    f"FROM kept GROUP BY {c}" for c in _CONTENT)

TRACE_LISTING_PRICE_SQL = f"""
SELECT f.listing_id, t.source_file, t.source_line, n.price AS price_text,
       CASE t.price WHEN 'own' THEN 'parsed' ELSE t.price END AS origin, f.price
FROM {_CLEANED} f JOIN {_TRACED} t ON t.listing_id IS NOT DISTINCT FROM f.listing_id
JOIN {NEWEST} n ON n.listing_id IS NOT DISTINCT FROM f.listing_id
"""

QUALITY_ALERTS_SQL = f"""
WITH c AS (
  SELECT load_id, count(*)::DOUBLE AS n, count(*) FILTER (WHERE listing_id IS NULL) AS null_ids,
    count(*) FILTER (WHERE trim(price) <> '' AND {price('price')} IS NULL) AS bad_price,
    count(*) FILTER (WHERE trim(listing_date) <> '' AND {listing_date('listing_date')} IS NULL) AS bad_date,
    count(*) FILTER (WHERE {listing_date('listing_date')} > {AS_OF}) AS future_date
  FROM listing_feed GROUP BY load_id
), v AS (
  SELECT load_id, 'rows' AS metric, n AS value FROM c
  UNION ALL SELECT load_id, 'null_ids', null_ids / n FROM c UNION ALL SELECT load_id, 'bad_price', bad_price / n FROM c
  UNION ALL SELECT load_id, 'bad_date', bad_date / n FROM c UNION ALL SELECT load_id, 'future_date', future_date / n FROM c
), u AS (
  SELECT a.load_id, a.metric, any_value(a.value) AS value, CASE WHEN count(b.value) >= 3 THEN median(b.value) END AS usual
  FROM v a LEFT JOIN v b ON a.metric = b.metric AND b.load_id < a.load_id GROUP BY a.load_id, a.metric
), s AS (
  SELECT u.load_id, u.metric, any_value(u.value) AS value, any_value(u.usual) AS usual, median(abs(b.value - u.usual)) AS spread
  FROM u LEFT JOIN v b ON u.metric = b.metric AND b.load_id < u.load_id GROUP BY u.load_id, u.metric
)
SELECT *, coalesce(abs(value - usual) > 5 * spread
                   AND abs(value - usual) > CASE metric WHEN 'rows' THEN 0.2 * usual ELSE 0.02 END, false) AS alert
FROM s
"""

_PROPERTY = ["property_type", "surface_m2", "num_rooms", "num_bathrooms", "floor", "year_built", "condition",
             "heating_type", "parking", "energy_rating"]

GOLD_HISTORY_STAR_SQL = f"""
WITH texts AS ({STANDARDIZE_TEXT_FIELDS_SQL}), measures AS ({PARSE_NUMERIC_FIELDS_SQL}), prices AS ({PARSE_PRICE_SQL}),
d AS (
  SELECT f.source_file, f.source_line, f.listing_id, f.ingestion_timestamp, p.price,
    {', '.join(f'last_value({c} IGNORE NULLS) OVER w AS {c}' for c in _PROPERTY)},
    row_number() OVER (PARTITION BY f.listing_id ORDER BY f.ingestion_timestamp, f.source_file, f.source_line) AS pos
  FROM (SELECT source_file, source_line, listing_id, ingestion_timestamp FROM {_DELIVERIES}) f
  JOIN (SELECT * EXCLUDE (listing_id, country, city, neighborhood) FROM texts) t USING (source_file, source_line)
  JOIN (SELECT * EXCLUDE (listing_id) FROM measures) m USING (source_file, source_line)
  JOIN (SELECT * EXCLUDE (listing_id) FROM prices) p USING (source_file, source_line)
  WINDOW w AS (PARTITION BY f.listing_id ORDER BY f.ingestion_timestamp, f.source_file, f.source_line
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), s AS (
  SELECT *, pos = 1 OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in _PROPERTY)} AS starts
  FROM d WINDOW w AS (PARTITION BY listing_id ORDER BY pos)
), v AS (
  SELECT *, (sum(starts::INTEGER) OVER (PARTITION BY listing_id ORDER BY pos))::INTEGER AS version FROM s
), spans AS (
  SELECT listing_id, version, ingestion_timestamp AS valid_from,
    lead(ingestion_timestamp) OVER (PARTITION BY listing_id ORDER BY version) AS valid_to
  FROM v WHERE starts
)
SELECT source_file, source_line, listing_id, price, version, valid_from, valid_to, {', '.join(_PROPERTY)}
FROM v JOIN spans USING (listing_id, version)
"""

_COMPARED = ["property_type", "country", "city", "neighborhood", "surface_m2", "num_rooms", "num_bathrooms", "floor",
             "year_built", "price", "listing_date", "condition", "heating_type", "parking", "energy_rating",
             "listing_year", "listing_month", "listing_quarter", "price_per_m2", "property_age", "days_on_market"]

CLEANED_LAYER_CHANGES_SQL = f"""
WITH earlier_loads AS (
  SELECT * FROM listing_feed WHERE load_id IS DISTINCT FROM (SELECT max(load_id) FROM listing_feed)
), o AS ({SILVER_LISTINGS_SQL.replace('listing_feed', 'earlier_loads')}), n AS ({SILVER_LISTINGS_SQL}),
b AS (
  SELECT coalesce(o.listing_id, n.listing_id) AS listing_id,
    CASE WHEN o.processed_at IS NULL THEN 'added' WHEN n.processed_at IS NULL THEN 'removed' ELSE 'changed' END AS change,
    list_filter([{', '.join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COMPARED)}],
                lambda x: x IS NOT NULL) AS differing
  FROM o FULL JOIN n ON coalesce('=' || o.listing_id, '') = coalesce('=' || n.listing_id, '')
)
SELECT listing_id, change, CASE WHEN change = 'changed' THEN differing ELSE [] END AS changed_columns
FROM b WHERE len(differing) > 0
"""
