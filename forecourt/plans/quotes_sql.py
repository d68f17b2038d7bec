"""Reference SQL (DuckDB dialect) for the quote jobs, over views ``price_requests``,
``cars_served`` and ``car_listings``. Matches are found by brute force: every valid
request against every candidate listing."""

from forecourt.plans.listings_sql import CLEAN_LISTINGS_SQL

# Form number text: a finite plain decimal after trimming white space, else NULL.
_FINITE_OF = (
    "CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
    "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "AND isfinite(TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)) "
    "THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)

# Form whole-number text ('3', '3.0'), at least 0, else NULL.
_DAYS_OF = (
    "CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+([.]0*)?') "
    "AND TRY_CAST(regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[.]0*$', '') AS INTEGER) >= 0 "
    "THEN TRY_CAST(regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[.]0*$', '') AS INTEGER) END"
)

VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, mileage, msrp, days_on_market, ask_price,
       (mileage IS NOT NULL AND msrp IS NOT NULL AND days_on_market IS NOT NULL AND ask_price IS NOT NULL) AS is_valid,
       NULLIF(concat_ws(',',
         CASE WHEN mileage IS NULL THEN 'mileage' END,
         CASE WHEN msrp IS NULL THEN 'msrp' END,
         CASE WHEN days_on_market IS NULL THEN 'days_on_market' END,
         CASE WHEN ask_price IS NULL THEN 'ask_price' END), '') AS bad_fields
FROM (
  SELECT request_id,
         {_FINITE_OF.format(c="mileage")} AS mileage,
         {_FINITE_OF.format(c="msrp")} AS msrp,
         {_DAYS_OF.format(c="days_on_market")} AS days_on_market,
         {_FINITE_OF.format(c="ask_price")} AS ask_price
  FROM price_requests
) AS typed
"""

_CANDIDATES = """
SELECT vin, mileage, predicted_price FROM cars_served
WHERE mileage IS NOT NULL AND predicted_price IS NOT NULL
"""

_BEST_MATCH = f"""
SELECT request_id, request_mileage, vin, listing_mileage, distance, predicted_price
FROM (
  SELECT v.request_id, v.mileage AS request_mileage, c.vin, c.mileage AS listing_mileage,
         abs(c.mileage - v.mileage) AS distance, c.predicted_price,
         row_number() OVER (PARTITION BY v.request_id ORDER BY abs(c.mileage - v.mileage), c.mileage, c.vin) AS rn
  FROM ({VALIDATE_REQUESTS_SQL}) AS v CROSS JOIN ({_CANDIDATES}) AS c
  WHERE v.is_valid
) AS ranked
WHERE rn = 1
"""

NEAREST_JOIN_SQL = f"""
SELECT request_id, request_mileage, vin, listing_mileage, distance FROM ({_BEST_MATCH}) AS b
"""

QUOTE_REQUESTS_SQL = f"""
SELECT request_id, is_valid, matched, matched_vin, predicted_price, price_gap,
       '$' || printf('%.2f', predicted_price) AS price_text,
       '$' || printf('%.2f', price_gap) AS gap_text
FROM (
  SELECT v.request_id, v.is_valid,
         (v.is_valid AND b.vin IS NOT NULL) AS matched,
         b.vin AS matched_vin,
         CASE WHEN v.is_valid THEN coalesce(b.predicted_price, 0.0) END AS predicted_price,
         CASE WHEN v.is_valid THEN CASE WHEN b.vin IS NOT NULL THEN v.ask_price - b.predicted_price ELSE 0.0 END END
           AS price_gap
  FROM ({VALIDATE_REQUESTS_SQL}) AS v
  LEFT JOIN ({_BEST_MATCH}) AS b USING (request_id)
) AS q
"""

# One request with the job's default parameters: mileage 50000, asking price 25000.
QUOTE_ONE_SQL = f"""
SELECT b.vin AS matched_vin, b.mileage AS matched_mileage,
       coalesce(b.predicted_price, 0.0) AS predicted_price,
       CASE WHEN b.vin IS NULL THEN 0.0 ELSE 25000.0 - b.predicted_price END AS price_gap
FROM (SELECT 1 AS one) AS o
LEFT JOIN (
  SELECT vin, mileage, predicted_price FROM ({_CANDIDATES}) AS c
  ORDER BY abs(mileage - 50000.0), mileage, vin
  LIMIT 1
) AS b ON true
"""

# Validity and the matched listing when quoting against freshly scored listings: every
# cleaned listing with a VIN and days on market gets a prediction, so it is a candidate.
QUOTE_AGAINST_SCORED_MATCH_SQL = f"""
WITH c AS (
  SELECT vin,
         TRY_CAST(CASE WHEN mileage - floor(mileage) = 0.5
                       THEN CASE WHEN TRY_CAST(floor(mileage) AS BIGINT) % 2 = 0 THEN floor(mileage) ELSE floor(mileage) + 1 END
                       ELSE round(mileage) END AS BIGINT) AS mileage
  FROM ({CLEAN_LISTINGS_SQL}) AS cleaned
  WHERE vin IS NOT NULL AND days_on_market IS NOT NULL
), best AS (
  SELECT request_id, vin FROM (
    SELECT v.request_id, c.vin,
           row_number() OVER (PARTITION BY v.request_id ORDER BY abs(c.mileage - v.mileage), c.mileage, c.vin) AS rn
    FROM ({VALIDATE_REQUESTS_SQL}) AS v CROSS JOIN c
    WHERE v.is_valid AND c.mileage IS NOT NULL
  ) AS ranked WHERE rn = 1
)
SELECT v.request_id, v.is_valid, (v.is_valid AND b.vin IS NOT NULL) AS matched, b.vin AS matched_vin
FROM ({VALIDATE_REQUESTS_SQL}) AS v LEFT JOIN best AS b USING (request_id)
"""

# Every valid request against every served vehicle with all three fields.
SIMILAR_LISTINGS_SQL = f"""
WITH valid AS (SELECT * FROM ({VALIDATE_REQUESTS_SQL}) AS v WHERE is_valid),
cars AS (SELECT * FROM cars_served WHERE mileage IS NOT NULL AND isfinite(msrp) AND days_on_market IS NOT NULL),
pairs AS (
  SELECT r.request_id, c.vin, c.mileage, c.price, c.predicted_price,
         abs(c.mileage::DOUBLE - r.mileage) + 5.0::DOUBLE * abs(c.msrp - r.msrp)
           + 1000.0::DOUBLE * abs(c.days_on_market::DOUBLE - r.days_on_market::DOUBLE) AS distance
  FROM valid AS r CROSS JOIN cars AS c
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY distance, mileage, vin) AS rank, vin, distance, price, predicted_price
FROM pairs QUALIFY rank <= 5
"""
