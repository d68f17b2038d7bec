"""Reference SQL (DuckDB dialect) for the serving-table jobs, over views
``cars_served`` and ``car_listings``."""

from forecourt.plans.listings_sql import CLEAN_LISTINGS_SQL, KEY_VIOLATIONS_SQL

SERVING_CANDIDATES_SQL = """
SELECT vin, mileage, predicted_price
FROM cars_served
WHERE mileage IS NOT NULL AND predicted_price IS NOT NULL
"""

SERVED_STOCK_SUMMARY_SQL = """
SELECT stocknum AS stock_num, avg(price) AS avg_price, avg(CAST(mileage AS DOUBLE)) AS avg_mileage,
       count(*) AS num_listings
FROM cars_served
GROUP BY stocknum
"""

SERVED_RMSE_SQL = """
SELECT sqrt(avg(power(predicted_price - price, 2))) AS rmse, count(*) AS n
FROM cars_served
WHERE price IS NOT NULL AND predicted_price IS NOT NULL
"""

SERVED_PRICE_GAPS_SQL = """
SELECT vin, price - predicted_price AS price_gap,
       '$' || printf('%.2f', predicted_price) AS predicted_text,
       '$' || printf('%.2f', price - predicted_price) AS gap_text
FROM cars_served
WHERE price IS NOT NULL AND predicted_price IS NOT NULL
"""

# A refused publish leaves the serving table as it was; an accepted one needs model output.
PUBLISH_LISTINGS_SQL = f"""
SELECT * FROM cars_served WHERE EXISTS (SELECT 1 FROM ({KEY_VIOLATIONS_SQL}) AS k)
"""

# A refused publish writes nothing, so an output folder that did not exist stays empty.
PUBLISH_TO_FOLDER_SQL = """
SELECT * FROM cars_served WHERE false
"""

# Cleaned listings in serving form; mileage rounds half to even.
_NEW_SERVING_ROWS = f"""
SELECT vin, stock_num AS stocknum, first_seen AS firstseen, last_seen AS lastseen, msrp, ask_price AS price,
       TRY_CAST(CASE WHEN mileage - floor(mileage) = 0.5
                     THEN CASE WHEN TRY_CAST(floor(mileage) AS BIGINT) % 2 = 0 THEN floor(mileage) ELSE floor(mileage) + 1 END
                     ELSE round(mileage) END AS BIGINT) AS mileage,
       days_on_market
FROM ({CLEAN_LISTINGS_SQL}) AS cleaned
WHERE vin IS NOT NULL
"""

SERVING_CHANGES_SQL = f"""
SELECT coalesce(o.vin, n.vin) AS vin,
       CASE WHEN o.vin IS NULL THEN 'insert' WHEN n.vin IS NULL THEN 'delete' ELSE 'update' END AS change
FROM cars_served AS o
FULL OUTER JOIN ({_NEW_SERVING_ROWS}) AS n ON o.vin = n.vin
WHERE o.vin IS NULL OR n.vin IS NULL
   OR o.stocknum IS DISTINCT FROM n.stocknum OR o.firstseen IS DISTINCT FROM n.firstseen
   OR o.lastseen IS DISTINCT FROM n.lastseen OR o.msrp IS DISTINCT FROM n.msrp
   OR o.price IS DISTINCT FROM n.price OR o.mileage IS DISTINCT FROM n.mileage
   OR o.days_on_market IS DISTINCT FROM n.days_on_market
"""

SERVED_BIAS_BY_STOCK_SQL = """
SELECT stocknum AS stock_num, count(*) AS n, avg(price - predicted_price) AS mean_gap,
       avg(abs(price - predicted_price)) AS mean_abs_gap,
       avg(CASE WHEN price - predicted_price > 0 THEN 1.0 ELSE 0.0 END) AS share_above
FROM cars_served
WHERE price IS NOT NULL AND predicted_price IS NOT NULL
GROUP BY stocknum
"""

# Serving rows of the cleaned listings, every column but the model's prediction.
SERVING_ROWS_WITHOUT_PREDICTION_SQL = f"""
SELECT vin, stock_num AS stocknum, first_seen AS firstseen, last_seen AS lastseen, msrp, ask_price AS price,
       TRY_CAST(CASE WHEN mileage - floor(mileage) = 0.5
                     THEN CASE WHEN TRY_CAST(floor(mileage) AS BIGINT) % 2 = 0 THEN floor(mileage) ELSE floor(mileage) + 1 END
                     ELSE round(mileage) END AS BIGINT) AS mileage,
       days_on_market
FROM ({CLEAN_LISTINGS_SQL}) AS cleaned
"""

# The serving table after an upsert of the cleaned listings, every column but predicted_price.
UPSERT_SERVING_WITHOUT_PREDICTION_SQL = f"""
SELECT * FROM ({SERVING_ROWS_WITHOUT_PREDICTION_SQL}) AS n WHERE vin IS NOT NULL
UNION ALL
SELECT vin, stocknum, firstseen, lastseen, msrp, price, mileage, days_on_market
FROM cars_served
WHERE vin NOT IN (SELECT vin FROM ({CLEAN_LISTINGS_SQL}) AS c WHERE vin IS NOT NULL)
"""

# cars_served after all observations that are not older than their row.
UPDATED_SERVING_SQL = """
WITH applying AS (
  SELECT o.* FROM listing_observations AS o JOIN cars_served AS s USING (vin)
  WHERE s.lastseen IS NULL OR CAST(o.seen_at AS DATE) >= s.lastseen
), latest AS (
  SELECT vin, CAST(max(seen_at) AS DATE) AS day,
         arg_max(stock_num, (seen_at, obs_id)) FILTER (stock_num IS NOT NULL) AS stocknum,
         arg_max(ask_price, (seen_at, obs_id)) FILTER (isfinite(ask_price)) AS price,
         arg_max(mileage, (seen_at, obs_id)) FILTER (isfinite(mileage)) AS mileage,
         arg_max(msrp, (seen_at, obs_id)) FILTER (isfinite(msrp)) AS msrp
  FROM applying GROUP BY vin
)
SELECT s.vin, coalesce(l.stocknum, s.stocknum) AS stocknum, s.firstseen, coalesce(l.day, s.lastseen) AS lastseen,
       coalesce(l.msrp, s.msrp) AS msrp, coalesce(l.price, s.price) AS price,
       coalesce(CAST(round_even(l.mileage, 0) AS BIGINT), s.mileage) AS mileage,
       CASE WHEN l.vin IS NULL THEN s.days_on_market
            ELSE CAST(date_diff('day', s.firstseen, l.day) AS INTEGER) END AS days_on_market,
       s.predicted_price
FROM cars_served AS s LEFT JOIN latest AS l ON s.vin = l.vin
"""
