"""Reference SQL (DuckDB dialect) for the jobs over feed and crawl."""

from forecourt.plans.listings_sql import DATE_OF, NUMBER_OF, TYPED_VEHICLES
from forecourt.plans.observations_sql import DISTINCT_OBSERVATIONS_SQL

# Stays at a dealer end after 30 days without an observation; the product over days is the share still listed.
TIME_TO_SALE_SQL = f"""
WITH obs AS (SELECT * FROM ({DISTINCT_OBSERVATIONS_SQL}) AS d WHERE vin IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN date_diff('microsecond', lag(seen_at) OVER stay, seen_at) <= 2592000000000 THEN 0 ELSE 1 END AS starts
  FROM obs WINDOW stay AS (PARTITION BY vin, dealer_id ORDER BY seen_at, obs_id)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY vin, dealer_id ORDER BY seen_at, obs_id) AS period FROM marked
),
stays AS (
  SELECT vin, dealer_id, max(seen_at) AS last_seen_at,
         date_diff('day', CAST(min(seen_at) AS DATE), CAST(max(seen_at) AS DATE)) AS days
  FROM numbered GROUP BY vin, dealer_id, period
),
crawls AS (SELECT dealer_id, max(seen_at) AS last_crawl FROM listing_observations GROUP BY dealer_id),
vehicles AS (
  SELECT vin, brand_name, model_name FROM ({TYPED_VEHICLES}) AS winners
  WHERE brand_name IS NOT NULL AND model_name IS NOT NULL AND isfinite(miles) AND isfinite(ask_price)
),
typed AS (
  SELECT brand_name, model_name, days, date_diff('microsecond', last_seen_at, last_crawl) > 2592000000000 AS gone
  FROM stays JOIN crawls USING (dealer_id) JOIN vehicles USING (vin)
),
days AS (
  SELECT t.brand_name, t.model_name, t.days, count(*) FILTER (gone) AS ended,
         (SELECT count(*) FROM typed AS r WHERE r.brand_name = t.brand_name AND r.model_name = t.model_name AND r.days >= t.days) AS risk
  FROM typed AS t GROUP BY ALL
),
curve AS (
  SELECT d.*, (SELECT product(1 - e.ended / e.risk) FROM days AS e
               WHERE e.brand_name = d.brand_name AND e.model_name = d.model_name AND e.days <= d.days) AS left_over
  FROM days AS d
)
SELECT brand_name, model_name, max(risk) AS periods, sum(ended) AS ended,
       min(days) FILTER (left_over <= 0.5 + 1e-9) AS median_days,
       coalesce(min(left_over) FILTER (days <= 30), 1.0) AS left_30
FROM curve GROUP BY brand_name, model_name
"""

# One edit by any two plain forms: Levenshtein distance over code points.
VIN_SPELLINGS_SQL = """
WITH vins AS (
  SELECT vin, count(*) AS n, translate(trim(vin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
  FROM car_listings WHERE trim(vin, ' ') <> '' GROUP BY vin
)
SELECT a.vin AS vin_a, b.vin AS vin_b, CASE WHEN a.plain = b.plain THEN 0 ELSE 1 END AS edits, a.n AS rows_a, b.n AS rows_b
FROM vins AS a JOIN vins AS b ON a.vin < b.vin
WHERE a.plain = b.plain OR (abs(length(a.plain) - length(b.plain)) <= 1 AND levenshtein(a.plain, b.plain) <= 1)
"""

ODOMETER_ROLLBACKS_SQL = f"""
WITH readings AS (
  SELECT DISTINCT * FROM (
    SELECT vin, {DATE_OF.format(c="last_seen")} AS day, {NUMBER_OF.format(c="mileage")} AS mileage FROM car_listings
    UNION ALL SELECT vin, CAST(seen_at AS DATE), mileage FROM listing_observations
  ) AS both_sources
  WHERE vin <> '' AND day IS NOT NULL AND isfinite(mileage) AND mileage >= 0
),
drops AS (
  SELECT later.vin, later.day, earlier.mileage - later.mileage AS miles
  FROM readings AS later JOIN readings AS earlier ON earlier.vin = later.vin AND earlier.day < later.day AND earlier.mileage > later.mileage
)
SELECT vin, (SELECT count(*) FROM readings AS r WHERE r.vin = drops.vin) AS readings, min(day) AS first_rollback, max(miles) AS largest_drop
FROM drops GROUP BY vin
"""
