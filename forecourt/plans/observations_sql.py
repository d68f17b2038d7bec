"""Reference SQL (DuckDB dialect) for the observation jobs, batch and streaming,
over a view ``listing_observations``. Copies share their obs_id and are equal."""

DISTINCT_OBSERVATIONS_SQL = """
SELECT DISTINCT ON (obs_id) obs_id, vin, dealer_id, stock_num, seen_at, received_at, ask_price, mileage, msrp
FROM listing_observations
"""

LATEST_OBSERVATION_PER_VIN_SQL = """
SELECT obs_id, vin, dealer_id, stock_num, seen_at, received_at, ask_price, mileage, msrp
FROM listing_observations
WHERE vin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vin ORDER BY seen_at DESC, obs_id DESC) = 1
"""

LATE_OBSERVATIONS_SQL = f"""
SELECT obs_id, vin, dealer_id, seen_at, received_at,
       date_diff('microsecond', seen_at, received_at) / 3600000000.0 AS delay_hours
FROM ({DISTINCT_OBSERVATIONS_SQL}) AS d
WHERE date_diff('microsecond', seen_at, received_at) > 86400000000
"""

PRICE_CHANGE_EVENTS_SQL = f"""
SELECT vin, obs_id, seen_at, old_price, new_price, new_price - old_price AS change
FROM (
  SELECT vin, obs_id, seen_at, ask_price AS new_price,
         lag(ask_price) OVER (PARTITION BY vin ORDER BY seen_at, obs_id) AS old_price
  FROM ({DISTINCT_OBSERVATIONS_SQL}) AS d
  WHERE vin IS NOT NULL AND ask_price IS NOT NULL
) AS steps
WHERE old_price IS NOT NULL AND new_price <> old_price
"""

HEAVY_HITTER_DEALERS_SQL = """
SELECT dealer_id, count(DISTINCT obs_id) AS observations_est
FROM listing_observations
GROUP BY dealer_id
HAVING count(DISTINCT obs_id) >= 0.01 * (SELECT count(DISTINCT obs_id) FROM listing_observations)
"""

LISTING_STATE_SQL = f"""
SELECT vin, dealer_id, stock_num, first_seen, last_seen,
       ask_price AS latest_ask_price, mileage AS latest_mileage, msrp AS latest_msrp, n_obs
FROM (
  SELECT *,
         CAST(min(seen_at) OVER (PARTITION BY vin) AS DATE) AS first_seen,
         CAST(max(seen_at) OVER (PARTITION BY vin) AS DATE) AS last_seen,
         count(*) OVER (PARTITION BY vin) AS n_obs,
         row_number() OVER (PARTITION BY vin ORDER BY seen_at DESC, obs_id DESC) AS rn
  FROM ({DISTINCT_OBSERVATIONS_SQL}) AS d
  WHERE vin IS NOT NULL
) AS s
WHERE rn = 1
"""

DAILY_OBSERVATION_COUNTS_SQL = f"""
SELECT CAST(seen_at AS DATE) AS day, count(*) AS observations, count(DISTINCT vin) AS vehicles,
       avg(ask_price) AS avg_ask_price
FROM ({DISTINCT_OBSERVATIONS_SQL}) AS d
WHERE date_diff('microsecond', seen_at, received_at) <= 604800000000
GROUP BY CAST(seen_at AS DATE)
"""

PRICE_DROP_SUMMARY_SQL = f"""
WITH priced AS (
  SELECT * FROM ({DISTINCT_OBSERVATIONS_SQL}) AS d WHERE vin IS NOT NULL AND ask_price IS NOT NULL
), ends AS (
  SELECT vin,
         arg_min(ask_price, (seen_at, obs_id)) AS first_price,
         arg_max(ask_price, (seen_at, obs_id)) AS latest_price
  FROM priced GROUP BY vin
), moves AS (
  SELECT vin, count(*) FILTER (WHERE change < 0) AS n_cuts, count(*) FILTER (WHERE change > 0) AS n_raises
  FROM ({PRICE_CHANGE_EVENTS_SQL}) AS e GROUP BY vin
)
SELECT ends.vin, coalesce(n_cuts, 0) AS n_cuts, coalesce(n_raises, 0) AS n_raises,
       first_price, latest_price, latest_price - first_price AS total_change
FROM ends LEFT JOIN moves USING (vin)
"""

DEALER_CRAWL_ACTIVITY_SQL = f"""
SELECT dealer_id, count(*) AS observations, count(DISTINCT vin) AS vehicles,
       avg(CASE WHEN date_diff('microsecond', seen_at, received_at) > 86400000000 THEN 1.0 ELSE 0.0 END) AS late_share,
       CAST(min(seen_at) AS DATE) AS first_day, CAST(max(seen_at) AS DATE) AS last_day,
       avg(ask_price) AS avg_ask_price
FROM ({DISTINCT_OBSERVATIONS_SQL}) AS d
GROUP BY dealer_id
"""

_WITH_VIN = f"SELECT * FROM ({DISTINCT_OBSERVATIONS_SQL}) AS d WHERE vin IS NOT NULL"

DEALER_TIME_ON_LOT_SQL = f"""
WITH obs AS ({_WITH_VIN}),
latest AS (
  SELECT vin, dealer_id, seen_at FROM obs
  QUALIFY row_number() OVER (PARTITION BY vin ORDER BY seen_at DESC, obs_id DESC) = 1
),
cars AS (
  SELECT l.dealer_id, date_diff('day', CAST(min(o.seen_at) AS DATE), CAST(max(l.seen_at) AS DATE)) AS days
  FROM latest AS l JOIN obs AS o ON o.vin = l.vin AND o.dealer_id = l.dealer_id
  GROUP BY l.vin, l.dealer_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dealer_id ORDER BY days) AS k, count(*) OVER (PARTITION BY dealer_id) AS n
  FROM cars
)
SELECT dealer_id, count(*) AS vehicles,
       max(days) FILTER (WHERE k = (n + 1) // 2) AS median_days,
       max(days) FILTER (WHERE k = (9 * n + 9) // 10) AS p90_days
FROM ranked GROUP BY dealer_id
"""

TIME_TO_FIRST_CUT_SQL = f"""
WITH obs AS ({_WITH_VIN}),
firsts AS (
  SELECT vin, stock_num, CAST(seen_at AS DATE) AS first_seen FROM obs
  QUALIFY row_number() OVER (PARTITION BY vin ORDER BY seen_at, obs_id) = 1
),
steps AS (
  SELECT vin, seen_at, ask_price, lag(ask_price) OVER (PARTITION BY vin ORDER BY seen_at, obs_id) AS old_price
  FROM obs WHERE ask_price IS NOT NULL AND NOT isnan(ask_price)
),
cuts AS (SELECT vin, CAST(min(seen_at) AS DATE) AS first_cut FROM steps WHERE ask_price < old_price GROUP BY vin),
cars AS (
  SELECT vin, stock_num, first_seen, first_cut, date_diff('day', first_seen, first_cut) AS days_to_cut
  FROM firsts LEFT JOIN cuts USING (vin)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stock_num ORDER BY days_to_cut) AS k, count(*) OVER (PARTITION BY stock_num) AS n
  FROM cars WHERE days_to_cut IS NOT NULL
),
stocks AS (SELECT stock_num, n, days_to_cut AS median FROM ranked WHERE k = (n + 1) // 2)
SELECT cars.*, coalesce(n, 0) AS stock_cuts, median AS stock_median_days
FROM cars LEFT JOIN stocks ON cars.stock_num IS NOT DISTINCT FROM stocks.stock_num
"""

LISTINGS_FROM_CRAWL_SQL = f"""
WITH obs AS ({_WITH_VIN}),
marked AS (
  SELECT *, CASE WHEN date_diff('microsecond', lag(seen_at) OVER stay, seen_at) <= 2592000000000 THEN 0 ELSE 1 END AS starts
  FROM obs WINDOW stay AS (PARTITION BY vin, dealer_id ORDER BY seen_at, obs_id)
),
periods AS (
  SELECT *, sum(starts) OVER (PARTITION BY vin, dealer_id ORDER BY seen_at, obs_id) AS period FROM marked
)
SELECT vin, dealer_id,
       last(stock_num ORDER BY seen_at, obs_id) FILTER (WHERE stock_num IS NOT NULL) AS stock_num,
       CAST(min(seen_at) AS DATE) AS first_seen, CAST(max(seen_at) AS DATE) AS last_seen,
       last(msrp ORDER BY seen_at, obs_id) FILTER (WHERE msrp IS NOT NULL AND NOT isnan(msrp)) AS msrp,
       last(ask_price ORDER BY seen_at, obs_id) FILTER (WHERE ask_price IS NOT NULL AND NOT isnan(ask_price)) AS ask_price,
       last(mileage ORDER BY seen_at, obs_id) FILTER (WHERE mileage IS NOT NULL AND NOT isnan(mileage)) AS mileage,
       date_diff('day', CAST(min(seen_at) AS DATE), CAST(max(seen_at) AS DATE)) AS days_on_market,
       count(*) AS n_obs
FROM periods GROUP BY vin, dealer_id, period
"""

PREDICTION_BACKTEST_SQL = f"""
WITH hits AS (
  SELECT CAST(date_trunc('month', o.seen_at) AS DATE) AS month, s.predicted_price - o.ask_price AS error
  FROM cars_served AS s JOIN ({DISTINCT_OBSERVATIONS_SQL}) AS o ON o.vin = s.vin
  WHERE s.predicted_price IS NOT NULL AND NOT isnan(s.predicted_price)
    AND o.ask_price IS NOT NULL AND NOT isnan(o.ask_price) AND CAST(o.seen_at AS DATE) > s.lastseen
  QUALIFY row_number() OVER (PARTITION BY s.vin, date_trunc('month', o.seen_at) ORDER BY o.seen_at DESC, o.obs_id DESC) = 1
)
SELECT month, count(*) AS vehicles, sqrt(avg(error * error)) AS rmse, avg(error) AS mean_error
FROM hits GROUP BY month
"""

# Observations received within a week, followed by none of their vehicle for 30 days.
DELISTING_EVENTS_SQL = """
WITH counted AS (
  SELECT * FROM listing_observations
  WHERE vin IS NOT NULL AND date_diff('microsecond', seen_at, received_at) <= 604800000000
  QUALIFY row_number() OVER (PARTITION BY vin, seen_at ORDER BY obs_id DESC) = 1
),
followed AS (SELECT *, lead(seen_at) OVER (PARTITION BY vin ORDER BY seen_at) AS next_seen FROM counted)
SELECT vin, seen_at AS last_seen_at, seen_at + INTERVAL 30 DAY AS delisted_at, dealer_id, ask_price
FROM followed
WHERE (next_seen IS NULL OR date_diff('microsecond', seen_at, next_seen) > 2592000000000)
  AND (SELECT max(received_at) FROM listing_observations) > seen_at + INTERVAL 37 DAY
"""
