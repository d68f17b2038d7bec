"""Reference SQL (DuckDB dialect) for the listing jobs, over a view ``car_listings``.

Each statement states the job's result independently of Spark, for tests that
compare the two engines row for row.
"""

# Number text: a plain decimal or 'NaN' after trimming white space, else NULL.
NUMBER_OF = (
    "CASE WHEN regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) "
    "WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
    "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)

# Raw rows typed by the feed rules; empty text is NULL.
TYPED_LISTINGS_SQL = f"""
SELECT NULLIF(vin, '') AS vin,
       NULLIF(stock_num, '') AS stock_num,
       NULLIF(first_seen, '') AS first_seen,
       NULLIF(last_seen, '') AS last_seen,
       {NUMBER_OF.format(c="msrp")} AS msrp,
       {NUMBER_OF.format(c="ask_price")} AS ask_price,
       {NUMBER_OF.format(c="mileage")} AS mileage
FROM car_listings
"""

DROP_INCOMPLETE_SQL = f"""
SELECT * FROM ({TYPED_LISTINGS_SQL}) AS typed
WHERE msrp IS NOT NULL AND NOT isnan(msrp)
  AND ask_price IS NOT NULL AND NOT isnan(ask_price)
  AND mileage IS NOT NULL AND NOT isnan(mileage)
"""

# Year-month-day text, optionally followed by a space or 'T' and a clock time.
DATE_OF = (
    "CASE WHEN regexp_full_match({c}, '([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})"
    "([ T][0-9]{{1,2}}:[0-9]{{1,2}}(:[0-9]{{1,2}}([.,][0-9]+)?)?)?') "
    "THEN CAST(try_strptime(regexp_extract({c}, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1), '%Y-%m-%d') AS DATE) END"
)

LISTING_DATES_SQL = f"""
SELECT NULLIF(vin, '') AS vin,
       NULLIF(first_seen, '') AS first_seen_text,
       NULLIF(last_seen, '') AS last_seen_text,
       {DATE_OF.format(c="first_seen")} AS first_seen,
       {DATE_OF.format(c="last_seen")} AS last_seen,
       CAST(date_diff('day', {DATE_OF.format(c="first_seen")}, {DATE_OF.format(c="last_seen")}) AS INTEGER) AS days_on_market
FROM car_listings
"""

CLEAN_LISTINGS_SQL = f"""
SELECT vin, stock_num, first_seen, last_seen, msrp, ask_price, mileage,
       CAST(date_diff('day', first_seen, last_seen) AS INTEGER) AS days_on_market
FROM (
  SELECT vin, stock_num,
         {DATE_OF.format(c="first_seen")} AS first_seen,
         {DATE_OF.format(c="last_seen")} AS last_seen,
         msrp, ask_price, mileage
  FROM ({DROP_INCOMPLETE_SQL}) AS complete
) AS dated
QUALIFY row_number() OVER (
  PARTITION BY vin
  ORDER BY last_seen DESC NULLS LAST, first_seen ASC NULLS LAST, ask_price, msrp, mileage,
           stock_num ASC NULLS LAST) = 1
"""

STOCK_SUMMARY_SQL = f"""
SELECT stock_num, avg(ask_price) AS avg_price, avg(mileage) AS avg_mileage, count(vin) AS num_listings
FROM ({CLEAN_LISTINGS_SQL}) AS cleaned
GROUP BY stock_num
"""

TOP_STOCK_NUMBERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY num_listings DESC, stock_num) AS INTEGER) AS rank,
       stock_num, num_listings, avg_price
FROM ({STOCK_SUMMARY_SQL}) AS s
WHERE stock_num IS NOT NULL
ORDER BY num_listings DESC, stock_num
LIMIT 20
"""

LISTING_REJECTS_SQL = f"""
SELECT vin, stock_num, first_seen, last_seen, msrp, ask_price, mileage, dealer_id, brand_name, model_name,
       concat_ws(',',
         CASE WHEN t_msrp IS NULL OR isnan(t_msrp) THEN 'msrp' END,
         CASE WHEN t_ask IS NULL OR isnan(t_ask) THEN 'ask_price' END,
         CASE WHEN t_miles IS NULL OR isnan(t_miles) THEN 'mileage' END) AS missing
FROM (
  SELECT *, {NUMBER_OF.format(c="msrp")} AS t_msrp, {NUMBER_OF.format(c="ask_price")} AS t_ask,
         {NUMBER_OF.format(c="mileage")} AS t_miles
  FROM car_listings
) AS t
WHERE t_msrp IS NULL OR isnan(t_msrp) OR t_ask IS NULL OR isnan(t_ask) OR t_miles IS NULL OR isnan(t_miles)
"""

DUPLICATE_VINS_SQL = """
SELECT vin, count(*) AS n_rows,
       count(DISTINCT (vin, stock_num, first_seen, last_seen, msrp, ask_price, mileage,
                       dealer_id, brand_name, model_name)) AS n_versions,
       count(DISTINCT CASE WHEN stock_num <> '' THEN stock_num END) AS n_stock_nums
FROM car_listings
WHERE vin IS NOT NULL AND vin <> ''
GROUP BY vin
HAVING count(*) >= 2
"""

FEATURE_TABLE_SQL = f"""
SELECT vin, [mileage, msrp, CAST(days_on_market AS DOUBLE)] AS features, ask_price AS label
FROM ({CLEAN_LISTINGS_SQL}) AS cleaned
WHERE days_on_market IS NOT NULL
"""

# Publishing keeps every cleaned VIN, so the key check can be stated over the cleaned rows.
KEY_VIOLATIONS_SQL = f"""
SELECT vin, count(*) AS rows
FROM ({CLEAN_LISTINGS_SQL}) AS cleaned
GROUP BY vin
HAVING vin IS NULL OR count(*) > 1
"""

# Cleaned listings with brand, model and whole mileage; ties go to the lowest brand, then model.
TYPED_VEHICLES = f"""
SELECT vin, brand_name, model_name, ask_price, round_even(mileage, 0) AS miles
FROM (
  SELECT NULLIF(vin, '') AS vin, NULLIF(stock_num, '') AS stock_num,
         {DATE_OF.format(c="first_seen")} AS first_seen, {DATE_OF.format(c="last_seen")} AS last_seen,
         {NUMBER_OF.format(c="msrp")} AS msrp, {NUMBER_OF.format(c="ask_price")} AS ask_price,
         {NUMBER_OF.format(c="mileage")} AS mileage,
         NULLIF(brand_name, '') AS brand_name, NULLIF(model_name, '') AS model_name
  FROM car_listings
) AS typed
WHERE NOT isnan(msrp) AND NOT isnan(ask_price) AND NOT isnan(mileage)
QUALIFY row_number() OVER (
  PARTITION BY vin
  ORDER BY last_seen DESC NULLS LAST, first_seen ASC NULLS LAST, ask_price, msrp, mileage,
           stock_num ASC NULLS LAST, brand_name ASC NULLS LAST, model_name ASC NULLS LAST) = 1
"""

PRICE_VS_COMPARABLES_SQL = f"""
WITH vehicles AS (
  SELECT *, row_number() OVER () AS id FROM ({TYPED_VEHICLES}) AS winners
  WHERE brand_name IS NOT NULL AND model_name IS NOT NULL AND isfinite(miles) AND isfinite(ask_price)
)
SELECT own.vin, own.brand_name, own.model_name, own.ask_price, count(other.id) AS n_comparables,
       avg(other.ask_price) AS avg_price, own.ask_price - avg(other.ask_price) AS price_gap
FROM vehicles AS own
LEFT JOIN vehicles AS other
  ON own.brand_name = other.brand_name AND own.model_name = other.model_name
 AND abs(own.miles - other.miles) <= 10000 AND own.id <> other.id
GROUP BY own.id, own.vin, own.brand_name, own.model_name, own.ask_price
"""
