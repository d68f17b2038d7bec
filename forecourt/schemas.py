"""Column names and Spark schemas shared by every stage.

Listing columns use snake_case throughout; the serving table keeps the short
names of the published database table (``stocknum``, ``firstseen``, ``price``...).
"""

from pyspark.sql import types as T

# The seven fields of a listing feed line, bound by position.
LISTING_FIELDS = ["vin", "stock_num", "first_seen", "last_seen", "msrp", "ask_price", "mileage"]
TEXT_FIELDS = ["vin", "stock_num", "first_seen", "last_seen"]
NUMBER_FIELDS = ["msrp", "ask_price", "mileage"]

# The feed's trailing fields, present in the listing table but not in the schema.
FEED_EXTRA_FIELDS = ["dealer_id", "brand_name", "model_name"]

# A feed line as text, before any typing; used to split CSV lines by position.
FEED_TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in LISTING_FIELDS])

RAW_LISTING_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in TEXT_FIELDS]
    + [T.StructField(name, T.DoubleType()) for name in NUMBER_FIELDS]
)

CLEAN_LISTING_SCHEMA = T.StructType([
    T.StructField("vin", T.StringType()),
    T.StructField("stock_num", T.StringType()),
    T.StructField("first_seen", T.DateType()),
    T.StructField("last_seen", T.DateType()),
    T.StructField("msrp", T.DoubleType()),
    T.StructField("ask_price", T.DoubleType()),
    T.StructField("mileage", T.DoubleType()),
    T.StructField("days_on_market", T.IntegerType()),
])
CLEAN_COLUMNS = [f.name for f in CLEAN_LISTING_SCHEMA.fields]

SCORED_COLUMNS = CLEAN_COLUMNS + ["predicted_price"]

# Model inputs, in the order the feature vector is assembled, and the label.
FEATURE_COLUMNS = ["mileage", "msrp", "days_on_market"]
LABEL_COLUMN = "ask_price"

# Listing column -> serving table column.
SERVING_NAMES = {
    "vin": "vin",
    "stock_num": "stocknum",
    "first_seen": "firstseen",
    "last_seen": "lastseen",
    "msrp": "msrp",
    "ask_price": "price",
    "mileage": "mileage",
    "days_on_market": "days_on_market",
    "predicted_price": "predicted_price",
}

SERVING_SCHEMA = T.StructType([
    T.StructField("vin", T.StringType()),
    T.StructField("stocknum", T.StringType()),
    T.StructField("firstseen", T.DateType()),
    T.StructField("lastseen", T.DateType()),
    T.StructField("msrp", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("mileage", T.LongType()),
    T.StructField("days_on_market", T.IntegerType()),
    T.StructField("predicted_price", T.DoubleType()),
])
SERVING_COLUMNS = [f.name for f in SERVING_SCHEMA.fields]

# Column types for a serving table that Spark creates over JDBC.
SERVING_JDBC_COLUMN_TYPES = (
    "firstseen DATE, lastseen DATE, msrp DOUBLE PRECISION, price DOUBLE PRECISION, "
    "mileage BIGINT, days_on_market INTEGER, predicted_price DOUBLE PRECISION"
)

REQUEST_FIELDS = ["mileage", "msrp", "days_on_market", "ask_price"]

QUOTE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("is_valid", T.BooleanType()),
    T.StructField("matched", T.BooleanType()),
    T.StructField("matched_vin", T.StringType()),
    T.StructField("predicted_price", T.DoubleType()),
    T.StructField("price_gap", T.DoubleType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("gap_text", T.StringType()),
])
QUOTE_COLUMNS = [f.name for f in QUOTE_SCHEMA.fields]

STOCK_SUMMARY_SCHEMA = T.StructType([
    T.StructField("stock_num", T.StringType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("avg_mileage", T.DoubleType()),
    T.StructField("num_listings", T.LongType()),
])

OBSERVATION_COLUMNS = [
    "obs_id", "vin", "dealer_id", "stock_num", "seen_at", "received_at", "ask_price", "mileage", "msrp",
]
