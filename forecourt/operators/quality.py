"""Feed quality reports over raw listing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.cleaning import missing_number_fields

RAW_COLUMNS = [
    "vin", "stock_num", "first_seen", "last_seen", "msrp", "ask_price", "mileage",
    "dealer_id", "brand_name", "model_name",
]


def listing_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning drops for a missing number, as stored, with the failed fields."""
    return missing_number_fields(raw.select(*RAW_COLUMNS))


def duplicate_vins(raw: DataFrame) -> DataFrame:
    """VINs (exact text, NULL and empty left out) carried by two or more raw rows.

    n_rows counts rows, n_versions distinct whole rows (NULLs equal) and
    n_stock_nums distinct non-empty stock numbers. Whole-row versions are
    counted first with a partial aggregate, so exact copies collapse before
    the shuffle on vin.
    """
    keyed = raw.select(*RAW_COLUMNS).filter(F.col("vin").isNotNull() & (F.col("vin") != F.lit("")))
    versions = keyed.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    stock = F.when(F.col("stock_num") != F.lit(""), F.col("stock_num"))
    return (
        versions.groupBy("vin")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.countDistinct(stock).alias("n_stock_nums"),
        )
        .filter(F.col("n_rows") >= 2)
    )
