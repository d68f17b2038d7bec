"""Approximate statistics: quantiles and distinct counts from mergeable sketches.

Each sketch is built per task and merged after the shuffle (Spark's
percentile and HyperLogLog aggregates), so a group holding a large share of
the rows costs one sketch, never one task holding the group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch accuracy for percentile_approx: the rank error is at most n / ACCURACY (0.1% of n).
QUANTILE_ACCURACY = 1_000
# Registers of a distinct-count sketch, as a power of two; small groups take far less.
DISTINCT_LOG_REGISTERS = 14


def approx_price_quantiles(cleaned: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per stock number: exact row count n and approximate p50 and p90 asking price."""
    return (
        cleaned.groupBy("stock_num")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("ask_price", [0.5, 0.9], accuracy).alias("p"),
        )
        .select("stock_num", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))
    )


def approx_quantiles(df: DataFrame, col: str, qs, out_col: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per quantile q of non-NULL ``col``: q and the approximate value."""
    qs = [float(q) for q in qs]
    values = df.filter(F.col(col).isNotNull()).agg(
        F.percentile_approx(col, qs, accuracy).alias("v")
    )
    return values.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("v")))
    ).select(F.col("col.q").alias("q"), F.col("col.v").alias(out_col))


def approx_days_on_market_quantiles(cleaned: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days on market."""
    return approx_quantiles(cleaned, "days_on_market", [0.5, 0.9, 0.99], "days").select(
        "q", F.col("days").cast("int").alias("days")
    )


def approx_distinct_vins_by_dealer(raw: DataFrame, log_registers: int = DISTINCT_LOG_REGISTERS) -> DataFrame:
    """Per dealer (NULL as a group): exact row count and estimated distinct non-empty VINs."""
    vin = F.when(F.col("vin") != F.lit(""), F.col("vin"))
    return raw.groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(vin, log_registers)).alias("vins_est"),
    )
