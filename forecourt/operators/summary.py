"""Per-stock-number summaries, key checks and top-k reports.

All aggregations are hash aggregates with partial aggregation, so a stock
number holding a large share of the rows (a bulk lot) is pre-aggregated in
every task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stock_summary(cleaned: DataFrame) -> DataFrame:
    """Mean asking price, mean mileage and VIN count per stock number.

    NULL stock numbers form their own group. A row with a NULL vin counts in
    the averages but not in num_listings, which can therefore be 0.
    """
    return cleaned.groupBy("stock_num").agg(
        F.avg("ask_price").alias("avg_price"),
        F.avg("mileage").alias("avg_mileage"),
        F.count("vin").alias("num_listings"),
    )


def served_stock_summary(served: DataFrame) -> DataFrame:
    """The stock summary over the serving table: every row counts as a listing."""
    return served.groupBy(F.col("stocknum").alias("stock_num")).agg(
        F.avg("price").alias("avg_price"),
        F.avg(F.col("mileage").cast("double")).alias("avg_mileage"),
        F.count(F.lit(1)).alias("num_listings"),
    )


def top_stock_numbers(summary: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` stock numbers with most listings (ties by stock number), NULL excluded.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    own best ``n``); only those ``n`` rows are ranked in one place.
    """
    top = (
        summary.filter(F.col("stock_num").isNotNull())
        .orderBy(F.col("num_listings").desc(), F.col("stock_num").asc())
        .limit(n)
    )
    order = Window.orderBy(F.col("num_listings").desc(), F.col("stock_num").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "stock_num",
        "num_listings",
        "avg_price",
    )


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per stock number in either stock summary: average price and listings before, after, and the change.

    A group that one summary lacks has a NULL average and 0 listings there. Both summaries
    meet in one aggregate, where NULL is a stock number like any other.
    """
    sides = [
        part.select("stock_num", F.col("avg_price").alias(f"avg_price_{side}"), F.col("num_listings").alias(f"num_listings_{side}"))
        for side, part in (("before", before), ("after", after))
    ]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("stock_num").agg(
        *[F.max(f"avg_price_{side}").alias(f"avg_price_{side}") for side in ("before", "after")],
        *[F.coalesce(F.max(f"num_listings_{side}"), F.lit(0)).alias(f"num_listings_{side}") for side in ("before", "after")],
    )
    return both.select(
        "stock_num", "avg_price_before", "avg_price_after",
        (F.col("avg_price_after") - F.col("avg_price_before")).alias("avg_price_change"),
        "num_listings_before", "num_listings_after",
        (F.col("num_listings_after") - F.col("num_listings_before")).alias("num_listings_change"),
    )


def key_violations(df: DataFrame, key: str = "vin") -> DataFrame:
    """Key values that break a primary key: NULL (all NULLs as one group) or repeated.

    Columns: the key and ``rows``, the number of input rows carrying it. An
    empty result means the rows can be published.
    """
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col(key).isNull() | (F.col("rows") > 1))
    )


def rmse(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """One row: root mean squared error of ``prediction`` against ``label`` over rows having both, and n."""
    both = df.filter(F.col(prediction).isNotNull() & F.col(label).isNotNull())
    return both.agg(
        F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2))).alias("rmse"),
        F.count(F.lit(1)).alias("n"),
    )


def served_bias_by_stock(served: DataFrame) -> DataFrame:
    """Per stock number (NULL as a group): how far stored predictions sit from asking prices.

    Over served rows with both price and predicted_price: n, mean_gap (price
    minus prediction; positive means listings ask more than predicted),
    mean_abs_gap, and share_above, the share of rows priced above the prediction.
    """
    rows = served.filter(F.col("price").isNotNull() & F.col("predicted_price").isNotNull())
    gap = F.col("price") - F.col("predicted_price")
    return rows.groupBy(F.col("stocknum").alias("stock_num")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(gap).alias("mean_gap"),
        F.avg(F.abs(gap)).alias("mean_abs_gap"),
        F.avg(F.when(gap > 0, 1.0).otherwise(0.0)).alias("share_above"),
    )
