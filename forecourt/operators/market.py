"""How the market moves: time to sale per model, and asking prices from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.comparables import VEHICLE_TYPE
from forecourt.operators.observations import crawl_periods, distinct_observations

#: A vehicle has left a dealer that was crawled for more than this many days without it.
GONE_DAYS = 30
#: Size of the price sketches (rank errors stay well below 1%), and points at which two are compared.
SKETCH_SIZE, POINTS = 2000, 400


def time_to_sale(obs: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per brand and model: how long vehicles stay listed, by the Kaplan-Meier estimate.

    Vehicles still listed count as unfinished: they were not sold within the days seen so far,
    and say nothing about later ones. ``vehicles`` has vin, brand_name and model_name. periods
    and ended count the stays and those that are over, median_days is the first day by which
    half are sold, and left_30 the share still listed after 30 days. Stays shrink to one row
    per model and number of days first.
    """
    last_crawl = obs.groupBy("dealer_id").agg(F.max("seen_at").alias("last_crawl"))
    gone = F.timestamp_diff("MICROSECOND", F.col("last_seen_at"), F.col("last_crawl")) > GONE_DAYS * 86_400_000_000
    stays = crawl_periods(obs).join(last_crawl, "dealer_id").join(vehicles.select("vin", *VEHICLE_TYPE), "vin")
    per_day = stays.groupBy(*VEHICLE_TYPE, F.col("days_on_market").alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(gone, True)).alias("ended")
    )
    later = Window.partitionBy(*VEHICLE_TYPE).orderBy(F.desc("days"))
    sooner = Window.partitionBy(*VEHICLE_TYPE).orderBy("days")
    curve = per_day.withColumn("left", 1 - F.col("ended") / F.sum("n").over(later)).withColumn("left", F.product("left").over(sooner))
    return curve.groupBy(*VEHICLE_TYPE).agg(
        F.sum("n").alias("periods"), F.sum("ended").alias("ended"),
        F.min(F.when(F.col("left") <= 0.5 + 1e-9, F.col("days"))).alias("median_days"),
        F.coalesce(F.min(F.when(F.col("days") <= 30, F.col("left"))), F.lit(1.0)).alias("left_30"),
    )


def monthly_prices(obs: DataFrame) -> DataFrame:
    """Per month of seen_at: number of distinct observations with a price, and a sketch of the prices.

    Summaries of later deliveries can be added with :func:`merge_months`.
    """
    priced = distinct_observations(obs.filter(F.col("ask_price").isNotNull() & ~F.isnan("ask_price")))
    month = F.to_date(F.date_trunc("month", "seen_at")).alias("month")
    return priced.groupBy(month).agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("ask_price", F.lit(SKETCH_SIZE)).alias("prices"))


def merge_months(summaries: DataFrame) -> DataFrame:
    """One summary per month from several that hold different observations."""
    return summaries.groupBy("month").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("prices").alias("prices"))


def price_drift(months: DataFrame) -> DataFrame:
    """Every two months' price distributions compared, from their summaries alone.

    drift is the largest difference between the shares of observations at or below any price
    (Kolmogorov-Smirnov), taken from evenly spaced quantiles of both months. The table has one
    row per month, so each month simply takes up all earlier ones.
    """
    shares = F.array(*[F.lit(i / POINTS) for i in range(POINTS + 1)])
    known = months.withColumn("points", F.kll_sketch_get_quantile_double("prices", shares))
    month = F.struct("month", "n", "points")
    earlier = F.collect_list(month).over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1))
    pairs = known.select(month.alias("b"), earlier.alias("earlier")).select("b", F.explode("earlier").alias("a"))

    def upto(side: str, price: Column) -> Column:
        return F.greatest(F.size(F.filter(F.col(f"{side}.points"), lambda point: point <= price)) - 1, F.lit(0)) / POINTS

    apart = F.array_max(F.transform(F.array_distinct(F.concat("a.points", "b.points")), lambda x: F.abs(upto("a", x) - upto("b", x))))
    median = F.lit(POINTS // 2)
    return pairs.select(
        F.col("a.month").alias("month_a"), F.col("b.month").alias("month_b"), F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"),
        apart.alias("drift"), F.get("a.points", median).alias("median_a"), F.get("b.points", median).alias("median_b"),
    )
