"""Crawl observations of listings: latest state, late arrivals, price changes, busy dealers.

Redelivered records repeat the whole row under the same obs_id. Where the
result keeps one row per observation anyway (a latest row, a price step), the
copies are identical and need no separate de-duplication shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.schemas import OBSERVATION_COLUMNS

SECONDS_PER_HOUR = 3600.0


def delay_seconds(seen: str = "seen_at", received: str = "received_at") -> Column:
    """Seconds from ``seen`` to ``received``, exact to the microsecond, with no time-zone shift."""
    return F.timestamp_diff("MICROSECOND", F.col(seen), F.col(received)) / F.lit(1_000_000.0)


def distinct_observations(obs: DataFrame) -> DataFrame:
    """One row per obs_id (copies are identical, so any copy serves)."""
    return obs.dropDuplicates(["obs_id"])


def latest_observation_per_vin(obs: DataFrame) -> DataFrame:
    """Per non-NULL vin, its observation with the latest seen_at (ties: larger obs_id), whole row."""
    order = Window.partitionBy("vin").orderBy(F.col("seen_at").desc(), F.col("obs_id").desc())
    return (
        obs.filter(F.col("vin").isNotNull())
        .withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") == 1)
        .select(*OBSERVATION_COLUMNS)
    )


def late_observations(obs: DataFrame, hours: float = 24.0) -> DataFrame:
    """Observations that arrived more than ``hours`` after they were seen, with the delay in hours."""
    delay = delay_seconds()
    late = obs.filter(delay > F.lit(hours * SECONDS_PER_HOUR))
    return distinct_observations(late).select(
        "obs_id", "vin", "dealer_id", "seen_at", "received_at",
        (delay_seconds() / F.lit(SECONDS_PER_HOUR)).alias("delay_hours"),
    )


def price_change_events(obs: DataFrame) -> DataFrame:
    """Every observation whose asking price differs from the vehicle's previous observed price.

    Observations of a vin are ordered by seen_at then obs_id, so late arrivals
    take their place by when they were seen. Redelivered copies stand side by
    side at the same price, so they make no event and need no removal.

    A vehicle's history is split by crawl day, so one vin with a huge history
    is spread over as many tasks as it has days: the previous price comes from
    the same day when there is one, else from a per-(vin, day) summary of each
    day's last price, ordered by day within the vin (one row per day).
    """
    priced = (
        obs.filter(F.col("vin").isNotNull() & F.col("ask_price").isNotNull())
        .select("vin", "obs_id", "seen_at", "ask_price")
        .withColumn("_day", F.to_date("seen_at"))
    )
    in_day = Window.partitionBy("vin", "_day").orderBy("seen_at", "obs_id")
    steps = priced.select(
        "*",
        F.lag("ask_price").over(in_day).alias("_prev_in_day"),
        F.row_number().over(in_day).alias("_pos"),
    )
    day_last = priced.groupBy("vin", "_day").agg(F.max(F.struct("seen_at", "obs_id", "ask_price")).alias("_last"))
    by_day = Window.partitionBy("vin").orderBy("_day")
    day_before = day_last.select("vin", "_day", F.lag("_last.ask_price").over(by_day).alias("_prev_day"))
    joined = steps.join(day_before, ["vin", "_day"], "left")
    old = F.when(F.col("_pos") == 1, F.col("_prev_day")).otherwise(F.col("_prev_in_day"))
    return (
        joined.withColumn("old_price", old)
        .filter(F.col("old_price").isNotNull() & (F.col("ask_price") != F.col("old_price")))
        .select(
            "vin",
            "obs_id",
            "seen_at",
            "old_price",
            F.col("ask_price").alias("new_price"),
            (F.col("ask_price") - F.col("old_price")).alias("change"),
        )
    )


def heavy_hitter_dealers(obs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Dealers holding at least ``min_share`` of all distinct observations, with their counts.

    Counting distinct (dealer_id, obs_id) pairs is two partial aggregates, so a
    dealer sending a large share of the crawl is reduced in every task. The same
    aggregate gives the total as a row of its own. No more than 1 / ``min_share``
    dealers can qualify, so only that many of the largest meet the total. The
    counts are exact, which meets any error bound.
    """
    counts = obs.select("dealer_id", "obs_id").distinct().rollup("dealer_id").agg(
        F.count(F.lit(1)).alias("observations_est"), F.grouping("dealer_id").alias("_all")
    )
    largest = counts.orderBy(F.col("_all").desc(), F.col("observations_est").desc()).limit(math.ceil(1 / min_share) + 1)
    total = F.max(F.when(F.col("_all") == 1, F.col("observations_est"))).over(Window.partitionBy(F.lit(1)))
    return (
        largest.withColumn("_total", total)
        .filter((F.col("_all") == 0) & (F.col("observations_est") >= F.lit(min_share) * F.col("_total")))
        .select("dealer_id", "observations_est")
    )


def price_drop_summary(obs: DataFrame) -> DataFrame:
    """Per vehicle with an observed price: how its asking price moved over the crawl.

    n_cuts and n_raises count the price changes of :func:`price_change_events`;
    first_price and latest_price are the prices of its first and last priced
    observations (by seen_at, then obs_id); total_change is latest minus first.
    Both parts are per-vin aggregates with partial aggregation.
    """
    priced = obs.filter(F.col("vin").isNotNull() & F.col("ask_price").isNotNull())
    ends = priced.groupBy("vin").agg(
        F.min(F.struct("seen_at", "obs_id", "ask_price")).alias("_first"),
        F.max(F.struct("seen_at", "obs_id", "ask_price")).alias("_last"),
    )
    moves = price_change_events(obs).groupBy("vin").agg(
        F.count(F.when(F.col("change") < 0, True)).alias("n_cuts"),
        F.count(F.when(F.col("change") > 0, True)).alias("n_raises"),
    )
    return ends.join(moves, "vin", "left").select(
        "vin",
        F.coalesce(F.col("n_cuts"), F.lit(0)).alias("n_cuts"),
        F.coalesce(F.col("n_raises"), F.lit(0)).alias("n_raises"),
        F.col("_first.ask_price").alias("first_price"),
        F.col("_last.ask_price").alias("latest_price"),
        (F.col("_last.ask_price") - F.col("_first.ask_price")).alias("total_change"),
    )


def dealer_crawl_activity(obs: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per dealer, how its listings are crawled: a health view of each dealer's feed.

    Over distinct observations: observations, vehicles (distinct non-NULL
    vins), late_share (the share received more than ``late_hours`` after it was
    seen), first_day and last_day of seen_at, and avg_ask_price over non-NULL
    prices. Copies collapse in a partial aggregate on obs_id, and distinct
    vehicles are counted through (dealer, vin) pairs, so a dealer sending a
    large share of the crawl is reduced in every task.
    """
    distinct = obs.select("obs_id", "dealer_id", "vin", "seen_at", "received_at", "ask_price").dropDuplicates(["obs_id"])
    late = F.when(delay_seconds() > F.lit(late_hours * SECONDS_PER_HOUR), 1.0).otherwise(0.0)
    return distinct.groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.countDistinct("vin").alias("vehicles"),
        F.avg(late).alias("late_share"),
        F.to_date(F.min("seen_at")).alias("first_day"),
        F.to_date(F.max("seen_at")).alias("last_day"),
        F.avg("ask_price").alias("avg_ask_price"),
    )


def _number(column: str) -> Column:
    """The column with NaN as NULL."""
    return F.when(~F.isnan(column), F.col(column))


def _values_at_ranks(rows: DataFrame, key: str, value: str, ranks: dict[str, float]) -> DataFrame:
    """Per ``key``: ``n`` rows, and the values at the given shares of n in ascending order, ranks rounded up.

    Rows shrink to one per distinct value before they are ordered, so a key with a large
    share of all rows costs a task no more than its distinct values. Shares are in tenths.
    """
    counted = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("_rows"))
    upto = F.sum("_rows").over(Window.partitionBy(key).orderBy(value))
    placed = counted.select(key, value, "_rows", upto.alias("_upto"), F.sum("_rows").over(Window.partitionBy(key)).alias("_n"))
    at = [F.min(F.when(10 * F.col("_upto") >= round(10 * share) * F.col("_n"), F.col(value))).alias(name) for name, share in ranks.items()]
    return placed.groupBy(key).agg(F.sum("_rows").alias("n"), *at)


def dealer_time_on_lot(obs: DataFrame) -> DataFrame:
    """Per dealer: vehicles currently listed there, with median and 90th-percentile days on the lot.

    A vehicle is listed at the dealer of its latest observation (ties: larger obs_id), since
    the day that dealer was first seen with it. Copies change neither end of a stay.
    """
    latest = F.max(F.struct("seen_at", "obs_id")).alias("latest")
    stays = obs.filter(F.col("vin").isNotNull()).groupBy("vin", "dealer_id").agg(F.min("seen_at").alias("since"), latest)
    current = stays.groupBy("vin").agg(F.max(F.struct("latest", "dealer_id", "since")).alias("stay"))
    days = F.datediff(F.to_date("stay.latest.seen_at"), F.to_date("stay.since"))
    cars = current.select(F.col("stay.dealer_id").alias("dealer_id"), days.alias("days"))
    return _values_at_ranks(cars, "dealer_id", "days", {"median_days": 0.5, "p90_days": 0.9}).withColumnRenamed("n", "vehicles")


def time_to_first_cut(obs: DataFrame) -> DataFrame:
    """Per vehicle: days from its first observation to its first price cut, beside its stock number's median.

    stock_num and first_seen come from the first observation. first_cut and days_to_cut are
    NULL for a vehicle never cut. stock_cuts counts the vehicles of the stock number (NULL
    as a group) that were cut, and stock_median_days is the median of their days.
    """
    known = obs.filter(F.col("vin").isNotNull())
    first = known.groupBy("vin").agg(F.min(F.struct("seen_at", "obs_id", "stock_num")).alias("first"))
    changes = price_change_events(known.withColumn("ask_price", _number("ask_price")))
    cuts = changes.filter("new_price < old_price").groupBy("vin").agg(F.to_date(F.min("seen_at")).alias("first_cut"))
    cars = first.join(cuts, "vin", "left").select(
        "vin", F.col("first.stock_num").alias("stock_num"), F.to_date("first.seen_at").alias("first_seen"), "first_cut"
    ).withColumn("days_to_cut", F.datediff("first_cut", "first_seen"))
    medians = _values_at_ranks(cars.filter("days_to_cut is not null"), "stock_num", "days_to_cut", {"median": 0.5})
    stocks = medians.select(F.col("stock_num").alias("_stock"), "n", "median")
    return cars.join(stocks, F.col("stock_num").eqNullSafe(F.col("_stock")), "left").select(
        *cars.columns, F.coalesce("n", F.lit(0)).alias("stock_cuts"), F.col("median").alias("stock_median_days")
    )


def listings_from_crawl(obs: DataFrame, gap_days: int = 30) -> DataFrame:
    """The periods of :func:`crawl_periods`, shaped like cleaned listings."""
    return crawl_periods(obs, gap_days).drop("last_seen_at")


def crawl_periods(obs: DataFrame, gap_days: int = 30) -> DataFrame:
    """One row per period a vehicle stood at a dealer.

    A period ends where the dealer was not seen with the vehicle for more than ``gap_days``.
    Each of stock_num, msrp, ask_price and mileage is the latest value known in the period.
    last_seen_at is the time of its last observation.
    """
    stay = Window.partitionBy("vin", "dealer_id").orderBy("seen_at", "obs_id")
    since = F.timestamp_diff("MICROSECOND", F.lag("seen_at").over(stay), F.col("seen_at"))
    starts = F.when(since <= gap_days * 86_400_000_000, 0).otherwise(1)
    periods = (
        distinct_observations(obs.filter(F.col("vin").isNotNull()))
        .withColumn("_starts", starts).withColumn("_period", F.sum("_starts").over(stay))
    )

    def latest(name: str, value: Column) -> Column:
        return F.max(F.when(value.isNotNull(), F.struct("seen_at", "obs_id", value.alias("value"))))["value"].alias(name)

    found = periods.groupBy("vin", "dealer_id", "_period").agg(
        latest("stock_num", F.col("stock_num")),
        F.to_date(F.min("seen_at")).alias("first_seen"),
        F.to_date(F.max("seen_at")).alias("last_seen"),
        F.max("seen_at").alias("last_seen_at"),
        *[latest(name, _number(name)) for name in ("msrp", "ask_price", "mileage")],
        F.count(F.lit(1)).alias("n_obs"),
    )
    return found.select(
        "vin", "dealer_id", "stock_num", "first_seen", "last_seen", "msrp", "ask_price", "mileage",
        F.datediff("last_seen", "first_seen").alias("days_on_market"), "n_obs", "last_seen_at",
    )


def prediction_backtest(served: DataFrame, obs: DataFrame) -> DataFrame:
    """Per calendar month: how far stored predictions lie from asking prices crawled after the listing ended.

    Each served vehicle counts once a month, with its latest priced observation if that is
    after its lastseen day. Observations therefore shrink to one per vehicle and month before
    they meet the serving table. mean_error is positive where predictions are too high.
    """
    month = F.to_date(F.date_trunc("month", "seen_at")).alias("month")
    latest = F.max(F.struct("seen_at", "obs_id", "ask_price")).alias("latest")
    priced = obs.filter(F.col("vin").isNotNull() & _number("ask_price").isNotNull()).groupBy("vin", month).agg(latest)
    predicted = served.filter(_number("predicted_price").isNotNull()).select("vin", "lastseen", "predicted_price")
    error = F.col("predicted_price") - F.col("latest.ask_price")
    return (
        priced.join(predicted, "vin").filter(F.to_date("latest.seen_at") > F.col("lastseen"))
        .groupBy("month").agg(
            F.count(F.lit(1)).alias("vehicles"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("mean_error")
        )
    )
