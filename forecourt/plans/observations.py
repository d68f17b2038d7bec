"""Batch jobs over the crawl observation table ``listing_observations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import observations as ops
from forecourt.sources import read_table

OBSERVATIONS_TABLE = "listing_observations"


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl observation table, in arrival order."""
    return read_table(spark, data_dir, OBSERVATIONS_TABLE)


def latest_observation_per_vin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's latest crawl observation, whole."""
    return ops.latest_observation_per_vin(observations(spark, data_dir))


def late_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations received more than a day after they were seen, with the delay in hours."""
    return ops.late_observations(observations(spark, data_dir))


def price_change_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawl at which a vehicle's observed asking price changed, with old and new price."""
    return ops.price_change_events(observations(spark, data_dir))


def heavy_hitter_dealers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealers holding at least one percent of distinct observations, with their counts."""
    return ops.heavy_hitter_dealers(observations(spark, data_dir))


def price_drop_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: price cuts and raises seen by the crawl, first and latest price."""
    return ops.price_drop_summary(observations(spark, data_dir))


def dealer_crawl_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dealer: observations, vehicles, share of late arrivals, crawl span and mean asking price."""
    return ops.dealer_crawl_activity(observations(spark, data_dir))


def dealer_time_on_lot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dealer: vehicles currently listed and how long they have stood there."""
    return ops.dealer_time_on_lot(observations(spark, data_dir))


def time_to_first_cut_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: days until its asking price was first cut, beside its stock number's median."""
    return ops.time_to_first_cut(observations(spark, data_dir))


def listings_from_crawl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings rebuilt from the crawl: one row per period a vehicle stood at a dealer."""
    return ops.listings_from_crawl(observations(spark, data_dir))


def prediction_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: error of the served predictions against asking prices crawled afterwards."""
    return ops.prediction_backtest(read_table(spark, data_dir, "cars_served"), observations(spark, data_dir))
