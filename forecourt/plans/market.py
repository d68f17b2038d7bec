"""Jobs over feed and crawl together: time to sale, price drift, and doubtful vehicle ids."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import comparables, market, retention, vins
from forecourt.plans.listings import raw_listings
from forecourt.plans.observations import observations
from forecourt.sources import read_stage, write_stage
from forecourt.workspace import new_job_dir

MONTHS_STAGE = "stage3/monthly_prices"
MILEAGE_STEPS_STAGE = "stage3/mileage_steps"


def time_to_sale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand and model: median days until sale, with vehicles still listed counted as unfinished."""
    return market.time_to_sale(observations(spark, data_dir), comparables.typed_vehicles(raw_listings(spark, data_dir)))


def price_drift_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a summary of each month's crawled prices, then compare every two months from these."""
    path = posixpath.join(out_dir or new_job_dir(spark, "price_drift"), MONTHS_STAGE)
    write_stage(market.monthly_prices(observations(spark, data_dir)), path)
    return market.price_drift(read_stage(spark, path))


def value_retention_curves_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per brand, the share of list price that vehicles keep as their mileage grows."""
    path = posixpath.join(out_dir or new_job_dir(spark, "value_retention"), MILEAGE_STEPS_STAGE)
    write_stage(retention.mileage_steps(comparables.typed_vehicles(raw_listings(spark, data_dir))), path)
    return retention.retention_curves(read_stage(spark, path))


def vin_spellings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of vins in the feed that are probably one vehicle spelled differently."""
    return vins.vin_spellings(raw_listings(spark, data_dir))


def odometer_rollbacks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles whose mileage went down over time across feed and crawl."""
    return vins.odometer_rollbacks(raw_listings(spark, data_dir), observations(spark, data_dir))
