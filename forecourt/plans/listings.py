"""Listing jobs over the raw feed table ``car_listings``: cleaning and its reports."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import cleaning, comparables, quality, sketches, summary
from forecourt.sources import read_stage, read_table, write_stage
from forecourt.workspace import new_job_dir

LISTINGS_TABLE = "car_listings"
CLEANED_STAGE = "stage1/cleaned_listings"
SUMMARY_STAGE = "stage3/stock_summary"
VEHICLES_STAGE = "stage1/typed_vehicles"
REJECTS_STAGE = "quarantine/listing_rejects"


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw listing feed table, every field as delivered."""
    return read_table(spark, data_dir, LISTINGS_TABLE)


def cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned listings as a lazy plan over the raw table (nothing written)."""
    return cleaning.clean_listings(raw_listings(spark, data_dir))


def type_raw_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows bound to the seven-field feed schema, numbers parsed."""
    return cleaning.type_raw_listings(raw_listings(spark, data_dir))


def drop_incomplete_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw rows whose msrp, ask_price and mileage are all present numbers."""
    return cleaning.type_raw_listings(cleaning.complete_number_text(raw_listings(spark, data_dir)))


def listing_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's date texts, parsed dates and days on market."""
    return cleaning.listing_dates(raw_listings(spark, data_dir))


def clean_listings_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw feed into one row per VIN, write the cleaned stage, return it as written."""
    out = out_dir or new_job_dir(spark, "clean_listings")
    path = posixpath.join(out, CLEANED_STAGE)
    write_stage(cleaned_listings(spark, data_dir), path)
    return read_stage(spark, path)


def stock_summary_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summarise cleaned listings per stock number and write the summary stage."""
    out = out_dir or new_job_dir(spark, "stock_summary")
    path = posixpath.join(out, SUMMARY_STAGE)
    write_stage(summary.stock_summary(cleaned_listings(spark, data_dir)), path)
    return read_stage(spark, path)


def top_stock_numbers_job(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` stock numbers with the most listings."""
    return summary.top_stock_numbers(summary.stock_summary(cleaned_listings(spark, data_dir)), n)


def listing_rejects_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write raw rows dropped for a missing number to a quarantine stage and return them."""
    out = out_dir or new_job_dir(spark, "listing_rejects")
    path = posixpath.join(out, REJECTS_STAGE)
    write_stage(quality.listing_rejects(raw_listings(spark, data_dir)), path)
    return read_stage(spark, path)


def duplicate_vins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """VINs carried by more than one raw row, with row, version and stock-number counts."""
    return quality.duplicate_vins(raw_listings(spark, data_dir))


def approx_price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock number: exact listing count and approximate median and 90th-percentile asking price."""
    return sketches.approx_price_quantiles(cleaned_listings(spark, data_dir))


def approx_days_on_market_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days on market."""
    return sketches.approx_days_on_market_quantiles(cleaned_listings(spark, data_dir))


def approx_distinct_vins_by_dealer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dealer: exact raw row count and estimated distinct VINs."""
    return sketches.approx_distinct_vins_by_dealer(raw_listings(spark, data_dir))


def price_vs_comparables_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every cleaned listing's asking price against the mean of its model at similar mileage.

    The comparison reads the vehicles twice, so they are cleaned once and written first.
    """
    path = posixpath.join(out_dir or new_job_dir(spark, "price_vs_comparables"), VEHICLES_STAGE)
    write_stage(comparables.typed_vehicles(raw_listings(spark, data_dir)), path)
    return comparables.price_vs_comparables(read_stage(spark, path))


def stage_roundtrip_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned listings to a stage folder (replacing it) and read them back."""
    out = out_dir or new_job_dir(spark, "stage_roundtrip")
    path = posixpath.join(out, CLEANED_STAGE)
    write_stage(cleaned_listings(spark, data_dir), path)
    return read_stage(spark, path)
