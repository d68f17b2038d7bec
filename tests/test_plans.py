"""Plan shape and session independence of the jobs."""

import contextlib
import io

import pytest

from forecourt.plans import listings, listings_sql, observations, observations_sql
from tests.helpers import assert_same_rows


def physical_plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_cleaning_reads_only_listing_fields(spark, sf001):
    plan = physical_plan(listings.cleaned_listings(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    for unused in ("dealer_id", "brand_name", "model_name"):
        assert unused not in scan.split("ReadSchema")[-1]


def test_stock_summary_aggregates_partially_before_the_shuffle(spark, sf001):
    df = listings.cleaned_listings(spark, sf001)
    from forecourt.operators.summary import stock_summary

    plan = physical_plan(stock_summary(df))
    assert "partial_avg" in plan and "partial_count" in plan
    assert "partial_min" in plan  # the winner per VIN is also reduced before its shuffle


def test_heavy_hitters_scan_observations_once(spark, sf001):
    df = observations.heavy_hitter_dealers_job(spark, sf001)
    assert physical_plan(df).count("FileScan parquet") == 1


@pytest.mark.parametrize("name,job,sql", [
    ("clean_listings", listings.cleaned_listings, listings_sql.CLEAN_LISTINGS_SQL),
    ("listing_dates", listings.listing_dates_job, listings_sql.LISTING_DATES_SQL),
])
def test_results_do_not_depend_on_ansi_mode(spark, sf001, name, job, sql):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_same_rows(job(spark, sf001), sql, sf001)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("name,job,sql", [
    ("late_observations", observations.late_observations_job, observations_sql.LATE_OBSERVATIONS_SQL),
])
def test_crawl_days_do_not_shift_with_the_session_time_zone(spark, sf001, name, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(job(spark, sf001), sql, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
