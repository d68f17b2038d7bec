"""Archive jobs: received ZIP archives of feed CSV files to listing rows and cleaned tables."""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import cleaning, summary
from forecourt.plans.listing_store import ListingStore
from forecourt.plans.listings import CLEANED_STAGE, raw_listings
from forecourt.sources import archive_lines, archive_manifest, read_stage, read_table, split_feed_lines, write_stage
from forecourt.sources.archives import archive_data_lines
from forecourt.workspace import new_job_dir

log = logging.getLogger(__name__)

ARCHIVES_TABLE = "listing_archives"
LINE_COLUMNS = ["archive_name", "member_name", "line_no"]


def archive_feed_fields(archives: DataFrame) -> DataFrame:
    """Data lines of every CSV member, split into the seven feed fields as text."""
    return split_feed_lines(archive_data_lines(archive_lines(archives)))


def extract_archives(archives: DataFrame) -> DataFrame:
    """One typed listing row per data line, with the archive, member and line number it came from."""
    return cleaning.type_raw_listings(archive_feed_fields(archives), keep=LINE_COLUMNS)


def archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The received archives table: archive_name, received_at, content."""
    return read_table(spark, data_dir, ARCHIVES_TABLE)


def extract_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of every archive member as a typed listing row, with where it came from."""
    return extract_archives(archives(spark, data_dir))


def archive_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive member: header, field count, data and short line counts."""
    return archive_manifest(archive_lines(archives(spark, data_dir)))


def clean_from_archives_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the listing lines of all archives into one row per VIN and write the cleaned stage."""
    out = out_dir or new_job_dir(spark, "clean_from_archives")
    path = posixpath.join(out, CLEANED_STAGE)
    write_stage(cleaning.clean_listings(archive_feed_fields(archives(spark, data_dir))), path)
    return read_stage(spark, path)


def _store(spark: SparkSession, data_dir: str, out_dir: str) -> ListingStore:
    """A listing store under ``out_dir`` that holds the main feed."""
    store = ListingStore(spark, out_dir)
    store.load_feed(raw_listings(spark, data_dir))
    return store


def merged_store(spark: SparkSession, data_dir: str, out_dir: str) -> ListingStore:
    """A listing store under ``out_dir`` that holds the main feed and all received archives."""
    store = _store(spark, data_dir, out_dir)
    store.merge(archive_feed_fields(archives(spark, data_dir)))
    return store


def merge_archive_batch_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the main feed, then upsert the listings of all received archives into it."""
    return merged_store(spark, data_dir, out_dir or new_job_dir(spark, "merge_archive_batch")).cleaned.read()


def incremental_stock_summary_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  batch_period: str = "month") -> DataFrame:
    """Keep the stock summary current while archives are merged in batches of ``batch_period``.

    Starts from the summary of the cleaned main feed; archives are merged in order of
    arrival, one ``batch_period`` of ``received_at`` at a time, and after every batch the
    written summary takes in what changed.
    """
    store = _store(spark, data_dir, out_dir or new_job_dir(spark, "incremental_stock_summary"))
    store.update_summary()
    received = archives(spark, data_dir).withColumn("_batch", F.date_trunc(batch_period, "received_at"))
    batches = [r["_batch"] for r in received.select("_batch").distinct().orderBy("_batch").collect()]
    for batch in batches:
        store.merge(archive_feed_fields(received.filter(F.col("_batch") == F.lit(batch))))
        store.update_summary()
        log.info("stock summary updated after archives received in %s %s", batch_period, batch)
    return store.summary.read()


def stock_summary_changes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per stock number, how merging all received archives moves the stock summary."""
    store = _store(spark, data_dir, out_dir or new_job_dir(spark, "stock_summary_changes"))
    before = store.update_summary()
    store.merge(archive_feed_fields(archives(spark, data_dir)))
    return summary.summary_changes(before, store.update_summary())


def withdraw_archives_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          since: str = "2021-12-01 00:00:00") -> DataFrame:
    """Merge all archives, then take those received at ``since`` or later out again.

    The listings that they had replaced come back, and the stock summary follows. Returns the
    corrected cleaned table.
    """
    store = merged_store(spark, data_dir, out_dir or new_job_dir(spark, "withdraw_archives"))
    store.update_summary()
    faulty = archives(spark, data_dir).filter(F.col("received_at") >= F.lit(since).cast("timestamp_ntz")).select("archive_name")
    store.withdraw(faulty)
    store.update_summary()
    return store.cleaned.read()
