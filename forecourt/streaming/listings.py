"""Streaming listing cleaning: one current row per VIN, kept in the state store.

Each micro-batch is typed, filtered and date-parsed by the cleaning rules;
the winner per VIN is a streaming ``min`` aggregate over the winner key, so
the state store holds exactly the cleaned table and a batch only touches the
VINs it carries. The sink records each batch's updated winners; the current
table is the latest row per VIN, equal to cleaning all input at once, and
:func:`compact_cleaned` writes it out as the cleaned stage.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.cleaning import keep_winners, prepare_listings
from forecourt.plans.listings import CLEANED_STAGE, LISTINGS_TABLE
from forecourt.schemas import CLEAN_COLUMNS, FEED_TEXT_SCHEMA
from forecourt.sources import read_stage, write_stage
from forecourt.sources.feed import CSV_OPTIONS
from forecourt.streaming.common import latest_by_key, read_updates, run, stream_table, update_writer
from forecourt.workspace import new_job_dir


def stream_feed_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed CSV files landing under ``path`` as a stream of raw listing rows (text fields).

    Each file's header line is skipped and fields bind by position, as for
    :func:`forecourt.sources.read_listing_csv`.
    """
    reader = spark.readStream.schema(FEED_TEXT_SCHEMA).options(header="true", **CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(path)


def cleaned_updates(feed_text: DataFrame) -> DataFrame:
    """Update-mode winners per VIN from raw feed rows (text fields)."""
    return keep_winners(prepare_listings(feed_text)).select(*CLEAN_COLUMNS)


def start_clean_stream(feed_text: DataFrame, sink: str, checkpoint: str, **trigger):
    """Start cleaning a stream of raw feed rows into per-VIN state, writing each batch's updated winners to ``sink``."""
    writer = cleaned_updates(feed_text).writeStream.outputMode("update").foreachBatch(update_writer(sink, ["vin"]))
    return run(writer, checkpoint, **trigger)


def read_cleaned(spark: SparkSession, sink: str) -> DataFrame:
    """The current cleaned table: each VIN's winner from its latest batch (NULL VINs as one)."""
    from forecourt.schemas import CLEAN_LISTING_SCHEMA

    return latest_by_key(read_updates(spark, sink, CLEAN_LISTING_SCHEMA), ["vin"]).select(*CLEAN_COLUMNS)


def compact_cleaned(spark: SparkSession, sink: str, table_path: str) -> DataFrame:
    """Write the current cleaned table (one row per VIN) from the update log to ``table_path``.

    Rows that later batches replaced are not carried over. Run after a
    stream catches up, or periodically beside a continuous stream.
    """
    write_stage(read_cleaned(spark, sink), table_path)
    return read_stage(spark, table_path)


def stream_clean_listings_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the listing table as a stream, then compact the result into the cleaned stage."""
    out = out_dir or new_job_dir(spark, "stream_clean_listings")
    feed = stream_table(spark, data_dir, LISTINGS_TABLE)
    sink = posixpath.join(out, "cleaned_updates")
    start_clean_stream(feed, sink, posixpath.join(out, "_checkpoint"))
    return compact_cleaned(spark, sink, posixpath.join(out, CLEANED_STAGE))
