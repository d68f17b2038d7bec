"""Streaming archive cleaning: ZIP archives cleaned as they arrive, one current row per VIN."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.plans.archives import ARCHIVES_TABLE, archive_feed_fields
from forecourt.plans.listings import CLEANED_STAGE
from forecourt.streaming.common import run, stream_table, update_writer
from forecourt.streaming.listings import cleaned_updates, compact_cleaned
from forecourt.workspace import new_job_dir


# The columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def stream_archive_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """ZIP files landing under ``path`` as a stream of archive rows, oldest first.

    Columns: archive_name (the file name), received_at (its modification time)
    and content (the whole file, so each archive is read by one task).
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.zip")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(path)
    return files.select(
        F.regexp_extract("path", r"([^/]*)$", 1).alias("archive_name"),
        F.col("modificationTime").alias("received_at"),
        F.col("content"),
    )


def start_archive_clean_stream(archives: DataFrame, sink: str, checkpoint: str, **trigger):
    """Unpack each batch of arriving archives and merge its listings into the per-VIN state."""
    updates = cleaned_updates(archive_feed_fields(archives))
    writer = updates.writeStream.outputMode("update").foreachBatch(update_writer(sink, ["vin"]))
    return run(writer, checkpoint, **trigger)


def incremental_clean_archives_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the archive table as a stream, then compact the result into the cleaned stage."""
    out = out_dir or new_job_dir(spark, "incremental_clean_archives")
    archives = stream_table(spark, data_dir, ARCHIVES_TABLE)
    sink = posixpath.join(out, "cleaned_updates")
    start_archive_clean_stream(archives, sink, posixpath.join(out, "_checkpoint"))
    return compact_cleaned(spark, sink, posixpath.join(out, CLEANED_STAGE))
