"""End-to-end refresh: from the main feed and received archives to the serving table and quotes."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import quotes, serving
from forecourt.plans.archives import merged_store
from forecourt.plans.quotes import requests
from forecourt.plans.serving import QUARANTINE_STAGE, SERVING_STAGE, FolderServingTable, served
from forecourt.plans.training import train_and_score
from forecourt.sources import read_stage, write_stage
from forecourt.workspace import new_job_dir


def refresh_serving(spark: SparkSession, data_dir: str, out_dir: str) -> FolderServingTable:
    """Merge, train, score, summarise and publish; returns the refreshed serving table.

    Archives are merged into the cleaned main feed, the price model is fitted and saved,
    every merged listing is scored, and the stock summary is written. The scored row
    without a VIN goes to the quarantine stage; all others replace the serving table,
    which starts as ``cars_served``. A run that fails before the last step leaves it as
    it was.
    """
    table = FolderServingTable(spark, posixpath.join(out_dir, SERVING_STAGE))
    if not table.exists():
        table.overwrite(served(spark, data_dir))
    store = merged_store(spark, data_dir, out_dir)
    run = train_and_score(store.cleaned.read(), out_dir)
    store.update_summary()
    rows = serving.to_serving_rows(read_stage(spark, run.scored_path))
    write_stage(serving.quarantine_null_keys(rows), posixpath.join(out_dir, QUARANTINE_STAGE))
    table.replace(rows.where("vin is not null"))
    return table


def refresh_serving_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The serving table after a refresh from the main feed and all received archives."""
    return refresh_serving(spark, data_dir, out_dir or new_job_dir(spark, "refresh_serving")).read()


def refresh_all_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the serving table, then quote all pending requests against it."""
    out = out_dir or new_job_dir(spark, "refresh_all")
    table = refresh_serving(spark, data_dir, out)
    quotes_path = posixpath.join(out, "quotes")
    write_stage(quotes.quote_requests(requests(spark, data_dir), table.read()), quotes_path)
    return read_stage(spark, quotes_path)
