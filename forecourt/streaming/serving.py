"""The serving table kept current between publishes by the stream of crawl observations."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.cleaning import days_between
from forecourt.operators.serving import whole_miles
from forecourt.plans.observations import OBSERVATIONS_TABLE
from forecourt.plans.serving import SERVING_STAGE, FolderServingTable, served
from forecourt.schemas import SERVING_COLUMNS
from forecourt.streaming.common import latest_by_key, read_updates, run, stream_table, update_writer
from forecourt.workspace import new_job_dir


def _finite(column: str):
    return F.when(F.abs(column) < float("inf"), F.col(column))


def _observed() -> dict:
    """Serving column -> the observed value that replaces it."""
    return {
        "stocknum": F.col("stock_num"),
        "price": _finite("ask_price"),
        "mileage": whole_miles(_finite("mileage")),
        "msrp": _finite("msrp"),
    }


def served_vehicle_updates(obs: DataFrame, published: DataFrame) -> DataFrame:
    """Update-mode aggregate: per served vin, the last crawl day and the latest value of each field.

    An observation counts when its day is not before the published lastseen, or there is
    none. Each field keeps the value of the latest observation (by seen_at, then obs_id)
    that has one. All of it is a maximum, so order of arrival and copies change nothing.
    """
    day = F.to_date("seen_at")
    since = published.select("vin", F.col("lastseen").alias("published_day"))
    applying = obs.join(since, "vin").filter(F.col("published_day").isNull() | (day >= F.col("published_day")))
    latest = [
        F.max(F.when(value.isNotNull(), F.struct("seen_at", "obs_id", value.alias("value")))).alias(f"new_{name}")
        for name, value in _observed().items()
    ]
    return applying.groupBy("vin").agg(F.max(day).alias("new_lastseen"), *latest)


def apply_updates(published: DataFrame, current: DataFrame) -> DataFrame:
    """The published rows with the observed values; rows that nothing was observed for stay as they are."""
    joined = published.join(current, "vin", "left")
    changed = {name: F.coalesce(f"new_{name}.value", name) for name in _observed()}
    changed["lastseen"] = F.coalesce("new_lastseen", "lastseen")
    changed["days_on_market"] = F.when(
        F.col("new_lastseen").isNotNull(), days_between(F.col("firstseen"), F.col("new_lastseen"))
    ).otherwise(F.col("days_on_market"))
    return joined.select(*[changed[c].alias(c) if c in changed else c for c in SERVING_COLUMNS])


def start_serving_updates(obs: DataFrame, published: DataFrame, sink: str, checkpoint: str, **trigger):
    """Start following observations of the vehicles in ``published``.

    ``published`` is the table as last published; a restart from the same checkpoint needs the same one.
    """
    updates = served_vehicle_updates(obs, published)
    return run(updates.writeStream.outputMode("update").foreachBatch(update_writer(sink, ["vin"])), checkpoint, **trigger)


def read_updated_serving(spark: SparkSession, published: DataFrame, sink: str, obs_schema) -> DataFrame:
    """The serving rows as of the last batch written by :func:`start_serving_updates`."""
    empty = served_vehicle_updates(spark.createDataFrame([], obs_schema), published)
    return apply_updates(published, latest_by_key(read_updates(spark, sink, empty.schema), ["vin"]))


def serving_updates_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the observation table as a stream to ``cars_served``, write the updated table and return it."""
    out = out_dir or new_job_dir(spark, "serving_updates_stream")
    obs, published = stream_table(spark, data_dir, OBSERVATIONS_TABLE), served(spark, data_dir)
    sink = posixpath.join(out, "serving_updates")
    start_serving_updates(obs, published, sink, posixpath.join(out, "_checkpoint"))
    table = FolderServingTable(spark, posixpath.join(out, SERVING_STAGE))
    table.overwrite(read_updated_serving(spark, published, sink, obs.schema))
    return table.read()
