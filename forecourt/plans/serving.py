"""Serving-table jobs: conform scored rows, guard keys, publish, merge and compare.

The serving table is keyed by VIN. It lives either in a folder of Parquet
files (:class:`FolderServingTable`) or in a database table reached over JDBC
(:class:`JdbcServingTable`); both replace their rows only after the key check
has passed, so a refused publish leaves the table as it was.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import model, serving, summary
from forecourt.plans.training import SCORED_STAGE, latest_training
from forecourt.schemas import SERVING_COLUMNS, SERVING_JDBC_COLUMN_TYPES, SERVING_SCHEMA
from forecourt.sources import VersionedTable, path_exists, read_stage, read_table, write_stage
from forecourt.workspace import new_job_dir

log = logging.getLogger(__name__)

SERVED_TABLE = "cars_served"
SERVING_STAGE = "serving/cars"
QUARANTINE_STAGE = "quarantine/serving_null_vin"
# At most this many offending keys are named in a refusal's message; its table has all.
_KEYS_IN_MESSAGE = 20


class KeyViolationError(RuntimeError):
    """Rows about to be published carry a NULL or repeated VIN.

    ``rows`` were to be published, ``null_keys`` of them without a key, and
    ``repeated_keys`` other keys occur more than once. The table at ``path`` has
    all offending keys, ``keys`` the first few.
    """

    def __init__(self, keys, rows: int, null_keys: int, repeated_keys: int, path: str):
        self.keys, self.rows, self.null_keys, self.repeated_keys, self.path = keys, rows, null_keys, repeated_keys, path
        total = repeated_keys + bool(null_keys)
        shown = ", ".join("NULL" if k is None else repr(k) for k, _ in keys)
        super().__init__(
            f"refusing to publish: {total} NULL or repeated vin values, all listed in {path}: {shown}"
            + (", ..." if total > len(keys) else "")
        )


def check_keys(rows: DataFrame, key: str = "vin") -> int:
    """Count the rows to publish and check their keys in one aggregation.

    Returns the row count. When any key is NULL or repeated, all offending keys
    are written to a table in the session's shared folder, and the
    :class:`KeyViolationError` names that table, their number and the first few.
    """
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    is_null, repeated = F.col(key).isNull(), F.col(key).isNotNull() & (F.col("rows") > 1)
    totals = per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(is_null, F.col("rows"))), F.lit(0)).alias("null_keys"),
        F.count(F.when(repeated, True)).alias("repeated_keys"),
    ).first()
    if totals["null_keys"] or totals["repeated_keys"]:
        path = posixpath.join(new_job_dir(rows.sparkSession, "key_violations"), "keys")
        write_stage(per_key.filter(is_null | repeated), path)
        shown = read_stage(rows.sparkSession, path).limit(_KEYS_IN_MESSAGE).collect()
        raise KeyViolationError([(r[key], r["rows"]) for r in shown], *totals, path)
    return totals["rows"]


def conform(rows: DataFrame) -> DataFrame:
    """Select and cast rows to the serving table's columns and types."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SERVING_SCHEMA.fields])


class FolderServingTable:
    """A serving table stored as a folder of Parquet files, one folder per version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = VersionedTable(spark, path)

    def exists(self) -> bool:
        return self._table.exists()

    def ensure(self) -> None:
        """Create the table, empty, if it does not exist."""
        if not self.exists():
            self.overwrite(self.spark.createDataFrame([], SERVING_SCHEMA))

    def read(self) -> DataFrame:
        return self._table.read()

    def overwrite(self, rows: DataFrame) -> None:
        """Replace all rows without a key check."""
        self._table.replace(conform(rows))

    def replace(self, rows: DataFrame) -> int:
        """Replace all rows after the key check; returns the number of rows published."""
        count = check_keys(rows)
        log.info("publishing %d serving rows to %s", count, self._table.path)
        self.overwrite(rows)
        return count


class JdbcServingTable:
    """A serving table in a database, written with Spark's JDBC source.

    The table is created if absent (with serving column types) and otherwise
    emptied with TRUNCATE, which keeps its definition, before the insert.
    ``num_partitions`` bounds concurrent connections; ``batchsize`` rows go
    per insert batch.
    """

    def __init__(self, spark: SparkSession, url: str, table: str = "cars", properties: dict | None = None,
                 batchsize: int = 10_000, num_partitions: int | None = None):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.batchsize = batchsize
        self.num_partitions = num_partitions

    def _writer(self, df: DataFrame, mode: str):
        w = (df.write.mode(mode)
             .option("batchsize", str(self.batchsize))
             .option("createTableColumnTypes", SERVING_JDBC_COLUMN_TYPES))
        if self.num_partitions:
            w = w.option("numPartitions", str(self.num_partitions))
        return w

    def ensure(self) -> None:
        self._writer(self.spark.createDataFrame([], SERVING_SCHEMA), "append").jdbc(
            self.url, self.table, properties=self.properties
        )

    def read(self, columns=None, partition_column: str | None = None, lower: int = 0, upper: int = 0,
             num_partitions: int = 1) -> DataFrame:
        """Read the table, optionally in ``num_partitions`` ranges of ``partition_column``."""
        if partition_column:
            df = self.spark.read.jdbc(self.url, self.table, column=partition_column, lowerBound=lower,
                                      upperBound=upper, numPartitions=num_partitions, properties=self.properties)
        else:
            df = self.spark.read.jdbc(self.url, self.table, properties=self.properties)
        return df.select(*columns) if columns else df

    def replace(self, rows: DataFrame) -> int:
        """Replace all rows after the key check; a refused publish never connects.

        The rows are first written to shared storage, so that the table is emptied only
        when they are complete, even if they were computed from this very table.
        """
        count = check_keys(rows)
        ready = posixpath.join(new_job_dir(self.spark, "publish"), "rows")
        write_stage(conform(rows), ready)
        self.ensure()
        log.info("publishing %d serving rows to %s", count, self.table)
        self._writer(read_stage(self.spark, ready), "overwrite").option("truncate", "true").jdbc(
            self.url, self.table, properties=self.properties
        )
        return count


def served(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table as last published."""
    return read_table(spark, data_dir, SERVED_TABLE)


def scored_serving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest scored listings, renamed and typed as serving rows."""
    run = latest_training(spark, data_dir)
    return serving.to_serving_rows(read_stage(spark, run.scored_path))


def to_serving_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest scored listings in the serving table's names and types."""
    return scored_serving_rows(spark, data_dir)


def key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated VINs among the rows about to be published."""
    return summary.key_violations(scored_serving_rows(spark, data_dir), "vin")


def publish_listings_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish scored listings over a serving table that starts as ``cars_served``.

    A refused publish (NULL or repeated VIN) is logged and leaves the table
    unchanged. Returns the table's rows after the attempt.
    """
    out = out_dir or new_job_dir(spark, "publish_listings")
    table = FolderServingTable(spark, posixpath.join(out, SERVING_STAGE))
    table.overwrite(served(spark, data_dir))
    try:
        table.replace(scored_serving_rows(spark, data_dir))
    except KeyViolationError as refused:
        log.warning("%s", refused)
    return table.read()


def publish_run(spark: SparkSession, run_dir: str, table: FolderServingTable, skip_null_vins: bool = False) -> DataFrame:
    """Publish the scored listings that a transform run stored under ``run_dir``; report in one row what happened.

    Nothing is cleaned or trained: without stored listings this is a FileNotFoundError. The
    serving table is created if absent. NULL (unless they are to be skipped) or repeated VINs refuse the publish, which leaves
    it as it was, and the log names them. Columns: rows_to_publish, null_keys (rows without a
    VIN), repeated_keys (VINs in more than one row), published, and rows_served, the size of
    the serving table afterwards.
    """
    scored = posixpath.join(run_dir, SCORED_STAGE)
    if not path_exists(spark, scored):
        raise FileNotFoundError(f"no scored listings in {scored}; run the transform stage first")
    table.ensure()
    rows = serving.to_serving_rows(read_stage(spark, scored))
    try:
        report = (table.replace(rows.filter("vin is not null") if skip_null_vins else rows), 0, 0, True)
    except KeyViolationError as refused:
        log.error("%s", refused)
        report = (refused.rows, refused.null_keys, refused.repeated_keys, False)
    return spark.createDataFrame(
        [(*report, table.read().count())],
        "rows_to_publish long, null_keys long, repeated_keys long, published boolean, rows_served long",
    )


def publish_to_folder_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish serving rows to an output folder under the key guard; return what it holds.

    A refused publish writes nothing, so a folder that did not exist stays
    absent and the result is empty with the serving schema.
    """
    out = out_dir or new_job_dir(spark, "publish_to_folder")
    path = posixpath.join(out, "published")
    rows = scored_serving_rows(spark, data_dir)
    try:
        check_keys(rows)
        write_stage(conform(rows), path)
    except KeyViolationError as refused:
        log.warning("%s", refused)
    if path_exists(spark, path):
        return read_stage(spark, path)
    return spark.createDataFrame([], SERVING_SCHEMA)


def serving_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per VIN, whether publishing the scored listings would insert, update or delete it."""
    return serving.serving_changes(served(spark, data_dir), scored_serving_rows(spark, data_dir))


def upsert_serving_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge scored listings into ``cars_served`` by VIN; NULL-VIN rows go to quarantine."""
    out = out_dir or new_job_dir(spark, "upsert_serving")
    incoming = scored_serving_rows(spark, data_dir)
    write_stage(serving.quarantine_null_keys(incoming), posixpath.join(out, QUARANTINE_STAGE))
    merged = serving.upsert_by_key(conform(served(spark, data_dir)), conform(incoming))
    path = posixpath.join(out, SERVING_STAGE)
    write_stage(merged.select(*SERVING_COLUMNS), path)
    return read_stage(spark, path)


def serving_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served listings that can answer quotes: vin, mileage and stored prediction."""
    return serving.serving_candidates(served(spark, data_dir))


def served_stock_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price, average mileage and listing count per stock number of the serving table."""
    return summary.served_stock_summary(served(spark, data_dir))


def served_rmse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error of the stored predictions against the served asking prices."""
    return summary.rmse(served(spark, data_dir), "predicted_price", "price").select("rmse", "n")


def served_price_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per served listing: asking price minus stored prediction, as number and money text."""
    return serving.price_gaps(served(spark, data_dir))


def rescore_served_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole serving table with predictions refreshed by the latest saved model."""
    run = latest_training(spark, data_dir)
    saved = model.load_model(run.model_path)
    return model.predict_price(saved, served(spark, data_dir)).select(*SERVING_COLUMNS)


def served_bias_by_stock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock number: mean gap between asking price and stored prediction in the serving table."""
    return summary.served_bias_by_stock(served(spark, data_dir))
