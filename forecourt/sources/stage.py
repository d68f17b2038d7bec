"""Stage outputs: folders of Parquet files that each run replaces whole."""

import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_stage(df: DataFrame, path: str) -> None:
    """Replace the folder's content with ``df``; an empty ``df`` leaves an empty table with its schema."""
    df.write.mode("overwrite").parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a stage folder with the schema stored in its files."""
    return spark.read.parquet(path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path`` (or ``path`` itself, if a file): path, modificationTime, length.

    Listing only; file contents are not read.
    """
    return spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can read."""
    try:
        list_files(spark, path)
    except AnalysisException:
        return False
    return True


class VersionedTable:
    """A table that is replaced whole, often by rows computed from itself.

    Each version is written once, to a folder of its own, and counts from the moment its
    line is in the version log. Until then readers see the version before, also after a
    write that failed. Earlier versions stay readable; remove them by the storage's own
    retention rules. One writer at a time.
    """

    _LOG = "number long, folder string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._log_path = posixpath.join(path, "versions")

    def _latest(self):
        if not path_exists(self.spark, self._log_path):
            return None
        versions = self.spark.read.schema(self._LOG).parquet(self._log_path)
        return versions.agg(F.max(F.struct("number", "folder")).alias("latest")).first()["latest"]

    def exists(self) -> bool:
        """Whether any version is complete."""
        return self._latest() is not None

    def read(self) -> DataFrame:
        """The latest complete version. The rows stay the same when the table is replaced later."""
        return read_stage(self.spark, posixpath.join(self.path, self._latest()["folder"]))

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as the next version."""
        latest = self._latest()
        number, folder = (latest["number"] + 1 if latest else 1), f"rows-{uuid.uuid4().hex[:12]}"
        write_stage(df, posixpath.join(self.path, folder))
        line = self.spark.createDataFrame([(number, folder)], self._LOG)
        line.coalesce(1).write.mode("append").parquet(self._log_path)
