"""Tables in hash buckets of a key, of which a write replaces only some."""

from __future__ import annotations

import json
import posixpath
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from forecourt.sources.stage import path_exists

#: Buckets of a new table unless the caller says otherwise. A bucket is written by one task,
#: so choose as many as keep it at a few hundred megabytes.
DEFAULT_BUCKETS = 16


class BucketedTable:
    """A table whose rows lie in buckets by a hash of ``key`` (all NULL keys in one).

    A write stores the rows of some buckets in a folder of its own. It counts from the moment
    its lines are in the manifest, which says for every version and bucket where the rows are;
    until then readers see the version before, also after a write that failed. All versions
    stay readable; remove old folders by the storage's own retention rules. One writer at a
    time. The manifest is read when the table is opened: open it again to see what others wrote.

    A table computed from another one notes that table's version (``source``), so that it can
    later follow the buckets that have changed since. ``buckets`` only counts for a new table.
    """

    _LOG = "version long, bucket int, folder string, appended boolean, source long, buckets int"

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, key: str, buckets: int = DEFAULT_BUCKETS):
        self.spark, self.path, self.schema, self.key = spark, path, schema, key
        self._log_path = posixpath.join(path, "manifest")
        self._lines: list[dict] = []
        if path_exists(spark, self._log_path):
            self._lines = [row.asDict() for row in spark.read.schema(self._LOG).parquet(self._log_path).collect()]
        self.buckets = self._lines[0]["buckets"] if self._lines else buckets

    def bucket(self) -> Column:
        """The bucket of a row."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def version(self) -> int:
        """The latest complete version, 0 before the first."""
        return max((line["version"] for line in self._lines), default=0)

    def source(self) -> int:
        """The version of the table it was computed from, 0 if none was noted."""
        return max((line["source"] or 0 for line in self._lines), default=0)

    def changed_since(self, version: int) -> list[int]:
        """The buckets that a later version than ``version`` has written."""
        return sorted({line["bucket"] for line in self._lines if line["version"] > version and line["bucket"] is not None})

    def _parts(self, version: int | None) -> dict[int, list[str]]:
        """Bucket -> the folders that hold its rows."""
        parts: dict[int, list[str]] = {}
        for line in sorted(self._lines, key=lambda line: line["version"]):
            if line["bucket"] is not None and (version is None or line["version"] <= version):
                before = parts.get(line["bucket"], []) if line["appended"] else []
                parts[line["bucket"]] = before + [line["folder"]] * (line["folder"] is not None)
        return parts

    def read(self, buckets: list[int] | None = None, version: int | None = None) -> DataFrame:
        """The rows of all or some buckets, as of the latest or an earlier version."""
        parts = self._parts(version)
        chosen = sorted(parts) if buckets is None else buckets
        paths = [posixpath.join(self.path, folder, f"bucket={b}") for b in chosen for folder in parts.get(b, [])]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _write(self, df: DataFrame, buckets: list[int] | None, appended: bool, source: int | None) -> None:
        version, folder = self.version() + 1, f"rows-{uuid.uuid4().hex[:12]}"
        path = posixpath.join(self.path, folder)
        df.withColumn("bucket", self.bucket()).repartition("bucket").write.partitionBy("bucket").parquet(path)
        files = self.spark.read.schema(self.schema).parquet(path).inputFiles()
        written = {int(re.search(r"/bucket=(\d+)/[^/]*$", file)[1]) for file in files}
        told = written if appended else range(self.buckets) if buckets is None else buckets
        line = {"version": version, "bucket": None, "folder": None, "appended": True, "source": source, "buckets": self.buckets}
        lines = [line | {"bucket": b, "folder": folder if b in written else None, "appended": appended} for b in told]
        # a write without rows still makes a version, which holds what is noted
        lines = lines or [line]
        noted = F.inline(F.from_json(F.lit(json.dumps(lines)), ArrayType(StructType.fromDDL(self._LOG))))
        self.spark.range(0, 1, 1, 1).select(noted).write.mode("append").parquet(self._log_path)
        self._lines += lines

    def replace(self, df: DataFrame, buckets: list[int] | None = None, source: int | None = None) -> None:
        """Put ``df`` in place of all rows, or of those in ``buckets``, to which its rows must then belong."""
        self._write(df, buckets, False, source)

    def append(self, df: DataFrame, source: int | None = None) -> None:
        """Add the rows of ``df``; no row is rewritten."""
        self._write(df, None, True, source)

    def compact(self, most_parts: int) -> None:
        """Rewrite the buckets whose rows lie in more than ``most_parts`` folders."""
        many = [b for b, folders in self._parts(None).items() if len(folders) > most_parts]
        if many:
            self.replace(self.read(many), many)
