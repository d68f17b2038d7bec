"""Helpers shared by the corpus operators."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.workspace import new_job_dir

#: White space that parts words: space and \t \n \v \f \r.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


class Scratch:
    """A fresh folder for one run in the cluster's shared storage.

    Tables written there cut lineage: a lost executor costs a read, not a rerun.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.folder = spark, new_job_dir(spark, name)

    def keep(self, table: DataFrame, name: str) -> DataFrame:
        path = posixpath.join(self.folder, name)
        table.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)
