"""Tables laid out by ranges of one number, in which a nearest value is looked up without a scan."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.sources.stage import read_stage, write_stage

#: Rows in a file: few enough to read one for a single lookup.
ROWS_PER_FILE = 100_000


class RangeTable:
    """Rows sorted by ``column`` into files of their own range, with an index of the files' ranges.

    Rows with a NULL value are left out. The table is written once, to a new ``path``.
    """

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.spark, self.column = spark, column
        self._rows, self._index = posixpath.join(path, "rows"), posixpath.join(path, "index")

    def write(self, df: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> None:
        known = df.filter(F.col(self.column).isNotNull())
        files = max(1, -(-known.count() // rows_per_file))
        # equal values always fall into the same file
        write_stage(known.repartitionByRange(files, self.column).sortWithinPartitions(self.column), self._rows)
        ranges = read_stage(self.spark, self._rows).groupBy(F.input_file_name().alias("file"))
        write_stage(ranges.agg(F.min(self.column).alias("low"), F.max(self.column).alias("high")).coalesce(1), self._index)

    def around(self, value: float) -> DataFrame:
        """Rows among which are all those nearest to ``value`` from below and from above.

        They lie in the last file that begins at or below the value and the first that begins
        above it. The first of these is enough if it also ends above the value.
        """
        below = F.col("low") <= F.lit(float(value))
        ends = read_stage(self.spark, self._index).agg(
            F.max(F.when(below, F.struct("low", "high", "file"))).alias("below"), F.min(F.when(~below, F.struct("low", "high", "file"))).alias("above")
        ).first()
        files = [end["file"] for end in ends if end is not None]
        if ends["below"] is not None and ends["below"]["high"] > value:
            files = files[:1]
        return self.spark.read.parquet(*files) if files else read_stage(self.spark, self._rows)
