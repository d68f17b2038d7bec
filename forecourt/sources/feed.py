"""Listing feeds as CSV text: files with a header line, or lines already in a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.schemas import FEED_TEXT_SCHEMA, LISTING_FIELDS

# CSV parsing for feed lines: standard double-quote quoting, where a doubled quote
# inside a quoted field stands for one quote; empty fields as NULL; white space
# inside fields kept exactly.
CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_listing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read feed CSV files whose first line is a header, binding fields by position.

    Header names are ignored, fields beyond the seven listing fields are
    dropped, and missing fields are NULL. Every field is read as text; typing
    is left to :func:`forecourt.operators.cleaning.type_raw_listings`, which
    applies the feed's own number rules.
    """
    return (
        spark.read.schema(FEED_TEXT_SCHEMA)
        .options(header="true", **CSV_OPTIONS)
        .csv(path)
    )


def split_feed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split CSV line text into the seven listing fields, bound by position.

    Other columns of ``lines`` are kept in front. Parsing is Spark's own CSV
    parser (``from_csv``), so quoted commas are honoured without Python.
    """
    parsed = F.from_csv(F.col(line_col), FEED_TEXT_SCHEMA.simpleString(), CSV_OPTIONS).alias("_f")
    keep = [c for c in lines.columns if c != line_col]
    return lines.select(*keep, parsed).select(*keep, *[F.col(f"_f.{name}").alias(name) for name in LISTING_FIELDS])


def csv_field_count(col) -> "F.Column":
    """Number of fields in a CSV line, where commas inside double quotes do not separate."""
    # a quote only opens a field at its start; elsewhere it is an ordinary character
    unquoted = F.regexp_replace(F.col(col) if isinstance(col, str) else col, r'(^|,)"(?:[^"]|"")*"', "$1")
    return F.size(F.split(unquoted, ",", -1))
