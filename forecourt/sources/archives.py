"""ZIP archives of feed CSV files.

An archive is one row holding the whole ZIP file (a Parquet table of received
archives, or ``binaryFile`` over a landing folder). Archives are unpacked in
parallel across Spark tasks with ``mapInPandas``; each task reads its archives
member by member, line by line, and hands lines back in bounded batches, so a
large member never has to fit in memory. CSV fields are then split by Spark's
own CSV parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.sources.feed import csv_field_count
from forecourt.workspace import parallelism

ARCHIVE_LINE_SCHEMA = (
    "archive_name string, member_name string, line_no int, is_header boolean, line string"
)

# Lines handed from Python back to Spark per Arrow batch.
_LINES_PER_BATCH = 8192


def read_archive_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``*.zip`` file under ``path`` as one archive row.

    Columns: archive_name (the file name), received_at (its modification time)
    and content (the bytes).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    return files.select(
        F.regexp_extract("path", r"([^/]*)$", 1).alias("archive_name"),
        F.col("modificationTime").alias("received_at"),
        F.col("content"),
    )


def _partitions(df: DataFrame) -> int:
    """Partitions of ``df``'s plan, or 0 where the session cannot tell (Spark Connect)."""
    try:
        return df.rdd.getNumPartitions()
    except Exception:
        return 0


def archive_lines(
    archives: DataFrame,
    name_col: str = "archive_name",
    content_col: str = "content",
    min_partitions: int | None = None,
) -> DataFrame:
    """Every line of every CSV member of every archive, header and blank lines included.

    Columns: archive_name, member_name, line_no (1-based within the member),
    is_header (the member's first line) and line (without its line end; a
    leading byte-order mark is removed from the header). LF and CRLF both end a
    line. An empty member yields just an empty header line, so every member is
    represented.

    Archives are spread over at least ``min_partitions`` tasks (default: the
    cluster's parallelism); each archive is read whole by one task. That
    work is bounded: a binary value (and so an archive) is at most 2 GiB in
    Spark, so no single archive can carry a large share of a big input.
    """
    target = min_partitions or parallelism(archives.sparkSession)
    source = archives.select(F.col(name_col).alias("archive_name"), F.col(content_col).alias("content"))
    if source.isStreaming or _partitions(source) < target:
        source = source.repartition(target, "archive_name")

    lines_per_batch = _LINES_PER_BATCH

    def unpack(batches):
        # Runs on executors; imports stay local so the package need not be installed there.
        import io
        import zipfile

        import pandas as pd

        bom = b"\xef\xbb\xbf"
        cols = ("archive_name", "member_name", "line_no", "is_header", "line")

        def frame(buf):
            return pd.DataFrame(dict(zip(cols, buf)), columns=list(cols)).astype({"line_no": "int32"})

        buf = tuple([] for _ in cols)
        for pdf in batches:
            for archive_name, content in zip(pdf["archive_name"], pdf["content"]):
                try:
                    zf = zipfile.ZipFile(io.BytesIO(content))
                except zipfile.BadZipFile as bad:
                    raise ValueError(f"archive {archive_name!r} is not a readable ZIP file") from bad
                with zf:
                    for info in zf.infolist():
                        if info.is_dir() or not info.filename.lower().endswith(".csv"):
                            continue
                        line_no = 0
                        with zf.open(info) as member:
                            for raw in member:
                                line_no += 1
                                if raw.endswith(b"\n"):
                                    raw = raw[:-1]
                                if raw.endswith(b"\r"):
                                    raw = raw[:-1]
                                if line_no == 1 and raw.startswith(bom):
                                    raw = raw[len(bom):]
                                row = (archive_name, info.filename, line_no, line_no == 1,
                                       raw.decode("utf-8", errors="replace"))
                                for target_list, value in zip(buf, row):
                                    target_list.append(value)
                                if len(buf[0]) >= lines_per_batch:
                                    yield frame(buf)
                                    buf = tuple([] for _ in cols)
                        if line_no == 0:
                            for target_list, value in zip(buf, (archive_name, info.filename, 1, True, "")):
                                target_list.append(value)
        if buf[0]:
            yield frame(buf)

    return source.mapInPandas(unpack, ARCHIVE_LINE_SCHEMA)


def is_blank(col: str = "line"):
    """True for a line holding nothing but white space."""
    return F.regexp_replace(F.col(col), r"\s", "") == F.lit("")


def archive_data_lines(lines: DataFrame) -> DataFrame:
    """The data lines of :func:`archive_lines`: headers and blank lines removed."""
    return lines.filter(~F.col("is_header") & ~is_blank("line")).drop("is_header")


def archive_manifest(lines: DataFrame, min_fields: int = 7) -> DataFrame:
    """One row per archive member: header text, its field count and line counts.

    ``data_lines`` counts non-blank lines after the header, ``header_only`` is
    true when there are none, and ``short_lines`` counts data lines with fewer
    than ``min_fields`` CSV fields. One aggregation pass over the lines, with
    partial aggregation before the shuffle.
    """
    data = ~F.col("is_header") & ~is_blank("line")
    per_member = lines.groupBy("archive_name", "member_name").agg(
        F.max(F.when(F.col("is_header"), F.col("line"))).alias("header"),
        F.count(F.when(data, True)).cast("int").alias("data_lines"),
        F.count(F.when(data & (csv_field_count("line") < min_fields), True)).cast("int").alias("short_lines"),
    )
    return per_member.select(
        "archive_name",
        "member_name",
        "header",
        csv_field_count("header").cast("int").alias("n_fields"),
        "data_lines",
        (F.col("data_lines") == 0).alias("header_only"),
        "short_lines",
    )
