"""Reading and writing: tables, CSV feeds, ZIP archives, stage folders and JDBC."""

from forecourt.sources.archives import archive_lines, archive_manifest, read_archive_folder
from forecourt.sources.buckets import BucketedTable
from forecourt.sources.feed import read_listing_csv, split_feed_lines
from forecourt.sources.ranges import RangeTable
from forecourt.sources.stage import VersionedTable, path_exists, read_stage, write_stage
from forecourt.sources.tables import read_table

__all__ = [
    "BucketedTable",
    "RangeTable",
    "VersionedTable",
    "archive_lines",
    "archive_manifest",
    "path_exists",
    "read_archive_folder",
    "read_listing_csv",
    "read_stage",
    "read_table",
    "split_feed_lines",
    "write_stage",
]
