"""Cleaned listings and their stock summary, kept current as archives come and go.

Three tables follow one another, each in buckets:

- ``received``: per source (the main feed or one archive) the best row of every VIN,
- ``cleaned``: the best row of every VIN over all sources,
- ``summary``: the stock summary, from a ledger of exact sums.

A batch is appended to ``received``. The tables after it then recompute the buckets that
changed since the version they last followed, so a small batch costs little, a batch that
comes twice changes nothing, and a run that failed half-way is completed by the next one.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import cleaning, exact_sums
from forecourt.plans.listings import CLEANED_STAGE, SUMMARY_STAGE
from forecourt.schemas import CLEAN_COLUMNS, CLEAN_LISTING_SCHEMA, STOCK_SUMMARY_SCHEMA
from forecourt.sources import BucketedTable
from forecourt.sources.buckets import DEFAULT_BUCKETS

RECEIVED_STAGE = "stage1/received_listings"
LEDGER_STAGE = "stage3/stock_ledger"
#: A bucket that was appended to more often than this is rewritten as one.
MOST_PARTS = 20


class ListingStore:
    """The cleaned listings under ``path``; ``buckets`` counts for a new store only."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        def table(stage: str, schema, key: str) -> BucketedTable:
            return BucketedTable(spark, posixpath.join(path, stage), schema, key, buckets)

        # the source is a nullable column before those of a cleaned listing
        received = "source string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_LISTING_SCHEMA.fields)
        self.received = table(RECEIVED_STAGE, received, "vin")
        self.cleaned = table(CLEANED_STAGE, CLEAN_LISTING_SCHEMA, "vin")
        self.ledger = table(LEDGER_STAGE, exact_sums.LEDGER, "stock_num")
        self.summary = table(SUMMARY_STAGE, STOCK_SUMMARY_SCHEMA, "stock_num")

    def load_feed(self, raw: DataFrame) -> None:
        """Start from a feed (text fields); what was in the store goes."""
        rows = cleaning.clean_listings(raw).select(F.lit(None).cast("string").alias("source"), *CLEAN_COLUMNS)
        self.received.replace(rows)
        self.cleaned.replace(self.received.read().select(*CLEAN_COLUMNS), source=self.received.version())

    def merge(self, fields: DataFrame, source: str = "archive_name") -> None:
        """Add feed rows (text fields) that came from the sources named in the column ``source``."""
        prepared = cleaning.prepare_listings(fields, [source])
        best = prepared.groupBy(source, "vin").agg(F.min(cleaning.winner_key()).alias("w"))
        self.received.append(best.select(F.col(source).alias("source"), *cleaning.winner_columns()))
        self.received.compact(MOST_PARTS)
        self._follow_received()

    def withdraw(self, sources: DataFrame) -> None:
        """Take out all rows that came from ``sources``, a table with one column of names."""
        faulty = sources.toDF("faulty")
        rows = self.received.read()
        held = rows.join(faulty, rows["source"] == faulty["faulty"], "left_semi").select(self.received.bucket().alias("bucket"))
        if buckets := sorted(r["bucket"] for r in held.distinct().collect()):
            rows = self.received.read(buckets)
            self.received.replace(rows.join(faulty, rows["source"] == faulty["faulty"], "left_anti"), buckets)
        self._follow_received()

    def _follow_received(self) -> None:
        now, buckets = self.received.version(), self.received.changed_since(self.cleaned.source())
        if buckets:
            best = cleaning.keep_winners(self.received.read(buckets, now)).select(*CLEAN_COLUMNS)
            self.cleaned.replace(best, buckets, source=now)

    def update_summary(self) -> DataFrame:
        """Bring the stock summary up to date with the cleaned listings and return it.

        Only listings in changed buckets are read, and only stock numbers in the buckets of
        those that gained or lost a listing are written.
        """
        before, now = self.ledger.source(), self.cleaned.version()
        if buckets := self.cleaned.changed_since(before):
            removed, added = (self.cleaned.read(buckets, version) for version in (before, now))
            self.ledger.append(exact_sums.stock_changes(removed, added), source=now)
            self.ledger.compact(MOST_PARTS)
        now, buckets = self.ledger.version(), self.ledger.changed_since(self.summary.source())
        if buckets:
            self.summary.replace(exact_sums.summary_from_ledger(self.ledger.read(buckets, now)), buckets, source=now)
        return self.summary.read()
