"""Merging archives into the cleaned listings, taking them out again, and the stock summary that follows."""

import math
import os
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from forecourt.operators import cleaning, exact_sums, summary
from forecourt.plans import archives as arch
from forecourt.plans.listing_store import ListingStore
from forecourt.plans.listings import raw_listings
from forecourt.sources import BucketedTable
from tests.helpers import assert_same_as_rows

FIELDS = ["vin", "stock_num", "first_seen", "last_seen", "msrp", "ask_price", "mileage"]


def union_clean(spark, data_dir, archives=None):
    """Cleaning applied to the main feed's rows and all archive lines at once."""
    main = raw_listings(spark, data_dir).select(*FIELDS)
    lines = arch.archive_feed_fields(arch.archives(spark, data_dir) if archives is None else archives).select(*FIELDS)
    return cleaning.clean_listings(main.unionByName(lines))


def feed(spark, *rows):
    """Feed rows made up for the test: source, vin, stock number and price, a day later each."""
    text = [(source, vin, stock, "2020-01-01", f"2020-01-{day:02}", "9", price, "5") for day, (source, vin, stock, price) in enumerate(rows, 2)]
    return spark.createDataFrame(text, ", ".join(f"{c} string" for c in ["archive_name", *FIELDS]))


def rows(df):
    return sorted(map(str, df.collect()))


def test_merge_archive_batch_equals_cleaning_the_union(spark, sf0001, tmp_path):
    merged = arch.merge_archive_batch_job(spark, sf0001, str(tmp_path))
    assert_same_as_rows(union_clean(spark, sf0001), [tuple(r) for r in merged.collect()])
    store = ListingStore(spark, str(tmp_path))
    store.merge(arch.archive_feed_fields(arch.archives(spark, sf0001)))
    assert rows(store.cleaned.read()) == rows(merged)


@pytest.mark.parametrize("period", ["month", "week"])
def test_incremental_stock_summary_equals_fresh_summary(spark, sf0001, tmp_path, period):
    got = arch.incremental_stock_summary_job(spark, sf0001, str(tmp_path / period), batch_period=period)
    fresh = summary.stock_summary(union_clean(spark, sf0001))
    assert_same_as_rows(got, [tuple(r) for r in fresh.collect()], rel=1e-12)
    # to the last bit what one step over all listings gives
    ledger = exact_sums.stock_changes(union_clean(spark, sf0001).limit(0), union_clean(spark, sf0001))
    assert rows(got) == rows(exact_sums.summary_from_ledger(ledger))


def test_withdrawn_archives_leave_the_table_as_if_they_had_never_come(spark, sf001, tmp_path):
    got = arch.withdraw_archives_job(spark, sf001, str(tmp_path))
    received, faulty = arch.archives(spark, sf001), F.col("received_at") >= F.lit("2021-12-01").cast("timestamp_ntz")
    expected = union_clean(spark, sf001, received.where(~faulty))
    assert received.where(faulty).count() > 0
    assert_same_as_rows(got, [tuple(r) for r in expected.collect()])
    store = ListingStore(spark, str(tmp_path))
    assert_same_as_rows(store.summary.read(), [tuple(r) for r in summary.stock_summary(expected).collect()])
    store.withdraw(received.where(faulty).select("archive_name"))
    assert rows(store.cleaned.read()) == rows(got)
    store.merge(arch.archive_feed_fields(received.where(faulty)))
    assert_same_as_rows(store.cleaned.read(), [tuple(r) for r in union_clean(spark, sf001).collect()])


def test_a_small_batch_rewrites_only_its_buckets(spark, sf0001, tmp_path):
    store = ListingStore(spark, str(tmp_path), buckets=32)
    store.load_feed(raw_listings(spark, sf0001))
    store.update_summary()
    cleaned, stocks = store.cleaned.version(), store.summary.version()
    store.merge(feed(spark, ("a.zip", "new vin", "new stock", "7")))
    store.update_summary()
    assert len(store.cleaned.changed_since(cleaned)) == len(store.summary.changed_since(stocks)) == 1
    assert store.summary.read().where("stock_num = 'new stock'").collect() == [("new stock", 7.0, 5.0, 1)]


def test_a_replaced_infinite_price_leaves_no_trace_in_the_summary(spark, tmp_path):
    store = ListingStore(spark, str(tmp_path), buckets=3)
    store.load_feed(feed(spark, ("", "a", "S", "1e999"), ("", "b", "S", "4"), ("", "c", "T", "1")))
    assert sorted(store.update_summary().collect()) == [("S", math.inf, 5.0, 2), ("T", 1.0, 5.0, 1)]
    moved = feed(spark, ("x.zip", "c", "T", "0"), ("x.zip", "a", "S", "8"), ("x.zip", "c", "S", "0.3"))
    for _ in range(2):
        store.merge(moved)
        assert store.update_summary().collect() == [("S", pytest.approx(4.1), 5.0, 3)]
    store.withdraw(spark.createDataFrame([("x.zip",)], "name string"))
    assert sorted(store.update_summary().collect()) == [("S", math.inf, 5.0, 2), ("T", 1.0, 5.0, 1)]


def test_a_summary_that_missed_a_merge_catches_up(spark, tmp_path):
    store = ListingStore(spark, str(tmp_path), buckets=3)
    store.load_feed(feed(spark, ("", "a", "S", "1")))
    store.merge(feed(spark, ("x", "a", "T", "2")))
    store.merge(feed(spark, ("y", None, None, "3"), ("y", "b", "T", "4")))
    assert sorted(store.update_summary().collect(), key=str) == [("S", 1.0, 5.0, 1), ("T", 4.0, 5.0, 1), (None, 3.0, 5.0, 0)]
    assert store.cleaned.read().count() == 3


def test_exact_sums_forget_what_was_taken_out(spark):
    values = [0.1, 1e300, -1e300, 0.2, 1e-20, -3.7e15, 2.0**60, 123456.789, -0.1, 2.0**53 + 2]
    parts = spark.createDataFrame([(v,) for v in values], "x double").select("x", exact_sums.exact_parts(F.col("x")).alias("parts"))
    for r in parts.withColumn("total", exact_sums.exact_total(F.col("parts"))).collect():
        assert sum(p["amount"] * Fraction(2) ** (30 * p["bin"]) for p in r["parts"]) == Fraction(r["x"])
        assert r["total"] == r["x"]


def test_stock_changes_add_listings_up_before_making_ledger_lines(spark, capsys):
    schema = "stock_num string, vin string, ask_price double, mileage double"
    before = [("S", f"vin {i}", i + 0.1, float(i)) for i in range(50)] + [("T", None, math.inf, math.nan), (None, "a", None, -0.5)]
    after = [*before[1:], ("T", "b", 3.0, 0.0)]
    changes = exact_sums.stock_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema))
    capsys.readouterr()
    changes.explain()
    assert "HashAggregate" in capsys.readouterr().out.split("Generate", 1)[1]
    totals = {}
    for r in changes.collect():
        totals[r["stock_num"], r["measure"]] = totals.get((r["stock_num"], r["measure"]), 0) + r["amount"] * Fraction(2) ** (30 * r["bin"])
    assert totals == {("S", "rows"): -1, ("S", "vins"): -1, ("S", "ask_price"): -Fraction(0.1),
                      ("T", "rows"): 1, ("T", "vins"): 1, ("T", "ask_price"): 3}


def test_bucketed_table_versions(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), "id long, note string", "id", buckets=4)
    assert (table.version(), table.read().count()) == (0, 0)
    table.replace(spark.range(100).selectExpr("id", "'old' note"), source=5)
    bucket = spark.range(1).select(table.bucket()).first()[0]
    ids = {r["id"] for r in table.read([bucket]).collect()}
    broken = table.read([bucket]).select("id", F.raise_error(F.lit("broken for the test")).cast("string").alias("note"))
    with pytest.raises(Exception, match="broken for the test"):
        table.replace(broken, [bucket])
    assert table.read().count() == 100
    table.replace(table.read([bucket]).selectExpr("id", "'new' note").where("id > 0"), [bucket])
    assert {r["id"] for r in table.read().where("note = 'new'").collect()} == ids - {0}
    assert (table.read().count(), table.read(version=1).count(), table.changed_since(1), table.source()) == (99, 100, [bucket], 5)
    for _ in range(3):
        table.append(spark.range(1).selectExpr("id", "'more' note"))
    table.compact(2)
    assert table.read().where("note = 'more'").count() == 3 and table.version() == 6
    table.replace(spark.range(0).selectExpr("id", "'' note"), [bucket])
    assert table.read([bucket]).count() == 0
    assert BucketedTable(spark, str(tmp_path / "t"), "id long, note string", "id", buckets=9).buckets == 4
    assert os.path.isdir(tmp_path / "t" / "manifest")
