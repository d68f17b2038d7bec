"""Refreshing the serving table, and how merges move the stock summary."""

from pyspark.sql import functions as F
from forecourt.operators import summary
from forecourt.operators.cleaning import clean_listings
from forecourt.plans import archives
from forecourt.plans.listings import raw_listings
from forecourt.plans.serving import  FolderServingTable
from forecourt.sources import VersionedTable
from tests.helpers import assert_same_as_rows
from tests.test_incremental import union_clean


def test_stock_summary_changes(spark, sf0001, tmp_path):
    got = archives.stock_summary_changes_job(spark, sf0001, str(tmp_path)).cache()
    before = clean_listings(raw_listings(spark, sf0001))
    after = union_clean(spark, sf0001)
    for side, rows in (("before", before), ("after", after)):
        fresh = summary.stock_summary(rows).select("stock_num", "avg_price", "num_listings")
        held = got.where(F.col(f"avg_price_{side}").isNotNull()).select("stock_num", f"avg_price_{side}", f"num_listings_{side}")
        assert_same_as_rows(held, [tuple(r) for r in fresh.collect()])
    new = after.select("vin").subtract(before.select("vin")).where("vin is not null").count()
    assert got.agg(F.sum("num_listings_change")).first()[0] == new
    assert got.where("not avg_price_change <=> avg_price_after - avg_price_before").count() == 0


def test_a_failed_write_leaves_the_last_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert not table.exists()
    table.replace(spark.range(3))
    broken = spark.range(5).select(F.when(F.col("id") < 9, F.raise_error(F.lit("broken for the test"))).cast("long").alias("id"))
    try:
        table.replace(broken)
    except Exception as error:
        assert "broken for the test" in str(error)
    first = table.read()
    assert first.count() == 3
    table.replace(first.where("id > 0"))
    assert (table.read().count(), first.count()) == (2, 3)
