"""Vehicle ids that don't hold what they should: one vehicle under two spellings, or two under one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import parse_decimal, parse_listing_date

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def vin_spellings(raw: DataFrame) -> DataFrame:
    """Pairs of different vins that are alike but for case, padding or one typing error.

    A vin's plain form has no spaces around it and A-Z for a-z. Two vins are a pair when their
    plain forms are equal (edits 0), or when inserting, deleting or replacing one character
    makes them so (edits 1). rows_a and rows_b count the raw rows of each.

    No two vins are compared that aren't close: every plain form is listed under what is left
    of it without each of its characters, and under itself. Forms that differ in one character
    meet under what they share, forms with one character more under the shorter one. A list
    holds no more forms than there are characters to put back.
    """
    trimmed = F.btrim("vin", F.lit(" "))
    vins = raw.groupBy("vin").agg(F.count(F.lit(1)).alias("rows")).withColumn("plain", F.translate(trimmed, _LOWER, _UPPER))
    vins = vins.filter(F.length("plain") > 0)
    forms = vins.select("plain").distinct()
    without = F.transform(
        F.sequence(F.lit(1), F.length("plain")),
        lambda i: F.struct(i.alias("place"), F.concat(F.substring("plain", F.lit(1), i - 1), F.substring("plain", i + 1, F.length("plain"))).alias("rest")),
    )
    listed = forms.select("plain", F.inline(F.array_append(without, F.struct(F.lit(0).alias("place"), F.col("plain").alias("rest")))))
    met = listed.groupBy("rest").agg(F.collect_list(F.struct("plain", "place")).alias("forms")).filter(F.size("forms") > 1)
    pairs = met.select("forms", F.explode("forms").alias("one")).select("one", F.explode("forms").alias("other"))
    same_place = (F.col("one.place") == F.col("other.place")) | (F.col("one.place") == 0) | (F.col("other.place") == 0)
    close = pairs.filter((F.col("one.plain") != F.col("other.plain")) & same_place).select(
        F.col("one.plain").alias("plain"), F.col("other.plain").alias("near"), F.lit(1).alias("edits")
    ).distinct()
    near = close.unionByName(forms.select("plain", F.col("plain").alias("near"), F.lit(0).alias("edits")))
    first = vins.select("plain", F.col("vin").alias("vin_a"), F.col("rows").alias("rows_a"))
    second = vins.select(F.col("plain").alias("near"), F.col("vin").alias("vin_b"), F.col("rows").alias("rows_b"))
    return near.join(first, "plain").join(second, "near").filter("vin_a < vin_b").select("vin_a", "vin_b", "edits", "rows_a", "rows_b")


def odometer_rollbacks(raw: DataFrame, obs: DataFrame) -> DataFrame:
    """Vehicles read with fewer miles than on an earlier day, in the feed or by the crawl.

    readings counts a vehicle's distinct pairs of day and mileage, first_rollback is the first
    day on which a reading lies below an earlier day's, and largest_drop the most miles by
    which one does. Readings shrink to one row per vehicle and day before days are ordered.
    """
    feed = raw.select("vin", parse_listing_date("last_seen").alias("day"), parse_decimal("mileage").alias("mileage"))
    crawl = obs.select("vin", F.to_date("seen_at").alias("day"), "mileage")
    known = (F.col("vin") != "") & F.col("day").isNotNull() & (F.col("mileage") >= 0) & (F.col("mileage") < float("inf"))
    readings = feed.unionByName(crawl).filter(known).distinct()
    days = readings.groupBy("vin", "day").agg(F.count(F.lit(1)).alias("n"), F.min("mileage").alias("low"), F.max("mileage").alias("high"))
    before = Window.partitionBy("vin").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    drops = days.withColumn("drop", F.max("high").over(before) - F.col("low"))
    return drops.groupBy("vin").agg(
        F.sum("n").alias("readings"), F.min(F.when(F.col("drop") > 0, F.col("day"))).alias("first_rollback"), F.max("drop").alias("largest_drop")
    ).filter("first_rollback is not null")
