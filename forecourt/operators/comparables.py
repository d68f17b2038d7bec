"""Asking prices against comparable vehicles: same brand and model, similar mileage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import empty_as_null
from forecourt.operators.cleaning import keep_winners, prepare_listings

VEHICLE_TYPE = ["brand_name", "model_name"]
#: Comparable vehicles differ by at most this many miles.
REACH_MILES = 10_000


def typed_vehicles(raw: DataFrame) -> DataFrame:
    """Cleaned listings with the brand and model of their raw row, those that have both and finite numbers."""
    named = raw.withColumns({c: empty_as_null(F.col(c)) for c in VEHICLE_TYPE})
    cleaned = keep_winners(prepare_listings(named, VEHICLE_TYPE), then=VEHICLE_TYPE)
    finite = [F.abs(c) < float("inf") for c in ("mileage", "ask_price")]
    return cleaned.na.drop(subset=VEHICLE_TYPE).filter(finite[0] & finite[1])


def _totals_in_reach(per_mile: DataFrame, reach: int) -> DataFrame:
    """For every type and mileage, count and price total of the type's other mileages within ``reach``.

    Mileages fall into blocks as wide as the reach. What lies within reach of a mileage is
    then its own block, the upper end of the block below and the lower end of the block
    above, so three running sums over one block's rows find it. A block has at most
    ``reach`` mileages, however many vehicles the type has.
    """
    offset = F.pmod("miles", F.lit(float(reach)))
    placed = per_mile.withColumn("offset", offset).withColumn("own_block", F.col("miles") - F.col("offset"))
    steps = F.array(*[F.lit(float(step)) for step in (-reach, 0, reach)])
    seen = placed.withColumn("step", F.explode(steps)).withColumn("block", F.col("own_block") + F.col("step"))
    # next to a huge mileage the reach vanishes, and its neighbouring blocks are itself
    seen = seen.filter((F.col("step") == 0) | (F.col("block") != F.col("own_block")))

    block = Window.partitionBy(*VEHICLE_TYPE, "block")
    up, down = block.orderBy("offset"), block.orderBy(F.desc("offset"))
    start, here = Window.unboundedPreceding, Window.currentRow

    def total(column):
        def running(step, window):
            return F.coalesce(F.sum(F.when(F.col("step") == step, F.col(column))).over(window), F.lit(0))

        return (
            running(0, up.rangeBetween(start, -1)) + running(0, down.rangeBetween(start, -1))
            + running(-reach, up.rangeBetween(start, here)) + running(reach, down.rangeBetween(start, here))
        )

    summed = seen.withColumns({"near_n": total("n"), "near_total": total("total")})
    return summed.filter("step = 0").select(*VEHICLE_TYPE, "miles", "n", "total", "near_n", "near_total")


def price_vs_comparables(vehicles: DataFrame, reach: int = REACH_MILES) -> DataFrame:
    """Every vehicle's asking price next to the mean of its comparables.

    Comparables are all other vehicles of the same brand and model whose whole mileage
    (halves to even) differs by at most ``reach``. A vehicle without any has NULL for the
    mean and the gap.
    """
    rows = vehicles.withColumn("miles", F.bround("mileage", 0))
    per_mile = rows.groupBy(*VEHICLE_TYPE, "miles").agg(
        F.count(F.lit(1)).alias("n"), F.sum("ask_price").alias("total")
    )
    joined = rows.join(_totals_in_reach(per_mile, reach), [*VEHICLE_TYPE, "miles"])
    others = F.col("near_n") + F.col("n") - 1
    same_miles = F.when(F.col("n") > 1, F.col("total") - F.col("ask_price")).otherwise(0.0)
    mean = F.when(others > 0, (F.col("near_total") + same_miles) / others)
    return joined.select(
        "vin", *VEHICLE_TYPE, "ask_price",
        others.alias("n_comparables"), mean.alias("avg_price"), (F.col("ask_price") - mean).alias("price_gap"),
    )
