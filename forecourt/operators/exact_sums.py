"""Sums of doubles without rounding, from which rows can be taken out again.

A running total of doubles drifts: adding a price and taking it out later need not give the
total before. Here every double is cut into whole numbers of 30-bit units (``bin`` k counts
units of 2 ** (30 * k)), which a BIGINT adds up exactly. The totals of a group depend on its
rows alone and not on how they came and went.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT_BITS = 30
#: The lowest unit, below which amounts are dropped, and the bins that count infinities.
LOWEST_BIN, INFINITE, MINUS_INFINITE = -30, 1000, 1001
#: One line of a group's ledger: the amount of a measure in one bin.
LEDGER = "stock_num string, measure string, bin int, amount long"
#: The columns of a cleaned listing that are added up.
_MEASURES = ("ask_price", "mileage")


def exact_parts(value: Column) -> Column:
    """A double as an array of three (bin, amount), from its highest bin down; the amounts of NULL, NaN and zero are 0."""
    size, endless = F.abs(value), F.abs(value) == float("inf")
    rest = F.when((size > 0) & (size < float("inf")), value)
    top = F.greatest(F.floor(F.log2(F.abs(rest)) / UNIT_BITS).cast("int"), F.lit(LOWEST_BIN + 2))
    unit, amounts = F.pow(F.lit(2.0), top * UNIT_BITS), []
    for _ in range(3):  # a double has 53 bits, which lie in three units at most
        amounts.append((rest / unit).cast("long"))
        rest, unit = rest - amounts[-1] * unit, unit / 2.0**UNIT_BITS
    # the first part of an infinity counts it, the others stay empty
    highest = F.when(endless, F.when(value > 0, INFINITE).otherwise(MINUS_INFINITE)).otherwise(top)
    amounts[0] = F.coalesce(amounts[0], endless.cast("long"))
    return F.array(*[F.struct((highest - i).alias("bin"), F.coalesce(a, F.lit(0)).alias("amount")) for i, a in enumerate(amounts)])


def exact_total(parts: Column) -> Column:
    """The double that an array of (bin, amount) stands for, always rounded alike."""
    def count(which: int) -> Column:
        return F.exists(parts, lambda p: (p["bin"] == which) & (p["amount"] != 0))

    ordered = F.reverse(F.array_sort(F.filter(parts, lambda p: p["bin"] < INFINITE)))
    finite = F.aggregate(ordered, F.lit(0.0), lambda total, p: total + p["amount"] * F.pow(F.lit(2.0), p["bin"] * UNIT_BITS))
    up, down = count(INFINITE), count(MINUS_INFINITE)
    return (
        F.when(up & down, float("nan")).when(up, float("inf")).when(down, float("-inf")).otherwise(finite)
    )


def add_up(ledger: DataFrame) -> DataFrame:
    """One line for each stock number, measure and bin; lines that cancel out go."""
    return ledger.groupBy("stock_num", "measure", "bin").agg(F.sum("amount").alias("amount")).filter("amount != 0")


def stock_changes(removed: DataFrame, added: DataFrame) -> DataFrame:
    """Ledger lines for cleaned listings that went and came. A listing found in both leaves no trace.

    Listings are added up per stock number before they become lines, so those that stayed as
    they were make none.
    """
    def signed(listings: DataFrame, sign: int) -> DataFrame:
        return listings.select("stock_num", "vin", *_MEASURES, F.lit(sign).cast("long").alias("sign"))

    def line(measure: str, which: Column, amount: str) -> Column:
        return F.struct(F.lit(measure).alias("measure"), which.alias("bin"), F.col(amount).alias("amount"))

    listings = signed(removed, -1).unionByName(signed(added, 1)).withColumns({m: exact_parts(F.col(m)) for m in _MEASURES})
    parts = [(m, i) for m in _MEASURES for i in range(3)]
    totals = listings.groupBy("stock_num", *[F.col(m)[0]["bin"].alias(m) for m in _MEASURES]).agg(
        F.sum("sign").alias("rows"), F.sum(F.when(F.col("vin").isNotNull(), F.col("sign"))).alias("vins"),
        *[F.sum(F.col(m)[i]["amount"] * F.col("sign")).alias(f"{m}_{i}") for m, i in parts],
    )
    lines = [line(count, F.lit(0), count) for count in ("rows", "vins")] + [line(m, F.col(m) - i, f"{m}_{i}") for m, i in parts]
    return add_up(totals.select("stock_num", F.inline(F.array(*lines))).filter("amount != 0"))


def summary_from_ledger(ledger: DataFrame) -> DataFrame:
    """The stock summary that a ledger adds up to; stock numbers without rows have none."""
    def parts(measure: str) -> Column:
        return F.collect_list(F.when(F.col("measure") == measure, F.struct("bin", "amount")))

    totals = add_up(ledger).groupBy("stock_num").agg(
        F.coalesce(F.sum(F.when(F.col("measure") == "rows", F.col("amount"))), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("measure") == "vins", F.col("amount"))), F.lit(0)).alias("num_listings"),
        parts("ask_price").alias("price"), parts("mileage").alias("miles"),
    )
    return totals.filter("rows > 0").select(
        "stock_num", (exact_total(F.col("price")) / F.col("rows")).alias("avg_price"),
        (exact_total(F.col("miles")) / F.col("rows")).alias("avg_mileage"), "num_listings",
    )
