"""The serving table: conforming scored rows, request validation, price gaps and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions import finite_decimal, format_money, whole_number
from forecourt.schemas import REQUEST_FIELDS, SERVING_NAMES, SERVING_SCHEMA

# Columns compared when deciding whether a published row changed.
COMPARED_COLUMNS = ["stocknum", "firstseen", "lastseen", "msrp", "price", "mileage", "days_on_market"]


def whole_miles(col) -> "F.Column":
    """Mileage as a whole number, rounding exact halves to even (2.5 -> 2, 50001.5 -> 50002).

    Values that do not fit a BIGINT become NULL rather than failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c, 0).try_cast("long")


def to_serving_rows(scored: DataFrame) -> DataFrame:
    """Rename and type scored listings to the serving table's columns, in its order."""
    exprs = []
    for field in SERVING_SCHEMA.fields:
        source = next(k for k, v in SERVING_NAMES.items() if v == field.name)
        value = whole_miles(source) if field.name == "mileage" else F.col(source).cast(field.dataType)
        exprs.append(value.alias(field.name))
    return scored.select(*exprs)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Type every form request and flag the invalid ones; no row is dropped.

    mileage, msrp and ask_price must read as finite decimal numbers (sign,
    fraction and exponent allowed; no commas or currency signs); days_on_market
    as a whole number of at least 0 (``3.0`` allowed). Fields are trimmed first;
    NULL or empty is invalid. ``bad_fields`` names the failed fields in form order.
    """
    days = whole_number("days_on_market")
    typed = {
        "mileage": finite_decimal("mileage"),
        "msrp": finite_decimal("msrp"),
        "days_on_market": F.when(days >= 0, days),
        "ask_price": finite_decimal("ask_price"),
    }
    staged = requests.select("request_id", *[typed[c].alias(c) for c in REQUEST_FIELDS])
    bad = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUEST_FIELDS])
    return staged.select(
        "request_id",
        *REQUEST_FIELDS,
        (bad == F.lit("")).alias("is_valid"),
        F.when(bad != F.lit(""), bad).alias("bad_fields"),
    )


def price_gaps(served: DataFrame) -> DataFrame:
    """Per served listing with a prediction: asking price minus prediction, as number and text."""
    rows = served.filter(F.col("price").isNotNull() & F.col("predicted_price").isNotNull())
    gap = F.col("price") - F.col("predicted_price")
    return rows.select(
        "vin",
        gap.alias("price_gap"),
        format_money(F.col("predicted_price")).alias("predicted_text"),
        format_money(gap).alias("gap_text"),
    )


def serving_candidates(served: DataFrame) -> DataFrame:
    """Served listings able to answer quotes: vin, whole mileage and stored prediction."""
    return served.select("vin", "mileage", "predicted_price").filter(
        F.col("mileage").isNotNull() & F.col("predicted_price").isNotNull()
    )


def serving_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per VIN, what replacing ``old`` rows by ``new`` rows would do: insert, update or delete.

    New rows with a NULL vin are ignored. A VIN in both is an update when any
    compared column differs, two NULLs counting as equal; predicted_price is
    not compared. One full outer join on vin.
    """
    o = old.select("vin", *[F.col(c).alias(f"o_{c}") for c in COMPARED_COLUMNS], F.lit(True).alias("o_here"))
    n = new.filter(F.col("vin").isNotNull()).select(
        "vin", *[F.col(c).alias(f"n_{c}") for c in COMPARED_COLUMNS], F.lit(True).alias("n_here")
    )
    joined = o.join(n, "vin", "full_outer")
    differs = None
    for c in COMPARED_COLUMNS:
        d = ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
        differs = d if differs is None else differs | d
    change = (
        F.when(F.col("o_here").isNull(), F.lit("insert"))
        .when(F.col("n_here").isNull(), F.lit("delete"))
        .when(differs, F.lit("update"))
    )
    return joined.select("vin", change.alias("change")).filter(F.col("change").isNotNull())


def upsert_by_key(existing: DataFrame, incoming: DataFrame, key: str = "vin") -> DataFrame:
    """Merge ``incoming`` into ``existing`` by ``key``: incoming rows replace whole rows.

    Keys only in ``existing`` keep their row; nothing is deleted. Incoming rows
    with a NULL key are ignored here (quarantine them first). Planned as one
    union and one shuffle on ``key``; re-merging the same input is a no-op.
    """
    cols = existing.columns
    ranked = existing.select(*cols, F.lit(1).alias("_src")).unionByName(
        incoming.filter(F.col(key).isNotNull()).select(*cols, F.lit(0).alias("_src"))
    )
    best = ranked.groupBy(key).agg(
        F.min(F.struct(F.col("_src"), *[F.col(c) for c in cols if c != key])).alias("_w")
    )
    return best.select(*[F.col(key) if c == key else F.col(f"_w.{c}").alias(c) for c in cols])


def quarantine_null_keys(df: DataFrame, key: str = "vin") -> DataFrame:
    """Rows whose ``key`` is NULL: they cannot enter a table keyed by it."""
    return df.filter(F.col(key).isNull())

