"""Listing cleaning: typing, completeness, dates, and one winning row per VIN.

The winner rule is a total order, so "keep the best row per VIN" is a plain
``min`` aggregate over an ordering key. The same aggregate cleans a whole feed,
merges a new batch into an already cleaned table (the min of mins is the min
of the union) and runs as streaming state, which is why all three give the
same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import empty_as_null, is_number_text, parse_decimal, parse_listing_date
from forecourt.schemas import CLEAN_COLUMNS, NUMBER_FIELDS, TEXT_FIELDS


def type_raw_listings(raw: DataFrame, keep=()) -> DataFrame:
    """Bind raw listing text to the feed's seven-field schema.

    Empty text becomes NULL; other text is kept exactly. msrp, ask_price and
    mileage are parsed with :func:`forecourt.functions.parse_decimal`. Further
    columns (dealer, brand, model) are dropped, except ``keep``, which lead.
    """
    return raw.select(
        *keep,
        *[empty_as_null(F.col(c)).alias(c) for c in TEXT_FIELDS],
        *[parse_decimal(F.col(c)).alias(c) for c in NUMBER_FIELDS],
    )


def drop_incomplete(df: DataFrame, cols=tuple(NUMBER_FIELDS)) -> DataFrame:
    """Keep rows whose ``cols`` are all neither NULL nor NaN; infinities and zeros stay."""
    return df.na.drop(subset=list(cols))


def days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end``; NULL when either is NULL, negative when reversed."""
    return F.datediff(end, start)


def with_listing_dates(df: DataFrame) -> DataFrame:
    """Parse first_seen and last_seen text into dates and add days_on_market."""
    return (
        df.withColumn("first_seen", parse_listing_date("first_seen"))
        .withColumn("last_seen", parse_listing_date("last_seen"))
        .withColumn("days_on_market", days_between(F.col("first_seen"), F.col("last_seen")))
    )


def listing_dates(raw: DataFrame) -> DataFrame:
    """Every raw row with its date texts, parsed dates and days on market."""
    first_text = empty_as_null(F.col("first_seen"))
    last_text = empty_as_null(F.col("last_seen"))
    first = parse_listing_date(first_text)
    last = parse_listing_date(last_text)
    return raw.select(
        empty_as_null(F.col("vin")).alias("vin"),
        first_text.alias("first_seen_text"),
        last_text.alias("last_seen_text"),
        first.alias("first_seen"),
        last.alias("last_seen"),
        days_between(first, last).alias("days_on_market"),
    )


# Sorts after every day number, so a NULL date loses under either direction.
_NULL_DAY = 2**31 - 1


def winner_key(then=()) -> Column:
    """Ordering key of the cleaning winner rule; the smallest key wins.

    Latest last_seen, then earliest first_seen (NULL dates lose), then lowest
    ask_price, msrp and mileage, then lowest stock_num in code-point order
    (NULL last). Dates become day numbers (negated for last_seen) with NULL as
    the largest value, so each is one integer field. The key holds every
    listing field, so the winning row is rebuilt from its key alone and the
    aggregate carries nothing else. Rows that still tie are ordered by the
    columns ``then``, lowest first and NULL last.
    """
    return F.struct(
        F.coalesce(-F.unix_date(F.col("last_seen")), F.lit(_NULL_DAY)).alias("last_day"),
        F.coalesce(F.unix_date(F.col("first_seen")), F.lit(_NULL_DAY)).alias("first_day"),
        F.col("ask_price").isNull().alias("ask_null"),
        F.col("ask_price"),
        F.col("msrp").isNull().alias("msrp_null"),
        F.col("msrp"),
        F.col("mileage").isNull().alias("mileage_null"),
        F.col("mileage"),
        F.col("stock_num").isNull().alias("stock_null"),
        F.col("stock_num"),
        *[part for c in then for part in (F.col(c).isNull().alias(f"{c}_null"), F.col(c))],
    )


def _day(number: Column, negated: bool) -> Column:
    day = -number if negated else number
    return F.when(number != F.lit(_NULL_DAY), F.date_from_unix_date(day))


def keep_winners(df: DataFrame, key: str = "vin", then=()) -> DataFrame:
    """One row per ``key`` (all NULL keys forming one): the row with the smallest winner key.

    Input needs the columns of a typed, date-parsed listing. Output has the
    cleaned listing columns, days_on_market recomputed from the winner's dates,
    and the columns ``then``, which settle ties.
    Planned as a two-phase aggregate, so duplicates within a partition are
    merged before the shuffle on ``key``.
    """
    best = df.groupBy(key).agg(F.min(winner_key(then)).alias("w"))
    return best.select(*winner_columns(key), *[F.col(f"w.{c}").alias(c) for c in then])


def winner_columns(key: str = "vin") -> list[Column]:
    """The cleaned listing's columns, from its ``key`` and its winner key ``w``."""
    first = _day(F.col("w.first_day"), negated=False)
    last = _day(F.col("w.last_day"), negated=True)
    return [
        F.col(key).alias("vin"),
        F.col("w.stock_num").alias("stock_num"),
        first.alias("first_seen"),
        last.alias("last_seen"),
        F.col("w.msrp").alias("msrp"),
        F.col("w.ask_price").alias("ask_price"),
        F.col("w.mileage").alias("mileage"),
        days_between(first, last).alias("days_on_market"),
    ]


def complete_number_text(raw: DataFrame, cols=tuple(NUMBER_FIELDS)) -> DataFrame:
    """Raw text rows whose ``cols`` all hold plain decimal numbers.

    Equivalent to typing and then :func:`drop_incomplete`, but decided on the
    text, so the filter that Catalyst pushes into the scan stays a cheap
    pattern test instead of a second copy of the number parsing.
    """
    condition = None
    for c in cols:
        ok = is_number_text(F.col(c))
        condition = ok if condition is None else condition & ok
    return raw.filter(condition)


def prepare_listings(raw: DataFrame, keep=()) -> DataFrame:
    """Raw text rows to typed, complete, date-parsed rows (before choosing winners), with the columns ``keep``."""
    complete = type_raw_listings(complete_number_text(raw), keep)
    return complete.select(
        "vin", "stock_num",
        parse_listing_date("first_seen").alias("first_seen"),
        parse_listing_date("last_seen").alias("last_seen"),
        *NUMBER_FIELDS,
        *keep,
    )


def clean_listings(raw: DataFrame) -> DataFrame:
    """Raw listing rows (text fields, as the feed delivers them) to one cleaned row per VIN."""
    return keep_winners(prepare_listings(raw)).select(*CLEAN_COLUMNS)


def merge_listings(kept: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert prepared ``incoming`` rows into a cleaned table under the winner rule.

    Equal to cleaning the union of both inputs' rows; merging the same batch
    twice changes nothing, because the winner of a set is also the winner of
    any superset that adds only losers or copies.
    """
    cols = ["vin", "stock_num", "first_seen", "last_seen", *NUMBER_FIELDS]
    return keep_winners(kept.select(*cols).unionByName(incoming.select(*cols))).select(*CLEAN_COLUMNS)


def missing_number_fields(raw: DataFrame) -> DataFrame:
    """Raw rows whose msrp, ask_price or mileage is missing, with the failed field names.

    A field is missing when it is NULL, empty, NaN or not a decimal number.
    All raw columns are kept exactly as stored; ``missing`` lists the failed
    fields joined by ',' in the order msrp, ask_price, mileage.
    """
    checks = [F.when(~F.coalesce(is_number_text(F.col(c)), F.lit(False)), F.lit(c)) for c in NUMBER_FIELDS]
    missing = F.concat_ws(",", *checks)
    return raw.withColumn("missing", missing).filter(F.col("missing") != F.lit(""))

