import datetime

from pyspark.sql import functions as F

from forecourt.functions import finite_decimal, parse_decimal, parse_listing_date, whole_number


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_parse_decimal_feed_text(spark):
    values = ["32500.0", " 34100 ", "$32,500", "NaN", "call", "—", "0", "-1", "36.776e3", "5.", ".5", "", None,
              "inf", "nan", "1d", "\t7\n"]
    got = one_column(spark, values, parse_decimal)
    assert got[:3] == [32500.0, 34100.0, None]
    assert got[3] != got[3]  # NaN
    assert got[4:] == [None, None, 0.0, -1.0, 36776.0, 5.0, 0.5, None, None, None, None, None, 7.0]


def test_finite_decimal_rejects_nan_and_infinity(spark):
    values = ["1e5", "nan", "inf", "35,000", "$12000", "abc", "-500", " 3.0 ", "1e400", "", None]
    assert one_column(spark, values, finite_decimal) == [100000.0, None, None, None, None, None, -500.0, 3.0,
                                                         None, None, None]


def test_whole_number(spark):
    values = ["3", "3.0", "3.", "3.5", "-1", "two", " 12 ", "99999999999", "-0", ""]
    assert one_column(spark, values, whole_number) == [3, 3, 3, None, -1, None, 12, None, 0, None]


def test_parse_listing_date(spark):
    values = ["2020-02-13", "2020-2-3", "2020-02-13 18:42:20", "2020-02-13T10:00", "2021-02-30", "02/13/2020",
              "n/a", "", None, "2020-01", "2020", " 2020-02-13"]
    d = datetime.date
    assert one_column(spark, values, parse_listing_date) == [
        d(2020, 2, 13), d(2020, 2, 3), d(2020, 2, 13), d(2020, 2, 13), None, None, None, None, None, None, None, None,
    ]


def test_text_with_a_final_line_break_is_no_number_or_date(spark):
    from pyspark.sql import functions as F

    from forecourt.functions.dates import parse_listing_date

    row = spark.createDataFrame([("2020-02-13\n",)], "d string").select(parse_listing_date(F.col("d")).alias("d")).first()
    assert row["d"] is None


def test_quotes_inside_a_field_do_not_hide_commas(spark):
    from forecourt.sources.feed import csv_field_count

    # made-up feed lines
    lines = [('a,12" rim,b,3" x,c', 5), ('"a, ""b""",c', 2), ("", 1)]
    rows = spark.createDataFrame(lines, "line string, n int").select("n", csv_field_count("line").alias("found")).collect()
    assert all(r["n"] == r["found"] for r in rows)
