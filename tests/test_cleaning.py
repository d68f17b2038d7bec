import os

import pytest

from forecourt.operators import cleaning, summary
from forecourt.operators.serving import to_serving_rows
from forecourt.sources import read_listing_csv
from tests.helpers import assert_same_as_rows
from tests.fixtures import EXPECTED_CLEAN, EXPECTED_SUMMARY, csv_lines


def write_csv(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def cleaned_from(spark, folder):
    return cleaning.clean_listings(read_listing_csv(spark, folder))


def check_clean(df):
    rows = {r["vin"]: r for r in df.collect()}
    assert set(rows) == set(EXPECTED_CLEAN)
    for vin, (ask, dom, _) in EXPECTED_CLEAN.items():
        assert rows[vin]["ask_price"] == ask
        assert rows[vin]["days_on_market"] == dom
    assert rows["A5"]["stock_num"] is None
    assert rows["A6"]["last_seen"] is None


@pytest.mark.parametrize("variant", ["plain", "extra_columns", "renamed_header", "crlf"])
def test_clean_listings_from_csv_variants(spark, tmp_path, variant):
    text = {
        "plain": csv_lines(),
        "extra_columns": csv_lines(extra_columns=True),
        "renamed_header": csv_lines(header="VIN,Stock Number,First Seen,Last Seen,MSRP,Asking Price,Mileage"),
        "crlf": csv_lines(line_end="\r\n"),
    }[variant]
    folder = write_csv(str(tmp_path / "feed"), "listings.csv", text)
    check_clean(cleaned_from(spark, folder))


def test_stock_summary_counts_null_vin_in_averages_only(spark, tmp_path):
    folder = write_csv(str(tmp_path / "feed"), "listings.csv", csv_lines())
    rows = {r["stock_num"]: r for r in summary.stock_summary(cleaned_from(spark, folder)).collect()}
    assert set(rows) == set(EXPECTED_SUMMARY)
    for stock, (avg_price, avg_mileage, n) in EXPECTED_SUMMARY.items():
        assert rows[stock]["avg_price"] == pytest.approx(avg_price)
        assert rows[stock]["avg_mileage"] == pytest.approx(avg_mileage)
        assert rows[stock]["num_listings"] == n


def test_serving_mileage_rounds_half_to_even(spark, tmp_path):
    folder = write_csv(str(tmp_path / "feed"), "listings.csv", csv_lines())
    scored = cleaned_from(spark, folder).withColumn("predicted_price", cleaning.F.lit(None).cast("double"))
    rows = {r["vin"]: r["mileage"] for r in to_serving_rows(scored).collect()}
    assert rows == {vin: miles for vin, (_, _, miles) in EXPECTED_CLEAN.items()}
    halves = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (50001.5,)], "mileage double")
    from forecourt.operators.serving import whole_miles

    assert [r[0] for r in halves.select(whole_miles("mileage")).collect()] == [2, 4, -2, 50002]


def test_header_only_feed_gives_empty_tables(spark, tmp_path):
    folder = write_csv(str(tmp_path / "feed"), "listings.csv", "vin,stockNum,firstSeen,lastSeen,msrp,askPrice,mileage\n")
    cleaned = cleaned_from(spark, folder)
    assert cleaned.count() == 0
    assert summary.stock_summary(cleaned).count() == 0


def test_merge_equals_cleaning_the_union_and_is_idempotent(spark, tmp_path):
    text = csv_lines().split("\n")
    first = write_csv(str(tmp_path / "a"), "part.csv", "\n".join(text[:6]) + "\n")
    second = write_csv(str(tmp_path / "b"), "part.csv", "\n".join([text[0]] + text[6:]))
    kept = cleaned_from(spark, first)
    batch = cleaning.prepare_listings(read_listing_csv(spark, second))
    merged = cleaning.merge_listings(kept, batch)
    again = cleaning.merge_listings(merged, batch)
    check_clean(merged)
    assert_same_as_rows(again, [tuple(r) for r in merged.collect()])


def test_missing_number_fields_names_failed_fields(spark):
    raw = spark.createDataFrame(
        [("A", "1", "x", " 3 "), ("B", "NaN", "", None), ("C", "1", "2", "3")],
        "vin string, msrp string, ask_price string, mileage string",
    )
    got = {r["vin"]: r["missing"] for r in cleaning.missing_number_fields(raw).collect()}
    assert got == {"A": "ask_price", "B": "msrp,ask_price,mileage"}


def test_command_line_transform_from_csv(spark, tmp_path):
    from forecourt.__main__ import main

    folder = write_csv(str(tmp_path / "feed"), "listings.csv", csv_lines())
    out = str(tmp_path / "out")
    metrics = main(["transform", folder, out, "--csv"], spark=spark)
    assert "rmse" in metrics
    assert spark.read.parquet(os.path.join(out, "stage1/cleaned_listings")).count() == len(EXPECTED_CLEAN)
    assert spark.read.parquet(os.path.join(out, "stage3/stock_summary")).count() == 6
    assert spark.read.parquet(os.path.join(out, "stage2/scored_listings")).count() == len(EXPECTED_CLEAN)


def test_feed_folder_stream(spark, tmp_path):
    from forecourt.streaming.listings import read_cleaned, start_clean_stream, stream_feed_folder

    landing = str(tmp_path / "landing")
    lines = csv_lines().strip("\n").split("\n")
    write_csv(landing, "a.csv", "\n".join(lines[:7]) + "\n")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    start_clean_stream(stream_feed_folder(spark, landing), sink, ckpt)
    write_csv(landing, "b.csv", "\n".join([lines[0]] + lines[7:]) + "\n")
    start_clean_stream(stream_feed_folder(spark, landing), sink, ckpt)
    check_clean(read_cleaned(spark, sink))
