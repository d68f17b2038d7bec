import csv
import io
import zipfile

from forecourt.operators import cleaning
from forecourt.plans.archives import archive_feed_fields, extract_archives
from forecourt.sources import archive_lines, archive_manifest, read_archive_folder
from tests.fixtures import EXPECTED_CLEAN, csv_lines
from tests.test_cleaning import check_clean

BOM = "﻿"


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members:
            zf.writestr(name, text.encode("utf-8"))
    return buf.getvalue()


# Made-up feed members covering the shapes archives arrive in.
MEMBERS = {
    "a.zip": [
        ("m0.csv", BOM + "VIN,Stock Number,First Seen,Last Seen,MSRP,Asking Price,Mileage\r\n"
                   "V1,S1,2020-01-01,2020-01-05, 100 ,90,10\r\n\r\n"),
        ("m1.csv", "vin,stockNum,firstSeen,lastSeen,msrp,askPrice,mileage,dealerID,brandName,modelName\n"
                   'V2,S2,2020-2-3,2020-02-13 10:00:00,200,$1,20,7,Brand,"Model, with comma"\n'
                   "V3,S3,2020-03-01\n"
                   'V5,"S""5",2020-01-01,2020-01-02,1,2,3,8,Brand,"A \\"B\\" \\\\ C"\n'),
        ("notes.txt", "not a feed member\n"),
    ],
    "b.zip": [
        ("only_header.csv", "vin,stock_num,first_seen,last_seen,msrp,ask_price,mileage\n"),
        ("m2.csv", "vin,stock_num,first_seen,last_seen,msrp,ask_price,mileage\nV1,S1,2020-01-01,2020-01-09,100,NaN,10\n"
                   "V4,,,,,,"),
    ],
}


def archives_df(spark, members=MEMBERS):
    rows = [(name, make_zip(m)) for name, m in members.items()]
    return spark.createDataFrame(rows, "archive_name string, content binary")


def python_lines(members):
    """Brute force: every (archive, member, line_no, fields) of the CSV members, header and blanks skipped."""
    out = []
    for archive, ms in members.items():
        for name, text in ms:
            if not name.endswith(".csv"):
                continue
            for i, line in enumerate(text.lstrip(BOM).split("\n"), 1):
                line = line.rstrip("\r")
                if i == 1 or not line.strip():
                    continue
                out.append((archive, name, i, next(csv.reader([line]))))
    return out


def test_extract_archives_binds_fields_by_position(spark):
    got = {(r["archive_name"], r["member_name"], r["line_no"]): r for r in extract_archives(archives_df(spark)).collect()}
    expected = python_lines(MEMBERS)
    assert set(got) == {(a, m, i) for a, m, i, _ in expected}
    for a, m, i, fields in expected:
        r = got[(a, m, i)]
        padded = (fields + [None] * 7)[:7]
        for i, name in enumerate(("vin", "stock_num", "first_seen", "last_seen")):
            assert r[name] == (padded[i] or None), (name, fields)
    v2 = got[("a.zip", "m1.csv", 2)]
    assert (v2["msrp"], v2["ask_price"], v2["mileage"]) == (200.0, None, 20.0)
    assert got[("a.zip", "m0.csv", 2)]["msrp"] == 100.0
    assert got[("b.zip", "m2.csv", 2)]["ask_price"] != got[("b.zip", "m2.csv", 2)]["ask_price"]  # NaN
    assert got[("a.zip", "m1.csv", 3)]["last_seen"] is None


def test_archive_manifest(spark):
    rows = {(r["archive_name"], r["member_name"]): r for r in archive_manifest(archive_lines(archives_df(spark))).collect()}
    assert set(rows) == {("a.zip", "m0.csv"), ("a.zip", "m1.csv"), ("b.zip", "only_header.csv"), ("b.zip", "m2.csv")}
    m0 = rows[("a.zip", "m0.csv")]
    assert m0["header"].startswith("VIN,Stock Number") and m0["n_fields"] == 7
    assert (m0["data_lines"], m0["header_only"], m0["short_lines"]) == (1, False, 0)
    m1 = rows[("a.zip", "m1.csv")]
    assert (m1["n_fields"], m1["data_lines"], m1["short_lines"]) == (10, 3, 1)
    assert rows[("b.zip", "only_header.csv")]["header_only"] is True
    assert rows[("b.zip", "m2.csv")]["short_lines"] == 0


def test_clean_from_archives_is_independent_of_how_lines_are_split(spark):
    lines = csv_lines(extra_columns=True).strip("\n").split("\n")
    header, body = lines[0], lines[1:]
    spread = {
        "one.zip": [("x.csv", header + "\n" + "\n".join(body[:4]) + "\n")],
        "two.zip": [("y.csv", BOM + "VIN,Stock Number,First Seen,Last Seen,MSRP,Asking Price,Mileage\r\n"
                     + "\r\n".join(body[4:9]) + "\r\n\r\n"),
                    ("z.csv", header + "\n" + "\n".join(body[9:]))],
    }
    cleaned = cleaning.clean_listings(archive_feed_fields(archives_df(spark, spread)))
    check_clean(cleaned)
    assert cleaned.count() == len(EXPECTED_CLEAN)


def test_read_archive_folder(spark, tmp_path):
    for name, members in MEMBERS.items():
        (tmp_path / name).write_bytes(make_zip(members))
    (tmp_path / "readme.txt").write_text("ignored")
    archives = read_archive_folder(spark, str(tmp_path))
    assert sorted(r["archive_name"] for r in archives.collect()) == ["a.zip", "b.zip"]
    assert extract_archives(archives).count() == len(python_lines(MEMBERS))


def test_unreadable_archive_is_named(spark):
    import pytest

    # Made-up bytes that are not a ZIP file.
    bad = spark.createDataFrame([("broken.zip", b"not a zip")], "archive_name string, content binary")
    with pytest.raises(Exception, match="broken.zip"):
        extract_archives(bad).collect()
