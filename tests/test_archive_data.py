"""Archive jobs on the real archive table, against a plain-Python reading of the same ZIP files."""

import csv
import io
import zipfile

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

from forecourt.plans import archives, listings_sql
from forecourt.streaming import archives as stream_archives
from tests.helpers import _canon, spark_rows

FIELDS = ["vin", "stock_num", "first_seen", "last_seen", "msrp", "ask_price", "mileage"]


def member_lines(content):
    """(member, line_no, text, is_header) for every line of every CSV member."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        for info in zf.infolist():
            if info.is_dir() or not info.filename.lower().endswith(".csv"):
                continue
            text = zf.read(info).decode("utf-8", errors="replace")
            if text.startswith("﻿"):
                text = text[1:]
            pieces = text.split("\n")
            if pieces and pieces[-1] == "":
                pieces.pop()
            for i, line in enumerate(pieces, 1):
                yield info.filename, i, line[:-1] if line.endswith("\r") else line, i == 1


@pytest.fixture(scope="module")
def brute(sf001):
    table = pq.read_table(f"{sf001}/listing_archives.parquet").to_pydict()
    lines, manifest = [], {}
    for name, content in zip(table["archive_name"], table["content"]):
        for member, no, text, header in member_lines(content):
            key = (name, member)
            if header:
                manifest[key] = {"header": text, "n_fields": len(next(csv.reader([text]), [""])) or 1,
                                 "data_lines": 0, "short_lines": 0}
                continue
            if not text.strip():
                continue
            fields = next(csv.reader([text]))
            manifest[key]["data_lines"] += 1
            manifest[key]["short_lines"] += len(fields) < 7
            row = (fields + [None] * 7)[:7]
            lines.append({"archive_name": name, "member_name": member, "line_no": no,
                          **{f: (v if v != "" else None) for f, v in zip(FIELDS, row)}})
    return pd.DataFrame(lines), manifest


def clean_sql_rows(frame):
    con = duckdb.connect()
    con.register("car_listings", frame)
    return sorted(tuple(_canon(v) for v in r) for r in con.execute(listings_sql.CLEAN_LISTINGS_SQL).fetchall())


def test_extract_archives_lines(spark, sf001, brute):
    frame, _ = brute
    got = {(r["archive_name"], r["member_name"], r["line_no"]): r for r in archives.extract_archives_job(spark, sf001).collect()}
    assert len(got) == len(frame)
    for rec in frame.to_dict("records"):
        r = got[(rec["archive_name"], rec["member_name"], rec["line_no"])]
        assert [r[f] for f in ("vin", "stock_num", "first_seen", "last_seen")] == [
            rec[f] for f in ("vin", "stock_num", "first_seen", "last_seen")]


def test_archive_manifest_counts(spark, sf001, brute):
    _, manifest = brute
    got = {(r["archive_name"], r["member_name"]): r for r in archives.archive_manifest_job(spark, sf001).collect()}
    assert set(got) == set(manifest)
    for key, m in manifest.items():
        r = got[key]
        assert (r["header"], r["n_fields"], r["data_lines"], r["short_lines"], r["header_only"]) == (
            m["header"], m["n_fields"], m["data_lines"], m["short_lines"], m["data_lines"] == 0)


@pytest.mark.parametrize("job", [archives.clean_from_archives_job, stream_archives.incremental_clean_archives_job],
                         ids=["batch", "stream"])
def test_clean_from_archives_equals_cleaning_sql(spark, sf001, brute, job):
    frame, _ = brute
    assert sorted(spark_rows(job(spark, sf001))) == clean_sql_rows(frame[FIELDS])


def test_merge_archive_batch_equals_cleaning_sql_over_the_union(spark, sf001, brute):
    frame, _ = brute
    main = pq.read_table(f"{sf001}/car_listings.parquet", columns=FIELDS).to_pandas()
    union = pd.concat([main, frame[FIELDS]], ignore_index=True)
    assert sorted(spark_rows(archives.merge_archive_batch_job(spark, sf001))) == clean_sql_rows(union)
