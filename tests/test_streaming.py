"""Streams stopped part-way and restarted from their checkpoint end where one full run ends."""

import os

import pandas as pd
import pyarrow.parquet as pq
from forecourt.plans.serving import served
from forecourt.streaming import archives as stream_archives
from forecourt.streaming import listings as stream_listings
from tests.helpers import assert_same_as_rows


def land_in_files(src_dir, name, dest_dir, parts, order_by=None):
    """Copy table ``name`` into ``dest_dir/<name>.parquet/`` as ``parts`` files, oldest first."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if order_by:
        table = table.sort_by(order_by)
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
        paths.append(path)
    return folder, paths


def hide(paths):
    """Move files aside so a first run sees only the rest; returns a function putting them back."""
    moved = [(p, os.path.join(os.path.dirname(os.path.dirname(p)), "_later_" + os.path.basename(p))) for p in paths]
    for a, b in moved:
        os.rename(a, b)

    def restore():
        for a, b in moved:
            os.rename(b, a)
            os.utime(a, (1_700_000_000, 1_700_000_000))
    return restore


def test_landing_folder_of_zip_files_restart(spark, tmp_path):
    from forecourt.operators.cleaning import clean_listings
    from forecourt.plans.archives import archive_feed_fields
    from tests.fixtures import csv_lines
    from tests.helpers import assert_same_as_rows
    from tests.test_archives import make_zip

    lines = csv_lines(extra_columns=True).strip("\n").split("\n")
    header, body = lines[0], lines[1:]
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "first.zip").write_bytes(make_zip([("a.csv", header + "\n" + "\n".join(body[:6]) + "\n")]))
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    stream_archives.start_archive_clean_stream(stream_archives.stream_archive_folder(spark, str(landing)), sink, ckpt)
    (landing / "second.zip").write_bytes(make_zip([("b.csv", header + "\r\n" + "\r\n".join(body[6:]) + "\r\n")]))
    stream_archives.start_archive_clean_stream(stream_archives.stream_archive_folder(spark, str(landing)), sink, ckpt)

    whole = spark.createDataFrame(
        [("all.zip", make_zip([("c.csv", header + "\n" + "\n".join(body) + "\n")]))],
        "archive_name string, content binary")
    expected = clean_listings(archive_feed_fields(whole)).collect()
    assert_same_as_rows(stream_listings.read_cleaned(spark, sink), [tuple(r) for r in expected])
