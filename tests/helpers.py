"""Row comparison between Spark results and DuckDB reference SQL."""

import datetime
import math

import duckdb

TABLES = ["car_listings", "cars_served", "price_requests", "listing_observations", "listing_archives"]


def _canon(value):
    if value is None:
        return ("null",)
    if isinstance(value, float):
        return ("nan",) if math.isnan(value) else ("num", value)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, datetime.datetime):
        return ("time", value.isoformat())
    if isinstance(value, datetime.date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_canon(v) for v in value))
    return ("text", str(value))


def _close(a, b, rel):
    if a == b:
        return True
    if a[0] == b[0] == "num":
        return abs(a[1] - b[1]) <= rel * max(1.0, abs(a[1]), abs(b[1]))
    if a[0] == b[0] == "list" and len(a[1]) == len(b[1]):
        return all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return False


def spark_rows(df):
    return [tuple(_canon(v) for v in row) for row in df.collect()]


def duck_rows(sql, data_dir, tables=TABLES):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_canon(v) for v in row) for row in cur.fetchall()]


def assert_same_rows(df, sql, data_dir, rel=1e-9, tables=TABLES):
    cols, expected = duck_rows(sql, data_dir, tables)
    assert df.columns == cols
    got = sorted(spark_rows(df))
    expected = sorted(expected)
    assert len(got) == len(expected)
    bad = [(g, e) for g, e in zip(got, expected) if not all(_close(x, y, rel) for x, y in zip(g, e))]
    assert not bad, bad[:5]


def assert_same_as_rows(df, rows, rel=1e-9):
    got = sorted(spark_rows(df))
    expected = sorted(tuple(_canon(v) for v in r) for r in rows)
    assert len(got) == len(expected), (got, expected)
    bad = [(g, e) for g, e in zip(got, expected) if not all(_close(x, y, rel) for x, y in zip(g, e))]
    assert not bad, bad[:5]
