import math

import duckdb

from forecourt.plans import listings, listings_sql, observations


def exact_ranks(values):
    return sorted(values)


def within_rank(sorted_values, q, got, tolerance):
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == got]
    return any(abs(r - target) <= tolerance for r in ranks)


def cleaned_frame(data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW car_listings AS SELECT * FROM read_parquet('{data_dir}/car_listings.parquet')")
    return con.execute(listings_sql.CLEAN_LISTINGS_SQL).fetchdf()


def test_price_quantiles_within_one_percent_of_rank(spark, sf001):
    frame = cleaned_frame(sf001)
    groups = {}
    for stock, price in zip(frame["stock_num"], frame["ask_price"]):
        groups.setdefault(None if stock is None or stock != stock else stock, []).append(price)
    rows = listings.approx_price_quantiles_job(spark, sf001).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = exact_ranks(groups[r["stock_num"]])
        assert r["n"] == len(values)
        tol = max(1, 0.01 * len(values))
        assert within_rank(values, 0.5, r["p50"], tol)
        assert within_rank(values, 0.9, r["p90"], tol)


def test_days_on_market_quantiles(spark, sf001):
    frame = cleaned_frame(sf001)
    values = exact_ranks([int(v) for v in frame["days_on_market"].dropna()])
    rows = {r["q"]: r["days"] for r in listings.approx_days_on_market_quantiles_job(spark, sf001).collect()}
    assert set(rows) == {0.5, 0.9, 0.99}
    for q, days in rows.items():
        assert within_rank(values, q, days, max(1, 0.005 * len(values)))


def test_distinct_vins_by_dealer(spark, sf001):
    con = duckdb.connect()
    exact = dict(con.execute(
        f"SELECT dealer_id, count(DISTINCT CASE WHEN vin <> '' THEN vin END) FROM "
        f"read_parquet('{sf001}/car_listings.parquet') GROUP BY dealer_id").fetchall())
    rows = listings.approx_distinct_vins_by_dealer_job(spark, sf001).collect()
    assert {r["dealer_id"] for r in rows} == set(exact)
    for r in rows:
        assert abs(r["vins_est"] - exact[r["dealer_id"]]) <= max(2, 0.05 * exact[r["dealer_id"]])


def test_heavy_hitters_include_every_dealer_above_one_percent(spark, sf001):
    con = duckdb.connect()
    counts = dict(con.execute(
        f"SELECT dealer_id, count(DISTINCT obs_id) FROM read_parquet('{sf001}/listing_observations.parquet') "
        "GROUP BY dealer_id").fetchall())
    total = sum(counts.values())
    got = {r["dealer_id"]: r["observations_est"] for r in observations.heavy_hitter_dealers_job(spark, sf001).collect()}
    assert {d for d, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[d] >= 0.009 * total and abs(c - counts[d]) <= 0.001 * total for d, c in got.items())


def test_price_changes_across_days_and_copies(spark):
    import datetime

    from forecourt.operators.observations import price_change_events

    t = datetime.datetime
    # Made-up crawl observations: a vehicle seen over three days, with a copy and a late arrival.
    rows = [
        (1, "V", 1, "S", t(2021, 1, 1, 9), t(2021, 1, 1, 9), 100.0, 1.0, 2.0),
        (2, "V", 1, "S", t(2021, 1, 1, 18), t(2021, 1, 1, 18), 90.0, 1.0, 2.0),
        (2, "V", 1, "S", t(2021, 1, 1, 18), t(2021, 1, 1, 18), 90.0, 1.0, 2.0),
        (3, "V", 1, "S", t(2021, 1, 3, 8), t(2021, 1, 3, 8), 90.0, 1.0, 2.0),
        (4, "V", 1, "S", t(2021, 1, 3, 9), t(2021, 1, 3, 9), 80.0, 1.0, 2.0),
        (5, "V", 1, "S", t(2021, 1, 2, 12), t(2021, 1, 9, 12), 95.0, 1.0, 2.0),
        (6, "W", 1, "S", t(2021, 1, 2, 12), t(2021, 1, 2, 12), None, 1.0, 2.0),
        (7, "W", 1, "S", t(2021, 1, 4, 12), t(2021, 1, 4, 12), 50.0, 1.0, 2.0),
    ]
    schema = ("obs_id long, vin string, dealer_id long, stock_num string, seen_at timestamp_ntz, "
              "received_at timestamp_ntz, ask_price double, mileage double, msrp double")
    got = sorted((r["obs_id"], r["old_price"], r["new_price"])
                 for r in price_change_events(spark.createDataFrame(rows, schema)).collect())
    assert got == [(2, 100.0, 90.0), (3, 95.0, 90.0), (4, 90.0, 80.0), (5, 90.0, 95.0)]
