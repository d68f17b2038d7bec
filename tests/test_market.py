"""Comparisons that SQL can't state exactly, and made-up edges."""

import itertools
import statistics

import numpy as np

from forecourt.operators import market
from forecourt.operators.comparables import price_vs_comparables, typed_vehicles
from forecourt.operators.retention import mileage_steps, retention_curves
from forecourt.operators.vins import vin_spellings
from forecourt.plans.listings import raw_listings
from forecourt.plans.market import price_drift_job, value_retention_curves_job
from forecourt.plans.observations import observations


def test_price_drift_equals_full_distributions_within_its_error(spark, sf001, tmp_path):
    prices = {}
    for r in observations(spark, sf001).where("ask_price is not null and not isnan(ask_price)").dropDuplicates(["obs_id"]).collect():
        prices.setdefault(r["seen_at"].date().replace(day=1), []).append(r["ask_price"])
    found = {(r["month_a"], r["month_b"]): r for r in price_drift_job(spark, sf001, str(tmp_path)).collect()}
    assert set(found) == set(itertools.combinations(sorted(prices), 2))
    for (a, b), r in found.items():
        one, other = np.sort(prices[a]), np.sort(prices[b])
        at = np.concatenate([one, other])
        apart = np.abs(np.searchsorted(one, at, side="right") / len(one) - np.searchsorted(other, at, side="right") / len(other)).max()
        assert abs(r["drift"] - apart) <= 0.02
        assert (r["n_a"], r["n_b"]) == (len(one), len(other))
        rank = np.searchsorted(one, r["median_a"], side="left"), np.searchsorted(one, r["median_a"], side="right")
        slack = max(1, 0.01 * len(one))
        assert rank[0] - slack <= -(-len(one) // 2) <= rank[1] + slack


def test_months_can_be_summarised_in_parts(spark, sf001):
    obs = observations(spark, sf001).dropDuplicates(["obs_id"])
    parts = market.monthly_prices(obs.where("obs_id % 3 = 0")).unionByName(market.monthly_prices(obs.where("obs_id % 3 > 0")))
    whole = {r["month_b"]: r for r in market.price_drift(market.monthly_prices(obs)).collect()}
    for r in market.price_drift(market.merge_months(parts)).collect():
        assert r["n_b"] == whole[r["month_b"]]["n_b"]
        assert abs(r["median_b"] - whole[r["month_b"]]["median_b"]) < 0.05 * statistics.fmean([r["median_b"], 1])


def test_spellings_with_repeated_and_wide_characters(spark):
    # made-up ids
    vins = ["AAA", "aaa ", "AAAA", "AAB", "BAAA", "\U0001f697A", "A", "é", "É", " ", "", None, "AAA", "XAAAX"]
    found = vin_spellings(spark.createDataFrame([(v,) for v in vins], "vin string")).collect()
    pairs = {frozenset(p): e for *p, e in [
        ("AAA", "aaa ", 0), ("AAA", "AAAA", 1), ("aaa ", "AAAA", 1), ("AAA", "AAB", 1), ("aaa ", "AAB", 1), ("AAA", "BAAA", 1), ("aaa ", "BAAA", 1),
        ("AAAA", "BAAA", 1), ("\U0001f697A", "A", 1), ("A", "é", 1), ("A", "É", 1), ("é", "É", 1)]}
    assert {frozenset((r["vin_a"], r["vin_b"])): r["edits"] for r in found} == pairs and len(found) == len(pairs)
    assert {r["rows_a"] for r in found if r["vin_a"] == "AAA"} == {2}


def test_a_vehicle_with_a_huge_mileage_is_not_its_own_comparable(spark):
    vehicles = spark.createDataFrame([("a", "B", "M", 1e30, 5.0), ("b", "B", "M", 10.0, 7.0)], "vin string, brand_name string, model_name string, mileage double, ask_price double")
    assert [r["n_comparables"] for r in price_vs_comparables(vehicles).collect()] == [0, 0]


def _nearest_falling(shares, weights):
    """Each value as the least, over starts up to it, of the largest mean from there to an end after it."""
    sums, total = np.cumsum([0, *np.multiply(shares, weights)]), np.cumsum([0, *weights])
    n = len(shares)
    return [min(max((sums[b] - sums[a]) / (total[b] - total[a]) for b in range(i + 1, n + 1)) for a in range(i + 1)) for i in range(n)]


def test_retention_curves_are_the_nearest_that_never_rise(spark, tmp_path):
    dice = np.random.default_rng(3)
    vehicles = [(b, float(m), float(p), 100.0) for b in "AB" for m, p in zip(dice.integers(0, 60, 150), dice.integers(0, 150, 150), strict=True)]
    odd = [("C", 5.0, 120.0, 100.0), ("C", 5.0, 80.0, 0.0), ("D", 1.0, 9.0, None), ("D", 1.0, 9.0, float("inf")), ("D", 1.0, 9.0, float("nan"))]
    table = spark.createDataFrame(vehicles + odd, "brand_name string, mileage double, ask_price double, msrp double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # steps go on across batches
    try:
        mileage_steps(table).write.parquet(str(tmp_path / "steps"))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = retention_curves(spark.read.parquet(str(tmp_path / "steps"))).orderBy("brand_name", "mileage").collect()
    assert [tuple(r) for r in found if r["brand_name"] > "B"] == [("C", 5.0, 1, 1.2)]
    for brand in "AB":
        rows = [r for r in found if r["brand_name"] == brand]
        kept = {}
        for _, mileage, price, _ in (v for v in vehicles if v[0] == brand):
            kept.setdefault(mileage, []).append(price / 100)
        assert [(r["mileage"], r["listings"]) for r in rows] == [(m, len(kept[m])) for m in sorted(kept)]
        expected = _nearest_falling([statistics.fmean(kept[m]) for m in sorted(kept)], [len(kept[m]) for m in sorted(kept)])
        assert np.allclose([r["share_kept"] for r in rows], expected, rtol=1e-12)


def test_retention_curves_keep_each_brands_mean(spark, sf001, tmp_path):
    vehicles = typed_vehicles(raw_listings(spark, sf001)).where("msrp > 0 and msrp < double('inf')")
    listings = dict(vehicles.groupBy("brand_name").count().collect())
    shares = dict(vehicles.selectExpr("brand_name", "ask_price / msrp as s").groupBy("brand_name").avg("s").collect())
    rows = value_retention_curves_job(spark, sf001, str(tmp_path)).orderBy("brand_name", "mileage").collect()
    assert {r["brand_name"] for r in rows} == set(shares)
    for brand, curve in itertools.groupby(rows, key=lambda r: r["brand_name"]):
        curve = list(curve)
        assert all(a["share_kept"] >= b["share_kept"] for a, b in itertools.pairwise(curve))
        total = sum(r["listings"] for r in curve)
        assert total == listings[brand]
        assert np.isclose(sum(r["listings"] * r["share_kept"] for r in curve) / total, shares[brand])
