import os

import pytest
from pyspark.sql import functions as F

from forecourt.operators import model
from forecourt.plans import serving, training
from forecourt.plans.listings import raw_listings


@pytest.fixture(scope="module")
def run(spark, sf001):
    return training.latest_training(spark, sf001)


@pytest.fixture(scope="module")
def rows(spark, run):
    return model.train_test_split(model.model_rows(spark.read.parquet(run.cleaned_path))).cache()


def label_range(rows):
    lo, hi = rows.filter("is_train").agg(F.min("label"), F.max("label")).first()
    return lo, hi


def test_scored_rows_keep_cleaned_columns_and_range(spark, sf001, run, rows):
    scored = spark.read.parquet(run.scored_path)
    cleaned = spark.read.parquet(run.cleaned_path)
    assert scored.columns == cleaned.columns + ["predicted_price"]
    assert scored.count() == cleaned.count()
    assert scored.filter(F.col("days_on_market").isNull() & F.col("predicted_price").isNotNull()).count() == 0
    assert scored.filter(F.col("days_on_market").isNotNull() & F.col("predicted_price").isNull()).count() == 0
    lo, hi = label_range(rows)
    assert scored.filter((F.col("predicted_price") < lo) | (F.col("predicted_price") > hi)).count() == 0


def test_model_beats_predicting_the_mean(run):
    m = run.metrics
    assert m["rmse"] < m["baseline_rmse"]
    assert m["n_test"] > 0


def test_refit_on_same_layout_is_identical(spark, rows):
    train = rows.filter("is_train").drop("is_train")
    test = rows.filter("not is_train").drop("is_train")
    first = model.predict_price(model.fit_price_model(train, 4), test, "p1")
    second = model.predict_price(model.fit_price_model(train, 4), first, "p2")
    assert second.filter(~F.col("p1").eqNullSafe(F.col("p2"))).count() == 0


def test_model_roundtrip_is_exact(spark, sf001, tmp_path):
    out = training.model_roundtrip_job(spark, sf001, str(tmp_path))
    assert out.filter(~F.col("equal")).count() == 0
    assert out.count() == model.feature_table(training.cleaning.clean_listings(raw_listings(spark, sf001))).count()


def test_split_depends_only_on_the_key(spark, sf001, rows):
    again = model.train_test_split(rows.drop("is_train").repartition(7).orderBy(F.rand(3)))
    joined = rows.select("vin", "is_train").join(again.select("vin", F.col("is_train").alias("b")), "vin")
    assert joined.filter(F.col("is_train") != F.col("b")).count() == 0
    share = rows.agg(F.avg(F.col("is_train").cast("double"))).first()[0]
    assert share == pytest.approx(0.8, abs=0.02)


def test_split_share_on_a_large_table(spark):
    keys = spark.range(200_000).select(F.concat(F.lit("VIN"), F.col("id").cast("string")).alias("vin"))
    share = model.train_test_split(keys).agg(F.avg(F.col("is_train").cast("double"))).first()[0]
    assert share == pytest.approx(0.8, abs=0.01)


def test_rescore_served_changes_only_predictions(spark, sf001, run):
    rescored = serving.rescore_served_job(spark, sf001)
    served = serving.served(spark, sf001)
    cols = [c for c in served.columns if c != "predicted_price"]
    assert rescored.select(*cols).exceptAll(served.select(*cols)).count() == 0
    assert rescored.count() == served.count()
    missing = F.col("mileage").isNull() | F.col("msrp").isNull() | F.col("days_on_market").isNull()
    assert rescored.filter(missing & F.col("predicted_price").isNotNull()).count() == 0


def test_train_and_score_writes_model_and_scored_stage(run):
    assert os.path.isdir(run.model_path.replace("file:", ""))
    assert os.path.isdir(run.scored_path.replace("file:", ""))


def test_rmse_agrees_with_regression_evaluator(spark, sf001, run):
    from pyspark.ml.evaluation import RegressionEvaluator

    held_out = training.fit_forest_job(spark, sf001)
    evaluator = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse")
    metrics = training.evaluate_rmse_job(spark, sf001).first()
    assert metrics["rmse"] == pytest.approx(evaluator.evaluate(held_out), rel=1e-9)
    assert metrics["n_test"] == held_out.count()
    assert metrics["rmse"] == pytest.approx(run.metrics["rmse"], rel=1e-9)


def test_training_layout_depends_on_the_rows_alone():
    from forecourt.plans.training import partitions_for

    assert partitions_for(10) == partitions_for(1_000) == 8
    assert partitions_for(10_000_000) == 20


def test_training_into_a_shared_folder_never_mixes_tables(spark, tmp_path):
    import os

    from forecourt.plans import training

    first, second = (os.path.join(os.environ["TEST_DATA_DIR"], sf) for sf in ("sf0.001", "sf0.01"))
    training.run_training(spark, first, str(tmp_path / "out"))
    training.run_training(spark, second, str(tmp_path / "out"))
    cleaned = training.feature_table_job(spark, first).count()
    assert cleaned <= training.score_listings_job(spark, first).count() < 2 * cleaned + 1000


def test_tuning_selects_the_lowest_cross_validated_error(spark, sf0001, out_dir):
    rows = training.tune_price_model_job(spark, sf0001, out_dir).collect()
    assert [(r["max_depth"], r["num_trees"]) for r in rows] == [(5, 20), (5, 50), (10, 20), (10, 50)]
    best = min(rows, key=lambda r: (r["cv_rmse"], r["max_depth"], r["num_trees"]))
    assert [r["selected"] for r in rows] == [r is best for r in rows]
    assert [r["test_rmse"] is not None for r in rows] == [r is best for r in rows]

    # the reported error is that of a forest fitted on all training rows, and the saved one is that forest
    used = spark.read.parquet(os.path.join(out_dir, "stage2/model_rows"))
    saved = model.load_model(os.path.join(out_dir, training.MODEL_STAGE))
    scored = model.predict_price(saved, used.filter("not is_train"), out_col="prediction")
    assert abs(model.prediction_rmse(scored) - best["test_rmse"]) < 1e-6
    label_sd = used.filter("is_train").selectExpr("stddev_pop(label)").first()[0]
    assert all(r["cv_rmse"] < label_sd for r in rows)


def test_large_tables_are_fitted_on_few_weighted_rows(spark, tmp_path):
    listings = spark.range(6000).selectExpr(
        "concat('VIN', id) vin", "1e4D * (id % 4) mileage", "3e4D + 7e3D * (id % 3) msrp", "10D * (id % 5) days_on_market",
        "2e4D - 3e3D * (id % 4) + 2e3D * (id % 3) - 150D * (id % 5) + pmod(hash(id), 5000) label",
    )
    single, grouped = model.training_set(listings, 4), model.training_set(listings, 4, max_rows=300)
    assert single.rows.count() == 6000
    assert grouped.rows.count() <= 300 + 4 * 3 * 5

    # without chance in the choice of rows, both give the same forest
    scored = listings
    for name, laid_out in {"a": single, "b": grouped}.items():
        scored = model.predict_price(model.fit_training_set(laid_out, 7, bootstrap=False), scored, name)
    assert scored.filter("abs(a - b) > 1e-6").count() == 0
    assert scored.select("a").distinct().count() > 10

    # no listing is left out, not even one without mileage
    partly = listings.withColumn("mileage", F.expr("if(label % 10 < 1, null, mileage)"))
    partly = partly.withColumn("msrp", F.lit(3e4))
    laid_out = model.training_set(partly, 4, max_rows=300)
    weighted = laid_out.rows.selectExpr("sum(weight)", "sum(weight * label)").first()
    assert tuple(weighted) == pytest.approx((6000, listings.agg(F.sum("label")).first()[0]))

    # such a model can be saved, and gives no prediction where a feature is missing
    model.save_model(model.fit_training_set(laid_out, numTrees=3), str(tmp_path / "model"))
    scored = model.predict_price(model.load_model(str(tmp_path / "model")), partly)
    assert scored.filter("(mileage is null) != (predicted_price is null)").count() == 0


def test_price_ranges_hold_nine_in_ten_untouched_listings(spark, sf001, tmp_path):
    found = training.price_ranges_job(spark, sf001, str(tmp_path)).toPandas()
    test = found[~found.is_train]
    assert abs((test.position == "within").mean() - 0.9) <= 0.03 + len(test) ** -0.5
    assert ((found.low_price <= found.predicted_price) & (found.predicted_price <= found.high_price)).all()
    low, high = found[found.is_train].ask_price.quantile([0.05, 0.95])
    assert (test.high_price - test.low_price).mean() < high - low
    assert set(found.position) == {"below", "within", "above"}


def test_error_bounds_take_ranks_from_both_ends(spark):
    from forecourt.operators.price_ranges import error_bounds

    scored = spark.range(1, 100).selectExpr("100.0 + id - 0.5 label", "100.0D prediction")
    assert error_bounds(scored) == (0.0, 95.0)
    assert error_bounds(scored.limit(3)) == (float("inf"),) * 2
