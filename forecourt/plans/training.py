"""Training jobs: fit the asking-price model on cleaned listings and score them.

:func:`train_and_score_job` is the full stage: clean and write the cleaned
listings, split by VIN hash, fit on training rows, report held-out error, score
every cleaned row, write the scored listings and save the model.

Within one Spark application, later jobs that consume "the model saved by
training" reuse the most recent run over the same, unchanged input table
instead of fitting again (:func:`latest_training`).
"""

from __future__ import annotations

import logging
import posixpath
import threading
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import cleaning, model, price_ranges
from forecourt.plans.listings import CLEANED_STAGE, LISTINGS_TABLE, raw_listings
from forecourt.schemas import SCORED_COLUMNS
from forecourt.sources import path_exists, read_stage, write_stage
from forecourt.sources.stage import list_files
from forecourt.sources.tables import table_path
from forecourt.workspace import application_id, new_job_dir

log = logging.getLogger(__name__)

SCORED_STAGE = "stage2/scored_listings"
MODEL_STAGE = "stage2/price_model"
# Cleaned listings per training partition, and the fewest partitions. The forest depends on
# how rows are laid out, so both are fixed and never follow the size of the cluster.
TRAINING_PARTITION_ROWS = 500_000
MIN_TRAINING_PARTITIONS = 8
# Settings that tuning compares, as (depth, trees), the simplest first, and its number of folds.
TUNED_SETTINGS = [(5, 20), (5, 50), (10, 20), (10, 50)]
TUNING_FOLDS = 3


@dataclass
class TrainingRun:
    """Where one training run left its outputs, and its held-out metrics."""

    out_dir: str
    cleaned_path: str
    scored_path: str
    model_path: str
    metrics: dict
    model: PipelineModel = field(repr=False)
    num_partitions: int = 0


_RUNS: dict = {}
_RUNS_LOCK = threading.Lock()


def _input_fingerprint(spark: SparkSession, data_dir: str) -> tuple:
    """Application, table path, and its files' count, latest modification and total size:
    a changed table trains anew."""
    path = table_path(data_dir, LISTINGS_TABLE)
    files = list_files(spark, path).agg(
        F.count(F.lit(1)).alias("n"), F.max("modificationTime").alias("t"), F.sum("length").alias("size")
    ).first()
    return (application_id(spark), posixpath.abspath(path) if "://" not in path else path,
            files["n"], files["t"], files["size"])


def _forget_runs(out_dir: str) -> None:
    """Drop remembered runs whose outputs in ``out_dir`` are about to be replaced."""
    with _RUNS_LOCK:
        for key in [key for key, run in _RUNS.items() if run.out_dir.rstrip("/") == out_dir.rstrip("/")]:
            del _RUNS[key]


def train_and_score(
    cleaned: DataFrame,
    out_dir: str,
    seed: int = model.SEED,
    num_partitions: int | None = None,
) -> TrainingRun:
    """Fit on the training side of the cleaned rows, evaluate, score all rows, save.

    ``cleaned`` should be read from storage (not a long lazy plan), because the
    forest makes several passes over its input. Rows without days_on_market
    neither train nor get a prediction.
    """
    spark = cleaned.sparkSession
    parts = num_partitions or partitions_for(cleaned.count())
    _forget_runs(out_dir)
    rows = model.train_test_split(model.model_rows(cleaned), seed=seed)
    train = rows.filter(F.col("is_train")).drop("is_train")
    test = rows.filter(~F.col("is_train")).drop("is_train")

    fitted = model.fit_price_model(train, parts, seed=seed)

    train_mean = train.agg(F.avg("label")).scalar()
    scored_test = model.predict_price(fitted, test, out_col="prediction")
    metrics_row = model.regression_metrics(scored_test, train_mean).first()
    metrics = metrics_row.asDict() if metrics_row else {}
    log.info("price model test RMSE %s (n_test=%s)", metrics.get("rmse"), metrics.get("n_test"))

    scored_path = posixpath.join(out_dir, SCORED_STAGE)
    model_path = posixpath.join(out_dir, MODEL_STAGE)
    write_stage(model.predict_price(fitted, cleaned).select(*SCORED_COLUMNS), scored_path)
    model.save_model(fitted, model_path)
    return TrainingRun(
        out_dir=out_dir,
        cleaned_path="",
        scored_path=scored_path,
        model_path=model_path,
        metrics=metrics,
        model=fitted,
        num_partitions=parts,
    )


def partitions_for(rows: int) -> int:
    """Training partitions for so many cleaned rows, alike on every cluster."""
    return max(MIN_TRAINING_PARTITIONS, -(-rows // TRAINING_PARTITION_ROWS))


def training_partitions(spark: SparkSession, cleaned_path: str) -> int:
    """Training partitions for a cleaned stage, by its exact row count (read from Parquet footers)."""
    return partitions_for(read_stage(spark, cleaned_path).count())


def run_training(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = model.SEED) -> TrainingRun:
    """Clean (writing the cleaned stage), then train, evaluate, score and save."""
    out = out_dir or new_job_dir(spark, "train_and_score")
    _forget_runs(out)
    cleaned_path = posixpath.join(out, CLEANED_STAGE)
    write_stage(cleaning.clean_listings(raw_listings(spark, data_dir)), cleaned_path)
    run = train_and_score(read_stage(spark, cleaned_path), out, seed=seed,
                          num_partitions=training_partitions(spark, cleaned_path))
    run.cleaned_path = cleaned_path
    with _RUNS_LOCK:
        _RUNS[(_input_fingerprint(spark, data_dir), seed)] = run
    return run


def latest_training(spark: SparkSession, data_dir: str, seed: int = model.SEED) -> TrainingRun:
    """The latest training run of this application over the unchanged input, else a new one."""
    key = (_input_fingerprint(spark, data_dir), seed)
    with _RUNS_LOCK:
        run = _RUNS.get(key)
    if run is not None and path_exists(spark, run.model_path) and path_exists(spark, run.scored_path):
        return run
    return run_training(spark, data_dir, seed=seed)


def train_and_score_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scored cleaned listings (cleaned columns plus predicted_price), as written."""
    run = run_training(spark, data_dir, out_dir)
    return read_stage(spark, run.scored_path)


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's rows: vin, features [mileage, msrp, days_on_market] and label."""
    return model.feature_table(cleaning.clean_listings(raw_listings(spark, data_dir)))


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """vin and is_train for every feature-table row."""
    rows = model.feature_table(cleaning.clean_listings(raw_listings(spark, data_dir)))
    return model.train_test_split(rows).select("vin", "is_train")


def fit_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows with label and the fitted forest's prediction."""
    run = latest_training(spark, data_dir)
    rows = model.train_test_split(model.model_rows(read_stage(spark, run.cleaned_path)))
    test = rows.filter(~F.col("is_train"))
    return model.predict_price(run.model, test, out_col="prediction").select("vin", "label", "prediction")


def evaluate_rmse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: n_test, rmse, baseline_rmse and label_sd of the held-out rows."""
    run = latest_training(spark, data_dir)
    rows = model.train_test_split(model.model_rows(read_stage(spark, run.cleaned_path)))
    train_mean = rows.filter(F.col("is_train")).agg(F.avg("label")).scalar()
    test = model.predict_price(run.model, rows.filter(~F.col("is_train")), out_col="prediction")
    return model.regression_metrics(test, train_mean)


def score_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned listing scored by the saved model (loaded from storage)."""
    run = latest_training(spark, data_dir)
    saved = model.load_model(run.model_path)
    cleaned = read_stage(spark, run.cleaned_path)
    return model.predict_price(saved, cleaned).select("vin", "predicted_price")


def model_roundtrip_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the fitted model (twice, replacing), load it, and compare predictions row by row."""
    run = latest_training(spark, data_dir)
    out = out_dir or new_job_dir(spark, "model_roundtrip")
    path = posixpath.join(out, MODEL_STAGE)
    model.save_model(run.model, path)
    model.save_model(run.model, path)
    loaded = model.load_model(path)
    rows = model.model_rows(read_stage(spark, run.cleaned_path))
    original = model.predict_price(run.model, rows, out_col="original")
    both = model.predict_price(loaded, original, out_col="reloaded")
    return both.select(
        "vin", "original", "reloaded",
        F.col("original").eqNullSafe(F.col("reloaded")).alias("equal"),
    )


def tune_price_model_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare forest sizes by cross-validation on the training rows; test the best on the held-out rows.

    One row per setting with its cross-validated error. The setting with the lowest one is
    selected (ties: lower depth, then fewer trees), fitted again on all training rows and
    saved, and only its row has the error on the test rows.
    """
    out = out_dir or new_job_dir(spark, "tune_price_model")
    path = posixpath.join(out, "stage2/model_rows")
    rows = model.model_rows(cleaning.clean_listings(raw_listings(spark, data_dir)))
    write_stage(model.train_test_split(rows).withColumn("fold", model.fold_number(TUNING_FOLDS)), path)
    rows = read_stage(spark, path)
    train, parts = rows.filter("is_train"), partitions_for(rows.count())

    settings = [{"maxDepth": depth, "numTrees": trees} for depth, trees in TUNED_SETTINGS]
    errors = dict(zip(TUNED_SETTINGS, model.cross_validated_rmse(train, TUNING_FOLDS, parts, settings)))
    best = min(TUNED_SETTINGS, key=lambda setting: (errors[setting], setting))
    fitted = model.fit_price_model(train, parts, maxDepth=best[0], numTrees=best[1])
    model.save_model(fitted, posixpath.join(out, MODEL_STAGE))
    test_rmse = model.prediction_rmse(model.predict_price(fitted, rows.filter("not is_train"), out_col="prediction"))
    return spark.createDataFrame(
        [(*s, errors[s], s == best, test_rmse if s == best else None) for s in TUNED_SETTINGS],
        "max_depth int, num_trees int, cv_rmse double, selected boolean, test_rmse double",
    )


def price_ranges_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every listing's asking price against a range around its prediction that holds nine in ten."""
    path = posixpath.join(out_dir or new_job_dir(spark, "price_ranges"), "stage2/model_rows")
    write_stage(model.train_test_split(model.model_rows(cleaning.clean_listings(raw_listings(spark, data_dir)))), path)
    rows = read_stage(spark, path)
    return price_ranges.price_ranges(rows, partitions_for(rows.count()))


def transform(spark: SparkSession, raw: DataFrame, out_dir: str, seed: int = model.SEED) -> TrainingRun:
    """The whole transform stage over raw feed rows: clean, train and score, summarise.

    Writes ``stage1/cleaned_listings``, ``stage2/scored_listings``,
    ``stage2/price_model`` and ``stage3/stock_summary`` under ``out_dir``.
    """
    from forecourt.operators.summary import stock_summary
    from forecourt.plans.listings import SUMMARY_STAGE

    _forget_runs(out_dir)
    cleaned_path = posixpath.join(out_dir, CLEANED_STAGE)
    write_stage(cleaning.clean_listings(raw), cleaned_path)
    cleaned = read_stage(spark, cleaned_path)
    run = train_and_score(cleaned, out_dir, seed=seed, num_partitions=training_partitions(spark, cleaned_path))
    run.cleaned_path = cleaned_path
    write_stage(stock_summary(cleaned), posixpath.join(out_dir, SUMMARY_STAGE))
    return run


def transform_run_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the transform stage on the listing table; return the stock summary it wrote."""
    from forecourt.plans.listings import SUMMARY_STAGE

    out = out_dir or new_job_dir(spark, "transform_run")
    transform(spark, raw_listings(spark, data_dir), out)
    return read_stage(spark, posixpath.join(out, SUMMARY_STAGE))
