"""The asking-price model: features, a layout-independent split, a random forest.

The model is an MLlib ``PipelineModel`` (vector assembler + random forest), so
training runs as distributed MLlib jobs and scoring is a JVM-side expression
over any DataFrame carrying mileage, msrp and days_on_market.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product
from math import inf, nan
from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.schemas import FEATURE_COLUMNS, LABEL_COLUMN

SEED = 42
TRAIN_FRACTION = 0.8
# Forest settings: 20 trees of depth 5, 32 bins, a third of the features per split.
FOREST_PARAMS = {
    "numTrees": 20,
    "maxDepth": 5,
    "maxBins": 32,
    "featureSubsetStrategy": "onethird",
    "bootstrap": True,
    "subsamplingRate": 1.0,
    "minInstancesPerNode": 1,
    "minInfoGain": 0.0,
    "impurity": "variance",
}
# Resolution of the split hash: a row trains when its bucket is below fraction * buckets.
_SPLIT_BUCKETS = 1_000_000
# Training rows up to which a forest takes every row by itself, the partitions of the weighted rows
# that stand for a larger table, and the rows from which the bins of such a table are cut.
MAX_SINGLE_ROWS = 500_000
WEIGHTED_PARTITIONS = 12
BIN_SAMPLE_ROWS = 20_000
# Columns with the number of each feature's bin.
_BIN_COLUMNS = [f"__bin_{c}" for c in FEATURE_COLUMNS]
# Forests fitted at a time in cross-validation.
PARALLEL_FITS = 4


def model_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows that can train or be scored (days_on_market present), with label."""
    return cleaned.filter(F.col("days_on_market").isNotNull()).select(
        "vin",
        F.col("mileage").cast("double").alias("mileage"),
        F.col("msrp").cast("double").alias("msrp"),
        F.col("days_on_market").cast("double").alias("days_on_market"),
        F.col(LABEL_COLUMN).cast("double").alias("label"),
    )


def feature_table(cleaned: DataFrame) -> DataFrame:
    """vin, features [mileage, msrp, days_on_market] as doubles, and the asking price as label."""
    rows = model_rows(cleaned)
    return rows.select("vin", F.array(*[F.col(c) for c in FEATURE_COLUMNS]).alias("features"), "label")


def split_flag(key: str = "vin", fraction: float = TRAIN_FRACTION, seed: int = SEED) -> Column:
    """True for training rows: a hash of the seed and the key, so a key's side never
    depends on partitioning, row order or the other rows."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_SPLIT_BUCKETS))
    return bucket < F.lit(int(round(fraction * _SPLIT_BUCKETS)))


def train_test_split(rows: DataFrame, key: str = "vin", fraction: float = TRAIN_FRACTION, seed: int = SEED) -> DataFrame:
    """Add ``is_train``; about ``fraction`` of keys train, the rest are held out."""
    return rows.withColumn("is_train", split_flag(key, fraction, seed))


class TrainingSet(NamedTuple):
    """Persisted rows to fit on; with ``edges``, weighted rows that have their features' bins in place of values."""

    rows: DataFrame
    edges: list[list[float]] | None = None


def training_set(train: DataFrame, num_partitions: int, seed: int = SEED, key: str = "vin",
                 max_rows: int = MAX_SINGLE_ROWS) -> TrainingSet:
    """Training rows in a fixed layout, at most about ``max_rows`` of them.

    Rows are hash-partitioned by ``key`` into ``num_partitions`` and sorted within each
    partition: MLlib's bootstrap draws per partition, so a fixed layout makes a refit on
    the same rows give the same forest.

    A forest passes over its rows once per level and tree, which a large table cannot afford.
    It only tells values apart by their bins, though, so there rows in the same bins are put
    together by chance into groups of equal size, each one row with their mean label and their
    number as its weight. For given weights that leaves every split and leaf as it is, since
    labels within a group add the same to the variance on both sides of any split. The
    bootstrap draws groups instead of single rows.
    """
    count = train.count()
    if count <= max_rows:
        return TrainingSet(train.repartition(num_partitions, key).sortWithinPartitions(key).persist())
    edges = bin_edges(train, count, seed, key)
    binned = _bucketizer(edges).transform(train.fillna(nan, FEATURE_COLUMNS)).select(
        # The bucketizer marks bins as categories; without that mark the forest keeps them in order.
        *[F.col(c).alias(c, metadata={}) for c in _BIN_COLUMNS], key, "label")
    groups = F.ceil(F.col("bin_rows") * max_rows / count)
    order = [*_BIN_COLUMNS, "part"]
    grouped = (
        binned.join(F.broadcast(binned.groupBy(*_BIN_COLUMNS).agg(F.count(F.lit(1)).alias("bin_rows"))), _BIN_COLUMNS)
        .select(*_BIN_COLUMNS, "label", F.pmod(F.xxhash64(F.lit("group"), F.lit(seed), F.col(key)), groups).alias("part"))
        # Sums of doubles depend on their order.
        .repartition(num_partitions, *order).sortWithinPartitions(*order, "label")
        .groupBy(*order).agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    )
    return TrainingSet(grouped.repartition(WEIGHTED_PARTITIONS, *order).sortWithinPartitions(*order).persist(), edges)


def _bucketizer(edges: list[list[float]]) -> Bucketizer:
    return Bucketizer(inputCols=FEATURE_COLUMNS, outputCols=_BIN_COLUMNS, splitsArray=edges, handleInvalid="keep")


def bin_edges(train: DataFrame, count: int, seed: int = SEED, key: str = "vin") -> list[list[float]]:
    """Edges of each feature's bins, which hold about equally many rows, or one value each if there are few.

    As in MLlib, they come from a sample of the rows.
    """
    drawn = F.pmod(F.xxhash64(F.lit("bins"), F.lit(seed), F.col(key)), F.lit(max(1, count // BIN_SAMPLE_ROWS))) == 0
    sample = np.array(train.filter(drawn).select(*FEATURE_COLUMNS).collect(), dtype=float).reshape(-1, len(FEATURE_COLUMNS))
    bins = FOREST_PARAMS["maxBins"]
    edges = []
    for column in sample.T:
        column = column[~np.isnan(column)]
        values = np.unique(column)
        if len(values) > bins:
            cuts = np.quantile(column, np.arange(1, bins) / bins, method="higher")
            values = np.unique([values[0], *cuts])
        # A bucketizer needs one edge at least, even where all values are alike.
        edges.append([-inf, *(values[1:].tolist() or values.tolist() or [0.0]), inf])
    return edges


def price_pipeline(seed: int = SEED, **overrides) -> Pipeline:
    """Assembler of [mileage, msrp, days_on_market] followed by the forest regressor.

    ``handleInvalid="keep"`` lets rows with a missing feature pass through
    scoring; :func:`predict_price` then gives them no prediction.
    """
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features", handleInvalid="keep")
    params = {**FOREST_PARAMS, **overrides}
    forest = RandomForestRegressor(featuresCol="features", labelCol="label", predictionCol="prediction", seed=seed, **params)
    return Pipeline(stages=[assembler, forest])


def fit_training_set(laid_out: TrainingSet, seed: int = SEED, **overrides) -> PipelineModel:
    """Fit the pipeline on laid-out rows; a model of weighted rows puts the features it scores into their bins first."""
    pipeline = price_pipeline(seed, **overrides)
    if laid_out.edges is None:
        return pipeline.fit(laid_out.rows)
    assembler, forest = pipeline.getStages()
    assembler.setInputCols(_BIN_COLUMNS)
    forest.setWeightCol("weight")
    return PipelineModel([_bucketizer(laid_out.edges), *pipeline.fit(laid_out.rows).stages])


def fit_price_model(train: DataFrame, num_partitions: int, seed: int = SEED, key: str = "vin",
                    **overrides) -> PipelineModel:
    """Fit the pipeline on training rows (columns of :func:`model_rows`), laid out by :func:`training_set`.

    ``overrides`` replace forest settings.
    """
    laid_out = training_set(train, num_partitions, seed, key)
    try:
        return fit_training_set(laid_out, seed, **overrides)
    finally:
        laid_out.rows.unpersist()


def predict_price(model: PipelineModel, df: DataFrame, out_col: str = "predicted_price") -> DataFrame:
    """Add ``out_col``: the model's prediction, NULL when any feature is NULL."""
    inputs = [F.col(c).cast("double") for c in FEATURE_COLUMNS]
    present = None
    for c in inputs:
        present = c.isNotNull() if present is None else present & c.isNotNull()
    originals = df.columns
    feature_cols = [f"__feature_{c}" for c in FEATURE_COLUMNS]
    staged = df.select("*", *[c.alias(name) for c, name in zip(inputs, feature_cols)], present.alias("__present"))
    renamed = model.copy()
    renamed.stages[0].setInputCols(feature_cols)
    renamed.stages[-2].setOutputCol("__features")
    renamed.stages[-1].setFeaturesCol("__features")
    renamed.stages[-1].setPredictionCol("__prediction")
    scored = renamed.transform(staged)
    kept = [c for c in originals if c != out_col]
    return scored.select(*kept, F.when(F.col("__present"), F.col("__prediction")).alias(out_col))


def save_model(model: PipelineModel, path: str) -> None:
    """Save the model, replacing any model already at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a model saved by :func:`save_model`."""
    return PipelineModel.load(path)


def fold_number(folds: int, key: str = "vin", seed: int = SEED) -> Column:
    """The key's fold, from 0 on: a hash that is independent of the train/test split's."""
    return F.pmod(F.xxhash64(F.lit("fold"), F.lit(seed), F.col(key)), F.lit(folds))


def prediction_rmse(scored: DataFrame) -> float | None:
    """Root mean squared difference of prediction and label; None without rows."""
    return scored.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2)))).first()[0]


def cross_validated_rmse(train: DataFrame, folds: int, num_partitions: int, settings: list[dict],
                         seed: int = SEED) -> list[float | None]:
    """Each setting's error over all training rows, each predicted by a forest fitted on the other folds (column ``fold``)."""
    others = [training_set(train.filter(F.col("fold") != fold), num_partitions, seed) for fold in range(folds)]

    def fit(task):
        laid_out, setting = task
        return fit_training_set(laid_out, seed, **setting)

    def error(fitted):
        held_out = None
        for fold, forest in enumerate(fitted):
            scored = predict_price(forest, train.filter(F.col("fold") == fold), out_col="prediction")
            held_out = scored if held_out is None else held_out.unionByName(scored)
        return prediction_rmse(held_out)

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        forests = list(pool.map(fit, product(others, settings)))
        for rows, _ in others:
            rows.unpersist()
        return list(pool.map(error, [forests[i::len(settings)] for i in range(len(settings))]))


def regression_metrics(test: DataFrame, train_label_mean: Column) -> DataFrame:
    """One row over scored test rows: n_test, rmse, baseline_rmse (predicting the
    training mean) and the population standard deviation of the test labels."""
    return test.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(train_label_mean - F.col("label"), 2))).alias("baseline_rmse"),
        F.stddev_pop("label").alias("label_sd"),
    )
