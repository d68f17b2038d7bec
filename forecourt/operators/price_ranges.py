"""Price ranges around the model's predictions that hold a stated share of asking prices.

The model learns from most training rows. How far asking prices lie from its predictions is
then measured on training rows that it has not seen (split conformal prediction), so that the
range also holds its share of new listings, whatever the model and the prices look like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators import model

#: Share of asking prices within the range, and folds of the training rows, one of which measures.
SHARE, FOLDS = 0.9, 5


def error_bounds(scored: DataFrame, share: float = SHARE) -> tuple[float, float]:
    """How far below and above their predictions asking prices lie, leaving out the outer rest evenly.

    ``scored`` has label and prediction. Errors count in whole dollars, rounded outwards, so
    only their distinct values are ordered. With too few rows for the share, a bound is infinite.
    """
    error = F.col("label") - F.col("prediction")
    outer = (1 - share) / 2

    def bound(size) -> float:
        counted = scored.groupBy(F.greatest(F.ceil(size), F.lit(0)).alias("dollars")).agg(F.count(F.lit(1)).alias("n"))
        upto = counted.select("dollars", F.sum("n").over(Window.orderBy("dollars")).alias("upto"), F.sum("n").over(Window.partitionBy()).alias("all"))
        held = upto.filter(F.col("upto") >= F.ceil((1 - outer) * (F.col("all") + 1))).agg(F.min("dollars")).first()[0]
        return float("inf") if held is None else float(held)

    return bound(-error), bound(error)


def price_ranges(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Every row of :func:`forecourt.operators.model.model_rows` with a predicted price and its range.

    ``rows`` should be read from storage and have is_train. position tells whether the asking
    price lies below, within or above the range. Test rows have no part in model or range.
    """
    train = rows.filter("is_train").withColumn("fold", model.fold_number(FOLDS))
    fitted = model.fit_price_model(train.filter("fold > 0").drop("fold"), num_partitions)
    below, above = error_bounds(model.predict_price(fitted, train.filter("fold = 0"), out_col="prediction"))
    ranged = model.predict_price(fitted, rows).withColumns(
        {"low_price": F.col("predicted_price") - below, "high_price": F.col("predicted_price") + above}
    )
    position = F.when(F.col("label") < F.col("low_price"), "below").when(F.col("label") > F.col("high_price"), "above").otherwise("within")
    return ranged.select("vin", F.col("label").alias("ask_price"), "is_train", "predicted_price", "low_price", "high_price", position.alias("position"))
