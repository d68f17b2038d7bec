"""Serving jobs fed by the model, checked on every column the model does not decide."""

from pyspark.sql import functions as F

from forecourt.plans import serving, serving_sql
from tests.helpers import assert_same_rows


def test_to_serving_rows(spark, sf001):
    rows = serving.to_serving_rows_job(spark, sf001)
    assert rows.columns[-1] == "predicted_price"
    assert_same_rows(rows.drop("predicted_price"), serving_sql.SERVING_ROWS_WITHOUT_PREDICTION_SQL, sf001)
    assert rows.filter(F.col("days_on_market").isNull() != F.col("predicted_price").isNull()).count() == 0


def test_upsert_serving(spark, sf001, tmp_path):
    merged = serving.upsert_serving_job(spark, sf001, str(tmp_path))
    assert_same_rows(merged.drop("predicted_price"), serving_sql.UPSERT_SERVING_WITHOUT_PREDICTION_SQL, sf001)
    quarantined = spark.read.parquet(str(tmp_path / "quarantine/serving_null_vin"))
    assert quarantined.count() == 1 and quarantined.filter(F.col("vin").isNotNull()).count() == 0
