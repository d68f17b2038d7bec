import numpy as np
import pandas as pd
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.operators import similar

SERVED_SCHEMA = "vin string, mileage bigint, predicted_price double"
REQUEST_SCHEMA = "request_id bigint, mileage string, msrp string, days_on_market string, ask_price string"

# The cleaned fixture listings without the NULL vin, with a stand-in prediction of msrp / 2.
LOOKUP_SERVED = [
    ("A1", 10000, 15000.0), ("A2", 30000, 10000.0), ("A3", 0, 0.0), ("A4", 30000, 12500.0),
    ("A5", 50002, 20000.0), ("A6", 70000, None), ("A9", 90000, 11000.0),
]


def brute_force(values, candidates):
    """Nearest candidate per value: smallest distance, then lower value, then lower key."""
    out = {}
    for v in values:
        best = min(candidates, key=lambda c: (abs(c[1] - v), c[1], c[0]), default=None)
        out[v] = best
    return out


candidate_lists = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d", "e"]), st.integers(min_value=-3000, max_value=3000)),
    max_size=25,
)
value_lists = st.lists(
    st.one_of(st.integers(min_value=-6000, max_value=6000).map(float), st.floats(-6000, 6000, allow_nan=False)),
    max_size=25,
)


def test_similar_listings_visit_few_boxes(spark, tmp_path):
    rng = np.random.default_rng(1)
    fields = lambda n: np.stack([rng.integers(0, 150_000, n), rng.integers(15_000, 45_000, n), rng.integers(0, 150, n)], axis=1)
    vehicles, asked = fields(30_000), fields(300)
    vehicles[:20] = vehicles[0]  # more equal vehicles than are asked for
    asked[0] = vehicles[0]
    served = pd.DataFrame(vehicles, columns=similar.FIELDS).assign(vin=[f"V{i:05d}" for i in range(len(vehicles))], price=1.0, predicted_price=2.0)
    requests = pd.DataFrame(asked.astype(str), columns=similar.FIELDS).assign(request_id=range(len(asked)), ask_price="20000")
    found = similar.similar_listings(spark.createDataFrame(requests), spark.createDataFrame(served), str(tmp_path)).toPandas()
    for i, place in enumerate(asked):
        distance = (np.abs(vehicles - place) * similar.WEIGHTS).sum(axis=1)
        best = np.lexsort((served["vin"], vehicles[:, 0], distance))[:5]
        mine = found[found["request_id"] == i].sort_values("rank")
        assert mine["vin"].tolist() == served["vin"][best].tolist()
        assert mine["distance"].tolist() == distance[best].tolist()
    assert spark.read.parquet(str(tmp_path / "box_visits")).count() < 4 * len(asked)
