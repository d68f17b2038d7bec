import numpy as np
import pytest

from forecourt.llm import whitening
from forecourt.llm.whitening import add_direction, whiten

SCHEMA = "vec_id long, embedding array<float>, steps int"


@pytest.mark.parametrize("seed", range(40))
def test_a_rank_one_update_gives_the_eigenvectors_of_the_sum(seed):
    dice = np.random.default_rng(seed)
    size = int(dice.integers(1, 12))
    values = np.sort(np.round(dice.random(size) * 3)) * dice.choice([0, 1, 1e6])
    vectors = np.linalg.qr(dice.normal(size=(size, size)))[0]
    direction = dice.normal(size=size) * dice.choice([0, 1, 1e-6]) if seed % 4 else vectors[:, 0]
    expected = vectors * values @ vectors.T + np.outer(direction, direction)
    found, turned = add_direction(values, vectors, direction)
    scale = max(np.abs(expected).max(), 1e-300)
    np.testing.assert_allclose(turned * found @ turned.T / scale, expected / scale, atol=1e-10)
    np.testing.assert_allclose(turned.T @ turned, np.eye(size), atol=1e-10)
    np.testing.assert_allclose(found / scale, np.linalg.eigvalsh(expected) / scale, atol=1e-10)


def _expected(vectors):
    steps = np.floor(256 * np.array(vectors, dtype=np.float32).astype(float)).astype(int)
    fitted = np.unique(steps, axis=0)
    n, total = len(fitted), fitted.sum(axis=0)
    values, directions = np.linalg.eigh((fitted - total / n).T @ (fitted - total / n) / n)
    return n, ((n * steps - total) ** 2).sum(axis=1), (steps - total / n) @ directions / np.sqrt(np.maximum(values, 1e-300)), values / values.sum()


def test_whitened_embeddings_match_a_plain_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TOGETHER", 2)  # partial results meet in several rounds
    vectors = (np.random.default_rng(5).normal(size=(500, 20)) * np.linspace(0.2, 2, 20)).tolist()
    vectors += vectors[:100] + vectors[:1] * 300
    odd = [(9000, None), (9001, [None] * 20), (9002, [float("nan")] * 20), (9003, [float("inf")] + [0.0] * 19), (9004, []), (9005, [1.0]), (9006, [1e30] * 20)]
    rows = [(i, v, 0) for i, v in [*enumerate(vectors), *odd]]
    found = sorted(whiten(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect())
    n, deviation, whitened, explained = _expected(vectors)
    assert [(r["vec_id"], r["component"]) for r in found] == [(i, k) for i in range(len(vectors)) for k in range(1, 5)]
    for k in range(1, 5):
        mine = [r for r in found if r["component"] == k]
        assert [(r["n"], r["deviation"]) for r in mine] == [(n, d) for d in deviation]
        sign = np.sign(mine[0]["whitened"] * whitened[0, -k])
        np.testing.assert_allclose([r["whitened"] for r in mine], sign * whitened[:, -k], atol=1e-9)
        assert mine[0]["explained"] == pytest.approx(explained[-k], rel=1e-9)
        assert {r["identity_error"] for r in mine} == {mine[0]["identity_error"]} and mine[0]["identity_error"] < 1e-9


def test_odd_tables(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], 0)] * 3, SCHEMA)).count() == 0  # no variance
    flat = spark.createDataFrame([(None, [1.0, 2.0], 0), (2, [3.0, 2.0], 0), (2, [3.0, 2.0], 0)], SCHEMA)
    assert sorted((r["component"], abs(r["whitened"])) for r in whiten(flat).collect()) == [(1, pytest.approx(1))] * 3
    large = spark.createDataFrame([(1, [8e6], 0), (2, [-8e6], 0), (3, [0.0], 0)], SCHEMA)
    assert {r["vec_id"]: r["deviation"] for r in whiten(large).collect()} == {1: None, 2: None, 3: 0}
