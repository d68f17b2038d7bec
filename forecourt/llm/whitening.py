"""Whitening of embeddings by an incremental eigendecomposition.

Whitened embeddings have unit variance along their leading directions and no correlation
between them, so distances are not ruled by the few directions that all vectors share.

Each task keeps the spectrum (eigenvalues and eigenvectors of the scatter matrix) of the
vectors it has seen. A batch of vectors is first reduced to as many rows as it has
dimensions, with the same scatter, and each of these rows is a rank-one update: the new
eigenvalues are the roots of the secular equation, after coordinates that the update leaves
alone have been deflated. Two spectra are combined the same way, by one update for every
direction of the second and one for the distance between the means. A last pass over all
vectors projects them on the leading directions found and solves the small problem that
remains (Rayleigh-Ritz), which removes what rounding the updates had gathered.

A spectrum has d * d numbers for d dimensions, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tables import Scratch

#: Steps per unit: embeddings are rounded down to whole multiples of 1 / STEPS.
STEPS = 256
#: Entries that do not fit this many steps count as not finite.
MOST_STEPS = 2**31
#: Vectors that are reduced together, and partial results that are combined in one task.
BATCH, TOGETHER = 4096, 32
#: Leading directions that the last pass refines beyond those asked for.
SPARE = 8
#: An update along a direction this small, next to the largest, leaves the direction as it is.
NEGLIGIBLE = 1e-12


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)), each as its nearest pole and the distance from it.

    ``poles`` rise strictly and ``weights`` are positive, so one root lies above every pole.
    """
    gaps = np.append(np.diff(poles), weights.sum())
    middle = poles + gaps / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        above = 1 + (weights / (poles - middle[:, None])).sum(axis=1) < 0
    above[-1] = False  # the last root has no pole above it
    nearest = np.arange(len(poles)) + above
    distances = poles - poles[nearest][:, None]
    low = np.where(above, -gaps / 2, 0.0)
    high = np.where(above, 0.0, gaps / 2)
    high[-1] = gaps[-1]
    for _ in range(110):
        half = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            value = 1 + (weights / (distances - half[:, None])).sum(axis=1)
        low, high = np.where(value < 0, half, low), np.where(value < 0, high, half)
    return nearest, np.where(above, low, high)


def add_direction(values: np.ndarray, vectors: np.ndarray, direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) of the matrix plus ``direction`` times its transpose."""
    along = vectors.T @ direction
    scale = max(values[-1], along @ along)
    if scale == 0:
        return values, vectors
    vectors = vectors.copy()
    # directions with equal eigenvalues are turned so that only one of them takes part
    for i in np.flatnonzero(np.diff(values) <= NEGLIGIBLE * scale):
        length = np.hypot(along[i], along[i + 1])
        if length > 0:
            c, s = along[i + 1] / length, along[i] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            along[i], along[i + 1] = 0.0, length
    part = np.abs(along) > NEGLIGIBLE * np.sqrt(scale)
    if part.any():
        poles = values[part]
        nearest, distance = _secular_roots(poles, along[part] ** 2)
        # distances from every pole (rows) to every root, without cancellation
        apart = (poles[:, None] - poles[nearest]) - distance
        # the update of which these are the exact roots, so that the eigenvectors stay orthogonal
        between = poles[:, None] - poles + np.eye(len(poles))
        exact = np.abs(np.prod(np.where(np.eye(len(poles), dtype=bool), -apart, apart / between), axis=1))
        turned = np.sqrt(exact)[:, None] * np.sign(along[part])[:, None] / apart
        turned /= np.linalg.norm(turned, axis=0)
        values = values.copy()
        values[part] = poles[nearest] + distance
        vectors[:, part] = vectors[:, part] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Number, mean and scatter of vectors, the scatter as eigenvalues and eigenvectors."""

    def __init__(self, n: float, mean: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> None:
        self.n, self.mean, self.values, self.vectors = n, mean, values, vectors

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def _add(self, n: int, mean: np.ndarray, directions: np.ndarray) -> None:
        apart = (mean - self.mean) * np.sqrt(self.n * n / (self.n + n))
        for direction in (*directions, apart):
            self.values, self.vectors = add_direction(self.values, self.vectors, direction)
        self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
        self.n += n

    def add_rows(self, rows: np.ndarray) -> None:
        """Take in vectors, one a row."""
        mean = rows.mean(axis=0)
        self._add(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def combine(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum."""
        self._add(other.n, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)

    def to_bytes(self) -> bytes:
        return np.concatenate([[self.n], self.mean, self.values, self.vectors.ravel()]).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, size: int) -> Spectrum:
        x = np.frombuffer(data, dtype=np.float64)
        return cls(x[0], x[1 : size + 1], x[size + 1 : 2 * size + 1], x[2 * size + 1 :].reshape(size, size))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _reduced(rows: DataFrame, size: int, summarise: Callable[[Iterator[np.ndarray]], bytes],
             combine: Callable[[list[bytes]], bytes], scratch: Scratch, name: str) -> bytes:
    """One summary of all vectors: one per partition, then combined by a few at a time."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (_matrix(b.column(0).slice(i, BATCH), size) for b in batches for i in range(0, b.num_rows, BATCH))
        summary = summarise(parts)
        yield pa.RecordBatch.from_arrays([pa.array([summary] if summary else [], pa.binary())], names=["summary"])

    def merge(group: pa.Table) -> pa.Table:
        return pa.table({"summary": pa.array([combine(group["summary"].to_pylist())], pa.binary())})

    found, turn = scratch.keep(rows.select("steps").mapInArrow(first, "summary binary"), f"{name}-0"), 0
    while (count := found.count()) > TOGETHER:
        turn += 1
        group = F.pmod(F.xxhash64("summary"), F.lit(-(-count // TOGETHER) * 2))
        found = scratch.keep(found.groupBy(group.alias("group")).applyInArrow(merge, "summary binary"), f"{name}-{turn}")
    return combine([bytes(r["summary"]) for r in found.orderBy("summary").collect()])


def _spectrum(fitted: DataFrame, size: int, scratch: Scratch) -> Spectrum:
    def summarise(parts: Iterator[np.ndarray]) -> bytes:
        spectrum = Spectrum.empty(size)
        for rows in parts:
            spectrum.add_rows(rows.astype(np.float64))
        return spectrum.to_bytes() if spectrum.n else b""

    def combine(summaries: list[bytes]) -> bytes:
        spectrum = Spectrum.empty(size)
        for summary in summaries:
            spectrum.combine(Spectrum.from_bytes(summary, size))
        return spectrum.to_bytes()

    return Spectrum.from_bytes(_reduced(fitted, size, summarise, combine, scratch, "spectrum"), size)


def _projected_scatter(fitted: DataFrame, size: int, mean: np.ndarray, basis: np.ndarray, scratch: Scratch, name: str) -> np.ndarray:
    """Sum over all vectors of their centred projections on ``basis`` times the transpose."""

    def summarise(parts: Iterator[np.ndarray]) -> bytes:
        total = np.zeros((basis.shape[1],) * 2)
        for rows in parts:
            along = (rows - mean) @ basis
            total += along.T @ along
        return total.tobytes()

    def combine(summaries: list[bytes]) -> bytes:
        return np.sum([np.frombuffer(x) for x in summaries], axis=0).tobytes()

    return np.frombuffer(_reduced(fitted, size, summarise, combine, scratch, name)).reshape((basis.shape[1],) * 2)


def whiten(table: DataFrame, components: int = 4) -> DataFrame:
    """Every usable embedding along the leading components of all distinct ones.

    ``table`` has vec_id and embedding. Entries become whole steps of 1 / 256. Returns one row
    per embedding and component, numbered from 1 by falling eigenvalue: vec_id, component, n
    (distinct vectors), deviation (squared distance from the mean, times n squared, exact; NULL
    where it exceeds a BIGINT), whitened, explained (the component's share of the variance) and
    identity_error (how far the whitened vectors' covariance is from the identity at most).

    Embeddings that are NULL, empty, of another length than most, or hold an entry that is
    NULL, not finite or beyond 2**31 steps have no rows. Repeated rows keep theirs, but count
    once in the fit. Components without variance are left out. Other columns are ignored.
    """
    spark, scratch = table.sparkSession, Scratch(table.sparkSession, "whitening")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double") * STEPS) < MOST_STEPS, F.lit(False)))
    usable = table.select("vec_id", "embedding").where(finite & (F.size("embedding") > 0)).select("vec_id", steps.alias("steps"))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = usable.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    size = lengths["size"]
    usable = usable.where(F.size("steps") == size)
    fitted = scratch.keep(usable.select("steps").distinct(), "distinct")

    # exact sums: a row per partition and dimension, added up by Spark
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(size, dtype=np.int64)
        for batch in batches:
            n, total = n + batch.num_rows, total + _matrix(batch.column(0), size).sum(axis=0)
        columns = [pa.array(np.arange(size + 1), pa.int32()), pa.array(np.append(total, n), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["place", "total"])

    totals = fitted.mapInArrow(sums, "place int, total long").groupBy("place").agg(F.sum("total")).orderBy("place").collect()
    *total, n = (r[1] for r in totals)
    mean = np.array([t / n for t in total])

    spectrum = _spectrum(fitted, size, scratch)
    basis = np.linalg.qr(spectrum.vectors[:, ::-1][:, : components + SPARE])[0]
    values, turn = np.linalg.eigh(_projected_scatter(fitted, size, mean, basis, scratch, "ritz"))
    varied = int((values > values[-1] * size * np.finfo(float).eps).sum()) if values[-1] > 0 else 0
    order = np.arange(len(values))[::-1][: min(components, varied)]
    if not len(order):
        return spark.createDataFrame([], schema)
    explained, scale = values[order] / spectrum.values.sum(), np.sqrt(values[order] / n)
    directions = basis @ turn[:, order] / scale
    covariance = _projected_scatter(fitted, size, mean, directions, scratch, "check") / n
    error = float(np.abs(covariance - np.eye(len(order))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1), size)
            most = n * int(np.abs(rows).max(initial=0)) + max(map(abs, total))
            kind = np.int64 if size * most**2 < 2**63 else object
            apart = rows.astype(kind) * n - np.array(total, dtype=kind)
            deviation = [x if x < 2**63 else None for x in (apart * apart).sum(axis=1).tolist()]
            k = len(order)
            columns = [
                batch.column(0).take(pa.array(np.repeat(np.arange(len(rows)), k))), pa.array(np.tile(np.arange(1, k + 1), len(rows)), pa.int32()),
                pa.array(np.full(len(rows) * k, n)), pa.array([x for x in deviation for _ in range(k)], pa.int64()),
                pa.array(((rows - mean) @ directions).ravel()), pa.array(np.tile(explained, len(rows))), pa.array(np.full(len(rows) * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), "steps").mapInArrow(project, schema)
