"""The served vehicles most alike to a request in mileage, list price and days on market.

Comparing every request with every vehicle costs requests x vehicles. Vehicles are instead
cut into boxes of about equal size in all three fields. A request is first compared with the
vehicles of the box it lies in, which settles that nothing farther off than the last of the
nearest there matters. It then visits only the few other boxes that reach within that
distance. Nothing is left out, and the result equals a comparison with all vehicles.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.serving import validate_requests
from forecourt.sources import read_stage, write_stage

FIELDS = ["mileage", "msrp", "days_on_market"]
#: What a mile, a dollar of list price and a day on the market weigh in the distance.
WEIGHTS = (1.0, 5.0, 1000.0)
#: Vehicles in a box, those of them in the sample by which boxes are cut, and requests that visit a box in one task.
BOX_ROWS, SAMPLED_ROWS, TOGETHER = 1000, 16, 5000
#: Requests whose boxes are chosen together, and distances held at once.
CHOSEN, HELD = 32, 1_000_000
_PLACE = "mileage double, msrp double, days_on_market double"
_NEAR = f"{_PLACE}, vin string, miles double, distance double, price double, predicted_price double"


def _points(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.stack([np.asarray(rows[c]) for c in FIELDS], axis=1)


class BoxTree:
    """Cuts that part space into boxes of about equally many of the given points."""

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.depth = depth
        self.axis, self.cut = np.zeros(2**depth, dtype=np.int64), np.zeros(2**depth)
        parts = [points * WEIGHTS]
        for node in range(2**depth - 1):
            part, parts[node] = parts[node], None
            if len(part):
                self.axis[node] = np.ptp(part, axis=0).argmax()
                along = part[:, self.axis[node]]
                # where the largest value fills half of the part, it is cut off below that value
                self.cut[node] = min(np.median(along), along[along < along.max()].max(initial=along.min()))
            above = part[:, self.axis[node]] > self.cut[node]
            parts += [part[~above], part[above]]

    def box(self, points: np.ndarray) -> np.ndarray:
        """The number of the box in which each point lies."""
        rows, node, weighted = np.arange(len(points)), np.zeros(len(points), dtype=np.int64), points * WEIGHTS
        for _ in range(self.depth):
            node = 2 * node + 1 + (weighted[rows, self.axis[node]] > self.cut[node])
        return node


def _candidates(served: DataFrame, k: int) -> DataFrame:
    """The vehicles whose three fields are finite; of those that agree in all three, the first ``k``."""
    usable = served.select("vin", *[F.col(c).cast("double").alias(c) for c in FIELDS], "price", "predicted_price")
    for c in FIELDS:
        usable = usable.filter(F.abs(c) < float("inf"))
    place = F.row_number().over(Window.partitionBy(*FIELDS).orderBy("vin"))
    return usable.withColumn("place", place).filter(F.col("place") <= k).drop("place")


def _boxed(rows: DataFrame, tree: BoxTree) -> DataFrame:
    """The rows with the number of the box in which each lies."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.box(_points(batch)))], names=[*batch.schema.names, "box"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(number, f"{kinds}, box long")


def _further_visits(asked: DataFrame, boxes: list, k: int) -> DataFrame:
    """The boxes other than its own (``box``) that lie within a request's ``reach``.

    Without a reach, it is the distance within which boxes are sure to hold ``k`` vehicles.
    """
    numbers = np.array([b["box"] for b in boxes], dtype=np.int64)
    counts = np.array([b["n"] for b in boxes], dtype=np.int64)
    low, high = (np.array([[b[f"{end}_{c}"] for c in FIELDS] for b in boxes]).reshape(-1, 3) for end in ("low", "high"))

    def sure(point: np.ndarray) -> float:
        furthest = (np.maximum(np.abs(point - low), np.abs(point - high)) * WEIGHTS).sum(axis=1)
        order = np.argsort(furthest)
        enough = np.searchsorted(np.cumsum(counts[order]), k)
        return furthest[order[enough]] if enough < len(order) else np.inf

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, own = _points(batch), batch.column("box").to_numpy()
            reach = batch.column("reach").to_numpy(zero_copy_only=False).astype(float)
            for i in np.flatnonzero(np.isnan(reach)):
                reach[i] = sure(points[i])
            reach *= 1 + 1e-9  # the bounds are rounded like the distances, so they get a little slack
            asking, found, parts = [own[:0]], [own[:0]], [(np.arange(len(points)), np.arange(len(boxes)))]
            while parts:  # requests that lie together rule out far boxes together
                rows, near = parts.pop()
                if not len(rows) or not len(near):
                    continue
                first, last = points[rows].min(axis=0), points[rows].max(axis=0)
                gap = (np.maximum(0, np.maximum(low[near] - last, first - high[near])) * WEIGHTS).sum(axis=1)
                near = near[gap <= reach[rows].max()]
                if len(rows) > CHOSEN:
                    rows = rows[np.argsort(points[rows, ((last - first) * WEIGHTS).argmax()])]
                    parts += [(rows[: len(rows) // 2], near), (rows[len(rows) // 2 :], near)]
                    continue
                here = points[rows][:, None]
                gap = (np.maximum(0, np.maximum(low[near] - here, here - high[near])) * WEIGHTS).sum(axis=2)
                row, box = np.nonzero((gap <= reach[rows][:, None]) & (numbers[near] != own[rows][:, None]))
                asking.append(rows[row])
                found.append(numbers[near[box]])
            taken = batch.select(FIELDS).take(pa.array(np.concatenate(asking)))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(np.concatenate(found))], names=[*FIELDS, "box"])

    return asked.mapInArrow(choose, f"{_PLACE}, box long")


def nearest_rows(mine: np.ndarray, theirs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of ``mine``, row of ``theirs`` and distance of the ``k`` nearest to each of ``mine``; ties go to earlier rows."""
    found, k = [], min(k, len(theirs))
    step = max(1, HELD // max(1, len(theirs)))
    for start in range(0, len(mine) if k else 0, step):
        part = mine[start : start + step, None]
        distance = np.abs(theirs[:, 0] - part[..., 0])
        for field in (1, 2):
            distance += WEIGHTS[field] * np.abs(theirs[:, field] - part[..., field])
        row, other = np.nonzero(distance <= np.partition(distance, k - 1, axis=1)[:, k - 1 : k])
        order = np.lexsort((other, distance[row, other], row))
        order = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
        found.append((row[order] + start, other[order], distance[row[order], other[order]]))
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _nearest_in_boxes(visits: DataFrame, boxed: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest vehicles of every box that a request visits."""
    # a box that many requests visit is copied for as many tasks
    crowds = visits.groupBy("box").agg(F.ceil(F.count(F.lit(1)) / TOGETHER).cast("int").alias("parts"))
    asked = visits.join(crowds, "box").withColumn("part", F.pmod(F.xxhash64(*FIELDS), F.col("parts")).cast("int")).drop("parts")
    copies = boxed.join(crowds, "box").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def compare(asking: pa.Table, vehicles: pa.Table) -> pa.Table:
        by_rank = pc.sort_indices(vehicles, sort_keys=[("mileage", "ascending"), ("vin", "ascending")], null_placement="at_start")
        vehicles = vehicles.take(by_rank)
        row, best, distance = nearest_rows(_points(asking), _points(vehicles), k)
        asking, vehicles = asking.take(pa.array(row)), vehicles.take(pa.array(best))
        found = {c: asking[c] for c in FIELDS} | {"vin": vehicles["vin"], "miles": vehicles["mileage"], "distance": pa.array(distance)}
        return pa.table(found | {c: vehicles[c] for c in ("price", "predicted_price")})

    return asked.groupBy("box", "part").cogroup(copies.groupBy("box", "part")).applyInArrow(compare, _NEAR)


def similar_listings(requests: DataFrame, served: DataFrame, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` served vehicles nearest to every valid request, or all if there are fewer.

    The distance is the difference in miles, plus 5 times that in list price, plus 1,000 times
    that in days on market; ties go to the lower mileage, then the lower vin. Vehicles lacking
    one of the three are no candidates. Requests with equal fields are answered once.
    The boxed vehicles and what each step finds are written under ``folder``.
    """
    spark = served.sparkSession

    def kept(rows: DataFrame, name: str) -> DataFrame:
        path = posixpath.join(folder, name)
        write_stage(rows, path)
        return read_stage(spark, path)

    valid = validate_requests(requests).filter("is_valid").select("request_id", *[F.col(c).cast("double").alias(c) for c in FIELDS])
    candidates = kept(_candidates(served, k), "similar_candidates")
    # the sample only says where to cut; every vehicle is put into its box
    depth = max(0, int(np.ceil(np.log2(max(1, candidates.count()) / BOX_ROWS))))
    sample = candidates.select(*FIELDS).sample(SAMPLED_ROWS / BOX_ROWS, seed=0).toArrow() if depth else None
    tree = BoxTree(_points(sample) if depth else np.zeros((0, 3)), depth)
    boxed = kept(_boxed(candidates, tree), "boxed_listings")
    ends = [end(c).alias(f"{name}_{c}") for name, end in (("low", F.min), ("high", F.max)) for c in FIELDS]
    boxes = boxed.groupBy("box").agg(F.count(F.lit(1)).alias("n"), *ends).collect()

    asked = kept(_boxed(valid.select(*FIELDS).distinct(), tree), "asked_boxes")
    own = kept(_nearest_in_boxes(asked, boxed, k), "nearest_in_own_box")
    reach = own.groupBy(*FIELDS).agg(F.when(F.count(F.lit(1)) >= k, F.max("distance")).alias("reach"))
    visits = kept(_further_visits(asked.join(reach, FIELDS, "left").select(*FIELDS, "box", "reach"), boxes, k), "box_visits")
    near = own.unionByName(_nearest_in_boxes(visits, boxed, k))
    order = Window.partitionBy(*FIELDS).orderBy("distance", "miles", "vin")
    best = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return valid.join(best, FIELDS).select("request_id", "rank", "vin", "distance", "price", "predicted_price")
