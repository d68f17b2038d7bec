"""How much of their list price vehicles keep as their mileage grows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def falling_steps(totals: Iterable[float], counts: Iterable[int]) -> list[tuple[float, int, int]]:
    """Total, count and number of entries of the steps of the falling curve nearest to the entries' means.

    Neighbours whose means rise are pooled until none do. The order of pooling doesn't
    matter, so steps found in parts of a curve can be pooled again later.
    """
    steps: list[tuple[float, int, int]] = []
    for total, count in zip(totals, counts, strict=True):
        entries = 1
        while steps and total / count >= steps[-1][0] / steps[-1][1]:
            before = steps.pop()
            total, count, entries = total + before[0], count + before[1], entries + before[2]
        steps.append((total, count, entries))
    return steps


def mileage_steps(vehicles: DataFrame) -> DataFrame:
    """One row per brand and mileage, with the step of neighbouring mileages it was pooled into.

    Gives brand_name, mileage, listings, kept (total of price by list price) and step (its
    first mileage). Rows are sorted over all tasks and pooled batch by batch. Vehicles
    without a finite list price above 0 are left out.
    """

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby("brand_name", sort=False):
                entries = [step[2] for step in falling_steps(rows["kept"].tolist(), rows["listings"].tolist())]
                starts = rows["mileage"].to_numpy()[np.cumsum([0, *entries[:-1]])]
                yield rows.assign(step=np.repeat(starts, entries))

    listed = vehicles.filter((F.col("msrp") > 0) & (F.col("msrp") < float("inf")))
    per_mileage = listed.groupBy("brand_name", "mileage").agg(
        F.count(F.lit(1)).alias("listings"), F.sum(F.col("ask_price") / F.col("msrp")).alias("kept")
    )
    ordered = per_mileage.repartitionByRange("brand_name", "mileage").sortWithinPartitions("brand_name", "mileage")
    return ordered.mapInPandas(pool, "brand_name string, mileage double, listings long, kept double, step double")


def retention_curves(steps: DataFrame) -> DataFrame:
    """Per brand and mileage the share of list price kept, on the nearest curve that never rises.

    ``steps`` comes from :func:`mileage_steps` and must be stored, as it is read twice. Only
    steps meet in a brand's task: pooling leaves few of them, however many vehicles it has.
    """

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("step")
        final = falling_steps(rows["kept"].tolist(), rows["listings"].tolist())
        shares = np.repeat([total / count for total, count, _ in final], [entries for *_, entries in final])
        return rows[["brand_name", "step"]].assign(share_kept=shares)

    totals = steps.groupBy("brand_name", "step").agg(F.sum("listings").alias("listings"), F.sum("kept").alias("kept"))
    curve = totals.groupBy("brand_name").applyInPandas(finish, "brand_name string, step double, share_kept double")
    return steps.join(curve, ["brand_name", "step"]).select("brand_name", "mileage", "listings", "share_kept")
