"""Mixing sources to target weights by balanced sampling with the cube method.

Each source has a target in words. A document is taken floor(rate) times for sure,
rate being target over source size, and once more with the fractional probability
that remains. The cube method makes those last draws together: probabilities move
along directions that change neither the expected number of documents nor the
expected number of words, until each is 0 or 1. Only a few documents per block
stay undecided; they meet in larger blocks, and the last two or so of a source are
landed by giving up one constraint after the other.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tables import WORD, Scratch, text_or_empty

#: Documents whose probabilities one task moves together.
BLOCK = 5_000
#: No document is taken more often than this.
MAX_REPEATS = 3
_UNIT = "source_id int, doc_id long, size long, chance double"
_CERTAIN = 1e-9


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Share all words out over the sources.

    ``weights`` are given to the sources by code point, NULL last, repeating. A target
    stops at ``max_repeats`` times its source's size; the excess goes to the others by
    weight, until none is above.
    """
    names = sorted((name for name in sizes if name is not None)) + [None] * (None in sizes)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_names = float(sum(sizes.values())), names
    while open_names:
        share = left / sum(weight[name] for name in open_names)
        full = [name for name in open_names if share * weight[name] > max_repeats * sizes[name]]
        if not full:
            return targets | {name: share * weight[name] for name in open_names}
        targets |= {name: float(max_repeats * sizes[name]) for name in full}
        left -= sum(targets[name] for name in full)
        open_names = [name for name in open_names if name not in targets]
    return targets


def _direction(sizes: list[float], constraints: int) -> list[float]:
    """A move of the probabilities that keeps the expected words and, with three units, documents."""
    if constraints == 2:
        a, b, c = sizes
        return [b - c, c - a, a - b] if a != b or b != c else [1.0, -1.0, 0.0]
    if constraints == 1:
        a, b = sizes
        return [b, -a] if a or b else [1.0, -1.0]
    return [1.0]


def decide(chances: np.ndarray, sizes: np.ndarray, seed: int, land: bool) -> np.ndarray:
    """Move ``chances`` until each is 0 or 1, but for at most two unless ``land`` is set."""
    dice = random.Random(seed)
    open_units = np.flatnonzero((chances > _CERTAIN) & (chances < 1 - _CERTAIN))
    expected = float(chances @ sizes)
    chances, sizes = chances.tolist(), sizes.astype(float).tolist()
    waiting = iter(range(len(chances)))
    active: list[int] = []
    for constraints in (2, 1, 0) if land else (2,):
        while True:
            while len(active) <= constraints and (unit := next(waiting, None)) is not None:
                if _CERTAIN < chances[unit] < 1 - _CERTAIN:
                    active.append(unit)
            if len(active) <= constraints:
                break
            moving = active[: constraints + 1]
            way = _direction([sizes[i] for i in moving], constraints)
            room = [(((1 - chances[i]) if u > 0 else chances[i]) / abs(u), (chances[i] if u > 0 else 1 - chances[i]) / abs(u))
                    for i, u in zip(moving, way, strict=True) if u]
            ahead, back = min(r[0] for r in room), min(r[1] for r in room)
            step = ahead if dice.random() * (ahead + back) < back else -back
            for i, u in zip(moving, way, strict=True):
                chances[i] += step * u
            active = [i for i in active if _CERTAIN < chances[i] < 1 - _CERTAIN]
    found = np.array(chances)
    found = np.where(found <= _CERTAIN, 0.0, np.where(found >= 1 - _CERTAIN, 1.0, found))
    if land:
        # one long document may have landed far off: turn shorter ones until the words agree
        over = float(found @ sizes) - expected
        for i in open_units[np.argsort(-np.array(sizes)[open_units], kind="stable")]:
            turned = over + (sizes[i] if found[i] == 0 else -sizes[i])
            if abs(turned) < abs(over):
                found[i], over = 1 - found[i], turned
    return found


def _mover(seed: int, level: int, last: bool):
    def move(block: pa.Table) -> pa.Table:
        # the largest come first, so that what stays undecided weighs little
        block = block.sort_by([("size", "descending"), ("doc_id", "ascending")])
        key = f"{seed} {level} {block['source_id'][0]} {block['block'][0]}"
        chances = decide(block["chance"].to_numpy(), block["size"].to_numpy(), random.Random(key).getrandbits(64), last)
        return block.drop_columns(["block", "chance"]).append_column("chance", pa.array(chances))

    return move


def balanced_sample(units: DataFrame, largest: int, scratch: Scratch, seed: int) -> DataFrame:
    """Replace every ``chance`` by 0 or 1, source by source. ``largest``: documents of the largest source."""
    decided = None
    level = 0
    while True:
        blocks = -(-largest // BLOCK)
        last = blocks <= 1

        block = F.pmod(F.xxhash64("doc_id", F.lit(level)), F.lit(blocks)).alias("block")
        moved = scratch.keep(units.select("*", block).groupBy("source_id", "block").applyInArrow(_mover(seed, level, last), _UNIT), f"level-{level}")
        sure = moved if last else moved.where("chance in (0, 1)")
        decided = sure if decided is None else decided.unionByName(sure)
        if last:
            return decided
        units, largest, level = moved.where("chance not in (0, 1)"), 2 * blocks, level + 1


def mix_sources(docs: DataFrame, weights: Sequence[float], seed: int = 0) -> DataFrame:
    """How often to take each document so that sources reach their targets.

    Returns doc_id, source, size (words), source_size, target (of the source, in words),
    copies and taken (size times copies). NULL texts have size 0, and NULL is a source
    of its own. The result depends on the rows and ``seed`` only, not on their layout;
    rows that repeat a doc_id are drawn one by one. Sources are counted on the driver,
    which gets one row for each of them.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")
    sized = scratch.keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r["source"]: r["size"] for r in sources}
    targets = source_targets(sizes, weights)
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    plan = F.broadcast(docs.sparkSession.createDataFrame(
        [(i, name, sizes[name], targets[name], targets[name] / sizes[name] if sizes[name] else 0.0) for i, name in enumerate(names)],
        "source_id int, source string, source_size long, target double, rate double",
    ))
    units = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).select(
        "source_id", "doc_id", "size", (F.col("rate") - F.floor("rate")).alias("chance")
    )
    drawn = balanced_sample(units, max((r["n"] for r in sources), default=0), scratch, seed)
    copies = (F.floor("rate") + F.col("chance")).cast("long")
    return drawn.join(plan, "source_id").select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
