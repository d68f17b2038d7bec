"""Near duplicates by bottom-k sketches, confirmed on full shingle sets.

One hash function gives every document a sketch: the smallest hashes of its distinct
five-word shingles. Equal sets are one from here on. The inverted index lists, for
each run of three neighbouring values of a sketch, the documents that have it; in its
sorted order, documents that agree on longer runs stand side by side, and neighbours
within a list are the candidate links. That is a few rows per document however long a
list is. The sketch of the union estimates each candidate's similarity. Candidates
well below the threshold fall away, and the rest tie documents into clusters. Large
clusters are parted by the rarest shingles of their documents, which linked documents
share and documents of one template do not. Inside what remains, all pairs are compared
on their full sets, block by block.

Two documents at a threshold of 85% share no run with a probability below 1e-8, at 80%
below 1e-5 (none if their sets fit in the sketch). Many unrelated documents that share a
common line can stand between two near copies in a list. Small sets have few lists, so
those that fit in the sketch are listed by runs in several orders of their values. Sets of
up to SHORT values are also listed by every subset that a similar set may share with them.
Whatever stands in such a subset's list is alike enough to be a link from row to row.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.components import connected_components
from forecourt.llm.hashing import mix, shingle_sets
from forecourt.llm.tables import Scratch

#: Values in a sketch, those of them that the index covers, and values by which the index sorts.
SKETCH, INDEXED, SORTED = 64, 40, 6
RUN = 3
#: Orders in which sets smaller than a sketch are listed, and the most values of a set that is listed by its subsets.
ORDERS, SHORT = 4, 13
#: The least similarity, in percent, for which the index is made.
LEAST_PERCENT = 80
#: How far below the threshold an estimate may lie (over five standard errors of the sketch).
SLACK = 0.25
#: Documents and shingles in a block; all pairs of two blocks are compared in one task.
BLOCK_DOCS, BLOCK_SHINGLES = 256, 400_000
#: Clusters of more blocks than this are parted before their documents are compared.
COMPARED_BLOCKS = 16
#: Entries of the table that tells common shingles from rare ones.
FREQUENCIES = 1 << 20


def _sketches(docs: DataFrame) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), int(s.sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(s)), s[:SKETCH].tobytes()) for s in shingle_sets(batch.column(1))]
            sizes, sums, xors, values = zip(*sets, strict=True) if sets else [()] * 4
            signed = [pa.array(np.array(x, dtype=np.uint64).view(np.int64)) for x in (sums, xors)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *signed, pa.array(values, pa.binary())],
                names=["doc_id", "n_shingles", "total", "parity", "sketch"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(sketch, "doc_id long, n_shingles long, total long, parity long, sketch binary")


def _index_keys(values: np.ndarray, percent: int) -> list[bytes]:
    """Sort keys of a sketch in the index; the first 4 * RUN bytes name the list."""
    keys = []
    for order in range(ORDERS if len(values) < SKETCH else 1):
        ordered = np.sort(mix(values + np.uint64(order))) if order else values
        high = (ordered[:INDEXED] >> np.uint64(32)).astype(">u4")
        raw = np.append(high, np.full(SORTED, 0xFFFFFFFF, dtype=">u4")).tobytes()
        keys += [raw[4 * i : 4 * (i + SORTED)] for i in range(len(high) - RUN + 1)]
    if len(values) <= SHORT:
        single = [value.tobytes() for value in values]
        for missing in range(len(values) * (100 - percent) // 100 + 1):
            keys += [blake2b(b"".join(kept), digest_size=4 * RUN).digest() for kept in combinations(single, len(values) - missing)]
    return keys


def _list_neighbours(index: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Pairs of documents (a, b) side by side in a list.

    ``index`` has a sort key, whose first 4 * RUN bytes name the list, and doc_id.
    """

    def found_rows(rows: list[tuple[int, int | None, bytes | None]]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * 3
        kinds = (pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["a", "b", "edge"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs within a partition, and its first and last row with their keys."""
        key, doc = None, None
        for batch in batches:
            found = set()
            for here, other in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if key is None:
                    yield found_rows([(other, None, here)])
                elif here[: 4 * RUN] == key[: 4 * RUN] and other != doc:
                    found.add((min(doc, other), max(doc, other), None))
                key, doc = here, other
            yield found_rows(list(found))
        if key is not None:
            yield found_rows([(doc, None, key)])

    ordered = index.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    found = scratch.keep(ordered.mapInArrow(neighbours, "a long, b long, edge binary"), name)
    # a list that goes on in the next partition: its last row here meets its first row there
    before = F.lag("a").over(Window.partitionBy(F.substring("edge", 1, 4 * RUN)).orderBy("edge", "a"))
    across = found.where("edge is not null").select("a", before.alias("b")).where("a != b")
    return found.where("edge is null").select("a", "b").union(across.select(F.least("a", "b"), F.greatest("a", "b"))).distinct()


def _index_neighbours(sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs of documents (a, b) side by side in one of the sketch index's lists."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, keys = [], []
            for doc, values in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                mine = _index_keys(np.frombuffer(values.as_buffer(), dtype=np.uint64), percent)
                keys += mine
                docs += [doc] * len(mine)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(docs, pa.int64())], names=["key", "doc_id"])

    return _list_neighbours(sets.select("doc_id", "sketch").mapInArrow(listed, "key binary, doc_id long"), scratch, "neighbours")


def estimated_similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Jaccard similarity of two sets by the sketch of their union."""
    union = np.union1d(one, other)
    if min(len(one), len(other)) == SKETCH:
        union = union[:SKETCH]
    elif SKETCH in (len(one), len(other)):
        union = union[union <= max(one[-1] if len(one) == SKETCH else 0, other[-1] if len(other) == SKETCH else 0)]
    shared = np.intersect1d(one, other, assume_unique=True)
    return np.isin(shared, union, assume_unique=True).sum() / len(union)


def _likely(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = ([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in batch.column(i)] for i in (2, 3))
            likely = [estimated_similarity(x, y) >= least for x, y in zip(*sketches, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(likely, pa.bool_()))

    both = pairs
    for side in ("a", "b"):
        both = both.join(sets.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    return both.select("a", "b", "sketch_a", "sketch_b").mapInArrow(estimate, "a long, b long")


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have 100 * intersection >= percent * union, as a square matrix."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    values, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[shared[columns]]
    columns = (np.cumsum(shared) - 1)[columns[shared[columns]]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for start in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(columns, (start, start + 4096)))
        present = np.zeros((len(sets), 4096), dtype=np.float32)
        present[rows[part], columns[part] - start] = 1
        common += (present @ present.T).astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def _frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts shingles occur, added up over those with the same last bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FREQUENCIES, dtype=np.int64)
        for batch in batches:
            for values in shingle_sets(batch.column(0)):
                np.add.at(counts, values & np.uint64(FREQUENCIES - 1), 1)
        entries = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(entries), pa.array(counts[entries])], names=["entry", "texts"])

    table = texts.select("text").mapInArrow(count, "entry long, texts long").groupBy("entry").agg(F.sum("texts").alias("texts")).toArrow()
    frequencies = np.zeros(FREQUENCIES, dtype=np.int64)
    frequencies[table["entry"].to_numpy()] = table["texts"].to_numpy()
    return frequencies


def rarest_values(values: np.ndarray, frequencies: np.ndarray, percent: int) -> np.ndarray:
    """So many of a set's rarest values that every set linked with it has one of them among its own."""
    rank = np.lexsort((values, frequencies[values & np.uint64(FREQUENCIES - 1)]))
    return values[rank[: len(values) - (len(values) * percent + 99) // 100 + 1]]


def _blocks(members: DataFrame) -> DataFrame:
    """Clusters with the number of blocks that their documents fill."""
    size = members.groupBy("cluster").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("docs") / BLOCK_DOCS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    return size.select("cluster", blocks.alias("blocks"))


def _with_texts(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.join(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id")


def _parted(members: DataFrame, docs: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """The members, with large clusters parted where no link can be.

    Linked documents share one of their rarest shingles. Documents that have only a template
    in common do not, and fall apart here instead of being compared with each other.
    """
    large = _blocks(members).where(F.col("blocks") > COMPARED_BLOCKS).select("cluster")
    inside = scratch.keep(members.join(large, "cluster", "left_semi"), "large-clusters")
    if inside.isEmpty():
        return members
    texts = _with_texts(inside, docs).select("text", "doc_id", "cluster")
    frequencies = docs.sparkSession.sparkContext.broadcast(_frequencies(texts))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salts = mix(batch.column(2).to_numpy().view(np.uint64))
            lists = [rarest_values(s, frequencies.value, percent) ^ salt for s, salt in zip(shingle_sets(batch.column(0)), salts, strict=True)]
            raw = np.zeros((sum(map(len, lists)), 4 * RUN), dtype=np.uint8)
            raw[:, :8] = np.concatenate([*lists, salts[:0]]).view(np.uint8).reshape(-1, 8)
            keys = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * RUN), len(raw), [None, pa.py_buffer(raw)])
            doc = np.repeat(batch.column(1).to_numpy(), [len(x) for x in lists])
            yield pa.RecordBatch.from_arrays([keys.cast(pa.binary()), pa.array(doc, pa.int64())], names=["key", "doc_id"])

    pairs = _list_neighbours(texts.mapInArrow(listed, "key binary, doc_id long"), scratch, "rare-neighbours")
    parts = _members(connected_components(pairs, scratch, "parts")).join(inside.select("doc_id", "n_shingles"), "doc_id")
    return members.join(large, "cluster", "left_anti").unionByName(parts)


def _members(components: DataFrame) -> DataFrame:
    """Every document of a component, its root included, with the root as cluster."""
    roots = components.select(F.col("root").alias("doc_id"), F.col("root").alias("cluster")).distinct()
    return components.select(F.col("node").alias("doc_id"), F.col("root").alias("cluster")).unionByName(roots)


def _lowest_tied(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each document, the smallest id that it is linked with over any path."""
    lowest = ids.copy()
    while True:
        lower = np.where(linked, lowest, np.iinfo(np.int64).max).min(axis=1)
        if (lower >= lowest).all():
            return lowest
        lowest = np.minimum(lower, lowest)


def _confirmed(members: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that tie together what is similar enough within each cluster.

    A block's documents are tied where it is compared with itself. Two blocks add only links
    between what is not tied within either of them.
    """
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    placed = members.join(_blocks(members), "cluster").select("doc_id", "cluster", "blocks", block.alias("block"))
    texts = _with_texts(placed, docs)
    met = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "text"
    )

    def compare(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        linked = linked_sets(list(shingle_sets(group["text"])), percent)
        lowest = _lowest_tied(linked, ids)
        block = group["block"].to_numpy()
        known = ids if group["low"][0] == group["high"][0] else _lowest_tied(linked & (block[:, None] == block), ids)
        ties = np.unique(np.stack([known, lowest])[:, lowest < known], axis=1)
        return pa.table({"a": ties[0], "b": ties[1]})

    return met.groupBy("cluster", "low", "high").applyInArrow(compare, "a long, b long")


def near_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Every document with the group of near duplicates it belongs to.

    Documents whose shingle sets have 100 * intersection >= percent * union are linked, and
    groups are what links connect. Returns doc_id, n_shingles, component_id (the smallest
    doc_id of the group) and kept (whether the document is that one). Words are lower-cased
    (A-Z); a text of one to four words is one shingle, and a NULL text or one without words
    is linked with nothing. Rows that repeat a doc_id count as one document; a NULL doc_id
    is linked with nothing and kept. ``percent`` is LEAST_PERCENT or more.
    """
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must lie between {LEAST_PERCENT} and 100, got {percent}")
    scratch = Scratch(docs.sparkSession, "near-dedup")
    sketches = scratch.keep(_sketches(docs), "sketches")
    same = ["n_shingles", "total", "parity"]
    classes = scratch.keep(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first_id")), "classes"
    )
    # smaller sets are this similar to equal ones only
    firsts = classes.where((F.col("n_shingles") + 1) * percent <= F.col("n_shingles") * 100).select(F.col("first_id").alias("doc_id"), *same)
    sets = scratch.keep(sketches.join(firsts, ["doc_id", *same], "left_semi").dropDuplicates(["doc_id"]), "sets")
    likely = _likely(_index_neighbours(sets, percent, scratch), sets, percent / 100 - SLACK)
    clusters = connected_components(likely, scratch, "clusters")
    members = scratch.keep(_members(clusters).join(sets.select("doc_id", "n_shingles"), "doc_id"), "members")
    confirmed = _confirmed(_parted(members, docs, percent, scratch), docs, percent)
    groups = connected_components(confirmed, scratch, "groups")
    rooted = classes.join(groups, classes["first_id"] == groups["node"], "left").select(*same, F.coalesce("root", "first_id").alias("root"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return sketches.join(rooted, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
