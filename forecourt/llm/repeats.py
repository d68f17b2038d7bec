"""Removing long passages that occur before, by anchors and hashes of fixed-length strings.

Prefix doubling would rank every position by longer and longer strings, each round from the
ranks of the one before. That takes 864 million rows a round for half a gigabyte of text, so
it is not used. Instead:

- Names are hashes of strings. Only equality matters here, not order.
- ANCHOR bytes are named at one position in about thirty: that with the least name among
  those a string of LENGTH bytes can start its anchor at. Equal strings choose equal
  anchors. Neighbouring strings with one anchor form a stretch.
- Stretches that are equal as a whole are settled as a whole. Only where equal anchors
  stand in different surroundings, at the ends of copied passages, are the LENGTH-byte
  strings of a stretch hashed from the text and compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.hashing import mix, prefix_sums, span_hashes, text_chunks
from forecourt.llm.tables import Scratch, text_or_empty

LENGTH, ANCHOR = 100, 32
#: Stretches whose strings a task ranks at once, and the most that one anchor may bring there.
TOGETHER = 20_000
_STRETCH = "anchor long, whole long, doc long, first long, strings long"
_NO_ID = -(2**63)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, anchor name, name of the whole, first string and number of strings of all stretches."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    sums = prefix_sums(data)
    places = np.arange(len(data) - ANCHOR + 1)
    names = span_hashes(sums, places, places + ANCHOR)
    least = _smallest(names, LENGTH - ANCHOR + 1)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    inside = np.arange(len(least)) + LENGTH <= offsets[rows + 1]
    new = np.ones(len(least) + 1, dtype=bool)
    # a stretch also ends where its anchor is passed, though an equal one may follow
    new[1:-1] = (least[1:] != least[:-1]) | (names[: len(least) - 1] == least[:-1]) | (rows[1:] != rows[:-1])
    starts = np.flatnonzero(new[:-1] & inside)
    ends = np.flatnonzero(inside & (new[1:] | ~np.append(inside[1:], False))) + 1
    whole = span_hashes(sums, starts, ends - 1 + LENGTH)
    return rows[starts], least[starts], whole, starts - offsets[rows[starts]], ends - starts


def _is_repeat(names: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which strings have an equal one (by name) in an earlier place."""
    order = np.lexsort((place, doc, names))
    new = np.ones(len(order), dtype=bool)
    new[1:] = names[order[1:]] != names[order[:-1]]
    lead = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    again = np.zeros(len(order), dtype=bool)
    again[order] = (doc[order] != doc[lead]) | (place[order] != place[lead])
    return again


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of all texts. One that repeats an earlier one of its batch is settled: ``whole`` is 0.

    Settled ones are dealt out by document, so that a passage in very many documents sends
    no more than a row per batch to the task of its anchor.
    """
    for batch in batches:
        ids = batch.column(0).to_numpy()
        found = [(ids[row + at[0]], *at[1:]) for row, *chunk in text_chunks(batch.column(1)) for at in [stretches(*chunk)]]
        if found:
            doc, anchor, whole, first, strings = (np.concatenate(c) for c in zip(*found, strict=True))
            again = _is_repeat(anchor ^ mix(whole), doc, first)
            anchor[again], whole[again] = mix(doc[again].view(np.uint64)), 0
            columns = (anchor.view(np.int64), whole.view(np.int64), doc, first, strings)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "whole", "doc", "first", "strings"])


def _open_stretches(texts: DataFrame) -> DataFrame:
    """Stretches that are not unique: ``repeat`` ones, and the first of each kind where an
    anchor has several kinds."""
    found = texts.mapInArrow(_find_stretches, _STRETCH).repartition("anchor")
    place = F.struct("doc", "first")
    lead = F.first(place).over(Window.partitionBy("anchor", "whole").orderBy("doc", "first"))
    kinds = Window.partitionBy("anchor")
    ranked = found.withColumn("repeat", (F.col("whole") == 0) | (lead != place)).withColumn(
        "several", F.min("whole").over(kinds) != F.max("whole").over(kinds)
    )
    return ranked.where("repeat or several").select("anchor", "doc", "first", "strings", "repeat")


def _strings(stretches: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, document and place of every string of LENGTH bytes, by the pair of its halves' names."""
    _, data, offsets = next(text_chunks(stretches["bytes"], 1 << 62))
    count = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    row = np.repeat(np.arange(len(count)), count)
    string = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    at, half, sums = offsets[row] + string, LENGTH // 2, prefix_sums(data)
    names = mix(span_hashes(sums, at, at + half)) + span_hashes(sums, at + half, at + LENGTH)
    return names, stretches["doc"].to_numpy()[row], stretches["first"].to_numpy()[row] + string


def _rank_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings of stretches sorted by anchor that occur earlier, as runs."""

    def resolve(stretches: pa.Table) -> pa.RecordBatch:
        names, doc, place = _strings(stretches)
        again = _is_repeat(names, doc, place)
        doc, place = doc[again], place[again]
        new = np.ones(len(doc) + 1, dtype=bool)
        new[1:-1] = (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1)
        starts = np.flatnonzero(new)
        columns = (doc[starts[:-1]], place[starts[:-1]], np.diff(starts))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc", "first", "strings"])

    waiting = None
    for batch in batches:
        waiting = pa.concat_tables([*([waiting] if waiting else []), pa.Table.from_batches([batch])]).combine_chunks()
        if waiting.num_rows >= TOGETHER:
            anchors = waiting["anchor"].to_numpy()
            cut = int(np.argmax(anchors == anchors[-1]))  # the last anchor may go on in the next batch
            if cut:
                yield resolve(waiting.slice(0, cut))
                waiting = waiting.slice(cut)
    if waiting and waiting.num_rows:
        yield resolve(waiting)


def _name_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in range(0, batch.num_rows, 1000):
            names, doc, place = _strings(pa.Table.from_batches([batch.slice(part, 1000)]))
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(doc), pa.array(place)], names=["name", "doc", "first"])


def _repeated_runs(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """doc, first, strings: runs of strings that occur earlier, from place ``first`` on."""
    found = scratch.keep(_open_stretches(texts), "stretches")
    kinds = found.where("not repeat").drop("repeat")
    common = scratch.keep(kinds.groupBy("anchor").count().where(F.col("count") > TOGETHER).select("anchor"), "common")
    reach = (F.col("strings") + LENGTH - 1).cast("int")
    shown = lambda rows: rows.join(texts, "doc").select("anchor", "doc", "first", F.substring("bytes", F.col("first").cast("int") + 1, reach).alias("bytes"))
    together = shown(kinds.join(common, "anchor", "left_anti")).repartition("anchor").sortWithinPartitions("anchor")
    runs = together.mapInArrow(_rank_together, "doc long, first long, strings long")
    # too many surroundings for one task: rank their strings as rows
    single = shown(kinds.join(common, "anchor", "left_semi")).mapInArrow(_name_strings, "name long, doc long, first long")
    lead = F.first(F.struct("doc", "first")).over(Window.partitionBy("name").orderBy("doc", "first"))
    late = single.withColumn("late", lead != F.struct("doc", "first")).where("late").select("doc", "first", F.lit(1).cast("long").alias("strings"))
    return found.where("repeat").select("doc", "first", "strings").unionByName(runs).unionByName(late)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, spans, kept = [], [], [], []
        for raw, firsts, counts in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
            data = np.frombuffer(raw.as_buffer(), dtype=np.uint8)
            edges = np.zeros(len(data) + 1, dtype=np.int64)
            if firsts.is_valid:
                first, count = (x.values.to_numpy() for x in (firsts, counts))
                np.add.at(edges, np.minimum(first, len(data)), 1)
                np.add.at(edges, np.minimum(first + count + LENGTH - 1, len(data)), -1)
            gone = np.cumsum(edges[:-1]) > 0
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            kept.append(data[~gone].tobytes())
        columns = [pa.array(x, pa.int64()) for x in (sizes, removed, spans)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *columns, pa.array(kept, pa.binary())], names=["doc", "n_bytes", "n_removed", "n_spans", "kept"]
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that a string of LENGTH bytes covers which also starts earlier.

    Earlier is in a document with a smaller doc_id, or before in the same one. Strings are
    judged on the texts as given and never cross documents. Returns doc_id, n_bytes,
    n_removed, n_spans (removed runs) and kept (the remaining bytes). NULL texts are empty,
    and a NULL doc_id counts as the smallest. Rows that repeat a doc_id are versions of one
    document: none of them repeats what stands at the same place of another.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"), text_or_empty().cast("binary").alias("bytes"))
    runs = scratch.keep(_repeated_runs(texts, scratch), "runs")
    by_doc = runs.groupBy("doc").agg(F.collect_list(F.struct("first", "strings")).alias("runs"))
    cut = texts.join(by_doc, "doc", "left").select("doc", "bytes", "runs.first", "runs.strings")
    result = cut.mapInArrow(_cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.select(F.when(F.col("doc") != _NO_ID, F.col("doc")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
