"""Stretches of text in which the same words come round again and again.

A run is a stretch of words with a smallest period q (words q apart are equal) that is at
least twice as long as q and cannot be made longer. Crawled pages hold them as menus,
stuttering captions and template loops.

Documents are searched side by side inside tasks. The suffix array of the words that start
a repeated sequence is sorted by prefix doubling, and a wavelet tree over it finds the next
occurrence of a block at or after any word. For every block length m, a power of two, the
blocks that begin at multiples of m / 2 look for themselves in the stretch behind them. A
run with a period of that order holds such a block and its copy one period later, so the
distances found are the only candidates. Where copies of a block overlap, they form a
progression, of which the ends of its periodic stretch single out the distances that count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.hashing import BASE, mix, powers, text_chunks, word_spans

#: The fewest words in a run, and those in the smallest block.
LEAST_WORDS, LEAST_BLOCK = 12, 4
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class WaveletTree:
    """Range successor over an array of distinct whole numbers from 0 to its length."""

    def __init__(self, values: np.ndarray) -> None:
        self.size, self.levels = len(values), []
        for bit in reversed(range(max(1, int(len(values)).bit_length()))):
            zero = (values >> bit) & 1 == 0
            before = np.zeros(len(values) + 1, dtype=np.int64)
            np.cumsum(zero, out=before[1:])
            self.levels.append((bit, before))
            values = np.concatenate([values[zero], values[~zero]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value of at least ``least`` within [low, high), else the array's length."""
        at, end, smaller = low, high, np.zeros(len(low), dtype=np.int64)
        for bit, before in self.levels:
            zeros, ends, one = before[at], before[end], (least >> bit) & 1 == 1
            smaller += np.where(one, ends - zeros, 0)
            at = np.where(one, before[-1] + at - zeros, zeros)
            end = np.where(one, before[-1] + end - ends, ends)
        found, place = smaller < high - low, smaller
        at, end, value = low, high, np.zeros(len(low), dtype=np.int64)
        for bit, before in self.levels:
            zeros, ends = before[at], before[end]
            one = place >= ends - zeros
            place = np.where(one, place - (ends - zeros), place)
            value |= one.astype(np.int64) << bit
            at = np.where(one, before[-1] + at - zeros, zeros)
            end = np.where(one, before[-1] + end - ends, ends)
        return np.where(found, value, self.size)


class _Extension:
    """How far two places of one document have the same words, forwards or backwards."""

    def __init__(self, words: np.ndarray, first: np.ndarray, last: np.ndarray) -> None:
        self.sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * powers(BASE, len(words)), out=self.sums[1:])
        self.first, self.last, self.powers = first, last, powers(BASE, len(words) + 1)

    def _longest(self, left: np.ndarray, right: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
        low, high = np.zeros_like(most), most
        shift = self.powers[right - left]
        while (low < high).any():
            middle = (low + high + 1) // 2
            a, b = (left, left + middle) if way > 0 else (left - middle, left)
            c, d = (right, right + middle) if way > 0 else (right - middle, right)
            same = (self.sums[b] - self.sums[a]) * shift == self.sums[d] - self.sums[c]
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def stretch(self, left: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the stretch around ``left`` in which words ``period`` apart are equal."""
        right = left + period
        forwards = self._longest(left, right, self.last[left] - right, 1)
        return left - self._longest(left, right, left - self.first[left], -1), right + forwards


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Places whose key occurs more than once, in the order of their keys."""
    table = (keys & np.uint64((1 << 22) - 1)).astype(np.int64)
    likely = np.flatnonzero(np.bincount(table, minlength=1)[table] > 1)
    likely = likely[np.argsort(keys[likely], kind="stable")]
    same = keys[likely[1:]] == keys[likely[:-1]]
    return likely[np.append(same, False) | np.append(False, same)] if len(likely) else likely


def _suffixes(words: np.ndarray, document: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, list]:
    """Suffix array of the words that start a repeated block, and per block length its blocks to search for.

    A block is its first word and the range of the suffix array in which its copies stand.
    """
    n = len(words) - LEAST_BLOCK + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), []
    keys = mix(document[:n].astype(np.uint64))
    for i in range(LEAST_BLOCK):
        keys = mix(keys + words[i : i + n])
    whole = np.flatnonzero(np.arange(n) + LEAST_BLOCK <= last[:n])
    suffixes = whole[_repeated(keys[whole])]
    slots, blocks, size = np.arange(len(suffixes)), [], LEAST_BLOCK
    new = np.append(True, keys[suffixes[1:]] != keys[suffixes[:-1]])[: len(suffixes)]
    rank = np.full(len(words) + 1, -1, dtype=np.int64)
    while len(slots):
        # groups of equal blocks: ranks are the first slot of a group, and words on their own have none
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, len(slots)))
        group = np.cumsum(new) - 1
        rank[suffixes[slots]] = np.where(counts[group] > 1, slots[starts][group], -1)
        active = counts[group] > 1
        slots, low, count = slots[active], slots[starts][group][active], counts[group][active]
        place = suffixes[slots]
        aligned = place % (size // 2) == 0
        blocks.append((size, place[aligned], low[aligned], (low + count)[aligned]))
        behind = rank[np.minimum(place + size, len(words))]
        order = np.lexsort((behind, low))
        suffixes[slots], low, behind = place[order], low[order], behind[order]
        new = np.append(True, (low[1:] != low[:-1]) | (behind[1:] != behind[:-1]) | (behind[1:] < 0))[: len(slots)]
        size *= 2
    return suffixes, blocks


def _candidates(blocks: list, suffixes: np.ndarray, extension: _Extension) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and distances at which a block's copy may lie one period behind it."""
    sorted_places = np.sort(suffixes)
    places = np.append(sorted_places, np.iinfo(np.int64).max // 2)
    tree = WaveletTree(np.searchsorted(sorted_places, suffixes))

    def occurrence(low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        return places[tree.successor(low, high, np.searchsorted(sorted_places, least))]

    for size, block, low, high in blocks:
        first, furthest = (1 if size == LEAST_BLOCK else size * 3 // 2 - 1), 3 * size - 2
        least = block + first
        while len(block):
            found = occurrence(low, high, least)
            near = found <= block + furthest
            block, low, high, found = block[near], low[near], high[near], found[near]
            following = occurrence(low, high, found + 1)
            step = following - found
            row = (step <= size // 2) & (following <= block + furthest)
            yield block[~row], (found - block)[~row]
            least = found + 1
            if row.any():
                start, begins, gap = block[row], found[row], step[row]
                own, copy = extension.stretch(start, gap), extension.stretch(begins, gap)
                members = (np.minimum(copy[1] - size, start + furthest) - begins) // gap + 1
                yield start, gap
                for side in (0, 1):
                    shift = copy[side] - own[side]
                    inside = (shift >= first) & (shift <= furthest)
                    yield start[inside], shift[inside]
                touching = (own[0] != copy[0]) & (own[1] >= copy[0])
                count = members[touching]
                nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                distance = (begins - start)[touching].repeat(count) + nth * gap[touching].repeat(count)
                yield start[touching].repeat(count), distance
                least[row] = copy[1] - size + 1


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and periods of all runs, by start and then period.

    ``words`` are hashes of words, and ``bounds`` says where each document's words begin.
    """
    counts = np.diff(bounds)
    document = np.repeat(np.arange(len(counts)), counts)
    first, last = bounds[:-1][document], np.append(bounds[1:][document], len(words))
    suffixes, blocks = _suffixes(words, document, last)
    if not len(suffixes):
        return (suffixes,) * 3
    extension = _Extension(words, first, last)
    none = (suffixes[:0], suffixes[:0])
    found = [np.concatenate(part) for part in zip(none, *_candidates(blocks, suffixes, extension), strict=True)]
    place, period = np.divmod(np.unique(found[0] * len(words) + found[1]), len(words))
    fits = place + period < last[place]
    place, period = place[fits], period[fits]
    start, end = extension.stretch(place, period)
    long = end - start >= np.maximum(LEAST_WORDS, 2 * period)
    start, end, period = start[long], end[long], period[long]
    # a stretch also has the multiples of its period
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each document, joined by single spaces."""
    words = np.flatnonzero(kept)
    upto = np.searchsorted(words, bounds)
    spaced = np.ones(len(words), dtype=np.int64)
    spaced[upto[1:][upto[1:] > upto[:-1]] - 1] = 0
    edges = np.zeros(len(data) + 2, dtype=np.int8)
    np.add.at(edges, starts[words], 1)
    np.add.at(edges, ends[words] + spaced, -1)
    data = data.copy()
    data[ends[words[spaced == 1]]] = 32
    lengths = np.append(0, np.cumsum(ends[words] - starts[words] + spaced))
    text = data[np.cumsum(edges[: len(data)], dtype=np.int8) > 0]
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(lengths[upto].astype(np.int64)), pa.py_buffer(text))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs, and its text without their repetitions.

    Returns doc_id, n_words, runs (start, length and period in words, by start and then
    period) and collapsed: the words that no run contains after its first period, joined by
    single spaces. Words are parted by white space and compared as they are. A NULL text or
    one without words has no runs and collapses to empty text. Every row is judged on its own,
    so repeated rows and NULL ids keep their rows; other columns are left out.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                words, starts, ends, bounds = word_spans(data, offsets)
                first, end, period = find_runs(words, bounds)
                covered = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(covered, first + period, 1)
                np.add.at(covered, end, -1)
                document = np.searchsorted(bounds, first, side="right") - 1
                runs = pa.StructArray.from_arrays(
                    [pa.array(x, pa.int64()) for x in (first - bounds[document], end - first, period)], names=["start", "length", "period"]
                )
                per_doc = pa.ListArray.from_arrays(pa.array(np.searchsorted(first, bounds), pa.int32()), runs)
                text = _collapsed(data, starts, ends, bounds, np.cumsum(covered[:-1]) == 0)
                ids = batch.column(0).slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(bounds), pa.int64()), per_doc, text.cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"]
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(search, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def _longest(part: str) -> Column:
    """A part of the longest run (ties: smallest start, then period)."""
    key = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r.alias("run")))
    return F.array_min(key)["run"][part]


def runs_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, its longest run, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = periodic_runs(docs).withColumns({part: _longest(part) for part in ("start", "length", "period")})
    return longest.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "start", "length", "period",
        F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
