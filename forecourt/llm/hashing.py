"""Vectorised hashing of words and word shingles over Arrow text columns.

The functions work on the UTF-8 bytes of many texts at once, so the cost per
byte is a few array passes and no Python object is made per word. Words are
runs of bytes other than space and ``\\t \\n \\v \\f \\r``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
#: One odd multiplier per place in a shingle, so that word order counts.
PLACES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)
SHINGLE = len(PLACES)

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {int(x): np.ones(1, dtype=np.uint64) for x in (BASE, BASE_INVERSE)}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, after which every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, a place where each stands, and for every value its rank among them."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    ranks = np.empty(len(values), dtype=np.int64)
    ranks[order] = np.cumsum(new) - 1
    return ordered[new], order[new], ranks


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    known = _powers[int(base)]
    if len(known) < n:
        steps = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 1 << 24:
            _powers[int(base)] = known
    return known[:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end): equal spans hash alike wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(sums))[starts])


def text_chunks(column: pa.Array | pa.ChunkedArray, limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of consecutive rows with about ``limit`` bytes.

    A longer text stands alone. NULL counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, fold: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of all words, and where each row's words begin among them.

    ``fold`` lower-cases A-Z before hashing.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IS_WORD[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # a word never runs on from one row into the next
    edges = offsets[1:-1]
    touching = edges[inside[edges] & inside[edges + 1]]
    starts[touching] = ends[touching] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return span_hashes(prefix_sums(_LOWER[data] if fold else data), starts, ends), starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct five-word shingles.

    A text of one to four words has its whole word sequence as its only shingle;
    a text without words has none.
    """
    for _, data, offsets in text_chunks(column):
        words, _, _, bounds = word_spans(data, offsets, fold=True)
        n = max(0, len(words) - SHINGLE + 1)
        full = mix(sum((words[i : i + n] * PLACES[i] for i in range(SHINGLE)), np.zeros(n, dtype=np.uint64)))
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - start >= SHINGLE:
                yield np.unique(full[start : end - SHINGLE + 1])
            elif end > start:
                few = words[start:end]
                yield mix(np.atleast_1d((few * PLACES[: len(few)]).sum(dtype=np.uint64) + np.uint64(len(few))))
            else:
                yield words[:0]
