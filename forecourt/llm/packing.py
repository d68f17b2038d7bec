"""Packing documents into training sequences next to lexically similar ones.

Documents are encoded once and sorted over the whole corpus by their weightiest BM25
terms, so that related ones stand together wherever they came from. Each task then takes
its documents in shards and builds a BM25 inverted index over a shard's token ids, with
document frequencies from the whole corpus. Related documents whose weightiest terms
differ can still fall into different shards, and are then not found. A seed document opens a sequence; its best unused neighbours fill it.
What no longer fits opens the next sequence, so sequences are full. The few tokens
left at the end of a task are cut into powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tables import Scratch
from forecourt.llm.tokens import END_ID, encoder

SEQUENCE = 2048
#: Documents and token ids that a shard's index covers at most; a longer document stands alone.
SHARD_DOCS = 2048
SHARD_TOKENS = 1 << 22
#: Terms of a seed document that query the index, the weightiest first.
QUERY_TERMS = 24
#: Terms by which documents are sorted, the weightiest first.
SORT_TERMS = 4
VOCABULARY = 1 << 16
K1, B = 1.2, 0.75
_PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ids (little-endian unsigned 16-bit, with the end id) of every document."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.append(x, np.uint16(END_ID)).tobytes() for x in encoder(tokenizer).encode(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids binary")


def inverse_frequencies(encoded: DataFrame) -> tuple[np.ndarray, float]:
    """BM25's inverse document frequency of every token id, and the mean length of a document.

    An id that only one document has relates it to no other and weighs nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(VOCABULARY + 2, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                ids = np.frombuffer(ids.as_buffer(), dtype="<u2")
                found[np.unique(ids)] += 1
                found[VOCABULARY:] += (1, len(ids))
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["id", "n"])

    sums = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(VOCABULARY + 2, dtype=np.int64)
    found[sums["id"].to_numpy()] = sums["n"].to_numpy()
    n, tokens = found[VOCABULARY:]
    frequencies = found[:VOCABULARY]
    weights = np.log1p((n - frequencies + 0.5) / (frequencies + 0.5)).astype(np.float32)
    return np.where(frequencies > 1, weights, np.float32(0)), tokens / max(n, 1)


def related_together(encoded: DataFrame, weights: np.ndarray, mean_length: float) -> DataFrame:
    """The encoded documents, partitioned and sorted by their weightiest terms."""

    def weightiest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for ids in batch.column(1):
                ids = np.frombuffer(ids.as_buffer(), dtype="<u2")
                terms, counts = np.unique(ids, return_counts=True)
                scores = weights[terms] * counts / (counts + K1 * (1 - B + B * len(ids) / mean_length))
                found.append(terms[np.argsort(-scores, kind="stable")[:SORT_TERMS]].astype(">u2").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], names=["doc_id", "ids", "terms"])

    placed = encoded.select("doc_id", "ids").mapInArrow(weightiest, "doc_id long, ids binary, terms binary")
    return placed.repartitionByRange("terms", "doc_id").sortWithinPartitions("terms", "doc_id").select("doc_id", "ids")


class ShardIndex:
    """BM25 over the documents of one shard; documents leave it when they are used."""

    def __init__(self, docs: list[np.ndarray], weights: np.ndarray, mean_length: float) -> None:
        lengths = np.array([len(ids) for ids in docs])
        rows = np.repeat(np.arange(len(docs), dtype=np.int64), lengths)
        keys, counts = np.unique((np.concatenate(docs).astype(np.int64) << 32) | rows, return_counts=True)
        terms, self.rows = keys >> 32, (keys & 0xFFFFFFFF).astype(np.int32)
        damping = K1 * (1 - B + B * lengths[self.rows] / mean_length)
        self.scores = weights[terms] * counts * (K1 + 1) / (counts + damping)
        self.bounds = np.searchsorted(terms, np.arange(VOCABULARY + 1))
        by_row = np.lexsort((-self.scores, self.rows))
        ends = np.searchsorted(self.rows[by_row], np.arange(len(docs) + 1))
        self.queries = [terms[by_row[s : min(e, s + QUERY_TERMS)]] for s, e in zip(ends[:-1], ends[1:], strict=True)]
        self.unused = np.ones(len(docs), dtype=bool)
        self.next = 0

    def neighbours(self, seed: int) -> np.ndarray:
        """The score of every document for the seed's terms."""
        spans = [slice(self.bounds[t], self.bounds[t + 1]) for t in self.queries[seed]]
        rows = np.concatenate([self.rows[s] for s in spans])
        return np.bincount(rows, np.concatenate([self.scores[s] for s in spans]), minlength=len(self.unused))

    def take(self, scores: np.ndarray | None) -> int | None:
        """Use up the best neighbour, or the next document if there is none."""
        if scores is not None and (best := int(np.argmax(np.where(self.unused, scores, 0)))) >= 0 and self.unused[best] and scores[best] > 0:
            self.unused[best] = False
            return best
        while self.next < len(self.unused) and not self.unused[self.next]:
            self.next += 1
        if self.next == len(self.unused):
            return None
        self.unused[self.next] = False
        return self.next


class _Sequences:
    """Cuts documents into pieces and lays them gapless into sequences."""

    def __init__(self, first_id: int) -> None:
        self.sequence, self.offset, self.open, self.done = first_id, 0, [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> bool:
        """Lay a document down; True if it ran on into a new sequence."""
        start, crossed = 0, False
        while start < len(ids):
            length = min(len(ids) - start, SEQUENCE - self.offset)
            self.open.append((doc_id, start, ids[start : start + length], len(ids), self.offset))
            start, self.offset = start + length, self.offset + length
            if self.offset == SEQUENCE:
                self._close(self.open)
                self.open, self.offset, crossed = [], 0, True
        return crossed

    def _close(self, pieces: list) -> None:
        self.done += [(*piece, self.sequence) for piece in pieces]
        self.sequence += 1

    def finish(self) -> None:
        """Cut what is left into sequences whose lengths are powers of two."""
        left, begin = self.offset, 0
        while left:
            size = 1 << (left.bit_length() - 1)
            end, pieces = begin + size, []
            for doc_id, start, ids, total, offset in self.open:
                low, high = max(offset, begin), min(offset + len(ids), end)
                if low < high:
                    pieces.append((doc_id, start + low - offset, ids[low - offset : high - offset], total, low - begin))
            self._close(pieces)
            left, begin = left - size, end
        self.open, self.offset = [], 0

    def batch(self) -> pa.RecordBatch:
        rows, self.done = self.done, []
        doc, start, ids, total, offset, sequence = zip(*rows, strict=True) if rows else [()] * 6
        columns = (doc, start, [len(x) for x in ids], [x.astype("<u4").tobytes() for x in ids], total, sequence, offset)
        kinds = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces of documents in sequences of SEQUENCE token ids, or of a smaller power of two.

    Returns doc_id, start (ids of the document before the piece), length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id and offset in the sequence. A document is its
    token ids and the end id; NULL texts count as empty. Rows that repeat a doc_id are packed
    one by one.
    """
    encoded = Scratch(docs.sparkSession, "packing").keep(encode_documents(docs, tokenizer), "encoded")
    weights, mean_length = inverse_frequencies(encoded)

    def pack_shard(shard: list[tuple[int | None, np.ndarray]], out: _Sequences) -> None:
        index = ShardIndex([ids for _, ids in shard], weights, mean_length)
        scores = None
        while (doc := index.take(scores)) is not None:
            crossed = out.add(*shard[doc])
            if scores is None or crossed:
                scores = index.neighbours(doc)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Sequences(TaskContext.get().partitionId() << 32)
        shard, size = [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.frombuffer(ids.as_buffer(), dtype="<u2")
                if shard and (len(shard) == SHARD_DOCS or size + len(ids) > SHARD_TOKENS):
                    pack_shard(shard, out)
                    yield out.batch()
                    shard, size = [], 0
                shard.append((doc_id, ids))
                size += len(ids)
        if shard:
            pack_shard(shard, out)
        out.finish()
        yield out.batch()

    return related_together(encoded, weights, mean_length).mapInArrow(pack, _PIECE)
