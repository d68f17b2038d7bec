"""Token ids on disk, compressed document by document with a shared dictionary.

Short documents compress badly alone and are slow to reach inside large compressed
files. Here one zstandard dictionary, trained on serialised id arrays, serves all
documents, so that each is its own small frame. A row of the store is a block of
documents in order of doc_id: their ids, token counts and frame offsets, the frames,
and the hash of the dictionary that opens them. Blocks are sorted and name their first and
last doc_id, so ``read_documents`` reads only the blocks it needs and opens only its frames.
"""

from __future__ import annotations

import hashlib
import posixpath
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.llm.tokens import END_ID, encoder

#: Token ids in a block, about; a longer document stands alone.
BLOCK_TOKENS = 1 << 19
#: Documents that train the dictionary, about, chosen by a hash of id and text, the ids that it sees of
#: each, and its size in bytes.
DICTIONARY_SAMPLE, DICTIONARY_PIECE = 2_000, 8192
DICTIONARY_BYTES = 64 << 10
_BLOCK = (
    "part int, number int, first_id long, last_id long, dictionary_hash string, doc_ids array<long>, n_tokens array<int>, offsets array<int>, frames binary"
)
_STORED = np.dtype("<u2")


def _with_end(ids: np.ndarray) -> np.ndarray:
    return np.append(ids, _STORED.type(END_ID)).astype(_STORED)


def _piece(ids: np.ndarray) -> np.ndarray:
    """The ids, or a stretch of a long array from a place that depends on its content."""
    start = zlib.crc32(ids.tobytes()) % max(1, len(ids) - DICTIONARY_PIECE + 1)
    return ids[start : start + DICTIONARY_PIECE]


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A dictionary from a bounded sample of the documents' id arrays; empty for an empty table."""
    share = DICTIONARY_SAMPLE / max(1, docs.count())
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) < F.lit(share * 1_000_003)).select("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_piece(_with_end(ids)).tobytes() for ids in encoder(tokenizer).encode(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["ids"])

    samples = sorted(chosen.mapInArrow(encode, "ids binary").toArrow()["ids"].to_pylist())
    if len(samples) >= 100:
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except zstandard.ZstdError:
            pass  # samples too short or too alike to train on
    return b"".join(samples)[-DICTIONARY_BYTES:]


def _block(rows: list[tuple[int | None, bytes]], number: int, dictionary: bytes, packer: zstandard.ZstdCompressor) -> dict:
    frames = [packer.compress(ids) for _, ids in rows]
    known = [doc for doc, _ in rows if doc is not None]
    return {
        "part": TaskContext.get().partitionId(), "number": number, "first_id": min(known, default=None), "last_id": max(known, default=None), "dictionary_hash": hashlib.sha256(dictionary).hexdigest(),
        "doc_ids": [doc for doc, _ in rows], "n_tokens": [len(ids) // _STORED.itemsize for _, ids in rows],
        "offsets": np.cumsum([0, *map(len, frames)]).tolist(), "frames": b"".join(frames),
    }


def write_token_store(docs: DataFrame, folder: str, tokenizer: str) -> None:
    """Encode every text, append the end id and write the store into the new folder ``folder``.

    NULL texts count as empty and hold the end id alone. Rows that repeat a doc_id are
    stored one after the other; a NULL doc_id comes first.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dictionary = train_dictionary(docs, tokenizer)
    known = [(hashlib.sha256(dictionary).hexdigest(), bytearray(dictionary))]
    spark.createDataFrame(known, "dictionary_hash string, content binary").coalesce(1).write.parquet(posixpath.join(folder, "dictionary"))
    schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("dictionary_hash", pa.string()), ("doc_ids", pa.list_(pa.int64())),
                        ("n_tokens", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int32())), ("frames", pa.binary())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary))
        rows, size, number = [], 0, 0
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(batch.column(1)), strict=True):
                if rows and size + len(ids) > BLOCK_TOKENS:
                    yield pa.RecordBatch.from_pylist([_block(rows, number, dictionary, packer)], schema)
                    rows, size, number = [], 0, number + 1
                rows.append((doc, _with_end(ids).tobytes()))
                size += len(ids) + 1
        if rows:
            yield pa.RecordBatch.from_pylist([_block(rows, number, dictionary, packer)], schema)

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, _BLOCK).write.option("compression", "none").parquet(posixpath.join(folder, "blocks"))


def _dictionaries(spark: SparkSession, folder: str) -> dict[str, bytes]:
    rows = spark.read.parquet(posixpath.join(folder, "dictionary")).collect()
    return {r["dictionary_hash"]: bytes(r["content"]) for r in rows}


def _ranges(ids: list[int], most: int = 50) -> list[tuple[int, int]]:
    """At most ``most`` ranges that hold all ids, parted at the widest gaps."""
    gaps = sorted(range(1, len(ids)), key=lambda i: ids[i - 1] - ids[i])[: most - 1]
    cuts = [0, *sorted(gaps), len(ids)]
    return [(ids[a], ids[b - 1]) for a, b in zip(cuts, cuts[1:]) if b > a]


def read_token_store(spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """doc_id, start (tokens of all documents before it), n_tokens and ids (little-endian unsigned 32-bit).

    With ``doc_ids``, only the blocks that may hold them are read and only their frames opened.
    """
    dictionaries = _dictionaries(spark, folder)
    blocks = spark.read.schema(_BLOCK).parquet(posixpath.join(folder, "blocks"))
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    # one small row for each block of about BLOCK_TOKENS ids
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "number", size.alias("size")).select(
        "part", "number", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start")
    )
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        # Parquet skips what lies outside; ids that stand close share a range
        ranges = _ranges(sorted(wanted))
        held = F.lit(False)
        for low, high in ranges:
            held = held | ((F.col("last_id") >= low) & (F.col("first_id") <= high))
        blocks = blocks.where(held)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        openers = {k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(d)) for k, d in dictionaries.items()}
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                opener, frames = openers[block["dictionary_hash"].as_py()], memoryview(block["frames"].as_buffer())
                docs, counts, offsets = (block[name].as_py() for name in ("doc_ids", "n_tokens", "offsets"))
                first = block["start"].as_py() + np.cumsum([0, *counts])
                picked = [i for i, doc in enumerate(docs) if wanted is None or doc in wanted]
                ids = [np.frombuffer(opener.decompress(frames[offsets[i] : offsets[i + 1]]), dtype=_STORED).astype("<u4").tobytes() for i in picked]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([docs[i] for i in picked], pa.int64()), pa.array(first[picked], pa.int64()),
                     pa.array([counts[i] for i in picked], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.join(starts, ["part", "number"]).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def read_documents(spark: SparkSession, folder: str, doc_ids: Sequence[int]) -> DataFrame:
    """The stored rows of a few documents."""
    return read_token_store(spark, folder, doc_ids)
