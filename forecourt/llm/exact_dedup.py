"""Exact duplicates by counting quotient filters, confirmed on the texts themselves.

Every text gets a 64-bit fingerprint, split into a quotient (its first bits) and
a remainder. Each partition builds its own filter: for every quotient a run of
sorted remainders with their counts. As nothing is hashed away, the runs of all
partitions merge without loss. Fingerprints counted once belong to unique texts
and are done; only texts of fingerprints counted more often meet for a
comparison of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tables import SPACE, Scratch, text_or_empty

#: Mean number of fingerprints in the run of one quotient.
RUN = 4096
#: A fingerprint with more than this share of all documents is spread over several tasks.
HOT_SHARE = 1 / 1000
_FILTER = "quotient long, remainders array<long>, counts array<long>"


def normal_text(column: str = "text"):
    """The text with every run of white space as one space; NULL as empty."""
    return F.regexp_replace(text_or_empty(column), f"{SPACE}+", " ")


def _merged(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, places = np.unique(fingerprints, return_inverse=True)
    totals = np.zeros(len(values), dtype=np.int64)
    np.add.at(totals, places, counts)
    return values, totals


def partition_filters(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """One counting quotient filter per partition, a row for each quotient in use."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
        if not seen:
            return
        values, counts = np.unique(np.concatenate(seen), return_counts=True)
        low = np.uint64(64 - quotient_bits)
        quotients = values >> low if quotient_bits else np.zeros_like(values)
        starts = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]]) if len(values) else np.zeros(0, int)
        remainders = values & np.uint64((1 << int(low)) - 1)
        offsets = pa.array(np.r_[starts, len(values)], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(quotients[starts].view(np.int64)),
                pa.ListArray.from_arrays(offsets, pa.array(remainders.view(np.int64))),
                pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64))),
            ],
            names=["quotient", "remainders", "counts"],
        )

    return fingerprints.mapInArrow(build, _FILTER)


def repeated_fingerprints(filters: DataFrame, quotient_bits: int) -> DataFrame:
    """Merge the partitions' filters; return the fingerprints counted more than once."""

    def merge(runs: pa.Table) -> pa.Table:
        remainders = runs["remainders"].combine_chunks().flatten().to_numpy().view(np.uint64)
        values, counts = _merged(remainders, runs["counts"].combine_chunks().flatten().to_numpy())
        quotient = int(runs["quotient"][0].as_py())
        again = counts > 1
        whole = values[again] | np.uint64((quotient << (64 - quotient_bits)) % 2**64)
        return pa.table({"fingerprint": whole.view(np.int64), "n": counts[again]})

    return filters.groupBy("quotient").applyInArrow(merge, "fingerprint long, n long")


def exact_groups(docs: DataFrame) -> DataFrame:
    """Every document with the group of equal texts it belongs to.

    Returns doc_id, keep_id (smallest doc_id of the group), group_size, kept and
    text_sha256 (of the text with white-space runs as one space). NULL texts equal
    empty ones. A row that repeats a doc_id is counted again and shares its verdict;
    a NULL doc_id is kept only if no equal text has a doc_id. No rows give no rows.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    texts = docs.select("doc_id", normal_text().alias("normal")).select(
        "doc_id", "normal", F.xxhash64("normal").alias("fingerprint"), F.sha2("normal", 256).alias("text_sha256")
    )
    digests = scratch.keep(texts.drop("normal"), "digests")
    total = digests.count()
    quotient_bits = (total // RUN).bit_length()
    repeated = scratch.keep(
        repeated_fingerprints(partition_filters(digests.select("fingerprint"), quotient_bits), quotient_bits), "repeated"
    )

    # At most 1 / HOT_SHARE fingerprints are hot, so this table may be broadcast.
    parts = F.ceil(F.col("n") / F.lit(max(1.0, total * HOT_SHARE))).cast("int")
    hot = repeated.select("fingerprint", parts.alias("parts")).where("parts > 1")
    spread = repeated.select("fingerprint", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    suspects = (
        texts.join(F.broadcast(hot), "fingerprint", "left")
        .withColumn("part", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"), F.lit(0)))
        .join(spread, ["fingerprint", "part"], "left_semi")
    )
    same = suspects.groupBy("text_sha256", "normal").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = scratch.keep(same.where("group_size > 1").drop("normal"), "groups")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
