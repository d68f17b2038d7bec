"""From raw documents to packed training sequences.

Every stage takes the session, the documents that the stage before it kept, and the
data folder. All but the last return documents with their columns as they came.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.exact_dedup import exact_groups
from forecourt.llm.jobs import MIX_WEIGHTS
from forecourt.llm.language import NO_LANGUAGE, has_letter, predict_language, train_language_model
from forecourt.llm.mixing import mix_sources
from forecourt.llm.near_dedup import near_groups
from forecourt.llm.packing import pack_documents
from forecourt.workspace import new_job_dir

#: Documents whose most likely language is less likely than this are rejected.
LEAST_SCORE = 0.5
#: Documents that share at least this much of their shingles, in percent, are near duplicates.
NEAR_PERCENT = 80


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents with the number of their row in place of the id, which may be missing or repeated.

    Stages read their documents from storage, where a row keeps its number.
    """
    return docs.withColumn("doc_id", F.monotonically_increasing_id())


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose row number (doc_id) a verdict keeps."""
    kept = verdicts.where("kept").select(F.col("doc_id").alias("_row"))
    return docs.withColumn("_row", F.monotonically_increasing_id()).join(kept, "_row", "left_semi").select(*docs.columns)


def _one_of_each(docs: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """The document with the smallest id (then row number) of each group of row numbers."""
    ids = docs.select(F.monotonically_increasing_id().alias("_row"), F.col("doc_id").alias("_id"))
    members = groups.select(F.col("doc_id").alias("_row"), group).join(ids, "_row")
    first = members.groupBy(group).agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_row")).alias("first"))
    return _kept(docs, first.select(F.col("first._row").alias("doc_id"), F.lit(True).alias("kept")))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or without a clear language.

    Languages are learnt from the documents' own lang values. Where there are none to learn
    from, every document that has a letter is kept.
    """
    model = train_language_model(docs)
    if model is None:
        return docs.where(has_letter(F.col("text")))
    judged = predict_language(_by_row(docs), model)
    clear = (F.col("lang_pred") != NO_LANGUAGE) & (F.col("score") >= LEAST_SCORE)
    return _kept(docs, judged.select("doc_id", clear.alias("kept")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _one_of_each(docs, exact_groups(_by_row(docs)), "keep_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _one_of_each(docs, near_groups(_by_row(docs), NEAR_PERCENT), "component_id")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the mix of sources asks for; some go, some repeat."""
    drawn = mix_sources(_by_row(docs), MIX_WEIGHTS).where("copies > 0").select(F.col("doc_id").alias("_row"), F.col("copies").alias("_copies"))
    taken = docs.withColumn("_row", F.monotonically_increasing_id()).join(drawn, "_row")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in full training sequences, each with related documents."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written before the next reads it."""
    folder = new_job_dir(spark, "corpus")
    docs = spark.read.parquet(posixpath.join(sf_dir, "documents.parquet"))
    for place, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, f"stage-{place}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
