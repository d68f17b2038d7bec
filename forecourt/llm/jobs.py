"""The corpus operators applied to the tables of a data folder.

Each job takes the session and a folder that holds ``documents``, ``pages``,
``labels``, ``benchmark`` and ``embeddings`` as ``<name>.parquet``, reads the whole
table and returns one row per document, page, piece or component. Tokenizer files are looked up in the folder named by the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import find_leaks
from forecourt.llm.exact_dedup import exact_groups
from forecourt.llm.host_reputation import judge_urls
from forecourt.llm.language import held_out, predict_language, train_language_model
from forecourt.llm.mixing import mix_sources
from forecourt.llm.near_dedup import near_groups
from forecourt.llm.packing import pack_documents
from forecourt.llm.quality_ledger import BASE_POLICY, FULL_POLICY, passes, quality_ledger
from forecourt.llm.repeats import remove_repeats
from forecourt.llm.token_store import read_token_store, write_token_store
from forecourt.llm.unigram_count import count_tokens, ranked_vocabulary
from forecourt.llm.whitening import whiten
from forecourt.sources.tables import read_table
from forecourt.workspace import new_job_dir

#: Weights of the sources in the mix, by code point of their name, repeating.
MIX_WEIGHTS = (1, 2, 3)
BLOCKED = ("net/", "example.com/de/")
ALLOWED = ("example.net/en/", "org/fr/")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), MIX_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 85% the same."""
    return near_groups(read_table(spark, data_dir, "documents"), percent=85)


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return exact_groups(read_table(spark, data_dir, "documents"))


def judged_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by url rules and host reputation."""
    pages, labels = (read_table(spark, data_dir, name) for name in ("pages", "labels"))
    return judge_urls(pages, labels, BLOCKED, ALLOWED)


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return count_tokens(read_table(spark, data_dir, "documents"), ranked_vocabulary(_tokenizer("piece_bpe_32k.model")))


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pieces of every document lie in the training sequences, with a checksum of their ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = quality_ledger(read_table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE_POLICY)).alias("base_failed"), passes(FULL_POLICY).alias("kept"), "failed",
    )


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three in four of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    model = train_language_model(docs.where("not held_out"))
    return predict_language(docs.drop("lang"), model, keep=("doc_id", "held_out"))


def token_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document to a store and describe what it reads back."""
    folder = posixpath.join(new_job_dir(spark, "token-store"), "store")
    write_token_store(read_table(spark, data_dir, "documents"), folder, _tokenizer("word_bpe_49k.json"))
    return read_token_store(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stem from benchmark items, and a digest of these items' ids."""
    leaks = find_leaks(*(read_table(spark, data_dir, name) for name in ("documents", "benchmark")))
    return leaks.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def whitened_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four leading components of all of them, with unit variance."""
    return whiten(read_table(spark, data_dir, "embeddings"))
