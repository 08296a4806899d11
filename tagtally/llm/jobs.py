"""Corpus jobs that apply one operator to the tables in a folder.

Each takes the session and the folder and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm import (
    byte_bpe,
    decontamination,
    lexical_search,
    line_dedup,
    lm_scoring,
    mixing,
    personal_data,
    quality_rules,
    sharding,
    simhash,
    token_files,
)
from tagtally.sources.catalog import load
from tagtally.sources.tables import scratch_path

END_ID = 1


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word and repetition counts of every document, and whether learned rules keep it."""
    return quality_rules.judge_documents(
        spark, load(spark, root, "documents"), load(spark, root, "labels")
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(spark, load(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of which benchmark items every document holds."""
    return decontamination.contamination_report(
        spark, load(spark, root, "documents"), load(spark, root, "benchmark")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of the sources by weight takes from every document."""
    return mixing.mix_report(spark, load(spark, root, "documents")).drop("source")


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and list each document as read back from them."""
    return encode_corpus(spark, load(spark, root, "documents"))


def encode_corpus(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in a fresh folder and index them.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = scratch_path(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, path, tokenizer, END_ID, word_level=True)
    return token_files.document_index(spark, path)


def repeated_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of lines that an earlier one holds."""
    return line_dedup.drop_repeated_lines(load(spark, root, "documents"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """The training shard and slot of every document, shards being equal in bytes."""
    no_shard = F.lit(None).cast("int")
    return sharding.assign_shards(spark, load(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", no_shard.alias("grown_shard")
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, found by format and by learned context."""
    return personal_data.find_personal_data(spark, load(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable every document is to a language model trained on nine tenths of them."""
    return lm_scoring.score_corpus(spark, load(spark, root, "documents"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return lexical_search.search_documents(spark, load(spark, root, "documents"), load(spark, root, "benchmark"))


def byte_token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with a byte-level vocabulary, decode it again, and digest both.

    ``ids_sha256`` digests the ids as decimals joined by commas,
    ``decoded_sha256`` the decoded bytes.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.decode_ids(byte_bpe.encode_texts(load(spark, root, "documents"), ranks), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
