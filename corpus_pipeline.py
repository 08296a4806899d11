"""Turn raw documents into token files, one whole-corpus stage after another.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of input
tables, and returns a DataFrame. Its rows are written as Parquet and read again
before the next stage. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtally.llm import decontamination, jobs, mixing, quality_rules, simhash
from tagtally.sources.catalog import load
from tagtally.sources.tables import scratch_path, stage


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the learned quality rules reject."""
    return quality_rules.keep_good_documents(spark, docs, load(spark, root, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(spark, docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.remove_contaminated(spark, docs, load(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixing.mix_documents(spark, docs)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the corpus as token files and list its documents as read back."""
    return jobs.encode_corpus(spark, docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", remove_benchmarks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = load(spark, root, "documents")
    for number, (_, function) in enumerate(STAGES):
        docs = stage(function(spark, docs, root), scratch_path(spark, f"corpus-{number}"))
    return docs
