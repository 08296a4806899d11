"""Named input tables stored as one Parquet dataset per name under a folder.

Every job takes the folder as an argument, so the same code runs on a local
copy or on shared storage. Schemas are declared, never inferred, so a scan
reads exactly the columns a plan needs and types never drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the tables the jobs read.
SCHEMAS = {
    "post_messages": (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    ),
    "stored_tag_counts": "hour string, hashTag string, country string, count bigint",
    "tag_count_batches": (
        "batch_id bigint, hour string, hashTag string, country string, count bigint, "
        "produced_at timestamp"
    ),
    "offset_ranges": (
        "batch_id bigint, topic string, partition int, start_offset bigint, "
        "end_offset bigint, planned_at timestamp"
    ),
    "batch_commits": "batch_id bigint, committed_at timestamp",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
