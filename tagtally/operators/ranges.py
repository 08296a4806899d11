"""Planned offset ranges against the log's actual positions.

A planned range is ``[start, end)`` of one (topic, partition), where
``start = -2`` means the partition's first offset in the log and ``end = -1``
its last offset plus one. Other values are taken literally.

Membership of log offsets in ranges is a range join. To keep it an equi-join
that spreads over many tasks, each range is clipped to its partition's
offset extent and split into blocks of ``block_size`` offsets; positions join
the blocks on (topic, partition, block) and then test the range bounds. A
hot partition has many blocks, so its work is spread too, and each position
meets only the ranges that overlap its own block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.sources.kafka import EARLIEST, LATEST

BLOCK_SIZE = 1 << 16


def extents(positions: DataFrame) -> DataFrame:
    """First offset and last offset plus one per (topic, partition)."""
    return positions.groupBy("topic", "partition").agg(
        F.min("offset").alias("log_first"), (F.max("offset") + 1).alias("log_end")
    )


def resolve(ranges: DataFrame, log_extents: DataFrame) -> DataFrame:
    """Adds ``resolved_start``/``resolved_end``; a marker on an absent partition gives null.

    Also adds ``log_first``/``log_end`` (null when the partition is absent).
    The extents table has one row per log partition, so the join is small.
    """
    joined = ranges.join(log_extents, ["topic", "partition"], "left")
    start = F.when(F.col("start_offset") == EARLIEST, F.col("log_first")).otherwise(F.col("start_offset"))
    end = F.when(F.col("end_offset") == LATEST, F.col("log_end")).otherwise(F.col("end_offset"))
    return joined.withColumn("resolved_start", start).withColumn("resolved_end", end)


def range_blocks(resolved: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """One row per (range, block) the range overlaps within the log's extent.

    ``resolved`` needs ``topic, partition, resolved_start, resolved_end,
    log_first, log_end`` plus any identifying columns, which are kept. Empty,
    inverted and unresolved ranges produce no rows.
    """
    lo = F.greatest("resolved_start", "log_first")
    hi = F.least("resolved_end", "log_end")
    clipped = resolved.withColumn("_lo", lo).withColumn("_hi", hi).where(F.col("_lo") < F.col("_hi"))
    first_block = F.floor(F.col("_lo") / block_size).cast("bigint")
    last_block = F.floor((F.col("_hi") - 1) / block_size).cast("bigint")
    return clipped.withColumn("block", F.explode(F.sequence(first_block, last_block))).drop("_lo", "_hi")


def positions_in_ranges(
    positions: DataFrame, resolved: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Every (position, range) pair where the position lies in the range.

    ``positions`` has ``topic, partition, offset`` (and any other columns);
    the output has the position columns plus the range's columns.
    """
    blocks = range_blocks(resolved, block_size)
    keyed = positions.withColumn("block", F.floor(F.col("offset") / block_size).cast("bigint"))
    joined = keyed.join(blocks, ["topic", "partition", "block"])
    return joined.where(
        (F.col("offset") >= F.col("resolved_start")) & (F.col("offset") < F.col("resolved_end"))
    ).drop("block")
