"""Bounded batch reads of a Kafka topic.

The Kafka source returns the same record schema as the archived message log
(``key, value, topic, partition, offset, timestamp, timestampType``), so every
job downstream of :func:`read_kafka` also runs on :mod:`.message_log`.

Offsets follow the connector's rules: the start is inclusive, the end is
exclusive, ``-2`` means earliest and ``-1`` latest. The connector needs the
``spark-sql-kafka`` package on the classpath; nothing here imports it.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

EARLIEST = -2
LATEST = -1


@dataclass(frozen=True)
class OffsetRange:
    """Offsets ``[start, end)`` of one partition; ``-2``/``-1`` are markers."""

    partition: int
    start: int
    end: int


def check_ranges(ranges: Iterable[OffsetRange]) -> list[OffsetRange]:
    """Reject range lists that would fail a batch or read a message twice.

    A partition listed twice, ``-1`` as a start, ``-2`` as an end, any other
    negative offset, or a concrete start above a concrete end raise
    ``ValueError``.
    """
    checked = list(ranges)
    seen: set[int] = set()
    for r in checked:
        if r.partition in seen:
            raise ValueError(f"partition {r.partition} is listed twice")
        seen.add(r.partition)
        if r.start == LATEST or r.start < EARLIEST:
            raise ValueError(f"bad start offset {r.start} for partition {r.partition}")
        if r.end == EARLIEST or r.end < LATEST:
            raise ValueError(f"bad end offset {r.end} for partition {r.partition}")
        if r.start >= 0 and r.end >= 0 and r.start > r.end:
            raise ValueError(f"start {r.start} is above end {r.end} for partition {r.partition}")
    return checked


def offsets_json(topic: str, offsets: Mapping[int, int]) -> str:
    """Offsets of one topic in the connector's ``{"topic":{"0":n}}`` form."""
    return json.dumps({topic: {str(p): int(o) for p, o in offsets.items()}}, separators=(",", ":"))


def kafka_read_options(
    servers: Iterable[str], topic: str, ranges: Iterable[OffsetRange]
) -> dict[str, str]:
    """Reader options for a bounded batch read of ``ranges`` of ``topic``.

    Only the listed partitions are assigned; a subscription would need offsets
    for every partition of the topic.
    """
    checked = check_ranges(ranges)
    return {
        "kafka.bootstrap.servers": ",".join(servers),
        "assign": json.dumps({topic: [r.partition for r in checked]}, separators=(",", ":")),
        "startingOffsets": offsets_json(topic, {r.partition: r.start for r in checked}),
        "endingOffsets": offsets_json(topic, {r.partition: r.end for r in checked}),
    }


def read_kafka(
    spark: SparkSession,
    servers: Iterable[str],
    topic: str,
    ranges: Iterable[OffsetRange],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Batch-read ``ranges`` of ``topic``; extra options (``minPartitions``…) pass through."""
    reader = spark.read.format("kafka").options(**kafka_read_options(servers, topic, ranges))
    if options:
        reader = reader.options(**options)
    return reader.load()
