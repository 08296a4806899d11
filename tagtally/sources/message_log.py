"""The message log archived as a table, read the way a log consumer would.

The archive may hold the same log position (topic, partition, offset) more
than once; such rows are identical copies. A producer resend is a different
position and is a different message.

Bounded reads take a list of per-partition offset ranges, like the Kafka
source. They become literal predicates on ``partition`` and ``offset``, which
Parquet uses to skip row groups, so a batch read touches only its slice.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.sources.kafka import EARLIEST, LATEST, OffsetRange, check_ranges

POSITION = ["topic", "partition", "offset"]
POSTS_TOPIC = "posts"
PROFILES_TOPIC = "profile_updates"


def topic_messages(log: DataFrame, topic: str = POSTS_TOPIC) -> DataFrame:
    """Rows of one topic; the predicate reaches the Parquet scan."""
    return log.where(F.col("topic") == topic)


def distinct_positions(log: DataFrame) -> DataFrame:
    """One row per log position, dropping archive copies.

    Shuffles on the whole position, so a hot partition or author spreads
    over all tasks. Project away wide columns first where they are not needed.
    """
    return log.dropDuplicates(POSITION)


def partition_extents(log: DataFrame) -> DataFrame:
    """Smallest offset and largest offset plus one per (topic, partition)."""
    return log.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
    )


def planned_ranges(offset_ranges: DataFrame) -> dict[int, list[OffsetRange]]:
    """The ranges of every batch in ``offset_ranges``, in one job and not yet validated."""
    rows = offset_ranges.select("batch_id", "partition", "start_offset", "end_offset").collect()
    planned: dict[int, list[OffsetRange]] = {}
    for r in rows:
        planned.setdefault(r.batch_id, []).append(OffsetRange(r.partition, r.start_offset, r.end_offset))
    return planned


def batch_ranges(offset_ranges: DataFrame, batch_id: int) -> list[OffsetRange]:
    """The validated range list of one planned batch.

    One row per listed partition, so the list is bounded by the topic's
    partition count. Raises ``ValueError`` before anything is read when the
    batch lists a partition twice, inverts a range or misuses a marker.
    """
    return check_ranges(planned_ranges(offset_ranges.where(F.col("batch_id") == batch_id)).get(batch_id, []))


def smallest_valid_batch(log: DataFrame, offset_ranges: DataFrame, topic: str) -> int:
    """The smallest id of a planned batch whose range list is valid; ``ValueError`` if there is none."""
    planned = planned_ranges(offset_ranges)
    extents = marked_extents(log, topic, [r for ranges in planned.values() for r in ranges])
    for batch_id in sorted(planned):
        try:
            resolve_ranges(check_ranges(planned[batch_id]), extents)
        except ValueError:
            continue
        return batch_id
    raise ValueError("no planned batch has a valid range list")


def marked_extents(log: DataFrame, topic: str, ranges: Iterable[OffsetRange]) -> dict[int, tuple[int, int]]:
    """First offset and last offset + 1 of the partitions whose range uses a marker.

    Only these partitions are scanned, and only their offset column.
    """
    marked = sorted({r.partition for r in ranges if r.start == EARLIEST or r.end == LATEST})
    if not marked:
        return {}
    extents = partition_extents(topic_messages(log, topic).where(F.col("partition").isin(marked)))
    return {r.partition: (r.first_offset, r.end_offset) for r in extents.collect()}


def resolve_ranges(ranges: Iterable[OffsetRange], extents: dict[int, tuple[int, int]]) -> list[OffsetRange]:
    """Replace ``-2``/``-1`` with the partition's first offset / last offset + 1.

    A marker on a partition absent from the log leaves an empty range. Raises
    ``ValueError`` where a start then lies above its end.
    """
    resolved = []
    for r in ranges:
        first, end = extents.get(r.partition, (None, None))
        start = first if r.start == EARLIEST else r.start
        stop = end if r.end == LATEST else r.end
        if start is None or stop is None:
            start, stop = 0, 0
        resolved.append(OffsetRange(r.partition, start, stop))
    return check_ranges(resolved)


def resolve_markers(log: DataFrame, topic: str, ranges: Iterable[OffsetRange]) -> list[OffsetRange]:
    """:func:`resolve_ranges` with the extents that ``ranges`` need."""
    ranges = list(ranges)
    return resolve_ranges(ranges, marked_extents(log, topic, ranges))


def _any(conditions: list[Column]) -> Column:
    """``OR`` of all conditions as a balanced tree, so that thousands do not nest deeply."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    half = len(conditions) // 2
    return _any(conditions[:half]) | _any(conditions[half:])


def within_extent(ranges: Iterable[OffsetRange]) -> Column:
    """Literal predicate for the scan: one lowest and highest offset per partition."""
    extents: dict[int, tuple[int, int]] = {}
    for r in ranges:
        if r.end > r.start:
            low, high = extents.get(r.partition, (r.start, r.end))
            extents[r.partition] = (min(low, r.start), max(high, r.end))
    return _any(
        [
            (F.col("partition") == p) & (F.col("offset") >= low) & (F.col("offset") < high)
            for p, (low, high) in extents.items()
        ]
    )


def select_offsets(log: DataFrame, topic: str, ranges: Iterable[OffsetRange]) -> DataFrame:
    """Bounded read of concrete ``ranges`` of ``topic``, one per partition, from the archived log."""
    return topic_messages(log, topic).where(within_extent(check_ranges(ranges)))


def read_batch(
    log: DataFrame, offset_ranges: DataFrame, batch_id: int, topic: str = POSTS_TOPIC, dedupe: bool = True
) -> DataFrame:
    """Messages of one planned batch, once per log position.

    Validates the batch's ranges first, resolves markers, then reads only the
    resolved slices of the log. ``dedupe=False`` leaves archive copies for a
    later, cheaper dedupe (post extraction drops them after parsing, so the
    payloads never need to be shuffled).
    """
    ranges = resolve_markers(log, topic, batch_ranges(offset_ranges, batch_id))
    messages = select_offsets(log, topic, ranges)
    return distinct_positions(messages) if dedupe else messages


def read_batches(
    log: DataFrame, ranges_by_batch: dict[int, list[OffsetRange]], topic: str = POSTS_TOPIC
) -> DataFrame:
    """Messages of several batches in one scan, each tagged with ``batch_id``.

    ``ranges_by_batch`` holds resolved ranges. A message inside the ranges of
    two batches appears once for each. Archive copies are kept. Ranges and
    messages meet by partition and block of offsets. A block is as long as the
    average range, so a message is compared with few ranges and a busy log
    partition spreads over many tasks.
    """
    rows = [
        (b, r.partition, r.start, r.end) for b, ranges in ranges_by_batch.items() for r in ranges if r.end > r.start
    ]
    table = log.sparkSession.createDataFrame(rows, "batch_id bigint, r_partition int, r_start bigint, r_end bigint")
    block = max(1, sum(end - start for *_, start, end in rows) // max(1, len(rows)))
    blocks = table.withColumn("r_block", F.explode(F.expr(f"sequence(r_start div {block}, (r_end - 1) div {block})")))
    messages = topic_messages(log, topic).where(within_extent(r for ranges in ranges_by_batch.values() for r in ranges))
    keyed = messages.withColumn("_block", F.expr(f"offset div {block}"))
    same_block = (F.col("partition") == F.col("r_partition")) & (F.col("_block") == F.col("r_block"))
    inside = (F.col("offset") >= F.col("r_start")) & (F.col("offset") < F.col("r_end"))
    return keyed.join(blocks, same_block & inside).drop("r_partition", "r_start", "r_end", "r_block", "_block")
