"""Take uses back out of a count table that batches of the log were added to.

Planned reads of the log may overlap, and a batch may have been applied that
another had covered. A sweep over the ends of all applied ranges tells how often
each stretch of offsets was added, so that only stretches added too often are
read again.

What is taken back is written to a ledger first. The ledger is part of the next
sweep, so nothing is taken back twice, and a correction that stopped midway is
finished from its ledger entry.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.operators import posts as P
from tagtally.operators import ranges as R
from tagtally.operators.update import CommitLog, apply_batch_once
from tagtally.sources.kafka import EARLIEST, LATEST, OffsetRange
from tagtally.sources.message_log import POSTS_TOPIC, topic_messages, within_extent
from tagtally.sources.tables import Table, is_missing_path, literal_path

LOG_PARTITION = ["topic", "partition"]
ENTRY_SCHEMA = "correction_id bigint, author bigint, topic string, partition int, start bigint, end bigint, times bigint"


def coverage(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How often ``spans`` cover each stretch of offsets: ``keys, start, end, times``.

    A span counts ``times`` from ``start`` up to, not including, ``end``.
    Neighbouring stretches differ in ``times``; those covered zero times are left
    out. Works on planned ranges, which are few next to the messages in them.
    """
    edge = lambda column, change: spans.select(*keys, F.col(column).alias("at"), change.cast("bigint").alias("change"))
    edges = edge("start", F.col("times")).unionByName(edge("end", -F.col("times")))
    changes = edges.groupBy(*keys, "at").agg(F.sum("change").alias("change")).where("change != 0")
    in_order = Window.partitionBy(*keys).orderBy("at")
    return changes.select(
        *keys, F.col("at").alias("start"), F.lead("at").over(in_order).alias("end"), F.sum("change").over(in_order).alias("times")
    ).where("times != 0")


def applied_stretches(log: DataFrame, offset_ranges: DataFrame, applied: DataFrame) -> DataFrame:
    """How many of the ``applied`` batches read each stretch of the log.

    A batch adds a position once, however many of its ranges hold it. Inverted
    ranges and misused markers hold nothing. Only log partitions with a marked
    range are looked at for their first and last offset.
    """
    ranges = offset_ranges.join(applied.select("batch_id").distinct(), "batch_id", "left_semi")
    marked = ranges.where((F.col("start_offset") == EARLIEST) | (F.col("end_offset") == LATEST)).select(*LOG_PARTITION).distinct()
    extents = R.extents(log.select(*LOG_PARTITION, "offset").join(marked, LOG_PARTITION, "left_semi"))
    spans = (
        R.resolve(ranges, extents)
        .where("resolved_start >= 0 and resolved_start < resolved_end")
        .select("batch_id", *LOG_PARTITION, F.col("resolved_start").alias("start"), F.col("resolved_end").alias("end"), F.lit(1).alias("times"))
    )
    once_per_batch = coverage(spans, ["batch_id", *LOG_PARTITION]).withColumn("times", F.lit(1))
    return coverage(once_per_batch, LOG_PARTITION)


@dataclass(frozen=True)
class Ledger:
    """Stretches of the log whose uses were taken back, kept at ``path``.

    An entry's ``author`` is null if it holds for all authors. ``done`` lists the
    corrections that reached the table.
    """

    path: str

    @property
    def done(self) -> CommitLog:
        return CommitLog(f"{self.path.rstrip('/')}_done")

    def entries(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(ENTRY_SCHEMA).parquet(literal_path(self.path))
        except AnalysisException as error:
            if is_missing_path(error):
                return spark.createDataFrame([], ENTRY_SCHEMA)
            raise

    def unfinished(self, spark: SparkSession) -> list[tuple[int, int | None]]:
        """Corrections that were written down but may not have reached the table; one at most per stop."""
        done = self.done.committed(spark).select(F.col("batch_id").alias("correction_id"))
        rows = self.entries(spark).join(done, "correction_id", "left_anti").select("correction_id", "author").distinct()
        return sorted(tuple(r) for r in rows.collect())


def _uses(log: DataFrame, stretches: DataFrame, author: int | None) -> DataFrame:
    """Negative counts of the uses in ``stretches``, as often as each is to be taken back."""
    # A stretch's ends bound what is read of a log partition.
    bounds = stretches.groupBy(*LOG_PARTITION).agg(F.min("start").alias("start"), F.max("end").alias("end")).collect()
    messages = topic_messages(log, POSTS_TOPIC).where(within_extent(OffsetRange(b["partition"], b["start"], b["end"]) for b in bounds))
    if author is not None:
        # An integer has one spelling in JSON, so a payload without these digits is not the author's and need not be parsed.
        messages = messages.where(F.col("value").cast("string").contains(str(author)))
    spans = stretches.select(
        *LOG_PARTITION, "times", *[F.col(c).alias(name) for c, name in zip(("start", "end") * 2, ("resolved_start", "resolved_end", "log_first", "log_end"))]
    )
    found = P.valid_posts(R.positions_in_ranges(messages, spans), extra=["times"], with_author=author is not None)
    if author is not None:
        found = found.where(F.col("author") == author)
    return (
        found.select("hour", "country", "times", F.explode("tags").alias("tag"))
        .groupBy("hour", F.lower("tag").alias("hashTag"), "country")
        .agg((-F.sum("times")).alias("count"))
    )


def take_back(
    spark: SparkSession,
    log: DataFrame,
    offset_ranges: DataFrame,
    applied: DataFrame,
    table: Table,
    ledger: Ledger,
    allowed: int = 1,
    author: int | None = None,
    after_publish: Callable[[int], None] | None = None,
) -> None:
    """Leave each message's uses in ``table`` at most ``allowed`` times.

    ``applied`` names the batches of ``offset_ranges`` that were added to the
    table. With an ``author``, only that author's uses are taken back; do so last,
    as later corrections for all authors do not know of it. Only hours with uses
    to take back are rewritten, to one row per key; a count may become zero or
    negative. ``after_publish`` runs between the write of the table and the
    record of it.
    """

    def finish(number: int, whose: int | None) -> None:
        stretches = ledger.entries(spark).where(F.col("correction_id") == number)
        apply_batch_once(spark, number, lambda: _uses(log, stretches, whose), table, ledger.done, after_publish)

    for number, whose in ledger.unfinished(spark):
        finish(number, whose)
    entries = ledger.entries(spark)
    mine = F.col("author").isNull() if author is None else F.col("author").isNull() | (F.col("author") == author)
    taken = entries.where(mine).select(*LOG_PARTITION, "start", "end", (-F.col("times")).alias("times"))
    surplus = applied_stretches(log, offset_ranges, applied).where(F.col("times") > allowed).withColumn("times", F.col("times") - allowed)
    due = coverage(surplus.unionByName(taken), LOG_PARTITION).where("times > 0")
    number = 1 + (entries.agg(F.max("correction_id")).first()[0] or 0)
    written = due.select(F.lit(number).cast("bigint").alias("correction_id"), F.lit(author).cast("bigint").alias("author"), *LOG_PARTITION, "start", "end", "times")
    # One file, so that an entry is there whole or not at all.
    written.coalesce(1).write.mode("append").parquet(ledger.path)
    if (number, author) in ledger.unfinished(spark):
        finish(number, author)
