"""Move closed partitions of a fine table into a coarser one.

A move is journalled. Its rows are set aside, added to the coarse table exactly
once, and only then removed from the fine one, so that a stop at any point
neither loses nor doubles a count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.operators.update import CommitLog, apply_batch_once, partition_digests, path_exists
from tagtally.sources.tables import Table, clear_partitions, literal_path, read_partitions, read_table


def archive_partitions(
    spark: SparkSession,
    fine: Table,
    coarse: Table,
    closed: Column,
    to_coarse: Callable[[DataFrame], DataFrame],
    journal: str,
    after_step: Callable[[str], None] | None = None,
) -> None:
    """Move the partitions of ``fine`` for which ``closed`` holds into ``coarse``.

    ``closed`` is a condition on the partition column; only these partitions are
    read, and the others keep their files. ``to_coarse`` turns their rows into
    rows of ``coarse``. The null partition always stays. ``journal`` is a folder
    for the job's own use; a rerun finishes the move it finds there and then
    starts the next. Rows that reach a closed partition later move with a later
    run. If another job changes a partition while its move is unfinished, the
    move stops with an error before anything is removed.

    ``after_step`` is told of each step done: ``set aside``, ``added``, ``removed``.
    """
    tell = after_step or (lambda step: None)
    added, removed = CommitLog(f"{journal}/added"), CommitLog(f"{journal}/removed")
    number = 1 + (removed.committed(spark).agg(F.max("batch_id")).first()[0] or 0)
    unfinished = True
    while unfinished:
        path = f"{journal}/move-{number}"

        def set_aside() -> DataFrame:
            return spark.read.schema(fine.schema).parquet(literal_path(path)).select(*fine.columns)

        # An earlier run that found nothing to move left an empty one; half a copy has no mark.
        unfinished = path_exists(spark, f"{path}/_SUCCESS") and not set_aside().isEmpty()
        if not unfinished:
            present = read_table(spark, fine).where(closed & F.col(fine.partition).isNotNull())
            present.write.mode("overwrite").parquet(path)
            tell("set aside")
        rows = set_aside()
        archived = {r[0]: r[1:] for r in partition_digests(rows, fine).collect()}
        if not archived:
            return
        apply_batch_once(spark, number, lambda: to_coarse(rows), coarse, added)
        tell("added")
        now = {r[0]: r[1:] for r in partition_digests(read_partitions(spark, fine, list(archived), False), fine).collect()}
        changed = sorted(value for value, digest in now.items() if digest != archived[value])
        if changed:
            raise RuntimeError(f"partitions changed while being archived: {changed[:10]}")
        clear_partitions(spark, fine, sorted(now))
        removed.record(spark, number)
        tell("removed")
        number += 1
