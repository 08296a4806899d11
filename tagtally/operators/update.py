"""Incremental upkeep of a partitioned aggregate table.

:func:`update_table` folds a batch of new partial aggregates into a stored
table and rewrites only the partitions the batch touches, however late the
batch's data is:

1. stage the batch once, so both the touched-partition list and the merge see
   the same reading of it;
2. list the touched partitions and read only those (a literal partition
   filter, so untouched files are not even opened);
3. merge (:func:`tagtally.operators.merge.merge_aggregates`);
4. replace these partitions in the table with a dynamic partition overwrite,
   which moves the new files in only after every task has read the old ones.

:func:`apply_batch_once` adds an exactly-once protocol for batches with ids:
the merged result of a batch is prepared under the table's ``_batches``
folder (one subfolder per commit log), published, and only then recorded as
committed. A rerun after a stop publishes what was prepared instead of merging
the batch a second time. A digest of each partition tells which ones already
hold the merge, and which were rewritten by another job in the meantime.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.operators.merge import combine_rows, touched_partitions
from tagtally.sources.tables import (
    Table,
    discard,
    is_missing_path,
    literal_path,
    normalize_partition,
    partition_filter,
    read_partitions,
    replace_partitions,
    scratch_path,
    stage,
)


def _merged(spark: SparkSession, staged: DataFrame, table: Table) -> DataFrame | None:
    """New content of the partitions that ``staged`` touches; None if it has no rows."""
    values, has_null = touched_partitions(staged, table.partition)
    if not values and not has_null:
        return None
    old = read_partitions(spark, table, values, has_null)
    return combine_rows(old, staged, table.partition, table.keys, table.measure, table.combine, table.measure_type)


def prepare_merge(spark: SparkSession, batch: DataFrame, table: Table, staging: str) -> str | None:
    """Stage the batch and the merged content of its partitions; returns where the latter is."""
    staged = stage(normalize_partition(batch, table), f"{staging}/batch")
    merged = _merged(spark, staged, table)
    if merged is None:
        return None
    before = read_partitions(spark, table, *touched_partitions(staged, table.partition))
    stage(partition_digests(before, table), f"{staging}/before")
    stage(merged, f"{staging}/merged")
    return f"{staging}/merged"


def _staged(spark: SparkSession, table: Table, path: str) -> DataFrame:
    return spark.read.schema(table.schema).parquet(literal_path(path)).select(*table.columns)


def publish(spark: SparkSession, table: Table, merged_path: str) -> None:
    """Replace the table's partitions with a staged merge result."""
    replace_partitions(_staged(spark, table, merged_path), table)


def partition_digests(rows: DataFrame, table: Table) -> DataFrame:
    """A digest of each partition's rows, whatever their order: partition, ``n`` and ``checksum``."""
    checksum = F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))
    return rows.groupBy(table.partition).agg(F.count(F.lit(1)).alias("n"), checksum.alias("checksum"))


def publish_again(spark: SparkSession, table: Table, merged_path: str) -> None:
    """Finish the publication of a merge that an earlier run prepared.

    Partitions that hold the merge are left alone, and those that are as they
    were before it get it. Any other partition was rewritten since, by a backfill
    say, and the batch is merged with what it holds now.
    """
    attempt = merged_path.rsplit("/", 1)[0]
    merged, batch = _staged(spark, table, merged_path), _staged(spark, table, f"{attempt}/batch")
    now = partition_digests(read_partitions(spark, table, *touched_partitions(batch, table.partition)), table)
    before = spark.read.schema(now.schema).parquet(literal_path(f"{attempt}/before"))
    digests = {
        name: {r[0]: (r["n"], r["checksum"]) for r in rows.collect()}
        for name, rows in (("merged", partition_digests(merged, table)), ("now", now), ("before", before))
    }
    still_due, rewritten = [], []
    for value, after in digests["merged"].items():
        present = digests["now"].get(value)
        if present != after:
            (still_due if present == digests["before"].get(value) else rewritten).append(value)

    def of(rows: DataFrame, values: list) -> DataFrame:
        return rows.where(partition_filter(table.partition, [v for v in values if v is not None], None in values))

    if still_due:
        replace_partitions(of(merged, still_due), table)
    if rewritten:
        update_table(spark, of(batch, rewritten), table)


def update_table(spark: SparkSession, batch: DataFrame, table: Table) -> None:
    """Fold ``batch`` into ``table``, rewriting only the partitions it touches.

    ``batch`` has the table's columns (matched by name). A missing table is
    treated as empty, so the first run creates it. An empty batch changes
    nothing. The batch is staged under the session's checkpoint folder.
    """
    if not path_exists(spark, table.path):
        # First run: nothing is read from the table, so the batch can be
        # collapsed per key and written in one pass.
        aligned = normalize_partition(batch, table)
        combined = table.combine(table.measure).cast(table.measure_type).alias(table.measure)
        replace_partitions(aligned.groupBy(table.partition, *table.keys).agg(combined), table)
        return
    staging = scratch_path(spark, "update")
    merged = _merged(spark, stage(normalize_partition(batch, table), staging), table)
    if merged is not None:
        replace_partitions(merged, table)
    discard(spark, staging)


def upsert_table(spark: SparkSession, updates: DataFrame, table: Table) -> None:
    """Set the measure of each key in ``updates`` to its new value.

    ``updates`` holds one row per key with the key's full current value
    (as a streaming aggregation in update mode emits). Stored keys of the
    touched partitions that are not updated keep their rows. Applying the
    same updates twice gives the same table, so replays are harmless.
    """
    staging = scratch_path(spark, "upsert")
    staged = stage(normalize_partition(updates, table), staging)
    values, has_null = touched_partitions(staged, table.partition)
    if values or has_null:
        old = read_partitions(spark, table, values, has_null)
        same_key = [old[c].eqNullSafe(staged[c]) for c in [table.partition, *table.keys]]
        kept = old.join(staged, same_key, "left_anti")
        replace_partitions(kept.unionByName(staged.select(*table.columns)), table)
    discard(spark, staging)


# ---------------------------------------------------------------------------
# Exactly-once application of identified batches


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _prepared_merge(spark: SparkSession, prepared_root: str) -> str | None:
    """A completely staged merge for a batch, if an earlier attempt left one."""
    fs, root = _fs(spark, prepared_root)
    if not fs.exists(root):
        return None
    for attempt in sorted(str(s.getPath().toString()) for s in fs.listStatus(root)):
        afs, success = _fs(spark, f"{attempt}/merged/_SUCCESS")
        if afs.exists(success):
            return f"{attempt}/merged"
    return None


COMMIT_SCHEMA = "batch_id bigint, committed_at timestamp"


@dataclass(frozen=True)
class CommitLog:
    """An append-only table of applied batch ids: ``batch_id, committed_at``."""

    path: str
    format: str = "parquet"

    @property
    def key(self) -> str:
        """Short stable name of this log, separating its staged batches from other logs'."""
        return hashlib.sha1(self.path.encode("utf-8")).hexdigest()[:16]

    def committed(self, spark: SparkSession) -> DataFrame:
        """Committed batch ids; a log that does not exist yet holds none."""
        try:
            return spark.read.schema(COMMIT_SCHEMA).format(self.format).load(literal_path(self.path))
        except AnalysisException as error:
            if is_missing_path(error):
                return spark.createDataFrame([], COMMIT_SCHEMA)
            raise

    def is_committed(self, spark: SparkSession, batch_id: int) -> bool:
        return self.committed(spark).where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def record(self, spark: SparkSession, batch_id: int) -> None:
        row = spark.range(1).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.current_timestamp().alias("committed_at"),
        )
        row.coalesce(1).write.format(self.format).mode("append").save(self.path)


def apply_batch_once(
    spark: SparkSession,
    batch_id: int,
    make_batch: Callable[[], DataFrame],
    table: Table,
    commits: CommitLog,
    after_publish: Callable[[int], None] | None = None,
) -> str:
    """Apply one identified batch exactly once; returns what was done.

    * ``skipped``: the batch has a commit row already.
    * ``republished``: an earlier attempt staged its merge but stopped before
      the commit row; see :func:`publish_again`.
    * ``applied``: merged, published and committed now.

    The commit row is appended only after the table write succeeds.
    ``after_publish`` runs between the write and the commit (tests use it to
    simulate a stop).
    """
    if commits.is_committed(spark, batch_id):
        return "skipped"
    prepared_root = f"{table.path.rstrip('/')}/_batches/{commits.key}/batch_id={batch_id}"
    merged_path = _prepared_merge(spark, prepared_root)
    outcome = "republished"
    attempt = None
    if merged_path is None:
        attempt = f"{prepared_root}/attempt-{uuid.uuid4().hex}"
        merged_path = prepare_merge(spark, make_batch(), table, attempt)
        outcome = "applied"
    if outcome == "republished":
        publish_again(spark, table, merged_path)
    elif merged_path is not None:
        publish(spark, table, merged_path)
    if after_publish is not None:
        after_publish(batch_id)
    commits.record(spark, batch_id)
    if attempt is not None:
        # Made by this call and no longer needed once the commit is recorded.
        discard(spark, attempt)
    return outcome
