"""Jobs that keep the hourly tag-count table up to date.

The count table is partitioned by ``hour`` with keys ``hashTag, country`` and
measure ``count``. Jobs that start from an existing table write the given
``stored_tag_counts`` rows, as they are, to a fresh table folder first (under
the session's checkpoint folder unless a path is passed), run the job against
that folder, and return the table as read back afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.functions.hours import hour_number, unpadded_candidates
from tagtally.operators import posts as P
from tagtally.operators.merge import merge_aggregates, touched_rows
from tagtally.operators.update import CommitLog, apply_batch_once, path_exists, update_table
from tagtally.sources import catalog
from tagtally.sources.kafka import OffsetRange, check_ranges, read_kafka
from tagtally.sources.message_log import (
    POSTS_TOPIC,
    marked_extents,
    planned_ranges,
    read_batch,
    read_batches,
    resolve_ranges,
)
from tagtally.sources.tables import (
    Table,
    clear_partitions,
    discard,
    read_table,
    replace_partitions,
    scratch_path,
    stage,
    write_table,
)

COUNTS_SCHEMA = "hour string, hashTag string, country string, count bigint"
COUNT_COLUMNS = ["hour", "hashTag", "country", "count"]


def count_table(path: str, fmt: str = "parquet", combine: Callable[[str], Column] = F.sum) -> Table:
    """The hourly tag-count table at ``path``."""
    return Table(
        path=path,
        schema=COUNTS_SCHEMA,
        partition="hour",
        keys=("hashTag", "country"),
        measure="count",
        format=fmt,
        combine=combine,
    )


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return catalog.load(spark, root, "stored_tag_counts").select(*COUNT_COLUMNS)


def _batches(spark: SparkSession, root: str) -> DataFrame:
    return catalog.load(spark, root, "tag_count_batches")


def stored_table(
    spark: SparkSession, root: str, path: str | None = None, fmt: str = "parquet", combine=F.sum
) -> Table:
    """Write ``stored_tag_counts`` as a table partitioned by hour; the table before a job."""
    table = count_table(path or scratch_path(spark, "tag_counts"), fmt, combine)
    write_table(_stored(spark, root), table)
    return table


def stored_table_to_resume(spark: SparkSession, root: str, path: str | None) -> Table:
    """Like :func:`stored_table`, but goes on with a table that an earlier run left at ``path``.

    Spark marks a table that was written to its end. One without the mark is
    half a copy, and its partitions are written again.
    """
    if path is None or not path_exists(spark, path):
        return stored_table(spark, root, path)
    table = count_table(path)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        replace_partitions(_stored(spark, root), table)
    return table


def _smallest(df: DataFrame, column: str = "batch_id") -> int:
    value = df.agg(F.min(column)).first()[0]
    if value is None:
        raise ValueError("no batches")
    return value


def initial_table_load(spark: SparkSession, root: str, path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """First run: count the whole log into a new table partitioned by hour; read it back.

    A missing table is an empty one, so the first run is an ordinary update.
    """
    table = count_table(path or scratch_path(spark, "tag_counts"), fmt)
    counts = P.hourly_tag_counts(catalog.load(spark, root, "post_messages"))
    update_table(spark, counts, table)
    return read_table(spark, table)


def tag_count_update_from_log(
    spark: SparkSession, root: str, batch_id: int | None = None, path: str | None = None
) -> DataFrame:
    """Count one planned batch of the log and fold it into the stored table.

    The default batch is the smallest without a commit; when every batch is
    committed there is nothing to apply and the table stays as it is. Only
    the batch's offset ranges are read, and only the hours it touches are
    rewritten.
    """
    ranges = catalog.load(spark, root, "offset_ranges")
    if batch_id is None:
        commits = catalog.load(spark, root, "batch_commits")
        pending = ranges.select("batch_id").join(commits, "batch_id", "left_anti")
        batch_id = pending.agg(F.min("batch_id")).first()[0]
    counts = None
    if batch_id is not None:
        # An invalid batch fails here, before anything is written.
        messages = read_batch(catalog.load(spark, root, "post_messages"), ranges, batch_id, dedupe=False)
        counts = P.hourly_tag_counts(messages)
    table = stored_table(spark, root, path)
    if counts is not None:
        update_table(spark, counts, table)
    return read_table(spark, table)


def update_counts_from_kafka(
    spark: SparkSession,
    servers: Iterable[str],
    topic: str,
    ranges: Iterable[OffsetRange],
    path: str,
    fmt: str = "parquet",
    read_options: dict | None = None,
    write_options: dict | None = None,
    kafka_options: dict | None = None,
):
    """Count a bounded range of a Kafka topic and fold it into the table at ``path``.

    The range list is validated before anything is read; the batch is
    staged once, so the touched hours and the merged rows come from one
    reading of it.
    """
    messages = read_kafka(spark, servers, topic, ranges, kafka_options)
    table = Table(
        path=path,
        schema=COUNTS_SCHEMA,
        partition="hour",
        keys=("hashTag", "country"),
        measure="count",
        format=fmt,
        read_options=read_options or {},
        write_options=write_options or {},
    )
    # A bounded Kafka read returns each offset once, so no dedupe shuffle is needed.
    return count_into_table(spark, messages, table, extract=lambda m: P.valid_posts(m, topic, dedupe=False))


def count_into_table(
    spark: SparkSession,
    messages: DataFrame,
    table: Table,
    extract: Callable[[DataFrame], DataFrame] = P.valid_posts,
    aggregate: Callable[[DataFrame], DataFrame] = P.count_tags,
):
    """Messages to posts to counts to table, each stage replaceable.

    ``extract`` turns raw messages into posts and ``aggregate`` turns posts
    into rows of the table's columns; both are plain DataFrame functions,
    so a different payload format or measure plugs in without touching the
    merge.
    """
    return update_table(spark, messages.transform(extract).transform(aggregate), table)


def resume_pending_batches(
    spark: SparkSession,
    log: DataFrame,
    offset_ranges: DataFrame,
    table: Table,
    commits: CommitLog,
    after_publish: Callable[[int], None] | None = None,
) -> list[tuple[int, str]]:
    """Apply every planned batch without a commit, in ascending id order.

    Stops before the first pending batch whose range list is invalid. The
    log is scanned once for all batches to apply: each message is tagged
    with every batch whose ranges hold it, and the per-batch counts are
    staged together. Each batch is then applied exactly once, even across
    reruns (see :func:`tagtally.operators.update.apply_batch_once`). Returns
    what happened to each batch.

    Batch ids guard against replaying a batch, not against overlapping
    plans: a message inside the ranges of two applied batches counts once
    for each, so planners must hand out disjoint ranges (the
    ``offset_range_validation`` job reports overlaps).
    """
    committed = commits.committed(spark).select("batch_id")
    pending = planned_ranges(offset_ranges.join(committed, "batch_id", "left_anti"))
    extents = marked_extents(log, POSTS_TOPIC, [r for ranges in pending.values() for r in ranges])
    runnable: dict[int, list[OffsetRange]] = {}
    stopped = None
    for batch_id in sorted(pending):
        try:
            runnable[batch_id] = resolve_ranges(check_ranges(pending[batch_id]), extents)
        except ValueError:
            stopped = batch_id
            break
    done = []
    if runnable:
        tagged = read_batches(log, runnable)
        posts = P.valid_posts(tagged, extra=["batch_id"])
        counts = posts.select("batch_id", "hour", "country", F.explode("tags").alias("tag")).groupBy(
            "batch_id", "hour", F.lower("tag").alias("hashTag"), "country"
        ).agg(F.count(F.lit(1)).alias("count"))
        staged_path = scratch_path(spark, "pending_counts")
        staged = stage(counts, staged_path)
        for batch_id in runnable:

            def make_batch(b=batch_id):
                return staged.where(F.col("batch_id") == b).select(*COUNT_COLUMNS)

            done.append((batch_id, apply_batch_once(spark, batch_id, make_batch, table, commits, after_publish)))
        discard(spark, staged_path)
    if stopped is not None:
        done.append((stopped, "stopped"))
    return done


def resume_after_stop(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Restart: apply every uncommitted planned batch in order, committing each.

    The stored table holds exactly the committed batches. The commit log
    starts as a copy of ``batch_commits``; a rerun with the same ``path`` after
    any stop goes on from there and gives the same final table.
    """
    table = stored_table_to_resume(spark, root, path)
    commits = CommitLog(f"{table.path}_commits")
    if not path_exists(spark, f"{commits.path}/_SUCCESS"):
        # Repeated commit rows are harmless, so half a copy is simply added to.
        catalog.load(spark, root, "batch_commits").write.mode("append").parquet(commits.path)
    resume_pending_batches(
        spark,
        catalog.load(spark, root, "post_messages"),
        catalog.load(spark, root, "offset_ranges"),
        table,
        commits,
    )
    return read_table(spark, table)


def backfill_hours(
    spark: SparkSession, root: str, hours: Iterable[str] | None = None, path: str | None = None
) -> DataFrame:
    """Recompute chosen hours from the whole log and replace those partitions.

    Hours without posts end empty; no other partition is rewritten.
    """
    chosen = sorted(set(hours)) if hours is not None else [f"20250310{h:02d}" for h in range(24)]
    table = stored_table(spark, root, path)
    counts = P.hourly_tag_counts(catalog.load(spark, root, "post_messages")).where(
        F.col("hour").isin(chosen)
    )
    staged_path = scratch_path(spark, "backfill")
    staged = stage(counts, staged_path)
    filled = {r.hour for r in staged.select("hour").distinct().collect()}
    replace_partitions(staged, table)
    clear_partitions(spark, table, [h for h in chosen if h not in filled])
    discard(spark, staged_path)
    return read_table(spark, table)


def fold_batches(
    spark: SparkSession, root: str, combine: Callable[[str], Column], path: str | None = None
) -> DataFrame:
    """Fold every upstream batch into the stored table with ``combine``.

    ``combine`` is associative and commutative, so folding all batches in one
    merge gives the same table as applying them one by one in id order, while
    rewriting each touched hour once instead of once per batch.
    """
    table = stored_table(spark, root, path, combine=combine)
    update_table(spark, _batches(spark, root).select(*COUNT_COLUMNS), table)
    return read_table(spark, table)


def incremental_table_update(spark: SparkSession, root: str) -> DataFrame:
    """Fold all upstream count batches in with ``sum``."""
    return fold_batches(spark, root, F.sum)


def merge_max(spark: SparkSession, root: str) -> DataFrame:
    """Fold all upstream count batches in with ``max``."""
    return fold_batches(spark, root, F.max)


def merge_min(spark: SparkSession, root: str) -> DataFrame:
    """Fold all upstream count batches in with ``min``."""
    return fold_batches(spark, root, F.min)


def _batch_rows(spark: SparkSession, root: str, batch_id: int | None) -> DataFrame:
    batches = _batches(spark, root)
    if batch_id is None:
        batch_id = _smallest(batches)
    return batches.where(F.col("batch_id") == batch_id).select(*COUNT_COLUMNS)


def merge_counts(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """New content of the hours one upstream batch touches (no table is written)."""
    new = _batch_rows(spark, root, batch_id)
    return merge_aggregates(_stored(spark, root), new, "hour", ["hashTag", "country"], "count", F.sum)


def touched_partition_rows(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Stored rows of exactly the hours one upstream batch touches."""
    return touched_rows(_stored(spark, root), _batch_rows(spark, root, batch_id), "hour")


def replace_partitions_job(
    spark: SparkSession, root: str, batch_id: int | None = None, path: str | None = None
) -> DataFrame:
    """Replace whole hours of the stored table with one batch's rows as they are."""
    table = stored_table(spark, root, path)
    staged_path = scratch_path(spark, "replacement")
    new = stage(_batch_rows(spark, root, batch_id), staged_path)
    if new.limit(1).count() > 0:
        replace_partitions(new, table)
    discard(spark, staged_path)
    return read_table(spark, table)


def table_round_trip(spark: SparkSession, root: str, fmt: str = "json", path: str | None = None) -> DataFrame:
    """Write the stored counts partitioned by hour in ``fmt`` and read them back."""
    table = count_table(path or scratch_path(spark, f"round_trip_{fmt}"), fmt)
    write_table(_stored(spark, root), table)
    return read_table(spark, table)


def compact_stored_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Collapse repeated keys of every partition into one row; totals per hour kept."""
    table = stored_table(spark, root, path)
    compacted = (
        read_table(spark, table)
        .groupBy("hour", "hashTag", "country")
        .agg(F.sum("count").cast("bigint").alias("count"))
    )
    staged_path = scratch_path(spark, "compacted")
    replace_partitions(stage(compacted, staged_path), table)
    discard(spark, staged_path)
    return read_table(spark, table)


def merge_custom_aggregate(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The merge on another table: highest order price per year and status, with ``max``.

    Orders with an even key form the stored table (partitioned by year);
    orders with an odd key are the new batch.
    """
    orders = catalog.load(spark, root, "orders")

    def per_group(part: DataFrame) -> DataFrame:
        return part.groupBy(F.year("o_orderdate").alias("o_year"), "o_orderstatus").agg(
            F.max("o_totalprice").cast("double").alias("max_totalprice")
        )

    table = Table(
        path=path or scratch_path(spark, "order_price"),
        schema="o_year int, o_orderstatus string, max_totalprice double",
        partition="o_year",
        keys=("o_orderstatus",),
        measure="max_totalprice",
        combine=F.max,
    )
    write_table(per_group(orders.where(F.col("o_orderkey") % 2 == 0)), table)
    update_table(spark, per_group(orders.where(F.col("o_orderkey") % 2 != 0)), table)
    return read_table(spark, table)


def reconcile_stored_counts(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose stored count differs from a recount of the whole log, in stored hours."""
    stored = (
        _stored(spark, root)
        .where(F.col("hour").isNotNull())
        .groupBy("hour", "hashTag", "country")
        .agg(F.sum("count").alias("stored_count"))
    )
    stored_hours = stored.select("hour").distinct()
    recount = (
        P.hourly_tag_counts(catalog.load(spark, root, "post_messages"))
        .join(stored_hours, "hour", "left_semi")
        .withColumnRenamed("count", "log_count")
    )
    s, r = stored.alias("s"), recount.alias("r")
    joined = s.join(
        r,
        (F.col("s.hour") == F.col("r.hour"))
        & (F.col("s.hashTag") == F.col("r.hashTag"))
        & F.col("s.country").eqNullSafe(F.col("r.country")),
        "full_outer",
    )
    return joined.select(
        F.coalesce("s.hour", "r.hour").alias("hour"),
        F.coalesce("s.hashTag", "r.hashTag").alias("hashTag"),
        F.when(F.col("s.hour").isNotNull(), F.col("s.country")).otherwise(F.col("r.country")).alias("country"),
        F.col("s.stored_count").alias("stored_count"),
        F.col("r.log_count").alias("log_count"),
    ).where(~F.col("stored_count").eqNullSafe(F.col("log_count")))


def batch_rewrite_cost(spark: SparkSession, root: str) -> DataFrame:
    """What folding each upstream batch would cost, before running it.

    Per batch: its rows, the hours it touches (null included), how many of
    those hours are new to the stored table, and how many stored rows the
    update must read and rewrite. The stored side is one row per hour, so
    joining it to the touched hours stays small.
    """
    batches = _batches(spark, root).select("batch_id", "hour")
    sizes = batches.groupBy("batch_id").agg(F.count(F.lit(1)).alias("batch_rows"))
    touched = batches.distinct()
    per_hour = _stored(spark, root).groupBy("hour").agg(F.count(F.lit(1)).alias("stored_rows"))
    joined = touched.join(per_hour, touched["hour"].eqNullSafe(per_hour["hour"]), "left")
    cost = joined.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("touched_hours"),
        F.count(F.when(F.col("stored_rows").isNull(), 1)).alias("new_hours"),
        F.coalesce(F.sum("stored_rows"), F.lit(0)).cast("bigint").alias("stored_rows_rewritten"),
    )
    return sizes.join(cost, "batch_id").select(
        "batch_id", "batch_rows", "touched_hours", "new_hours", "stored_rows_rewritten"
    )


BATCH_ROW_REASONS = ("bad_hour", "null_count", "untidy_tag")


def batch_row_reason(hour: Column, count: Column, tag: Column) -> Column:
    """First reason an upstream count row can't be merged, or null if it can."""
    return (
        F.when(hour_number(hour).isNull(), "bad_hour")
        .when(count.isNull(), "null_count")
        .when(tag != F.lower(tag), "untidy_tag")
    )


def quarantine_batch_rows(
    spark: SparkSession, root: str, quarantine_path: str | None = None, path: str | None = None
) -> DataFrame:
    """Upstream count rows that can't be merged, with the first reason.

    They are written to a quarantine table and read back from it. The rows that
    pass are added to the stored table at ``path``.
    """
    batches = _batches(spark, root)
    flagged = batches.withColumn(
        "reason", batch_row_reason(F.col("hour"), F.col("count"), F.col("hashTag"))
    )
    bad = flagged.where(F.col("reason").isNotNull())
    quarantined = stage(bad, quarantine_path or scratch_path(spark, "batch_quarantine"))
    update_table(spark, passing_batch_rows(batches), stored_table(spark, root, path))
    return quarantined


def passing_batch_rows(batches: DataFrame) -> DataFrame:
    """Upstream count rows that may be merged."""
    return batches.where(batch_row_reason(F.col("hour"), F.col("count"), F.col("hashTag")).isNull())


def migrate_unpadded_counts(legacy: DataFrame) -> DataFrame:
    """Re-key a count table keyed by unpadded hours to ``yyyyMMddHH`` hours.

    A key that names exactly one real hour is ``migrated`` to it. A key that
    names several hours held their merged counts, which cannot be split; such
    rows keep a null ``hour`` with status ``ambiguous`` and the candidate
    hours listed, for a recount from the log (see ``backfill_hours``). Keys
    naming no real hour are ``invalid``.
    """
    candidates = unpadded_candidates(F.col("hour"))
    flagged = legacy.select(
        F.col("hour").alias("unpadded_hour"), "hashTag", "country", "count", candidates.alias("candidates")
    )
    status = (
        F.when(F.size("candidates") == 1, "migrated")
        .when(F.size("candidates") > 1, "ambiguous")
        .otherwise("invalid")
    )
    return flagged.select(
        F.when(F.size("candidates") == 1, F.col("candidates")[0]).alias("hour"),
        "unpadded_hour",
        "hashTag",
        "country",
        "count",
        status.alias("status"),
        "candidates",
    )


def migrate_unpadded_table(
    spark: SparkSession, legacy: DataFrame, path: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Write the migrated rows of a legacy table as a new padded table; return the migration.

    Rows keyed by one hour go to the new table (repeated keys summed);
    ambiguous and invalid rows are left out of it and reported.
    """
    migration = stage(migrate_unpadded_counts(legacy), scratch_path(spark, "migration"))
    table = count_table(path or scratch_path(spark, "tag_counts"), fmt)
    update_table(spark, migration.where(F.col("status") == "migrated").select(*COUNT_COLUMNS), table)
    return migration


# SQL (DuckDB) stating what each job returns, over views named after
# the input tables. Tests compare the jobs with it.

_FIRST_BATCH = "(SELECT * FROM tag_count_batches WHERE batch_id = (SELECT min(batch_id) FROM tag_count_batches))"


def _fold_sql(combine: str) -> str:
    return f"""
WITH touched AS (SELECT DISTINCT hour FROM tag_count_batches),
kept AS (SELECT hour, "hashTag", country, "count" FROM stored_tag_counts s
         WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.hour IS NOT DISTINCT FROM s.hour)),
changed AS (SELECT hour, "hashTag", country, "count" FROM tag_count_batches
            UNION ALL
            SELECT hour, "hashTag", country, "count" FROM stored_tag_counts s
            WHERE EXISTS (SELECT 1 FROM touched t WHERE t.hour IS NOT DISTINCT FROM s.hour))
SELECT * FROM kept
UNION ALL
SELECT hour, "hashTag", country, CAST({combine}("count") AS BIGINT) AS "count" FROM changed GROUP BY 1, 2, 3
"""


INCREMENTAL_TABLE_UPDATE_SQL = _fold_sql("sum")
MERGE_MAX_SQL = _fold_sql("max")
MERGE_MIN_SQL = _fold_sql("min")

MERGE_COUNTS_SQL = f"""
WITH b AS {_FIRST_BATCH},
touched AS (SELECT DISTINCT hour FROM b)
SELECT hour, "hashTag", country, CAST(sum("count") AS BIGINT) AS "count" FROM (
  SELECT hour, "hashTag", country, "count" FROM b
  UNION ALL
  SELECT hour, "hashTag", country, "count" FROM stored_tag_counts s
  WHERE EXISTS (SELECT 1 FROM touched t WHERE t.hour IS NOT DISTINCT FROM s.hour))
GROUP BY 1, 2, 3
"""

TOUCHED_PARTITION_ROWS_SQL = f"""
WITH b AS {_FIRST_BATCH}
SELECT hour, "hashTag", country, "count" FROM stored_tag_counts s
WHERE EXISTS (SELECT 1 FROM b WHERE b.hour IS NOT DISTINCT FROM s.hour)
"""

REPLACE_PARTITIONS_SQL = f"""
WITH b AS {_FIRST_BATCH}
SELECT hour, "hashTag", country, "count" FROM stored_tag_counts s
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.hour IS NOT DISTINCT FROM s.hour)
UNION ALL
SELECT hour, "hashTag", country, "count" FROM b
"""

TABLE_ROUND_TRIP_SQL = 'SELECT hour, "hashTag", country, "count" FROM stored_tag_counts'

COMPACT_STORED_TABLE_SQL = """
SELECT hour, "hashTag", country, CAST(sum("count") AS BIGINT) AS "count" FROM stored_tag_counts GROUP BY 1, 2, 3
"""

MERGE_CUSTOM_AGGREGATE_SQL = """
SELECT CAST(year(o_orderdate) AS INTEGER) AS o_year, o_orderstatus, max(o_totalprice) AS max_totalprice
FROM orders GROUP BY 1, 2
"""

QUARANTINE_BATCH_ROWS_SQL = """
SELECT batch_id, hour, "hashTag", country, "count", produced_at,
  CASE WHEN hour IS NULL OR NOT regexp_full_match(hour, '[0-9]{10}')
            OR try_strptime(hour, '%Y%m%d%H') IS NULL THEN 'bad_hour'
       WHEN "count" IS NULL THEN 'null_count'
       WHEN "hashTag" <> lower("hashTag") THEN 'untidy_tag' END AS reason
FROM tag_count_batches
WHERE hour IS NULL OR NOT regexp_full_match(hour, '[0-9]{10}') OR try_strptime(hour, '%Y%m%d%H') IS NULL
   OR "count" IS NULL OR "hashTag" <> lower("hashTag")
"""


BATCH_REWRITE_COST_SQL = """
WITH touched AS (SELECT DISTINCT batch_id, hour FROM tag_count_batches),
per_hour AS (SELECT hour, count(*) AS stored_rows FROM stored_tag_counts GROUP BY hour),
cost AS (SELECT t.batch_id, count(*) AS touched_hours,
                count(*) FILTER (WHERE p.stored_rows IS NULL) AS new_hours,
                CAST(coalesce(sum(p.stored_rows), 0) AS BIGINT) AS stored_rows_rewritten
         FROM touched t LEFT JOIN per_hour p ON t.hour IS NOT DISTINCT FROM p.hour GROUP BY 1)
SELECT c.batch_id, b.batch_rows, c.touched_hours, c.new_hours, c.stored_rows_rewritten
FROM cost c JOIN (SELECT batch_id, count(*) AS batch_rows FROM tag_count_batches GROUP BY 1) b
  ON c.batch_id = b.batch_id
"""
