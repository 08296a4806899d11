"""Jobs that profile the message log and check planned reads against it.

Planned reads are the ``offset_ranges`` rows (one per batch and partition);
applied batches are the ``batch_commits`` rows. Positions are distinct
(topic, partition, offset) of the log. See :mod:`tagtally.operators.ranges`
for how ranges resolve and how offsets are matched to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.functions import payload
from tagtally.operators import ranges as R
from tagtally.sources import catalog
from tagtally.sources.kafka import EARLIEST, LATEST
from tagtally.sources.message_log import POSITION, POSTS_TOPIC
from tagtally.sources.tables import scratch_path, stage

RANGE_COLUMNS = ["batch_id", "topic", "partition", "start_offset", "end_offset"]


def _log(spark: SparkSession, root: str) -> DataFrame:
    return catalog.load(spark, root, "post_messages")


def _positions(spark: SparkSession, root: str) -> DataFrame:
    return _log(spark, root).select(*POSITION).distinct()


def _ranges(spark: SparkSession, root: str) -> DataFrame:
    return catalog.load(spark, root, "offset_ranges").select(*RANGE_COLUMNS)


def _resolved_distinct(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    positions = _positions(spark, root)
    resolved = R.resolve(_ranges(spark, root).distinct(), R.extents(positions))
    return positions, resolved


def resolve_offset_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Each planned range with concrete offsets and its number of log messages."""
    positions, resolved = _resolved_distinct(spark, root)
    counts = (
        R.positions_in_ranges(positions, resolved)
        .groupBy(*RANGE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    per_range = resolved.join(counts, RANGE_COLUMNS, "left").select(
        *RANGE_COLUMNS, "resolved_start", "resolved_end", F.coalesce("messages", F.lit(0)).alias("messages")
    )
    rows = _ranges(spark, root)
    keys = [rows[c].eqNullSafe(per_range[c]) for c in RANGE_COLUMNS]
    return rows.join(per_range, keys).select(
        rows["batch_id"],
        rows["topic"],
        rows["partition"],
        per_range["resolved_start"].alias("start_offset"),
        per_range["resolved_end"].alias("end_offset"),
        per_range["messages"].cast("bigint").alias("messages"),
    )


def _bad_marker():
    start, end = F.col("start_offset"), F.col("end_offset")
    return ((start < 0) & (start != EARLIEST)) | ((end < 0) & (end != LATEST))


def offset_range_validation(spark: SparkSession, root: str) -> DataFrame:
    """One row per planned range and problem that would fail a batch or double-count.

    Problems: ``duplicate_partition``, ``bad_marker``, ``inverted``,
    ``unknown_partition``, ``overlap`` (a log offset of the range is also in
    a range of an earlier batch).
    """
    positions, resolved = _resolved_distinct(spark, root)
    listed = _ranges(spark, root)
    per_batch_partition = Window.partitionBy("batch_id", "topic", "partition")
    flags = R.resolve(listed, R.extents(positions)).select(
        *RANGE_COLUMNS,
        (F.count(F.lit(1)).over(per_batch_partition) > 1).alias("duplicate_partition"),
        _bad_marker().alias("bad_marker"),
        (
            ~_bad_marker()
            & F.col("resolved_start").isNotNull()
            & F.col("resolved_end").isNotNull()
            & (F.col("resolved_start") > F.col("resolved_end"))
        ).alias("inverted"),
        F.col("log_first").isNull().alias("unknown_partition"),
    )
    covered = R.positions_in_ranges(positions, resolved).select(*POSITION, *RANGE_COLUMNS)
    earliest = Window.partitionBy(*POSITION)
    overlapping = (
        covered.withColumn("_first_batch", F.min("batch_id").over(earliest))
        .where(F.col("batch_id") > F.col("_first_batch"))
        .select(*RANGE_COLUMNS)
        .distinct()
        .withColumn("overlap", F.lit(True))
    )
    keys = [flags[c].eqNullSafe(overlapping[c]) for c in RANGE_COLUMNS]
    all_flags = flags.join(overlapping, keys, "left").select(
        *[flags[c] for c in RANGE_COLUMNS],
        "duplicate_partition",
        "bad_marker",
        "inverted",
        "unknown_partition",
        F.coalesce(overlapping["overlap"], F.lit(False)).alias("overlap"),
    )
    problems = F.array(
        *[
            F.when(F.col(name), F.lit(name))
            for name in ("duplicate_partition", "bad_marker", "inverted", "unknown_partition", "overlap")
        ]
    )
    return all_flags.select(*RANGE_COLUMNS, F.explode(F.array_compact(problems)).alias("problem"))


def offset_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per log partition of topic posts: offsets no planned range will read."""
    positions, resolved = _resolved_distinct(spark, root)
    posts = positions.where(F.col("topic") == POSTS_TOPIC)
    covered = R.positions_in_ranges(posts, resolved).select(*POSITION).distinct()
    uncovered = posts.join(covered, POSITION, "left_anti")
    return uncovered.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("uncovered"), F.min("offset").alias("first_uncovered")
    )


def pending_batches(spark: SparkSession, root: str) -> DataFrame:
    """Planned batches without a commit, with partitions listed and distinct messages."""
    commits = catalog.load(spark, root, "batch_commits").select("batch_id").distinct()
    listed = _ranges(spark, root).join(commits, "batch_id", "left_anti")
    sizes = listed.groupBy("batch_id").agg(
        F.count_distinct("topic", "partition").alias("partitions")
    )
    positions = _positions(spark, root)
    resolved = R.resolve(listed.distinct(), R.extents(positions))
    messages = (
        R.positions_in_ranges(positions, resolved)
        .select("batch_id", *POSITION)
        .distinct()
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    return sizes.join(messages, "batch_id", "left").select(
        "batch_id", "partitions", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages")
    )


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per posts partition: latest offset, committed offset and messages not yet applied."""
    positions = _positions(spark, root).where(F.col("topic") == POSTS_TOPIC)
    log_extents = R.extents(positions)
    commits = catalog.load(spark, root, "batch_commits").select("batch_id").distinct()
    committed = R.resolve(_ranges(spark, root).join(commits, "batch_id", "left_semi"), log_extents)
    progress = (
        committed.where(
            F.col("resolved_start").isNotNull()
            & F.col("resolved_end").isNotNull()
            & (F.col("resolved_start") <= F.col("resolved_end"))
        )
        .groupBy("topic", "partition")
        .agg(F.max("resolved_end").alias("committed_offset"))
    )
    with_progress = positions.join(progress, ["topic", "partition"], "left")
    lag = with_progress.groupBy("topic", "partition").agg(
        F.first("committed_offset", ignorenulls=True).alias("committed_offset"),
        F.count(
            F.when(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")), 1)
        ).alias("lag_messages"),
    )
    return log_extents.join(lag, ["topic", "partition"]).select(
        "topic",
        "partition",
        F.col("log_end").alias("latest_offset"),
        "committed_offset",
        "lag_messages",
    )


def log_partition_extent(spark: SparkSession, root: str) -> DataFrame:
    """Per (topic, partition): offset span, messages, gaps, archive repeats, time span, null values."""
    per_position = _log(spark, root).groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("value").isNull().cast("int")).alias("null_value"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    summary = per_position.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.sum("copies").alias("rows"),
        F.min("first_ts").alias("first_timestamp"),
        F.max("last_ts").alias("last_timestamp"),
        F.sum("null_value").cast("bigint").alias("null_values"),
    )
    return summary.select(
        "topic",
        "partition",
        "first_offset",
        "last_offset",
        "messages",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        (F.col("rows") - F.col("messages")).alias("repeated_rows"),
        "first_timestamp",
        "last_timestamp",
        "null_values",
    )


def dedupe_message_log(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The log with archive repeats removed, one row per position, written as a table."""
    log = _log(spark, root)
    deduped = log.distinct()
    return stage(deduped, path or scratch_path(spark, "deduped_log")).select(*log.columns)


def resent_posts(spark: SparkSession, root: str) -> DataFrame:
    """Post ids found at two or more log positions, with their time span."""
    messages = _log(spark, root).where(F.col("topic") == POSTS_TOPIC)
    parsed = messages.select(
        *POSITION, "timestamp", payload.parse_post(payload.payload_text(F.col("value"))).alias("j")
    )
    fields = [F.col(c).alias(c) for c in [*POSITION, "timestamp"]]
    # The generator keeps the filter above the parse, which would otherwise run twice.
    ids = parsed.select(
        F.inline(F.array(F.struct(*fields, payload.post_of(F.col("j"))["id"].alias("post_id"))))
    ).where(F.col("post_id").isNotNull())
    once = ids.distinct()
    return (
        once.groupBy("post_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("copies") >= 2)
    )


# SQL (DuckDB) stating what each job returns, over views named after
# the input tables. Tests compare the jobs with it.

_RESOLVED = """
  pos AS (SELECT DISTINCT topic, "partition", "offset" FROM post_messages),
  ext AS (SELECT topic, "partition", min("offset") AS f, max("offset") + 1 AS e FROM pos GROUP BY 1, 2),
  r AS (SELECT o.batch_id, o.topic, o."partition", o.start_offset, o.end_offset, ext.f,
               CASE WHEN o.start_offset = -2 THEN ext.f ELSE o.start_offset END AS rs,
               CASE WHEN o.end_offset = -1 THEN ext.e ELSE o.end_offset END AS re
        FROM offset_ranges o LEFT JOIN ext ON o.topic = ext.topic AND o."partition" = ext."partition")
"""

RESOLVE_OFFSET_RANGES_SQL = f"""
WITH {_RESOLVED}
SELECT batch_id, topic, "partition", rs AS start_offset, re AS end_offset,
       (SELECT count(*) FROM pos p WHERE p.topic = r.topic AND p."partition" = r."partition"
          AND p."offset" >= r.rs AND p."offset" < r.re) AS messages
FROM r
"""

OFFSET_COVERAGE_GAPS_SQL = f"""
WITH {_RESOLVED}
SELECT topic, "partition", count(*) AS uncovered, min("offset") AS first_uncovered
FROM pos p WHERE topic = 'posts' AND NOT EXISTS (
  SELECT 1 FROM r WHERE r.topic = p.topic AND r."partition" = p."partition"
    AND p."offset" >= r.rs AND p."offset" < r.re)
GROUP BY 1, 2
"""

PENDING_BATCHES_SQL = f"""
WITH {_RESOLVED},
pending AS (SELECT * FROM r WHERE batch_id NOT IN (SELECT batch_id FROM batch_commits))
SELECT b.batch_id, b.partitions, coalesce(m.messages, 0) AS messages FROM
  (SELECT batch_id, count(DISTINCT (topic, "partition")) AS partitions FROM pending GROUP BY 1) b
  LEFT JOIN (SELECT batch_id, count(DISTINCT (p.topic, p."partition", p."offset")) AS messages
             FROM pending q JOIN pos p ON p.topic = q.topic AND p."partition" = q."partition"
               AND p."offset" >= q.rs AND p."offset" < q.re GROUP BY 1) m ON b.batch_id = m.batch_id
"""

CONSUMER_LAG_SQL = f"""
WITH {_RESOLVED},
progress AS (SELECT topic, "partition", max(re) AS committed_offset FROM r
             WHERE batch_id IN (SELECT batch_id FROM batch_commits)
               AND rs IS NOT NULL AND re IS NOT NULL AND rs <= re GROUP BY 1, 2)
SELECT e.topic, e."partition", e.e AS latest_offset, g.committed_offset,
       (SELECT count(*) FROM pos p WHERE p.topic = e.topic AND p."partition" = e."partition"
          AND (g.committed_offset IS NULL OR p."offset" >= g.committed_offset)) AS lag_messages
FROM ext e LEFT JOIN progress g ON e.topic = g.topic AND e."partition" = g."partition"
WHERE e.topic = 'posts'
"""

OFFSET_RANGE_VALIDATION_SQL = f"""
WITH {_RESOLVED},
covered AS (SELECT p.topic, p."partition", p."offset", r.batch_id, r.start_offset, r.end_offset
            FROM pos p JOIN r ON p.topic = r.topic AND p."partition" = r."partition"
              AND p."offset" >= r.rs AND p."offset" < r.re),
overlapped AS (SELECT DISTINCT c.batch_id, c.topic, c."partition", c.start_offset, c.end_offset FROM covered c
             WHERE EXISTS (SELECT 1 FROM covered d WHERE d.topic = c.topic AND d."partition" = c."partition"
                             AND d."offset" = c."offset" AND d.batch_id < c.batch_id)),
flags AS (
  SELECT r.*, count(*) OVER (PARTITION BY batch_id, topic, "partition") > 1 AS dup,
         (start_offset < 0 AND start_offset <> -2) OR (end_offset < 0 AND end_offset <> -1) AS bad
  FROM r)
SELECT batch_id, topic, "partition", start_offset, end_offset, problem FROM (
  SELECT *, 'duplicate_partition' AS problem FROM flags WHERE dup
  UNION ALL SELECT *, 'bad_marker' FROM flags WHERE bad
  UNION ALL SELECT *, 'inverted' FROM flags WHERE NOT bad AND rs IS NOT NULL AND re IS NOT NULL AND rs > re
  UNION ALL SELECT *, 'unknown_partition' FROM flags WHERE f IS NULL
  UNION ALL SELECT f2.*, 'overlap' FROM flags f2 WHERE EXISTS (
    SELECT 1 FROM overlapped o WHERE o.batch_id = f2.batch_id AND o.topic = f2.topic
      AND o."partition" = f2."partition" AND o.start_offset = f2.start_offset AND o.end_offset = f2.end_offset))
"""

LOG_PARTITION_EXTENT_SQL = """
WITH p AS (SELECT topic, "partition", "offset", count(*) AS copies,
                  max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS nv,
                  min("timestamp") AS a, max("timestamp") AS b
           FROM post_messages GROUP BY 1, 2, 3)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       min(a) AS first_timestamp, max(b) AS last_timestamp, CAST(sum(nv) AS BIGINT) AS null_values
FROM p GROUP BY 1, 2
"""

DEDUPE_MESSAGE_LOG_SQL = "SELECT DISTINCT * FROM post_messages"
