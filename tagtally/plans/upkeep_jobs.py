"""Jobs that correct, archive and derive tables from the hourly count table.

As in :mod:`tagtally.plans.table_jobs`, jobs that start from an existing table
write the given ``stored_tag_counts`` rows to a table folder first and go on
with what an earlier run left there, so a job that stopped can be run again with
the same ``path``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.operators import posts as P
from tagtally.operators.archive import archive_partitions
from tagtally.operators.corrections import Ledger, take_back
from tagtally.operators.update import CommitLog, apply_batch_once, path_exists, update_table
from tagtally.plans.table_jobs import COUNT_COLUMNS, count_table, stored_table_to_resume
from tagtally.sources import catalog
from tagtally.sources.message_log import POSITION
from tagtally.sources.tables import Table, discard, read_table, replace_partitions, scratch_path, stage

def _day() -> Column:
    return F.substring("hour", 1, 8)


def _take_back(
    spark: SparkSession, root: str, path: str | None, allowed: int, author: int | None, after_publish: Callable[[int], None] | None
) -> DataFrame:
    table = stored_table_to_resume(spark, root, path)
    log, ranges, applied = (catalog.load(spark, root, name) for name in ("post_messages", "offset_ranges", "batch_commits"))
    take_back(spark, log, ranges, applied, table, Ledger(f"{table.path}_corrections"), allowed, author, after_publish)
    return read_table(spark, table)


def repair_double_counts(
    spark: SparkSession, root: str, path: str | None = None, after_publish: Callable[[int], None] | None = None
) -> DataFrame:
    """Take back uses that overlapping or replayed batches counted more than once; returns the table."""
    return _take_back(spark, root, path, 1, None, after_publish)


def purge_author(
    spark: SparkSession, root: str, author: int | None = None, path: str | None = None, after_publish: Callable[[int], None] | None = None
) -> DataFrame:
    """Take every use by one author, such as an unmasked bot, out of the table; returns it.

    By default it is the author with the most posts, the smallest id on a tie.
    """
    if author is None:
        posts = P.valid_posts(catalog.load(spark, root, "post_messages"), with_author=True, dedupe=False).where("author is not null")
        # Archive copies are dropped by position and author, without the posts' tags.
        busiest = posts.select(*POSITION, "author").distinct().groupBy("author").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "author").first()
        author = busiest["author"] if busiest else None
    if author is None:
        return read_table(spark, stored_table_to_resume(spark, root, path))
    return _take_back(spark, root, path, 0, author, after_publish)


def daily_table(path: str) -> Table:
    """Uses per day, tag and country, partitioned by day."""
    return Table(path, "day string, hashTag string, country string, count bigint", "day", ("hashTag", "country"), "count")


def archive_old_hours(
    spark: SparkSession,
    root: str,
    first_day_kept: str = "20250315",
    path: str | None = None,
    after_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """Move the hours of days before ``first_day_kept`` into a daily table; returns the rows of both.

    This bounds the number of hour partitions. ``grain`` tells which table a row
    is from, ``period`` is its day or hour.
    """
    hourly = stored_table_to_resume(spark, root, path)
    daily = daily_table(f"{hourly.path}_daily")
    to_days = lambda rows: rows.groupBy(_day().alias("day"), "hashTag", "country").agg(F.sum("count").alias("count"))
    archive_partitions(spark, hourly, daily, _day() < first_day_kept, to_days, f"{hourly.path}_moves", after_step)
    rows = [
        read_table(spark, table).select(F.lit(grain).alias("grain"), F.col(table.partition).alias("period"), "hashTag", "country", "count")
        for grain, table in (("day", daily), ("hour", hourly))
    ]
    return rows[0].unionByName(rows[1])


def refresh_days(spark: SparkSession, hourly: Table, daily: Table, days: list[str | None]) -> None:
    """Derive the given days of ``daily`` from ``hourly`` anew, reading only their hours.

    Null stands for the hours without a day. A day without hours is left as it is.
    """
    known = [d for d in days if d is not None]
    wanted = _day().isin(known) if known else F.lit(False)
    if None in days:
        wanted = wanted | F.col("hour").isNull()
    staging = scratch_path(spark, "refreshed-days")
    rows = read_table(spark, hourly).where(wanted).groupBy(_day().alias("day"), "hashTag", "country").agg(F.sum("count").alias("count"))
    replace_partitions(stage(rows, staging), daily)
    discard(spark, staging)


def refresh_daily_table(
    spark: SparkSession, root: str, path: str | None = None, after_publish: Callable[[int], None] | None = None
) -> DataFrame:
    """Fold all upstream batches into the hourly table and refresh the touched days of the daily one.

    The fold has an id, so a rerun does not repeat it; refreshing a day again gives
    the same rows. Returns the daily table.
    """
    hourly = stored_table_to_resume(spark, root, path)
    daily, commits = daily_table(f"{hourly.path}_daily"), CommitLog(f"{hourly.path}_folds")
    if not path_exists(spark, f"{daily.path}/_SUCCESS"):
        # The daily table as derived before the job.
        replace_partitions(read_table(spark, hourly).groupBy(_day().alias("day"), "hashTag", "country").agg(F.sum("count").alias("count")), daily)
    batches = catalog.load(spark, root, "tag_count_batches").select(*COUNT_COLUMNS)
    apply_batch_once(spark, 1, lambda: batches, hourly, commits, after_publish)
    refresh_days(spark, hourly, daily, [r[0] for r in batches.select(_day()).distinct().collect()])
    return read_table(spark, daily)


def author_table(path: str) -> Table:
    """A sketch of the authors per hour, tag and country; sketches merge, so batches may overlap."""
    schema = "hour string, hashTag string, country string, authors binary"
    return Table(path, schema, "hour", ("hashTag", "country"), "authors", combine=F.hll_union_agg)


def author_sketches(messages: DataFrame) -> DataFrame:
    """Sketches of the distinct authors of each tag per hour and country.

    Posts without an integer author id are left out. Archive copies of a message
    change nothing, so they are not looked for.
    """
    posts = P.valid_posts(messages, with_author=True, dedupe=False).where("author is not null")
    uses = posts.select("hour", "country", "author", F.explode("tags").alias("tag"))
    return uses.groupBy("hour", F.lower("tag").alias("hashTag"), "country").agg(F.hll_sketch_agg("author").alias("authors"))


def update_author_counts(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Keep the distinct authors of each tag per hour and country current, a day of messages at a time.

    Each batch holds the messages that reached the log on one UTC day. It reads
    only these and the stored hours they touch. The stored sketches have at most
    a few kilobytes, whatever the number of authors; estimates are exact for few
    authors and otherwise off by about 2%.
    """
    table = author_table(path or scratch_path(spark, "tag_authors"))
    log = catalog.load(spark, root, "post_messages")
    day = F.floor(F.unix_seconds("timestamp") / 86400).cast("int")
    for number in sorted(r[0] for r in log.select(day).distinct().collect()):
        within = [F.timestamp_seconds(F.lit(86400 * n)) for n in (number, number + 1)]
        update_table(spark, author_sketches(log.where((F.col("timestamp") >= within[0]) & (F.col("timestamp") < within[1]))), table)
    return read_table(spark, table).select("hour", "hashTag", "country", F.hll_sketch_estimate("authors").alias("authors"))
