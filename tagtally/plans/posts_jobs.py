"""Jobs that read the message log and report on posts, tags and hours.

Every job takes ``(spark, root)``: ``root`` is the folder holding the input
tables (see :mod:`tagtally.sources.catalog`). Messages are those of topic
``posts``, once per log position; posts follow the validity rules of
:mod:`tagtally.operators.posts`; hours are UTC ``yyyyMMddHH`` keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.functions import hours
from tagtally.operators import posts as P
from tagtally.sources import catalog
from tagtally.sources.message_log import POSITION, POSTS_TOPIC, read_batch, smallest_valid_batch
from tagtally.sources.tables import scratch_path, stage


def _log(spark: SparkSession, root: str) -> DataFrame:
    return catalog.load(spark, root, "post_messages")


def hourly_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Uses per UTC hour, lower-cased tag and country over the whole log."""
    return P.hourly_tag_counts(_log(spark, root))


def hourly_tag_counts_unpadded(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts keyed the legacy way: year, month, day, hour unpadded.

    Hours that share such a key add up; see :mod:`tagtally.functions.hours`.
    """
    return P.hourly_tag_counts(_log(spark, root), key_format="unpadded")


def extract_posts(spark: SparkSession, root: str) -> DataFrame:
    """Valid posts with position, hour key, country and ordered tag list."""
    return P.extract_posts(_log(spark, root))


def tag_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """One row per tag use, with its position in the post and lower-cased tag."""
    return P.tag_occurrences(P.valid_posts(_log(spark, root)))


def message_hour_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per valid post: event time and both hour-key formats."""
    posts = P.valid_posts(_log(spark, root))
    return posts.select(
        *POSITION,
        F.timestamp_millis("millis").alias("created_at"),
        "hour",
        hours.hour_key(F.col("millis"), "unpadded").alias("hour_unpadded"),
    )


def hourly_tag_counts_distinct_posts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts per (hour, tag, country), so resends and repeated tags count once.

    A post is identified by its integer JSON ``id``, else by its log position.
    """
    posts = P.valid_posts(_log(spark, root))
    identity = F.coalesce(
        F.concat(F.lit("id:"), F.col("post_id").cast("string")),
        F.concat_ws(":", F.lit("at"), "topic", F.col("partition").cast("string"), F.col("offset").cast("string")),
    )
    uses = posts.select(
        "hour", "country", identity.alias("identity"), F.explode("tags").alias("tag")
    ).select("hour", F.lower("tag").alias("hashTag"), "country", "identity")
    return (
        uses.distinct()
        .groupBy("hour", "hashTag", "country")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def malformed_message_report(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Every message the counter drops, with the first reason it fails.

    The rejected messages, payload included, are written to a quarantine table
    (by default a fresh folder under the checkpoint folder); the report is
    read back from it.
    """
    rejected = P.rejected_messages(_log(spark, root))
    path = quarantine_path or scratch_path(spark, "quarantine")
    return stage(rejected, path).select(*POSITION, "reason")


def _first_batch(spark: SparkSession, root: str) -> int:
    return smallest_valid_batch(_log(spark, root), catalog.load(spark, root, "offset_ranges"), POSTS_TOPIC)


def read_batch_messages(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Bounded read of one planned batch (default the smallest valid one).

    Fails before reading if the batch's range list is invalid.
    """
    if batch_id is None:
        batch_id = _first_batch(spark, root)
    messages = read_batch(_log(spark, root), catalog.load(spark, root, "offset_ranges"), batch_id)
    return messages.select(*POSITION, "key", "value", "timestamp")


def batch_tag_counts(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Hourly tag counts of one planned batch (default the smallest valid one), without touching any table."""
    if batch_id is None:
        batch_id = _first_batch(spark, root)
    messages = read_batch(_log(spark, root), catalog.load(spark, root, "offset_ranges"), batch_id, dedupe=False)
    return P.hourly_tag_counts(messages)


def hourly_post_volume(spark: SparkSession, root: str) -> DataFrame:
    """Valid posts and tag uses per hour and country."""
    posts = P.valid_posts(_log(spark, root))
    return posts.groupBy("hour", "country").agg(
        F.count(F.lit(1)).alias("posts"), F.sum(F.size("tags")).cast("bigint").alias("tag_uses")
    )


def tag_author_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Each tag's daily uses, its authors and the busiest author's share, to find pushed tags.

    Posts without an integer author id are left out. Uses are first counted per
    author, so a bot's uses collapse before they are shuffled.
    """
    posts = P.valid_posts(_log(spark, root), with_author=True).where(F.col("author").isNotNull())
    per_author = (
        posts.select(F.substring("hour", 1, 8).alias("day"), "author", F.explode("tags").alias("tag"))
        .groupBy("day", F.lower("tag").alias("hashTag"), "author")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    return (
        per_author.groupBy("day", "hashTag")
        .agg(F.sum("uses").alias("uses"), F.count(F.lit(1)).alias("authors"), F.max("uses").alias("top_author_uses"))
        .withColumn("top_author_share", F.col("top_author_uses") / F.col("uses"))
    )


def tags_per_post_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many posts carry each number of tags."""
    posts = P.valid_posts(_log(spark, root))
    return (
        posts.groupBy(F.size("tags").cast("int").alias("tags"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per event hour: posts, posts logged over an hour after the hour ended, worst delay.

    Sizes how long an hour must stay open for late data.
    """
    posts = P.valid_posts(_log(spark, root), extra=["timestamp"])
    delay = F.unix_millis("timestamp") - F.col("millis")
    hour_start = F.col("millis") - F.pmod(F.col("millis"), F.lit(hours.MS_PER_HOUR))
    late = F.unix_micros("timestamp") > (hour_start + 2 * hours.MS_PER_HOUR) * 1000
    return posts.groupBy("hour").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(late, 1)).alias("late_posts"),
        F.max(delay).alias("max_delay_ms"),
    )


def empty_hours(
    spark: SparkSession, root: str, first_hour: str = "2025030100", last_hour: str = "2025033023"
) -> DataFrame:
    """Hours of the span ``[first_hour, last_hour]`` in which no valid post was made."""
    bounds = spark.range(1).select(
        hours.hour_number(F.lit(first_hour)).alias("a"), hours.hour_number(F.lit(last_hour)).alias("b")
    )
    span = bounds.select(F.explode(F.sequence("a", "b")).alias("n")).select(
        hours.hour_key_from_number(F.col("n")).alias("hour")
    )
    seen = P.valid_posts(_log(spark, root)).select("hour").distinct()
    return span.join(seen, "hour", "left_anti")


def country_code_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw country codes of valid posts, their normal form and how many variants share it.

    The normal form trims white space and upper-cases ASCII letters only.
    """
    posts = P.valid_posts(_log(spark, root))
    lower = "abcdefghijklmnopqrstuvwxyz"
    normalized = F.translate(
        F.regexp_replace("country", r"(?U)^\s+|\s+$", ""), lower, lower.upper()
    )
    per_code = posts.groupBy("country").agg(F.count(F.lit(1)).alias("posts"))
    return per_code.select(
        "country",
        normalized.alias("normalized"),
        "posts",
        F.count(F.lit(1)).over(Window.partitionBy(normalized)).alias("variants"),
    )


def tag_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Per lower-cased tag: distinct spellings typed and total uses."""
    posts = P.valid_posts(_log(spark, root))
    spellings = (
        posts.select(F.explode("tags").alias("tag"))
        .groupBy(F.lower("tag").alias("hashTag"), "tag")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    return spellings.groupBy("hashTag").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("uses").alias("uses")
    )


def unpadded_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Event hours whose legacy unpadded key is shared with another hour."""
    posts = P.valid_posts(_log(spark, root))
    hours_seen = posts.select(
        "hour", hours.hour_key(F.col("millis"), "unpadded").alias("unpadded_key")
    ).distinct()
    shared = hours_seen.select(
        "hour", "unpadded_key", F.count(F.lit(1)).over(Window.partitionBy("unpadded_key")).alias("hours")
    )
    return shared.where(F.col("hours") > 1)
