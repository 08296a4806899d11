"""From raw log messages to posts, tag uses and hourly counts.

A valid post is a message whose value is UTF-8 JSON carrying a time
(``createdAt``, years 1 to 9999), a non-null ``place.countryCode`` and at least
one non-null ``hashtagEntities[].text``. Other messages are dropped without an
error; :func:`classify_messages` says why.

Counting rules: tags are lower-cased by full Unicode rules (final sigma
included) and are otherwise kept as sent, never trimmed or split; a tag used
twice in a post counts twice; country codes are kept exactly as sent. Each log
position counts once, and a producer resend at another offset counts again.

The payload is parsed once per message. The parse is placed under a generator
so the validity filter stays above it instead of being pushed below and
re-parsing the JSON once per referenced field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.functions import hours, payload
from tagtally.sources.message_log import POSITION, POSTS_TOPIC, PROFILES_TOPIC, topic_messages

POST_COLUMNS = ["topic", "partition", "offset", "hour", "country", "hashTag"]


def _parsed(messages: DataFrame, extra: list[str], with_author: bool = False) -> DataFrame:
    """Parsed fields of each message, with the time not yet range-checked.

    The JSON is parsed once into ``j`` by a projection; the generator above it
    keeps later filters from being pushed below and re-parsing per field.
    """
    keep = POSITION + extra
    schema = f"{payload.POST_SCHEMA}, {payload.AUTHOR_FIELD}" if with_author else payload.POST_SCHEMA
    parsed = messages.select(*keep, payload.parse_post(payload.payload_text(F.col("value")), schema).alias("j"))
    j = payload.post_of(F.col("j"))
    fields = F.struct(
        *[F.col(c).alias(c) for c in keep],
        payload.raw_millis(F.col("j")).alias("millis"),
        j.getField("id").alias("post_id"),
        j.getField("place").getField("countryCode").alias("country"),
        payload.tag_texts(F.col("j")).alias("tags"),
        *([j["user"]["id"].alias("author"), j["user"]["followersCount"].alias("followers")] if with_author else []),
    )
    return parsed.select(F.inline(F.array(fields)))


def valid_posts(
    log: DataFrame,
    topic: str = POSTS_TOPIC,
    key_format: str = "padded",
    extra: list[str] | None = None,
    dedupe: bool = True,
    with_author: bool = False,
) -> DataFrame:
    """Valid posts: position, ``millis``, ``post_id``, ``country``, ``tags``, ``hour``.

    ``with_author`` adds ``author`` and ``followers``, the user's id and
    follower count where they are integers.

    ``extra`` names log columns (such as ``timestamp``) to carry along.
    Archive copies of a position are identical, so they are dropped with a
    hash ``distinct`` after parsing: the shuffle carries only the small parsed
    fields, never the payload, and spreads a hot partition over all tasks.
    On a stream, copies are dropped by position instead, so the dedupe state
    holds only positions. ``dedupe=False`` leaves copies for the caller to
    drop (for example within a watermark).
    """
    extra = list(extra or [])
    parsed = _parsed(topic_messages(log, topic), extra, with_author).where(
        payload.in_time_range(F.col("millis"))
        & F.col("country").isNotNull()
        & (F.size("tags") > 0)
    )
    if not dedupe:
        posts = parsed
    elif log.isStreaming:
        posts = parsed.dropDuplicates(POSITION)
    else:
        posts = parsed.distinct()
    return posts.withColumn("hour", hours.hour_key(F.col("millis"), key_format))


def profile_updates(log: DataFrame, topic: str = PROFILES_TOPIC, dedupe: bool = True) -> DataFrame:
    """Profile updates with integer ``user_id`` and ``followers``: position, ``timestamp`` and these.

    Archive copies are dropped as in :func:`valid_posts`.
    """
    text = payload.payload_text(F.col("value"))
    parsed = topic_messages(log, topic).select(*POSITION, "timestamp", payload.parse_post(text, payload.PROFILE_SCHEMA).alias("j"))
    j = payload.post_of(F.col("j"))
    fields = [F.col(c).alias(c) for c in [*POSITION, "timestamp"]]
    updates = parsed.select(
        F.inline(F.array(F.struct(*fields, j["userId"].alias("user_id"), j["followersCount"].alias("followers"))))
    ).where(F.col("user_id").isNotNull() & F.col("followers").isNotNull())
    if not dedupe:
        return updates
    return updates.dropDuplicates(POSITION) if log.isStreaming else updates.distinct()


def extract_posts(log: DataFrame, topic: str = POSTS_TOPIC, key_format: str = "padded") -> DataFrame:
    """``topic, partition, offset, hour, country, hashTag`` (ordered tag list) per post."""
    return valid_posts(log, topic, key_format).select(
        *POSITION, "hour", "country", F.col("tags").alias("hashTag")
    )


def tag_occurrences(posts: DataFrame) -> DataFrame:
    """One row per tag use: position, 0-based ``position`` among the post's tags,
    hour, country and the lower-cased ``hashTag``."""
    return posts.select(
        *POSITION, "hour", "country", F.posexplode("tags").alias("position", "tag")
    ).select(
        *POSITION,
        F.col("position").cast("int").alias("position"),
        "hour",
        "country",
        F.lower("tag").alias("hashTag"),
    )


def count_tags(posts: DataFrame, tags_column: str = "tags") -> DataFrame:
    """Uses per (hour, lower-cased tag, country) as ``hour, hashTag, country, count``.

    Partial aggregation before the shuffle absorbs hot tags and hours.
    """
    return (
        posts.select("hour", "country", F.explode(tags_column).alias("tag"))
        .groupBy("hour", F.lower("tag").alias("hashTag"), "country")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("hour", "hashTag", "country", "count")
    )


def hourly_tag_counts(log: DataFrame, topic: str = POSTS_TOPIC, key_format: str = "padded") -> DataFrame:
    """Hourly tag counts of every valid post in ``log``."""
    return count_tags(valid_posts(log, topic, key_format))


def classify_messages(log: DataFrame, topic: str = POSTS_TOPIC) -> DataFrame:
    """Every message of ``topic`` with ``reason``: the first rule it breaks, or
    null for a valid post. Archive copies are not yet removed.

    Reasons in order: ``null_value``, ``not_json`` (not UTF-8 or not a JSON
    object), ``bad_created_at``, ``no_country``, ``no_tags``.
    """
    parsed = topic_messages(log, topic).select(
        *POSITION, "value", payload.parse_post(payload.payload_text(F.col("value"))).alias("j")
    )
    j = payload.post_of(F.col("j"))
    fields = F.struct(
        *[F.col(c).alias(c) for c in POSITION + ["value"]],
        F.col("value").isNull().alias("null_value"),
        (~payload.is_json_object(F.col("j"))).alias("not_json"),
        payload.raw_millis(F.col("j")).alias("millis"),
        j.getField("place").getField("countryCode").alias("country"),
        F.size(payload.tag_texts(F.col("j"))).alias("tag_count"),
    )
    flagged = parsed.select(F.inline(F.array(fields)))
    reason = (
        F.when(F.col("null_value"), "null_value")
        .when(F.col("not_json"), "not_json")
        .when(~F.coalesce(payload.in_time_range(F.col("millis")), F.lit(False)), "bad_created_at")
        .when(F.col("country").isNull(), "no_country")
        .when(F.coalesce(F.col("tag_count"), F.lit(0)) <= 0, "no_tags")
    )
    return flagged.select(*POSITION, "value", reason.alias("reason"))


def rejected_messages(log: DataFrame, topic: str = POSTS_TOPIC) -> DataFrame:
    """Messages that are not valid posts, once per position, with payload and reason.

    Valid posts are filtered out before the position shuffle, so only the
    rejected payloads travel.
    """
    return (
        classify_messages(log, topic)
        .where(F.col("reason").isNotNull())
        .dropDuplicates(POSITION)
    )
