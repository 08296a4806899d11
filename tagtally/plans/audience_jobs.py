"""Jobs about the people behind the tags: their reach, habits and countries."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.functions.hours import MS_PER_HOUR
from tagtally.operators import posts as P
from tagtally.operators.asof import latest_update
from tagtally.plans.tag_graph_jobs import tag_set
from tagtally.sources import catalog
from tagtally.sources.tables import scratch_path, stage

SESSION_GAP_MS = 1_800_000


def _posts(spark: SparkSession, root: str, with_author: bool = False) -> DataFrame:
    return P.valid_posts(catalog.load(spark, root, "post_messages"), with_author=with_author)


def hourly_tag_reach(spark: SparkSession, root: str) -> DataFrame:
    """Each tag's posts per hour and country, and the followers their authors had when posting.

    Followers come from the author's latest profile update at or before the post.
    ``known_posts`` counts the posts whose author had one, ``reach`` adds up their
    followers.
    """
    log = catalog.load(spark, root, "post_messages")
    posts = _posts(spark, root, with_author=True).select(
        "author", (F.col("millis") * 1000).alias("at"), "hour", "country", tag_set(F.col("tags")).alias("tags")
    )
    updates = P.profile_updates(log).select(
        F.col("user_id").alias("author"), F.unix_micros("timestamp").alias("at"), "partition", "offset", "followers"
    )
    reached = latest_update(posts, updates, "author", "followers", ["partition", "offset"])
    return (
        reached.select("hour", F.explode("tags").alias("hashTag"), "country", "followers")
        .groupBy("hour", "hashTag", "country")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count("followers").alias("known_posts"),
            F.coalesce(F.sum("followers"), F.lit(0)).alias("reach"),
        )
    )


def author_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each author's posts in sessions: a new one starts over 30 minutes after the previous post."""
    return sessions(_posts(spark, root, with_author=True), SESSION_GAP_MS)


def sessions(posts: DataFrame, gap_ms: int) -> DataFrame:
    """``author, session_start, session_end, posts, tags`` of posts less than ``gap_ms`` or just that far apart.

    Posts of an author in the same stretch of ``gap_ms`` always share a session, so
    they are summed up first. Only one row a stretch is then put in order, also
    for an author who posts around the clock.
    """
    stretch = F.floor(F.col("millis") / gap_ms).alias("stretch")
    uses = posts.where("author is not null").select("author", stretch, "millis", F.posexplode(tag_set(F.col("tags"))).alias("place", "tag"))
    by_tag = uses.groupBy("author", "stretch", "tag").agg(
        F.min("millis").alias("first"), F.max("millis").alias("last"), F.count_if(F.col("place") == 0).alias("posts")
    )
    in_order = Window.partitionBy("author").orderBy("stretch")
    stretches = by_tag.groupBy("author", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_ms, F.lit(True))
    numbered = stretches.withColumn("starts", starts).select(
        "author", "stretch", F.count_if("starts").over(in_order).alias("session")
    )
    return (
        by_tag.join(numbered, ["author", "stretch"])
        .groupBy("author", "session", "tag")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("posts").alias("posts"))
        .groupBy("author", "session")
        .agg(
            F.timestamp_millis(F.min("first")).alias("session_start"),
            F.timestamp_millis(F.max("last")).alias("session_end"),
            F.sum("posts").alias("posts"),
            F.count(F.lit(1)).alias("tags"),
        )
        .drop("session")
    )


def country_tag_flow(spark: SparkSession, root: str) -> DataFrame:
    """How often, and by how many hours, one country uses a tag before another does.

    A tag has one row per country that uses it, so pairing these stays small. The
    median is the middle of the leads in order, or the mean of the middle two.
    """
    uses = _posts(spark, root).select("country", "millis", F.explode("tags").alias("tag"))
    first = uses.groupBy(F.lower("tag").alias("hashTag"), "country").agg(F.min("millis").alias("first"))
    earlier, later = (first.select("hashTag", F.col("country").alias(f"{side}_country"), F.col("first").alias(side)) for side in ("from", "to"))
    leads = earlier.join(later, "hashTag").where("from < to").select("from_country", "to_country", (F.col("to") - F.col("from")).alias("lead"))
    pair = Window.partitionBy("from_country", "to_country")
    placed = leads.select("*", F.row_number().over(pair.orderBy("lead")).alias("place"), F.count(F.lit(1)).over(pair).alias("tags"))
    middle = F.col("place").isin(F.floor((F.col("tags") + 1) / 2), F.floor(F.col("tags") / 2) + 1)
    return (
        placed.where(middle)
        .groupBy("from_country", "to_country")
        .agg(F.first("tags").alias("tags"), (F.avg("lead") / MS_PER_HOUR).alias("median_lead_hours"))
    )


def frequent_tag_sets(spark: SparkSession, root: str, min_posts: int = 5, min_share: float = 0.001) -> DataFrame:
    """Groups of three or more tags that at least ``min_posts`` posts, and ``min_share`` of all, use together."""
    sets = _posts(spark, root).select(tag_set(F.col("tags")).alias("items"))
    return frequent_sets(spark, sets, min_posts, min_share).where(F.size("tags") >= 3)


def frequent_sets(spark: SparkSession, sets: DataFrame, min_posts: int, min_share: float) -> DataFrame:
    """``tags, posts`` of every frequent group, found by parallel FP-growth over ``sets.items``."""
    staged = stage(sets, scratch_path(spark, "tag-sets"))
    total = staged.count()
    if total < min_posts:
        return spark.createDataFrame([], "tags array<string>, posts bigint")
    needed = max(min_posts, -(-total * round(min_share * 1_000_000) // 1_000_000))
    # The share is set half a post below what is needed, so that rounding does not decide.
    found = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / total).fit(staged).freqItemsets
    return found.select(F.sort_array("items").alias("tags"), F.col("freq").alias("posts"))
