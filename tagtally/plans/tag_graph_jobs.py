"""Tag co-occurrence, tag clusters and tag centrality, plus approximate reports.

A post's tag set is its distinct tags lower-cased (no trimming). Pairs come
from exploding the set and then, for each tag, the tags after it, so no row
ever holds all pairs of a post. Partial aggregation absorbs popular pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.operators import graph
from tagtally.operators import posts as P
from tagtally.sources import catalog

MIN_EDGE_POSTS = 3


def tag_set(tags: Column) -> Column:
    """Distinct lower-cased tags of a post in code-point order."""
    return F.sort_array(F.array_distinct(F.transform(tags, F.lower)))


def cooccurrence(posts: DataFrame) -> DataFrame:
    """Posts per unordered tag pair ``tag_a < tag_b``: ``tag_a, tag_b, posts``."""
    first = posts.select(tag_set(F.col("tags")).alias("tags")).select(
        "tags", F.posexplode("tags").alias("place", "tag_a")
    )
    later = F.slice("tags", F.col("place") + 2, F.size("tags"))
    return (
        first.select("tag_a", F.explode(later).alias("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return P.valid_posts(catalog.load(spark, root, "post_messages"))


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How many posts use each pair of tags together."""
    return cooccurrence(_posts(spark, root))


def _edges(spark: SparkSession, root: str, min_posts: int) -> DataFrame:
    pairs = cooccurrence(_posts(spark, root)).where(F.col("posts") >= min_posts)
    return pairs.select(F.col("tag_a").alias("u"), F.col("tag_b").alias("v"), F.col("posts").alias("w"))


def tag_graph_components(spark: SparkSession, root: str, min_posts: int = MIN_EDGE_POSTS) -> DataFrame:
    """Connected clusters of tags that co-occur in at least ``min_posts`` posts.

    Each tag with an edge is labelled with the smallest tag of its cluster.
    """
    components = graph.connected_components(spark, _edges(spark, root, min_posts))
    return components.select(F.col("vertex").alias("hashTag"), "component")


def tag_rank(spark: SparkSession, root: str, min_posts: int = MIN_EDGE_POSTS) -> DataFrame:
    """PageRank of tags on the co-occurrence graph weighted by shared posts."""
    ranks = graph.pagerank(spark, _edges(spark, root, min_posts))
    return ranks.select(F.col("vertex").alias("hashTag"), "rank")


def approx_distinct_tags_per_hour(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct lower-cased tags per hour."""
    uses = _posts(spark, root).select("hour", F.explode("tags").alias("tag"))
    return uses.groupBy("hour").agg(
        F.approx_count_distinct(F.lower("tag"), rsd).alias("distinct_tags")
    )


def heavy_hitter_tags(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Each day's tags with more than ``share`` of the day's uses, found with bounded memory."""
    uses = _posts(spark, root).select(F.substring("hour", 1, 8).alias("day"), F.explode("tags").alias("tag"))
    return heavy_hitters(uses.select("day", F.lower("tag").alias("hashTag")), share)


def heavy_hitters(uses: DataFrame, share: float) -> DataFrame:
    """``day, hashTag, approx_count`` of the tags with over ``share`` of a day's uses.

    At most ``100 / share`` tags per day are tracked, which keeps each estimate
    within a small part of ``share``. Tags are reported from three quarters of
    ``share``, so none above it is missed and none below half of it appears.
    """
    reported, tracked = math.ceil(2 / share), math.ceil(100 / share)
    per_day = uses.groupBy("day").agg(
        F.expr(f"approx_top_k(hashTag, {reported}, {tracked})").alias("top"), F.count("*").alias("uses")
    )
    return (
        per_day.select("day", "uses", F.inline("top").alias("hashTag", "approx_count"))
        .where(F.col("approx_count") >= F.lit(0.75 * share) * F.col("uses"))
        .select("day", "hashTag", "approx_count")
    )
