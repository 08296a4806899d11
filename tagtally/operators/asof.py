"""As-of join: for each event, the latest update at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MICROS = 3_600_000_000


def latest_update(
    events: DataFrame, updates: DataFrame, key: str, value: str, ties: Sequence[str] = (), bucket: int = BUCKET_MICROS
) -> DataFrame:
    """``events`` with the ``value`` of the latest update of the same ``key``, null if there is none.

    Both sides have ``key`` and ``at``, in microseconds; ``updates`` also has
    ``value``, never null, and the columns ``ties``, of which the largest wins at
    equal times. Events without a key find nothing.

    Time is cut into buckets. What was valid when a bucket begins is worked out
    from one row per key and bucket, and each bucket is then searched on its own,
    so that a key with a large share of all rows spreads over many tasks.
    """
    own = [c for c in events.columns if c not in (key, "at")]
    in_bucket = F.floor(F.col("at") / bucket).alias("bucket")
    update = F.struct("at", *ties, value)
    seen = events.where(F.col(key).isNotNull()).select(key, in_bucket, F.col("at"), F.struct(*own).alias("event"))
    known = updates.where(F.col(key).isNotNull()).select(key, in_bucket, "at", update.alias("update"))
    last = known.groupBy(key, "bucket").agg(F.max("update").alias("last"))
    filled = last.unionByName(seen.select(key, "bucket").distinct().withColumn("last", F.lit(None).cast(last.schema["last"].dataType)))
    filled = filled.groupBy(key, "bucket").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = filled.select(key, "bucket", F.last("last", ignorenulls=True).over(earlier).alias("update")).where("update is not null")
    # An update counts for events of the same moment, so it comes before them.
    rows = (
        seen.withColumn("is_event", F.lit(1))
        .unionByName(known.withColumn("is_event", F.lit(0)), allowMissingColumns=True)
        .unionByName(carried.select("*", F.col("update.at").alias("at"), F.lit(0).alias("is_event")), allowMissingColumns=True)
    )
    so_far = Window.partitionBy(key, "bucket").orderBy("at", "is_event", "update").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("latest", F.last("update", ignorenulls=True).over(so_far)).where("is_event = 1")
    matched = found.select(key, "at", "event.*", F.col("latest")[value].alias(value))
    return matched.unionByName(events.where(F.col(key).isNull()), allowMissingColumns=True)
