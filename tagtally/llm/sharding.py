"""Balance training shards by vector bin packing.

Documents with equal texts form a group, which stays in one shard so that its
copies can be found together. What is packed is bounded however large the
corpus: light groups travel in a fixed number of hash buckets, and a group
heavy enough to unbalance a shard is packed by itself, in pieces if need be.
Each parcel is a vector of bytes, tokens and rows. Parcels are placed from the
largest down, each in the shard where the dot product of its vector with the
shard's remaining capacity is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.llm.text import words
from tagtally.sources.tables import scratch_path, stage

SHARDS = 16
BUCKETS = 8192
PIECES = 128
SPLIT_ABOVE = 0.25
LOADS = ["size", "tokens", "rows"]


def pack(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each parcel, given one row of loads per parcel.

    Loads are measured in shares of a shard's fair part of their total. A shard
    that a parcel would push past its fair part in some load is taken only if
    every shard is; the parcel then goes where the overrun is least.
    """
    total = loads.sum(axis=0)
    vectors = loads * shards / np.where(total > 0, total, 1)
    left = np.ones((shards, loads.shape[1]))
    chosen = np.zeros(len(loads), np.int64)
    for parcel in np.argsort(-vectors.max(axis=1), kind="stable"):
        after = (left - vectors[parcel]).min(axis=1)
        fits = after >= 0
        score = np.where(fits, left @ vectors[parcel], -np.inf) if fits.any() else after
        chosen[parcel] = np.argmax(score)
        left[chosen[parcel]] -= vectors[parcel]
    return chosen


def assign_shards(spark: SparkSession, docs: DataFrame, shards: int = SHARDS, rows_per_block: int = 10_000) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty.
    Shards hold nearly equal sizes, tokens and rows. ``slot`` numbers a shard's
    rows from 0 without gaps. Equal texts share a shard unless they would fill
    more than ``SPLIT_ABOVE`` of one. At most ``BUCKETS`` buckets and the pieces of
    groups with over a ``PIECES``-th of a shard's fair part are packed on the
    driver and broadcast, a bounded number.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stage(
        docs.select(
            F.col("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.size(words(text)).cast("long").alias("tokens"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
            F.xxhash64("doc_id").alias("spread"),
        ),
        scratch_path(spark, "shard-rows"),
    )
    groups = stage(
        rows.groupBy("group").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")),
        scratch_path(spark, "shard-groups"),
    )
    totals = groups.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in LOADS]).first()
    shares = F.greatest(*[F.col(c) * float(shards) / max(1, totals[c]) for c in LOADS])
    # All groups together make one fair part per shard and kind of load, which bounds the heavy ones.
    count = F.when(shares > SPLIT_ABOVE, F.ceil(shares * PIECES)).otherwise(1)
    heavy = groups.where(shares * PIECES > 1).select("group", count.alias("pieces")).collect()
    pieces = spark.createDataFrame([(r["group"], r["pieces"]) for r in heavy], "heavy long, pieces long")
    part = F.when(F.col("heavy").isNull(), F.pmod("group", F.lit(BUCKETS))).otherwise(F.pmod("spread", "pieces"))
    parted = rows.join(F.broadcast(pieces), F.col("group") == F.col("heavy"), "left").withColumn("part", part)
    parcels = parted.groupBy("heavy", "part").agg(*[F.sum(c).alias(c) for c in LOADS[:2]], F.count("*").alias("rows")).collect()
    loads = np.array([[r[c] for c in LOADS] for r in parcels], float).reshape(-1, len(LOADS))
    places = spark.createDataFrame(
        [(r["heavy"], r["part"], shard) for r, shard in zip(parcels, pack(loads, shards).tolist())],
        "of long, of_part long, shard int",
    )
    here = F.col("heavy").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part"))
    sharded = stage(
        parted.join(F.broadcast(places), here).select("doc_id", "size", "text_crc32", "spread", "shard"),
        scratch_path(spark, "sharded-rows"),
    )
    return _with_slots(sharded, 1 + totals["rows"] // (shards * rows_per_block))


def _with_slots(sharded: DataFrame, blocks: int) -> DataFrame:
    """Number each shard's rows block by block, so no task holds a whole shard."""
    rows = sharded.withColumn("block", F.pmod(F.shiftright("spread", 8), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("shard", "block")
        .agg(F.count("*").alias("n"))
        .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("number", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number")).alias("slot"))
    )
