"""SimHash fingerprints and near-duplicate groups by multi-index hashing.

A document's 64-bit fingerprint has a bit set when more than half of its word
shingles' XXH64 hashes have it set, so texts that share most shingles differ
in few bits.

A fingerprint has three segments. Two fingerprints at most four bits apart
differ by at most two bits in some pair of segments, as each differing bit lies
in two of the three pairs. Each distinct fingerprint is therefore filed under
the values at most one bit from each of its pairs of segments, 131 keys of 42 or
43 bits. Two near fingerprints meet under one of those keys, and those that meet
are compared in full. Keys of that length are shared by few unrelated
fingerprints even among tens of billions.

A key shared by a large family of near copies would give every pair within the
family. Its members are filed instead under the 2,081 full fingerprints at most
two bits from theirs: two fingerprints within four bits have such a midpoint in
common, and all that share one are within four bits, so linking each to the
smallest of them keeps the family connected with no pair compared.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.operators.graph import connected_components
from tagtally.sources.tables import scratch_path, stage

SEED = 42
MAX_BITS = 4
SEGMENTS = ((0, 21), (21, 42), (42, 64))  # first bit, and the bit after the last
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_LOW_BITS = np.uint64(0x0101010101010101)


def shingle_hashes(text: str | None, length: int) -> np.ndarray:
    """XXH64 of every ``length``-word shingle, repeats included.

    A text with fewer words is one shingle; one without words has none.
    """
    tokens = (text or "").encode().translate(LOWER).split()
    if not tokens:
        return np.empty(0, np.uint64)
    if len(tokens) <= length:
        return np.array([xxhash.xxh64_intdigest(b" ".join(tokens), SEED)], np.uint64)
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(length))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    return np.fromiter(hashes, np.uint64, len(tokens) - length + 1)


def majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """For each array of hashes, the bits set in more than half of them.

    Eight bit positions are counted at a time in the bytes of one integer, in
    runs of at most 255 hashes so that no byte overflows.
    """
    sizes = np.array([len(h) for h in hashes], np.int64)
    result = np.zeros(len(hashes), np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return result
    flat = np.concatenate([hashes[i] for i in filled])
    sizes = sizes[filled]
    runs = -(-sizes // 255)
    first_run = np.cumsum(runs) - runs
    run_in_text = np.arange(runs.sum()) - np.repeat(first_run, runs)
    run_starts = np.repeat(np.cumsum(sizes) - sizes, runs) + 255 * run_in_text
    bits = np.zeros(len(filled), np.uint64)
    for shift in range(8):
        sums = np.add.reduceat((flat >> np.uint64(shift)) & _LOW_BITS, run_starts)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first_run, axis=0)
        for byte in range(8):
            over = counts[:, byte] * 2 > sizes
            bits |= over.astype(np.uint64) << np.uint64(8 * byte + shift)
    result[filled] = bits
    return result


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed 64-bit integer) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                bits = majority_bits([shingle_hashes(t.as_py(), shingle_words) for t in part.column(1)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "fingerprint"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _signed(bits: list[int]) -> Column:
    """An array of 64-bit patterns as Spark's signed integers."""
    return F.from_json(F.lit(str([m - (1 << 64) if m >> 63 else m for m in bits])), "array<bigint>")


def _under_segment_keys(prints: DataFrame) -> DataFrame:
    """Each fingerprint under the values at most one bit from each pair of its segments.

    A key is the fingerprint with the third segment cleared. Keys of different
    pairs may rarely coincide, which costs one more comparison.
    """

    def near(first: int, last: int) -> Column:
        left = [1 << b for b in range(64) if not first <= b < last]
        pair = F.col("fingerprint").bitwiseAND(_signed([sum(left)])[0])
        return F.transform(_signed([0, *left]), lambda m: pair.bitwiseXOR(m))

    keys = F.concat(*[near(first, last) for first, last in SEGMENTS])
    return prints.select(F.explode(keys).alias("key"), "fingerprint")


def near_links(spark: SparkSession, prints: DataFrame, pairs_up_to: int = 64) -> DataFrame:
    """Links ``u, v`` that connect all distinct fingerprints at most four bits apart.

    Keys with up to ``pairs_up_to`` fingerprints give every near pair; larger
    ones give links through midpoints. Either way two fingerprints are
    connected exactly when a chain of steps of at most four bits joins them.
    """
    u, v = F.col("u"), F.col("v")
    near = (u != v) & (F.bit_count(u.bitwiseXOR(v)) <= MAX_BITS)
    # Each small row becomes 131, so a file that one task could read is dealt over many first.
    filed = _under_segment_keys(prints.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "fingerprint"))
    shared = stage(
        filed.groupBy("key")
        .agg(F.count("*").alias("n"), F.min("fingerprint").alias("u"), F.max("fingerprint").alias("v"))
        .where("n > 1"),
        scratch_path(spark, "shared-keys"),
    )
    couples = shared.where("n = 2").select("u", "v").where(near)
    # Few keys have more than two; staged by themselves, Spark can see that and spare the other rows a shuffle.
    crowded = stage(shared.where("n > 2").select("key", "n"), scratch_path(spark, "crowded-keys"))
    members = stage(filed.join(crowded, "key"), scratch_path(spark, "key-members"))
    few = members.where(F.col("n") <= pairs_up_to)
    pairs = (
        few.select("key", F.col("fingerprint").alias("u"))
        .join(few.select("key", F.col("fingerprint").alias("v")), "key")
        .where((u < v) & near)
        .select("u", "v")
    )
    changes = [sum(1 << b for b in bits) for r in range(3) for bits in combinations(range(64), r)]
    midpoints = F.transform(_signed(changes), lambda m: F.col("fingerprint").bitwiseXOR(m))
    family = (
        members.where(F.col("n") > pairs_up_to)
        .select("fingerprint")
        .distinct()
        .select(F.explode(midpoints).alias("midpoint"), "fingerprint")
        .groupBy("midpoint")
        .agg(F.sort_array(F.collect_set("fingerprint")).alias("near"))
        .select(F.col("near")[0].alias("u"), F.explode("near").alias("v"))
        .where(u != v)
    )
    return couples.unionByName(pairs).unionByName(family).distinct()


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest
    ``doc_id`` that a chain of fingerprints, each at most four bits from the
    next, reaches; a document near no other has its own id. Texts that are
    null, empty or without words share the fingerprint zero and so one group.
    Only ``doc_id`` and ``text`` are read from ``docs``.
    """
    by_doc = stage(fingerprints(docs, shingle_words), scratch_path(spark, "fingerprints"))
    prints = stage(
        by_doc.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")),
        scratch_path(spark, "distinct-fingerprints"),
    )
    links = near_links(spark, prints.select("fingerprint"))
    chained = (
        connected_components(spark, links)
        .withColumnRenamed("vertex", "fingerprint")
        .join(prints, "fingerprint")
    )
    groups = chained.join(chained.groupBy("component").agg(F.min("first_doc").alias("group_doc")), "component")
    owners = prints.join(groups.select("fingerprint", "group_doc"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_doc", "first_doc").alias("component_id")
    )
    return by_doc.join(owners, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of their near-duplicate group.

    All columns are unchanged. Rows that share a ``doc_id`` count as one
    document. The ids to drop are staged, so Spark knows their size when it
    chooses between broadcasting them and shuffling the texts.
    """
    copies = near_duplicate_groups(spark, docs, shingle_words).where("doc_id != component_id").select("doc_id")
    dropped = stage(copies, scratch_path(spark, "near-duplicates"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
