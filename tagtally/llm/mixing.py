"""Mix sources to target weights by hash thresholds.

Each source gets a share of the mix by weight, at most ``max_repeats`` times
what it holds. Whole repeats go to every document of a source; what is left of
its target goes to the documents whose hash lies below a threshold. The
threshold is found by summing sizes in nested histograms of the hash: only the
bucket in which the budget runs out is split again, so nothing is sorted, and a
rerun picks the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.llm.text import words
from tagtally.sources.tables import scratch_path, stage

HASH_BITS = 60
BITS_PER_LEVEL = 12


def document_size(text: Column) -> Column:
    """Words in the text; 0 for null."""
    return F.size(words(F.coalesce(text, F.lit("")))).cast("long")


def document_hash(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit("mixing")), 64 - HASH_BITS)


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, one row per source.

    Sources in code-point order, null last, take the ``weights`` in turn. They
    split ``share`` times the total size by weight; a target that would exceed
    ``max_repeats`` times its source stops there, and the others split the
    rest. That is the same as one level per unit of weight that all but the
    capped sources reach; sources reach their cap in order of cap per weight.
    """
    # One row per source, so windows over all of them stay small.
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("cap_level", F.col("source").asc_nulls_last())
    before, every = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()

    def level(cap_sum: Column, weight_sum: Column) -> Column:
        uncapped = F.sum("weight").over(every) - F.coalesce(weight_sum, F.lit(0))
        return F.try_divide(F.col("budget") - F.coalesce(cap_sum, F.lit(0.0)), uncapped)

    turn = F.get(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))))
    capped = F.col("capped")
    common = level(
        F.sum(F.when(capped, F.col("cap"))).over(every), F.sum(F.when(capped, F.col("weight"))).over(every)
    )
    return (
        sizes.withColumn("weight", turn)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("budget", F.sum("source_size").over(every) * F.lit(share))
        .withColumn("cap_level", F.col("cap") / F.col("weight"))
        .withColumn("capped", level(F.sum("cap").over(before), F.sum("weight").over(before)) >= F.col("cap_level"))
        .withColumn("target", F.when(capped, F.col("cap")).otherwise(F.col("weight") * common))
        .select("source", "source_size", "target")
    )


def plan_mix(spark: SparkSession, sized: DataFrame, **shares) -> DataFrame:
    """How often each document of a source is taken, from ``source, size, hash``.

    Returns ``source, source_size, target, repeats, threshold``, one row per
    source: every document is taken ``repeats`` times, and once more if its
    hash is below ``threshold``. What is taken misses the target by at most
    half the document at the threshold. ``shares`` go to :func:`source_targets`.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, **shares)
    repeats = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    state = stage(
        targets.withColumn("repeats", repeats).select(
            "*",
            F.lit(0).cast("long").alias("low"),
            F.lit(1 << HASH_BITS).alias("width"),
            (F.col("target") - F.col("repeats") * F.col("source_size")).alias("budget"),
            F.lit(0).cast("long").alias("edge_size"),
            F.lit(0).cast("long").alias("edge_rows"),
        ),
        scratch_path(spark, "mix-targets"),
    )
    for level in range(HASH_BITS // BITS_PER_LEVEL):
        state = stage(_narrow(sized, state), scratch_path(spark, f"mix-level-{level}"))
        if (state.agg(F.max("edge_rows")).first()[0] or 0) <= 1:
            break
    take_edge = F.col("edge_size") <= 2 * F.col("budget")
    threshold = F.col("low") + F.when(take_edge, F.col("width")).otherwise(0)
    return state.select("source", "source_size", "target", "repeats", threshold.alias("threshold"))


def _narrow(sized: DataFrame, state: DataFrame) -> DataFrame:
    """Split each source's open hash range and keep the bucket where its budget runs out."""
    open_ranges = state.select(F.col("source").alias("of"), "low", "width", "budget")
    step = F.shiftright("width", BITS_PER_LEVEL)
    before = F.coalesce(
        F.sum("n").over(Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    inside = (F.col("hash") >= F.col("low")) & (F.col("hash") < F.col("low") + F.col("width"))
    edges = (
        sized.join(open_ranges, F.col("source").eqNullSafe(F.col("of")) & inside)
        .groupBy("of", "budget", F.expr("(hash - low) div shiftright(width, %d)" % BITS_PER_LEVEL).alias("bucket"))
        .agg(F.sum("size").alias("n"), F.count("*").alias("n_rows"))
        .withColumn("before", before)
        .where((F.col("before") <= F.col("budget")) & (F.col("before") + F.col("n") > F.col("budget")))
        .select("of", "bucket", "before", "n", "n_rows")
    )
    found = F.col("bucket").isNotNull()
    # Without such a bucket the whole range fits the budget: the threshold moves to its end.
    return state.join(edges, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source",
        "source_size",
        "target",
        "repeats",
        (F.col("low") + F.when(found, F.col("bucket") * step).otherwise(F.col("width"))).alias("low"),
        F.when(found, step).otherwise(0).cast("long").alias("width"),
        (F.col("budget") - F.coalesce("before", F.lit(0))).alias("budget"),
        F.coalesce("n", F.lit(0)).alias("edge_size"),
        F.coalesce("n_rows", F.lit(0)).alias("edge_rows"),
    )


def times_taken(doc_hash: Column) -> Column:
    """Copies of a document in the mix, given its source's row of :func:`plan_mix`."""
    return F.col("repeats") + F.when(doc_hash < F.col("threshold"), 1).otherwise(0)


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", "source", document_size(F.col("text")).alias("size"), document_hash(F.col("doc_id")).alias("hash")
    )


def mix_report(spark: SparkSession, docs: DataFrame, **shares) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for every row of ``docs``.

    ``taken`` counts the words the mix takes from the document, repeats
    included. A null source is a source of its own; null and empty texts have
    size 0 and add nothing. Rows with equal ``doc_id`` are taken alike.
    """
    sized = stage(_sized(docs), scratch_path(spark, "document-sizes"))
    plan = plan_mix(spark, sized, **shares).withColumnRenamed("source", "of")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("size") * times_taken(F.col("hash"))).cast("long").alias("taken"),
    )


def mix_documents(spark: SparkSession, docs: DataFrame, **shares) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as its source's plan takes it."""
    sized = stage(_sized(docs).drop("doc_id"), scratch_path(spark, "document-sizes"))
    plan = plan_mix(spark, sized, **shares).withColumnRenamed("source", "of")
    rows = docs.select("doc_id", "source", F.struct("*").alias("document"))
    copies = F.array_repeat("document", times_taken(document_hash(F.col("doc_id"))).cast("int"))
    return (
        rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .select(F.explode(copies).alias("document"))
        .select("document.*")
    )
