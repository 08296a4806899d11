"""Graph algorithms over edge DataFrames, run as iterated Spark jobs.

Vertices are strings compared in code-point order (Spark compares strings
by their UTF-8 bytes, which orders code points the same way).

* :func:`connected_components` labels each vertex with the smallest vertex of
  its component using the alternating large-star / small-star algorithm of
  Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected
  Components in MapReduce and Beyond" (SoCC 2014). Each round is two joins
  and two aggregates; the number of rounds grows with the logarithm of the
  component size, not with its diameter.
* :func:`pagerank` runs the power iteration of weighted PageRank until the
  L1 change of the rank vector falls below a tolerance.

Each round's result is written to a scratch folder under the session's
checkpoint folder and read back, so the plan does not grow with the number of
rounds and a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.sources.tables import scratch_path, stage


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, without self-loops or repeats."""
    forward = edges.select("u", "v")
    backward = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    return forward.unionByName(backward).where(F.col("u") != F.col("v")).distinct()


def _large_star(sym: DataFrame) -> DataFrame:
    """Connect each larger neighbour of u to the smallest vertex of u's closed neighbourhood."""
    smallest = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    larger = sym.where(F.col("v") > F.col("u"))
    return larger.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    sym = _undirected(edges)
    smaller = sym.where(F.col("v") < F.col("u"))
    smallest = smaller.groupBy("u").agg(F.min("v").alias("m"))
    neighbours = smaller.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centres = smallest.select("u", F.col("m").alias("v"))
    return neighbours.unionByName(centres).where(F.col("u") != F.col("v"))


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def connected_components(
    spark: SparkSession, edges: DataFrame, max_rounds: int = 64, scratch: str | None = None
) -> DataFrame:
    """``vertex, component`` for every vertex with an edge; ``edges`` has columns ``u, v``."""
    scratch = scratch or scratch_path(spark, "components")
    current = stage(_canonical(edges.select("u", "v")), f"{scratch}/round-0")
    for i in range(1, max_rounds + 1):
        nxt = stage(_canonical(_small_star(_large_star(_undirected(current)))), f"{scratch}/round-{i}")
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    sym = _undirected(current)
    return sym.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("component")).select(
        F.col("u").alias("vertex"), "component"
    )


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_rounds: int = 500,
    rounds_per_check: int = 4,
    scratch: str | None = None,
) -> DataFrame:
    """Weighted PageRank over undirected ``edges`` (``u, v, w``): ``vertex, rank``.

    ``rank(v) = (1 - damping) / N + damping * sum_u rank(u) * w(u, v) / W(u)``
    where ``W(u)`` is the total weight at ``u``. Every vertex has an edge, so
    ranks keep summing to 1. Joins are merge joins, so that no round sends ranks
    through the driver.
    """
    scratch = scratch or scratch_path(spark, "pagerank")
    directed = edges.select("u", "v", "w").unionByName(
        edges.select(F.col("v").alias("u"), F.col("u").alias("v"), "w")
    )
    weight = directed.groupBy("u").agg(F.sum("w").alias("total"))
    transitions = stage(
        directed.join(weight.hint("merge"), "u").select("u", "v", (F.col("w") / F.col("total")).alias("p")),
        f"{scratch}/transitions",
    )
    vertices = stage(transitions.select(F.col("u").alias("vertex")).distinct(), f"{scratch}/vertices")
    n = vertices.count()
    if n == 0:
        return spark.createDataFrame([], "vertex string, rank double")
    teleport = (1.0 - damping) / n
    ranks = stage(vertices.select("vertex", F.lit(1.0 / n).alias("rank")), f"{scratch}/rank-0")
    done = 0
    while done < max_rounds:
        previous = ranks
        for _ in range(rounds_per_check):
            # Edges are undirected and every vertex has one, so every vertex
            # receives a contribution; no join back to the vertex list is needed.
            ranks = (
                transitions.join(ranks.withColumnRenamed("vertex", "u").hint("merge"), "u")
                .groupBy(F.col("v").alias("vertex"))
                .agg((F.lit(teleport) + damping * F.sum(F.col("p") * F.col("rank"))).alias("rank"))
            )
            done += 1
        ranks = stage(ranks, f"{scratch}/rank-{done}")
        change = (
            ranks.join(previous.withColumnRenamed("rank", "before").hint("merge"), "vertex")
            .agg(F.sum(F.abs(F.col("rank") - F.col("before"))))
            .first()[0]
        )
        if change is not None and change < tolerance:
            return ranks
    raise RuntimeError(f"ranks did not converge in {max_rounds} rounds")
