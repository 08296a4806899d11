"""Graph jobs against brute-force versions, and approximate reports against exact ones."""

from __future__ import annotations

import collections
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtally.operators import graph
from tagtally.plans import analytics, tag_graph_jobs
from tagtally.plans.tag_graph_jobs import cooccurrence, heavy_hitters
from tests import reading


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def test_components_of_chains_stars_and_cycles(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    star = [("s00", f"s{i:02d}") for i in range(1, 30)]
    cycle = [("y1", "y2"), ("y2", "y3"), ("y3", "y1"), ("y3", "y3")]
    edges = chain + star + cycle + [("z9", "a0")]
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r.vertex: r.component for r in graph.connected_components(spark, df).collect()}
    expected = _union_find([(a, b) for a, b in edges])
    assert got == expected


def test_pagerank_matches_dense_power_iteration(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("c", "d", 5), ("e", "f", 1)]
    df = spark.createDataFrame(edges, "u string, v string, w bigint")
    got = {r.vertex: r.rank for r in graph.pagerank(spark, df).collect()}
    names = sorted({x for e in edges for x in e[:2]})
    index = {n: i for i, n in enumerate(names)}
    weights = np.zeros((len(names), len(names)))
    for u, v, w in edges:
        weights[index[u], index[v]] += w
        weights[index[v], index[u]] += w
    transition = weights / weights.sum(axis=1, keepdims=True)
    rank = np.full(len(names), 1 / len(names))
    for _ in range(2000):
        rank = 0.15 / len(names) + 0.85 * rank @ transition
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for n in names:
        assert math.isclose(got[n], rank[index[n]], rel_tol=1e-8)


@pytest.fixture(scope="module")
def odd(data_dir):
    root = os.path.join(data_dir, "sf0.01")
    return root, reading.posts(os.path.join(root, "post_messages.parquet"))


def _pairs(posts):
    pairs = collections.Counter()
    for _, p in posts.values():
        tags = sorted({t.lower() for t in p["tags"]})
        for i, a in enumerate(tags):
            for b in tags[i + 1:]:
                pairs[(a, b)] += 1
    return pairs


def test_pagerank_rounds_send_no_ranks_through_the_driver(spark, monkeypatch):
    plans = []

    def stage(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return staged(df, path)

    staged = graph.stage
    monkeypatch.setattr(graph, "stage", stage)
    edges = spark.createDataFrame([("a", "b", 2), ("b", "c", 1), ("a", "c", 1)], "u string, v string, w long")
    assert graph.pagerank(spark, edges).count() == 3
    assert any("SortMergeJoin" in p for p in plans)
    assert not any("Broadcast" in p for p in plans)


def test_tag_components_job(spark, odd):
    root, posts = odd
    edges = [k for k, v in _pairs(posts).items() if v >= 3]
    got = {r.hashTag: r.component for r in tag_graph_jobs.tag_graph_components(spark, root).collect()}
    assert got == _union_find(edges)


def test_tag_rank_job_is_a_fixed_point(spark, odd):
    root, posts = odd
    edges = {k: v for k, v in _pairs(posts).items() if v >= 3}
    ranks = {r.hashTag: r.rank for r in tag_graph_jobs.tag_rank(spark, root).collect()}
    assert set(ranks) == {x for k in edges for x in k}
    assert math.isclose(sum(ranks.values()), 1.0, rel_tol=1e-9)
    total = collections.Counter()
    neighbours = collections.defaultdict(list)
    for (a, b), w in edges.items():
        total[a] += w
        total[b] += w
        neighbours[a].append((b, w))
        neighbours[b].append((a, w))
    n = len(ranks)
    for v, r in ranks.items():
        again = 0.15 / n + 0.85 * sum(ranks[u] * w / total[u] for u, w in neighbours[v])
        assert math.isclose(r, again, rel_tol=1e-7, abs_tol=1e-12)


def test_approx_distinct_within_bounds(spark, odd):
    root, posts = odd
    exact = collections.defaultdict(set)
    for _, p in posts.values():
        for t in p["tags"]:
            exact[p["hour"]].add(t.lower())
    got = {r.hour: r.distinct_tags for r in tag_graph_jobs.approx_distinct_tags_per_hour(spark, root).collect()}
    assert set(got) == set(exact)
    errors = [(got[h] - len(s)) / len(s) for h, s in exact.items()]
    assert max(abs(e) for e in errors) <= 0.15
    assert math.sqrt(sum(e * e for e in errors) / len(errors)) <= 0.05


def test_heavy_hitters_bounds(spark, odd):
    root, posts = odd
    per_day = collections.defaultdict(collections.Counter)
    for _, p in posts.values():
        for t in p["tags"]:
            per_day[p["hour"][:8]][t.lower()] += 1
    rows = tag_graph_jobs.heavy_hitter_tags(spark, root).collect()
    got = {(r.day, r.hashTag): r.approx_count for r in rows}
    for day, counts in per_day.items():
        total = sum(counts.values())
        for tag, c in counts.items():
            if c > 0.01 * total:
                assert abs(got[(day, tag)] - c) <= 0.005 * total
            if c < 0.005 * total:
                assert (day, tag) not in got


def test_quantiles_rank_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    stored = spark.read.parquet(os.path.join(root, "stored_tag_counts.parquet")).where(F.col("hour").isNotNull())
    series = collections.defaultdict(collections.Counter)
    for r in stored.collect():
        series[r.hashTag][r.hour] += r["count"]
    got = {r.hashTag: r for r in analytics.approx_hourly_count_quantiles(spark, root).collect()}
    assert set(got) == set(series)
    for tag, hours in series.items():
        values = sorted(hours.values())
        row = got[tag]
        assert row.hours == len(values)
        for q, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1


def test_heavy_hitters_keep_their_bounds_with_more_tags_than_are_tracked(spark):
    rng = random.Random(7)
    uses = []
    for day in ("20250301", "20250302"):
        uses += [(day, "hot")] * 9000 + [(day, "warm")] * 4000 + [(day, "tepid")] * 900
        uses += [(day, f"t{rng.randrange(20_000)}") for _ in range(60_000)]
    share = 0.05
    df = spark.createDataFrame(uses, "day string, hashTag string").repartition(6)
    got = {(r.day, r.hashTag): r.approx_count for r in heavy_hitters(df, share).collect()}
    exact, totals = collections.Counter(uses), collections.Counter(day for day, _ in uses)
    assert {k for k, n in exact.items() if n > share * totals[k[0]]} <= set(got)
    assert all(exact[k] >= share / 2 * totals[k[0]] for k in got)
    assert all(abs(n - exact[k]) <= share / 2 * totals[k[0]] for k, n in got.items())


def test_pairs_of_a_post_with_thousands_of_tags(spark):
    posts = spark.createDataFrame([([f"T{i}" for i in range(2500)],), (["t1", "t0", "T1"],), (["x"],)], "tags array<string>")
    pairs = cooccurrence(posts)
    assert pairs.count() == 2500 * 2499 // 2
    assert pairs.where("posts = 2").collect() == [("t0", "t1", 2)]
