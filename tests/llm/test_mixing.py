from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tagtally.llm import mixing


def targets_by_hand(sizes):
    """Share by weight, cap, share the excess again, until no target is above its cap."""
    order = sorted(s for s in sizes if s is not None) + ([None] if None in sizes else [])
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, open_sources, target = 1.5 * sum(sizes.values()), set(order), {}
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if left * weight[s] / total > 2 * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in open_sources}
        for s in over:
            target[s] = 2.0 * sizes[s]
        left -= sum(target[s] for s in over)
        open_sources -= over
    return target


def test_targets_and_taken_words(spark):
    rng = random.Random(2)
    sources = ["b", "a", "Z", "é", "", None, "hot", "tiny"]
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(sources[:6]), i) for i in range(900)]
    rows += [(1000 + i, "w\tw\n" * rng.randint(1, 20), "hot", i) for i in range(900)]
    rows += [(3000, None, "tiny", 0), (3001, "", "empty", 0), (3002, "x", "tiny", 1), (3003, "y " * 5000, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    got = mixing.mix_report(spark, docs).collect()
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
        assert r.size == 0 or r.taken in (0, r.size, 2 * r.size)
    assert {r.doc_id: r.size for r in got} == {d: len((t or "").split()) for d, t, *_ in rows}
    want = targets_by_hand(sizes)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    for source in sizes:
        assert abs(taken[source] - want[source]) <= largest[source] / 2 + 1e-6
    assert sorted(got) == sorted(mixing.mix_report(spark, docs.repartition(5)).collect())
    mixed = mixing.mix_documents(spark, docs)
    assert mixed.columns == docs.columns
    copies = defaultdict(int)
    for r in mixed.collect():
        copies[r.doc_id] += len((r.text or "").split())
    assert all(copies[r.doc_id] == r.taken for r in got)


def test_no_words_and_no_rows(spark):
    blank = spark.createDataFrame([(1, None, None), (1, "", "a")], "doc_id long, text string, source string")
    assert [(r.size, r.taken, r.target) for r in mixing.mix_report(spark, blank).collect()] == [(0, 0, 0.0)] * 2
    assert mixing.mix_report(spark, blank.limit(0)).count() == 0
    assert mixing.mix_documents(spark, blank.limit(0)).count() == 0
