from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np

from tagtally.llm import sharding


def test_shards_are_balanced_and_groups_stay_together(spark):
    rng = random.Random(9)
    texts = ["hot copy " * 30] * 4000 + [None, "", "é"] + ["x" * 40_000]
    texts += [" ".join(rng.choices(["a", "bcd", "efghi"], k=rng.randint(1, 120))) for _ in range(8000)]
    rows = [(i, t, -1, "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, size string")
    got = sharding.assign_shards(spark, docs, rows_per_block=100).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(by_id) == len(rows)
    sizes, counts, slots, homes = defaultdict(int), defaultdict(int), defaultdict(list), defaultdict(set)
    for doc_id, text, *_ in rows:
        r, data = by_id[doc_id], (text or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        sizes[r.shard] += r.size
        counts[r.shard] += 1
        slots[r.shard].append(r.slot)
        homes[text or ""].add(r.shard)
    assert set(sizes) == set(range(16))
    for loads in (sizes, counts):
        assert max(loads.values()) <= 1.05 * sum(loads.values()) / 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for text, shards in homes.items() if text != texts[0])


def test_each_parcel_goes_where_its_loads_fit_best():
    assert sorted(sharding.pack(np.array([[4.0, 0], [0, 4.0], [4.0, 0], [0, 4.0]]), 2).tolist()) == [0, 0, 1, 1]
    placed = sharding.pack(np.array([[3.0, 1], [1, 3.0], [3.0, 1], [1, 3.0]]), 2)
    assert placed[0] != placed[2] and placed[1] != placed[3]


def test_few_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, "b")], "doc_id long, text string")
    assert sharding.assign_shards(spark, docs).count() == 3
    assert sharding.assign_shards(spark, docs.limit(0)).count() == 0
