from __future__ import annotations

import random
import re

import xxhash

from tagtally.llm import simhash


def fingerprint_by_hand(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(tokens[i : i + 4]) for i in range(max(1, len(tokens) - 3))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components_by_hand(prints):
    """Smallest id reachable over steps of at most four bits, by repeated search."""
    found = {}
    for start in sorted(prints):
        if start in found:
            continue
        found[start], todo = start, [start]
        while todo:
            here = todo.pop()
            for other in prints:
                if other not in found and (prints[here] ^ prints[other]).bit_count() <= 4:
                    found[other] = start
                    todo.append(other)
    return found


def test_groups_match_brute_force_on_odd_texts(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "ÅNGSTRÖM", " x", "\U0001f600"]
    base = [rng.choice(vocabulary) for _ in range(700)]
    texts = [None, "", " \t\n", "one", "ONE", "a b c", "a b c d", "x " * 5000]
    for changes in range(12):
        copy = list(base)
        for _ in range(changes):
            copy[rng.randrange(len(copy))] = "edited"
        texts += [" ".join(copy), "\n".join(copy).upper()]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randint(1, 300))) for _ in range(60)]
    rows = [(i * 7 + 3, t, "x", None) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id long")
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(spark, docs).collect()}
    prints = {d: fingerprint_by_hand(t) for d, t, *_ in rows}
    assert {d: r.fingerprint for d, r in got.items()} == {d: f"{p:016x}" for d, p in prints.items()}
    assert {d: r.component_id for d, r in got.items()} == components_by_hand(prints)


def test_families_and_pairs_connect_the_same_fingerprints(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(5)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(60)}
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    prints = spark.createDataFrame([(s,) for s in signed], "fingerprint long")
    want = components_by_hand(signed)
    for pairs_up_to in (2, 10**6):
        links = [(r.u, r.v) for r in simhash.near_links(spark, prints, pairs_up_to).collect()]
        assert all((signed[a] ^ signed[b]).bit_count() <= 4 for a, b in links)
        root = {s: s for s in signed}

        def top(x, root=root):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in links:
            low, high = sorted((top(a), top(b)))
            root[high] = low
        assert {s: top(s) for s in signed} == want


def test_every_pair_of_four_bits_meets(spark):
    rng = random.Random(9)
    centre = rng.getrandbits(64)
    for bits in [(0, 1, 2, 3), (19, 20, 21, 22), (0, 21, 42, 63), (40, 41, 42, 43), (1, 2, 30, 60)]:
        pair = [v - (1 << 64) if v >> 63 else v for v in (centre, centre ^ sum(1 << b for b in bits))]
        prints = spark.createDataFrame([(v,) for v in pair], "fingerprint long")
        assert [sorted(r) for r in simhash.near_links(spark, prints).collect()] == [sorted(pair)]


def test_unrelated_fingerprints_share_no_key(spark):
    rng = random.Random(8)
    prints = spark.createDataFrame([(rng.getrandbits(64) - (1 << 63),) for _ in range(300)], "fingerprint long")
    keys = simhash._under_segment_keys(prints)
    assert keys.count() == keys.select("key").distinct().count() == 300 * 131


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(2)
    text = " ".join(f"w{rng.randrange(900)}" for _ in range(400))
    rows = [(5, text, 1), (3, text, 2), (9, text.upper(), 3), (4, "another text about something else", 4), (8, None, 5), (7, "", 6)]
    docs = spark.createDataFrame(rows + [(None, "a text without an id", 7)], "doc_id long, text string, component_id int")
    kept = simhash.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.component_id for r in kept.collect()) == [2, 4, 6, 7]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(spark, docs).count() == 0
    assert simhash.drop_near_duplicates(spark, docs).count() == 0
