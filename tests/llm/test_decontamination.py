from __future__ import annotations

import hashlib
import random
import re

from tagtally.llm import decontamination as d


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def report_by_hand(text, items):
    tokens, hit, found = split(text), set(), set()
    for item_id, passage in items:
        p = split(passage)
        for s in range(max(1, len(p) - 9) if p else 0):
            w = p[s : s + 10]
            for i in range(len(tokens) - len(w) + 1):
                if tokens[i : i + len(w)] == w:
                    hit.update(range(i, i + len(w)))
                    found.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(tokens), len(hit), len(found), digest, bool(hit)


def samples():
    rng = random.Random(4)
    vocabulary = ["a", "b", "The", "été", "x1", "ß"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-", "\x00"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([0, 1, 3, 9, 10, 11, 14, 30, 60, 200])]
    items = [(i, t) for i, t in items if i not in (1,)] + [(10, None), (11, items[7][1]), (12, "!?"), (13, "Rare Word")]
    docs = [None, "", "...", "rare", "a rare word. RARE WORD rare word"] + [text(rng.randint(1, 400)) for _ in range(25)]
    for _, passage in items:
        tokens = split(passage)
        cut = rng.randint(0, len(tokens))
        docs += [text(20) + " ".join(tokens[cut:]).upper() + " " + text(5), " ".join(tokens[:cut])]
    return items, docs


def test_report_matches_brute_force(spark):
    items, texts = samples()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {i: report_by_hand(t, items) for i, t in enumerate(texts)}
    got = {r[0]: tuple(r[1:]) for r in d.contamination_report(spark, docs, benchmark).collect()}
    assert got == want
    kept = d.remove_contaminated(spark, docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if not w[-1]}


def test_blocks_and_shards_change_nothing(spark):
    items, texts = samples()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = lambda **k: {r.doc_id: sorted(r.matches) for r in d.find_matches(spark, docs, benchmark, **k).collect()}
    assert rows() == rows(block_bytes=300, shard_words=50)


def test_a_passage_of_many_items_is_worked_out_in_slices(spark):
    opening = " ".join(f"o{i}" for i in range(12))
    items = [(str(i), f"{opening} tail{i} of item {i}") for i in range(300)]
    texts = [None, opening, "clean text", f"{opening} tail7 of", f"x {opening} y {opening}", "", opening.upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = lambda **k: {r.doc_id: sorted(r.matches) for r in d.find_matches(spark, docs, benchmark, **k).collect()}
    found = rows(places_at_once=700)
    assert found == rows()
    assert {i: len(m) for i, m in found.items()} == {0: 0, 1: 300, 2: 0, 3: 300, 4: 600, 5: 0, 6: 300}
    assert max(m.n_words for m in found[3]) == 14


def test_longest_match_and_its_place(spark):
    words = [f"w{i}" for i in range(40)]
    benchmark = spark.createDataFrame([("q", " ".join(words))], "item_id string, text string")
    text = "intro " + " ".join(words[5:30]) + " other"
    (row,) = d.find_matches(spark, spark.createDataFrame([(7, text)], "doc_id int, text string"), benchmark).collect()
    assert [tuple(m) for m in row.matches] == [("q", 5, 1, 25)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert d.contamination_report(spark, docs, benchmark).first().contaminated is False
    assert d.contamination_report(spark, docs.limit(0), benchmark).count() == 0


def test_blocks_keep_rows_with_repeated_and_null_ids(spark):
    items, texts = samples()
    docs = spark.createDataFrame([([None, 1, 2][i % 3], t) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = lambda **k: sorted(str((r.doc_id, r.n_words, sorted(r.matches))) for r in d.find_matches(spark, docs, benchmark, **k).collect())
    assert rows() == rows(block_bytes=1000)
