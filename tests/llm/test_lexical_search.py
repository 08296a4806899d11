from __future__ import annotations

import math
import random
import re

import pyarrow.parquet as pq

from tagtally.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def ranked_by_hand(docs, items, k):
    """Score every document for every item with whole numbers."""
    counted = [(doc_id, terms_of(text)) for doc_id, text in docs]
    n_docs = sum(bool(t) for _, t in counted)
    n_terms = sum(len(t) for _, t in counted)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms_of(text))
    result = []
    for item_id, terms in wanted.items():
        scores = []
        for doc_id, own in counted:
            score = 0
            for term in terms & set(own):
                df = sum(term in t for _, t in counted)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                m = 100 - 50 + (50 * len(own) * n_docs) // n_terms
                score += weight * ((1_000_000_000 * own.count(term)) // (1000 * own.count(term) + 20 * m))
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0, doc_id))
        for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:k], 1):
            result.append((str(item_id), rank, doc_id, -score))
    return sorted(result, key=str)


def test_ranks_equal_scoring_every_document(spark):
    rng = random.Random(3)
    vocabulary = ["w%d" % int(rng.paretovariate(0.6)) for _ in range(300)] + ["Été", "ÉTÉ", "the", "THE", "-", "\n"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 5, 40, 400])))) for i in range(400)]
    docs += [(i + 400, "the same text again w1") for i in range(30)] + [(None, "w1 w2"), (None, "w1 w2"), (9, "w2"), (999, None), (998, "")]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 30])))) for i in range(25)]
    items += [(3, "w7 once more"), (3, "w7 once more"), (None, "w1"), (50, None), (51, "..."), (52, "unheard of")]
    rng.shuffle(docs)
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    index = lexical_search.index_documents(table, shard_terms=2000)
    for k in (1, 7, 50):
        got = lexical_search.search(spark, index, spark.createDataFrame(items, "item_id long, text string"), k).collect()
        assert sorted(((str(r.item_id), r.rank, r.doc_id, r.score) for r in got), key=str) == ranked_by_hand(docs, items, k)


def test_blocks_of_items_give_the_same_ranks(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"w{i % 5} w{i % 7} common") for i in range(60)], "doc_id long, text string")
    items = spark.createDataFrame([(f"item {i}", f"w{i} common") for i in range(7)], "item_id string, text string")
    whole = lexical_search.search_documents(spark, docs, items, 5).collect()
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", 20)
    assert sorted(lexical_search.search_documents(spark, docs, items, 5).collect()) == sorted(whole)
    assert len(whole) == 35


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search_documents(spark, docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(spark, docs, items.limit(0)).count() == 0


def test_the_stored_index_is_written_and_read_few_rows_at_a_time(spark, monkeypatch):
    monkeypatch.setitem(lexical_search.FEW_ROWS_AT_ONCE, "parquet.block.size", 20_000)
    texts = [(i, " ".join(f"w{i}x{j}" for j in range(1000))) for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    stored = lexical_search.store_index(spark, lexical_search.index_documents(docs, shard_terms=1000))
    (path,) = stored.inputFiles()
    groups = pq.ParquetFile(path.removeprefix("file://")).metadata
    assert groups.num_rows == 40
    assert max(groups.row_group(i).num_rows for i in range(groups.num_row_groups)) <= 4
