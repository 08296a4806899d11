"""Ranked search of a corpus by words, over an inverted index kept as a table.

The index has a row for each shard of documents, which holds the documents that
use each of its terms. A search takes a query's terms one at a time, the rarest
first, and adds each one's contribution to the scores of the documents that
hold it. Documents are only added while the terms still to come could lift a new
one to the scores of the best ``k`` so far; from then on just those already
scored go on, so every score returned is exact. A task carries its best ``k``
from shard to shard, which stops later shards sooner.

A term is a run of characters other than ASCII punctuation, white space and
control characters, with A to Z lower-cased.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm.decontamination import split_words
from tagtally.operators.ranking import top_k
from tagtally.sources.tables import scratch_path, stage

INDEX = (
    "doc_ids array<long>, lengths array<int>, terms array<binary>, holders array<int>, "
    "documents binary, frequencies binary"
)
HITS = "query int, doc_id long, score long"
QUERY_BLOCK_BYTES = 16_000_000
# A row of the index takes megabytes. Parquet's writer would hold a hundred of them before it looks
# at their size, and its reader takes a whole row group at once.
FEW_ROWS_AT_ONCE = {"parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1, "parquet.block.size": 16_000_000}


def _shard(ids: list[int | None], texts: list[np.ndarray], vocabulary: dict[bytes, int]) -> pa.RecordBatch:
    """One row of the index over documents given as term numbers."""
    lengths = np.array([len(t) for t in texts], np.int32)
    places = np.concatenate(texts).astype(np.int64) * len(ids) + np.repeat(np.arange(len(ids)), lengths)
    postings, frequencies = np.unique(places, return_counts=True)
    numbers, documents = np.divmod(postings, len(ids))
    holders = np.bincount(numbers, minlength=len(vocabulary))
    row = [ids, lengths, list(vocabulary), holders, documents.astype("<u4").tobytes(), frequencies.astype("<u4").tobytes()]
    types = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names=[f.split()[0] for f in INDEX.split(", ")])


def index_documents(docs: DataFrame, shard_terms: int = 1_000_000) -> DataFrame:
    """The inverted index of every row of ``docs``, a row for about ``shard_terms`` terms.

    ``terms`` lists a shard's terms and ``holders`` how many documents hold each.
    Their places in ``doc_ids`` and how often they use it follow one another in
    ``documents`` and ``frequencies``, as little-endian integers of four bytes.
    A null text has no terms. Rows that share a ``doc_id``, or have none, stay
    documents of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        vocabulary: defaultdict[bytes, int] = defaultdict()
        vocabulary.default_factory = vocabulary.__len__
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                terms = split_words(text.as_py())
                ids.append(doc_id)
                texts.append(np.fromiter(map(vocabulary.__getitem__, terms), np.uint32, len(terms)))
                held += len(terms)
                if held >= shard_terms:
                    yield _shard(ids, texts, vocabulary)
                    ids, texts, held = [], [], 0
                    vocabulary.clear()
        if ids:
            yield _shard(ids, texts, vocabulary)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, INDEX)


@dataclass(frozen=True)
class Queries:
    """Queries as the numbers of their terms, rarest first, and what scoring needs.

    ``weights`` are the terms' weights; ``n_docs`` and ``n_terms`` count the
    documents that hold any term and all their terms.
    """

    numbers: dict[bytes, int]
    weights: list[int]
    queries: list[list[int]]
    n_docs: int
    n_terms: int


def contributions(weight: int, frequencies: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term of this weight adds to the scores of documents that use it so often, in whole numbers.

    A document longer than the average needs more uses for the same score.
    """
    share = 50 + (50 * lengths * n_docs) // n_terms
    return weight * ((1_000_000_000 * frequencies) // (1000 * frequencies + 20 * share))


def best_documents(
    query: list[np.ndarray | None], added: list[np.ndarray | None], n_docs: int, k: int, at_least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that may be among the best ``k``, and their exact scores.

    ``query`` has each term's documents, rarest term first, and ``added`` what the
    term adds to them; both are None where no document holds the term. Documents
    that cannot reach ``at_least`` may be missing.
    """
    most = [0 if a is None else int(a.max()) for a in added]
    to_come = sum(most)
    scores, scored, growing = np.zeros(n_docs, np.int64), np.zeros(n_docs, bool), True
    for documents, values, bound in zip(query, added, most):
        if documents is None:
            continue
        if growing:
            # The best a document not yet scored can get; one that ties may still win by its id.
            partial = scores[scored]
            lowest = max(at_least, int(np.partition(partial, -k)[-k]) if len(partial) >= k else 0)
            growing = to_come >= lowest
        if growing:
            scored[documents] = True
            scores[documents] += values
        else:
            going_on = scored[documents]
            scores[documents[going_on]] += values[going_on]
        to_come -= bound
    found = np.flatnonzero(scored & (scores > 0))
    return found, scores[found]


def _search_shards(shared: Broadcast, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted: Queries = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64)) for _ in wanted.queries]
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, lengths, terms, holders, documents, frequencies = (c[row] for c in batch.columns)
                lengths = lengths.values.to_numpy().astype(np.int64)
                documents, frequencies = (np.frombuffer(x.as_py(), "<u4").astype(np.int64) for x in (documents, frequencies))
                ends = np.cumsum(holders.values.to_numpy(), dtype=np.int64)
                found: list = [None] * len(wanted.weights)
                added: list = [None] * len(wanted.weights)
                for place, term in enumerate(terms.as_py()):
                    number = wanted.numbers.get(term)
                    if number is not None:
                        part = slice(ends[place - 1] if place else 0, ends[place])
                        found[number] = documents[part]
                        added[number] = contributions(
                            wanted.weights[number], frequencies[part], lengths[documents[part]], wanted.n_docs, wanted.n_terms
                        )
                known = ~np.array(doc_ids.values.is_null())
                ids = doc_ids.values.fill_null(0).to_numpy()
                for number, query in enumerate(wanted.queries):
                    old_ids, old_known, old_scores = best[number]
                    lowest = int(old_scores[-1]) if len(old_scores) == k else 1
                    here, scores = best_documents([found[t] for t in query], [added[t] for t in query], len(ids), k, lowest)
                    reach = scores >= lowest
                    if reach.any():
                        here, scores = here[reach], np.concatenate([old_scores, scores[reach]])
                        both_ids, both_known = np.concatenate([old_ids, ids[here]]), np.concatenate([old_known, known[here]])
                        order = np.lexsort((both_ids, both_known, -scores))[:k]
                        best[number] = both_ids[order], both_known[order], scores[order]
        for number, (ids, known, scores) in enumerate(best):
            if len(ids):
                columns = [pa.array(np.full(len(ids), number, np.int32)), pa.array(ids, mask=~known), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    return run


def search(spark: SparkSession, index: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id, rank, doc_id, score``.

    ``index`` comes from :func:`index_documents` and should be stored, since it
    is read twice for each block of items. ``items`` has ``item_id`` and
    ``text``. A document scores by the item's terms, once each; rare terms weigh
    more, and a term used often in a short document counts more. Scores are
    above 0, and equal ones are ranked by ascending ``doc_id``, null first. Rows
    with the same ``item_id``, null included, are one item with the terms of all
    their texts. An item without terms finds nothing.

    Items are sent to the tasks in blocks of about ``QUERY_BLOCK_BYTES`` of
    text, so their number is not limited by memory.
    """
    id_type = items.schema["item_id"].dataType
    items = items.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // QUERY_BLOCK_BYTES
    totals = index.select(F.explode("lengths").alias("n")).where("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    result = None
    for block in range(blocks):
        own: dict[str | None, set[bytes]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            own.setdefault(row["item_id"], set()).update(split_words(row["text"]))
        numbers = {term: n for n, term in enumerate(sorted(set().union(*own.values())))}
        asked = spark.createDataFrame([(bytearray(t),) for t in numbers], "term binary")
        holders = dict.fromkeys(numbers, 0)
        held = index.select(F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("holders").alias("n"))))
        # The terms of one block of items are few enough to send everywhere.
        for row in held.join(F.broadcast(asked), "term").groupBy("term").agg(F.sum("n").alias("n")).collect():
            holders[bytes(row["term"])] = row["n"]
        weights = [math.floor(1000 * math.log((2 * totals["docs"] + 2) / (2 * n + 1))) for n in holders.values()]
        by_rarity = lambda terms: [numbers[t] for t in sorted(terms, key=lambda t: (holders[t], t))]
        shared = spark.sparkContext.broadcast(
            Queries(numbers, weights, list(map(by_rarity, own.values())), totals["docs"], totals["terms"] or 1)
        )
        names = spark.createDataFrame([(n, i) for n, i in enumerate(own)], "query int, item_id string")
        hits = index.mapInArrow(_search_shards(shared, k), HITS)
        ranked = top_k(hits, ["query"], [F.desc("score"), F.asc_nulls_first("doc_id")], k)
        named = ranked.join(F.broadcast(names), "query").select(F.col("item_id").cast(id_type), "rank", "doc_id", "score")
        result = named if result is None else result.unionByName(named)
    return result


def store_index(spark: SparkSession, index: DataFrame) -> DataFrame:
    """Write an index to a scratch folder, a few of its rows in memory at a time, and read it back."""
    return stage(index, scratch_path(spark, "inverted-index"), **FEW_ROWS_AT_ONCE)


def search_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """Index ``docs`` in a scratch folder and :func:`search` it for ``items``."""
    return search(spark, store_index(spark, index_documents(docs)), items, k)
