"""Find benchmark passages in documents with suffix arrays.

Documents are the training side. Each task numbers the words of a shard of
documents, sorts the shard's suffixes by their first words into a suffix array
and looks up every benchmark suffix by binary search. All places where a
passage occurs are neighbours in the array, so one search finds them together.
Hits that continue one another are joined into the longest verbatim match.

A word is a run of characters other than ASCII punctuation, white space and
control characters, with A to Z lower-cased. A match is at least ``window``
words long, or a whole benchmark item of fewer words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.sources.tables import scratch_path, stage

# Every ASCII byte that is no letter or digit separates words; bytes of longer characters never do.
_SEPARATORS = bytes(b for b in range(128) if chr(b) not in string.ascii_letters + string.digits)
_WORD_BYTES = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
MATCHES = "doc_id long, n_words long, matches array<struct<item_id:string,item_word:int,doc_word:int,n_words:int>>"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class Passages:
    """Benchmark windows, numbered by their distinct word sequences.

    ``keys`` holds the word numbers of each distinct window, padded with 0 to
    ``window`` words, and ``lengths`` its true length. Occurrence ``k`` in the
    benchmark is window ``kinds[k]`` at word ``at[k]`` of item ``items[k]``;
    occurrences are sorted by ``kinds`` and ``first`` points at each kind's first.
    """

    window: int
    vocabulary: dict[bytes, int]
    keys: np.ndarray
    lengths: np.ndarray
    kinds: np.ndarray
    first: np.ndarray
    items: np.ndarray
    at: np.ndarray
    item_ids: list[str]


def index_passages(rows: list[tuple[str, str | None]], window: int) -> Passages:
    """Number the words and windows of benchmark items given as ``item_id, text``."""
    vocabulary: dict[bytes, int] = {}
    keys, items, at, lengths = [], [], [], []
    for number, (_, text) in enumerate(rows):
        ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in split_words(text)]
        for start in range(max(1, len(ids) - window + 1) if ids else 0):
            key = ids[start : start + window]
            lengths.append(len(key))
            keys.append(key + [0] * (window - len(key)))
            items.append(number)
            at.append(start)
    table = np.array(keys, np.uint32).reshape(-1, window)
    distinct, kinds = np.unique(table, axis=0, return_inverse=True)
    kinds = kinds.reshape(-1)
    order = np.argsort(kinds, kind="stable")
    kind_lengths = np.zeros(len(distinct), np.int64)
    kind_lengths[kinds] = lengths
    return Passages(
        window,
        vocabulary,
        distinct,
        kind_lengths,
        kinds[order],
        np.searchsorted(kinds[order], np.arange(len(distinct) + 1)),
        np.array(items, np.int64)[order],
        np.array(at, np.int64)[order],
        [item for item, _ in rows],
    )


def suffix_array(numbers: np.ndarray, window: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix starts sorted by their first ``window`` numbers, and those numbers.

    ``numbers`` has 0 for every word outside the benchmark and between
    documents. A suffix with a 0 among its first ``shortest`` numbers cannot
    begin with a passage and is left out.
    """
    padded = np.concatenate([numbers, np.zeros(window, numbers.dtype)])
    gaps = np.flatnonzero(padded == 0)
    starts = np.flatnonzero(numbers)
    starts = starts[gaps[np.searchsorted(gaps, starts)] - starts >= shortest]
    heads = padded[starts[:, None] + np.arange(window)]
    # What follows a gap is another text or no benchmark text, so it must not order suffixes.
    heads[np.cumsum(heads == 0, axis=1) > 0] = 0
    order = np.lexsort(heads.T[::-1])
    return starts[order], heads[order]


def find_passages(numbers: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Every place in ``numbers`` where a benchmark window occurs: starts and window kinds."""
    none = np.empty(0, np.int64)
    if not len(passages.keys):
        return none, none
    starts, heads = suffix_array(numbers, passages.window, int(passages.lengths.min()))
    if not len(starts):
        return none, none
    # Runs of equal heads are searched as one entry.
    new = np.concatenate(([True], np.any(heads[1:] != heads[:-1], axis=1)))
    bounds = np.append(np.flatnonzero(new), len(heads))
    ceilings = passages.keys.copy()
    ceilings[np.arange(passages.window) >= passages.lengths[:, None]] = 0xFFFFFFFF
    low = _search(heads[bounds[:-1]], passages.keys, "left")
    high = _search(heads[bounds[:-1]], ceilings, "right")
    low, high = bounds[low], bounds[high]
    found = high - low
    kinds = np.repeat(np.arange(len(found)), found)
    within = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
    return starts[np.repeat(low, found) + within], kinds


def _search(heads: np.ndarray, keys: np.ndarray, side: str) -> np.ndarray:
    """Binary search of each key in the sorted ``heads``, all keys stepping together."""
    low, high = np.zeros(len(keys), np.int64), np.full(len(keys), len(heads))
    while np.any(low < high):
        open_ = low < high
        middle = np.minimum((low + high) // 2, len(heads) - 1)
        here = heads[middle]
        differs = here != keys
        column = np.argmax(differs, axis=1)
        row = np.arange(len(keys))
        equal = ~differs[row, column]
        before = here[row, column] < keys[row, column]
        right = open_ & (before | equal if side == "right" else before)
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def _longest(passages: Passages, starts: np.ndarray, kinds: np.ndarray, word_of: np.ndarray) -> np.ndarray:
    """Join hits that continue one another: rows of document, item, item word, document word, length."""
    copies = passages.first[kinds + 1] - passages.first[kinds]
    within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    at = np.repeat(passages.first[kinds], copies) + within
    start, length = np.repeat(starts, copies), np.repeat(passages.lengths[kinds], copies)
    item, item_word = passages.items[at], passages.at[at]
    doc = np.searchsorted(word_of, start, "right") - 1
    if not len(doc):
        return np.empty((0, 5), np.int64)
    order = np.lexsort((start, start - item_word, item, doc))
    doc, item, item_word, start, length = (x[order] for x in (doc, item, item_word, start, length))
    new = np.ones(len(doc), bool)
    new[1:] = (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(start) != 1) | (np.diff(item_word) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1
    joined = start[last] - start[first] + length[last]
    return np.stack([doc[first], item[first], item_word[first], start[first] - word_of[doc[first]], joined], axis=1)


def _slices(docs: np.ndarray, places: np.ndarray, n_docs: int, at_once: int) -> Iterator[tuple[int, int]]:
    """Runs of documents whose hits stand for about ``at_once`` places in the benchmark.

    ``docs`` and ``places`` give each hit's document and number of places. A
    document is never split.
    """
    before = np.cumsum(np.bincount(docs, places, n_docs)).astype(np.int64) // at_once
    cuts = [0, *(np.flatnonzero(np.diff(before)) + 1).tolist(), n_docs]
    return zip(cuts, cuts[1:])


def _match_shards(shared: Broadcast, shard_words: int, places_at_once: int):
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
        ids: list[int] = []
        texts: list[np.ndarray] = []
        held = 0
        number = shared.value.vocabulary.get
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = split_words(text.as_py())
                ids.append(doc_id)
                texts.append(np.fromiter(map(number, tokens, repeat(0)), np.uint32, len(tokens)))
                held += len(tokens) + 1
                if held >= shard_words:
                    yield ids, texts
                    ids, texts, held = [], [], 0
        if ids:
            yield ids, texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = shared.value
        item_ids = pa.array(passages.item_ids, pa.string())
        gap = np.zeros(1, np.uint32)
        for ids, texts in shards(batches):
            sizes = np.array([len(t) for t in texts], np.int64)
            word_of = np.cumsum(sizes + 1) - sizes - 1
            starts, kinds = find_passages(np.concatenate([x for t in texts for x in (t, gap)]), passages)
            docs = np.searchsorted(word_of, starts, "right") - 1
            order = np.argsort(docs, kind="stable")
            docs, starts, kinds = docs[order], starts[order], kinds[order]
            places = passages.first[kinds + 1] - passages.first[kinds]
            for begin, end in _slices(docs, places, len(ids), places_at_once):
                hits = slice(*np.searchsorted(docs, (begin, end)))
                rows = _longest(passages, starts[hits], kinds[hits], word_of)
                ends = np.searchsorted(rows[:, 0], np.arange(begin, end + 1))
                names = item_ids.take(pa.array(rows[:, 1]))
                fields = [pa.array(rows[:, c], pa.int32()) for c in (2, 3, 4)]
                matches = pa.StructArray.from_arrays(
                    [names, *fields], names=["item_id", "item_word", "doc_word", "n_words"]
                )
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), matches)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[begin:end], pa.int64()), pa.array(sizes[begin:end]), lists],
                    names=["doc_id", "n_words", "matches"],
                )

    return run


def find_matches(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = 16_000_000,
    shard_words: int = 500_000,
    places_at_once: int = 500_000,
) -> DataFrame:
    """Longest verbatim matches with ``benchmark`` in every row of ``docs``.

    Returns ``doc_id, n_words, matches``; a match names the item, its first
    word there and in the document, and its length in words. The benchmark is
    sent to the tasks in blocks of about ``block_bytes`` of text, each compared
    with all documents, so its size is not limited by memory. Where many items
    share a passage, matches are worked out for about ``places_at_once`` of its
    places in the benchmark at a time. Null texts have no words. Items without an id are compared too; their matches carry null.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    keyed = texts = docs.select(F.col("doc_id").cast("long"), "text")
    if blocks > 1:
        # Ids may repeat or be null, so the blocks' results meet on a key per row.
        keyed = stage(keyed.select(F.monotonically_increasing_id().alias("row"), "*"), scratch_path(spark, "keyed-texts"))
        texts = keyed.select(F.col("row").alias("doc_id"), "text")
    found = None
    for number in range(blocks):
        rows = [(r["item_id"], r["text"]) for r in items.where(block == number).toLocalIterator()]
        shared = spark.sparkContext.broadcast(index_passages(rows, window))
        part = texts.mapInArrow(_match_shards(shared, shard_words, places_at_once), MATCHES)
        found = part if found is None else found.unionByName(part)
    if blocks == 1:
        return found
    merged = found.groupBy(F.col("doc_id").alias("row")).agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches")
    )
    return keyed.select("row", "doc_id").join(merged, "row").drop("row")


def words_hit(matches: Column) -> Column:
    """Words of the document inside any match, overlaps counted once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["doc_word"].alias("start"), (m["doc_word"] + m["n_words"]).alias("end"))))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("end"))
    return F.aggregate(
        spans,
        start,
        lambda total, s: F.struct(
            (total["hit"] + F.greatest(s["end"] - F.greatest(s["start"], total["end"]), F.lit(0))).alias("hit"),
            F.greatest(s["end"], total["end"]).alias("end"),
        ),
        lambda total: total["hit"],
    )


def contamination_report(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: how much of which benchmark items it holds.

    ``n_words`` and ``n_hit`` count all words and those inside a match,
    ``n_items`` the items matched, ``items_sha256`` is the SHA-256 of their
    ids, sorted as strings and joined by commas, and ``contaminated`` tells
    whether anything matched.
    """
    items = F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item_id"]))))
    return find_matches(spark, docs, benchmark, window).select(
        "doc_id",
        "n_words",
        words_hit(F.col("matches")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` without any benchmark match, all columns unchanged.

    The ids to remove are staged, so Spark knows their size when it chooses
    between broadcasting them and shuffling the texts.
    """
    matched = find_matches(spark, docs, benchmark, window).where(F.size("matches") > 0)
    found = stage(matched.select("doc_id"), scratch_path(spark, "contaminated"))
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
