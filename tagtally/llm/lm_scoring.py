"""Score documents by a recurrent language model trained on the corpus itself.

Words are counted over all training documents. The most frequent get a slot of
their own in the model, which grows slowly with the vocabulary; a rarer word is
predicted as the group of its last two bytes, of which there are as many as a
class has members, times its smoothed share of that group. The model passes once
over all training documents: tasks fit copies of it to parts that double in
size, and after each part the copies are averaged. All copies together take no
more room than the texts, and none is kept after its part.

Counts of common words are broadcast, by default ``KNOWN_WORDS`` of them or as
many as the model has slots; ``known_words`` sets another limit. Those of all
other words are joined, so the vocabulary may be of any size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tagtally.llm.recurrent_lm import Trainer, Weights, initial_weights, model_size, score_documents
from tagtally.llm.simhash import LOWER, SEED
from tagtally.sources.tables import scratch_path, stage

SMOOTHING = 0.1
KNOWN_WORDS = 100_000
FIT_PARTS = [1, 2, 4, 8]  # sixteenths of the documents, the last part being one larger
CHUNK_TOKENS = 1_000_000
WEIGHTS_PER_TOKEN = 2  # a word and its space are about as long as two weights
WEIGHTS_PER_TASK = 4_000_000
WEIGHTS_PER_ROW = 50_000  # Spark copies a row as a whole, so a long one takes its memory several times
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_held_out(doc_id: Column) -> Column:
    """True for the tenth of the documents whose id's CRC-32 is a multiple of 10."""
    return F.crc32(doc_id.cast("string")) % 10 == 0


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counted: Counter[bytes] = Counter()
        for text in batch.column(0):
            counted.update((text.as_py() or "").encode().translate(LOWER).split())
        columns = [pa.array(list(counted), pa.binary()).cast(pa.string()), pa.array(list(counted.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["word", "n"])


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over the texts of ``docs``, A to Z lower-cased."""
    counted = docs.select("text").mapInArrow(_count_batches, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int) -> list[Row]:
    """At most ``limit`` of the words, most frequent first.

    Words are taken by whole steps of frequency, a sixteenth of a doubling
    each, so only words that are used reach the driver.
    """
    step = F.floor(F.log2("n") * 16)
    taken, lowest = 0, None
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > limit:
            break
        lowest = row["step"]
    if lowest is None:
        return []
    return sorted(counts.where(step >= lowest).collect(), key=lambda r: (-r["n"], r["word"]))


def _group(word: bytes, groups: int) -> int:
    return int.from_bytes(word[-2:]) % groups


def _last_two(tokens: list[bytes]) -> np.ndarray:
    """The number that each token's last two bytes, or its only one, spell."""
    data = np.frombuffer(b"\0\0" + b"\0".join(tokens), np.uint8).astype(np.int64)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    return data[ends - 1] * 256 + data[ends]


def _slots(tokens: list[bytes], slot_of: Callable[[bytes, int], int], groups: int) -> np.ndarray:
    """The tokens' slots and the end, which follows the groups of words without a slot."""
    slots = np.empty(len(tokens) + 1, np.int64)
    slots[:-1] = np.fromiter(map(slot_of, tokens, repeat(-1)), np.int64, len(tokens))
    slots[-1] = groups
    if tokens:
        slots[:-1] = np.where(slots[:-1] < 0, _last_two(tokens) % groups, slots[:-1])
    return slots


def _chunks(batches: Iterator[pa.RecordBatch], form: Callable[[list[bytes]], Any] = list) -> Iterator[tuple[list[int], list]]:
    """Documents gathered until they have ``CHUNK_TOKENS`` words, each as ``form`` makes it of its lower-cased words."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            words = (text.as_py() or "").encode().translate(LOWER).split()
            texts.append(form(words))
            held += len(words)
            if held >= CHUNK_TOKENS:
                yield ids, texts
                ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def most_copies(tokens: int, weights: int) -> int:
    """How many copies of a model with so many weights are trained on so many tokens."""
    return max(1, WEIGHTS_PER_TOKEN * tokens // weights)


def fit_weights(
    spark: SparkSession, docs: DataFrame, slot_of: dict[bytes, int], slot_counts: np.ndarray, hidden: int, members: int
) -> Weights:
    """Train on every row of ``docs`` once, in parts with averaging after each.

    ``slot_counts`` are the uses of each slot in ``docs``.
    """
    weights = initial_weights(slot_counts, hidden, members)
    names, shapes = list(weights), [w.shape for w in weights.values()]
    ends = np.cumsum([w.size for w in weights.values()])

    def unpack(flat: np.ndarray) -> Weights:
        return {n: x.reshape(s) for n, s, x in zip(names, shapes, np.split(flat, ends[:-1]))}

    n_copies = most_copies(int(slot_counts.sum()), int(ends[-1]))
    n_tasks = math.ceil(n_copies * int(ends[-1]) / WEIGHTS_PER_TASK)
    bounds = np.linspace(0, ends[-1], math.ceil(int(ends[-1]) / WEIGHTS_PER_ROW) + 1).astype(int)

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        seen: Counter[int] = Counter()
        for batch in batches:
            for row in batch.to_pylist():
                part, n = np.frombuffer(row["weights"], np.float32), row["seen"]
                sums[row["slice"]] = sums.get(row["slice"], 0) + n * part.astype(np.float64)
                seen[row["slice"]] += n
        for number, total in sums.items():
            mean = (total / max(1, seen[number])).astype(np.float32).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([mean]), pa.array([seen[number]])], names=["slice", "weights", "seen"])

    part_of = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(16))
    first = 0
    for size in FIT_PARTS:
        last = 15 if size == FIT_PARTS[-1] else first + size - 1
        shared = spark.sparkContext.broadcast((weights, slot_of))

        def fit(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            start, slots = shared.value
            trainer = Trainer(start)
            for _, docs_slots in _chunks(batches, lambda tokens: _slots(tokens, slots.get, members)):
                trainer.fit(docs_slots)
            trained, seen = trainer.weights, trainer.seen
            del trainer  # It holds two more arrays for each of the weights.
            flat = np.concatenate([w.reshape(-1) for w in trained.values()])
            for number, (low, high) in enumerate(zip(bounds, bounds[1:])):
                columns = [pa.array([number]), pa.array([flat[low:high].tobytes()]), pa.array([seen])]
                yield pa.RecordBatch.from_arrays(columns, names=["slice", "weights", "seen"])

        row_type = "slice long, weights binary, seen long"
        texts = docs.where(part_of.between(first, last)).select("doc_id", "text").coalesce(n_copies)
        # Spark would keep the copies on disk until the session's next garbage collection.
        usual = spark.conf.get(FREE_SHUFFLES, "false")
        spark.conf.set(FREE_SHUFFLES, "true")
        try:
            # Slices are averaged in tasks, so that a single copy reaches the driver however many there are.
            slices = sorted(texts.mapInArrow(fit, row_type).repartition(n_tasks, "slice").mapInArrow(average, row_type).collect())
        finally:
            spark.conf.set(FREE_SHUFFLES, usual)
        if slices and slices[0]["seen"]:
            weights = unpack(np.concatenate([np.frombuffer(row["weights"], np.float32) for row in slices]))
        del slices
        shared.destroy()
        first = last + 1
    return weights


SCORED = (
    "doc_id long, n_tokens long, n_common long, log_common double, log_rare_common double, log_model double, "
    "others array<long>"
)


def _score(shared: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, slot_of, log_count, end_log, group_logs = shared.value
        groups = len(group_logs)
        for ids, texts in _chunks(batches):
            docs = [_slots(tokens, slot_of.get, groups) for tokens in texts]
            log_model = score_documents(weights, docs) / math.log(10)
            rows = []
            for doc_id, tokens, slots, log in zip(ids, texts, docs, log_model.tolist()):
                logs = np.fromiter(map(log_count.get, tokens, repeat(np.nan)), np.float64, len(tokens))
                rare = slots[:-1] < groups
                other = np.isnan(logs)
                hashes = [xxhash.xxh64_intdigest(tokens[i], SEED) for i in np.flatnonzero(other).tolist()]
                log -= float(group_logs[slots[:-1][rare]].sum())
                common = logs[~other]
                rows.append(
                    (
                        doc_id,
                        len(slots),
                        len(common),
                        float(common.sum()) + end_log,
                        float(logs[rare & ~other].sum()),
                        log,
                        np.array(hashes, np.uint64).view(np.int64),
                    )
                )
            for start in range(0, len(rows), 1000):
                columns = [pa.array(c) for c in zip(*[r[:-1] for r in rows[start : start + 1000]])]
                others = pa.array([r[-1] for r in rows[start : start + 1000]], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*columns, others], names=[f.split()[0] for f in SCORED.split(", ")])

    return run


def score_corpus(spark: SparkSession, docs: DataFrame, known_words: int | None = None) -> DataFrame:
    """Log10 probability of every row of ``docs``, by word frequency and by the model.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` with the document's end,
    ``n_known`` of them seen in training, ``train_tokens``, ``base_score`` from
    smoothed word frequencies alone, and ``score`` from the recurrent model.
    Null texts count as empty and hold only the end. Held-out documents take no
    part in training; without any training document all words are unseen.
    """
    training = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(~is_held_out(F.col("doc_id")))
    counts = stage(count_words(training), scratch_path(spark, "word-counts"))
    n_docs = training.count()
    hidden, classes, members = model_size(counts.count())
    slots = classes * members
    common = most_frequent(counts, max(KNOWN_WORDS, slots) if known_words is None else known_words)
    own = common[: slots - members - 1]
    slot_of = {r["word"].encode(): members + 1 + i for i, r in enumerate(own)}
    group = F.conv(F.right(F.hex("word"), F.lit(4)), 16, 10).cast("int") % members
    groups = counts.groupBy(group.alias("group")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()
    totals, kinds = np.zeros(members), np.zeros(members)
    for row in groups:
        totals[row["group"]], kinds[row["group"]] = row["n"], row["kinds"]
    train_tokens, distinct = int(totals.sum()) + n_docs, int(kinds.sum()) + (n_docs > 0)
    for row in own:
        at = _group(row["word"].encode(), members)
        totals[at] -= row["n"]
        kinds[at] -= 1
    slot_counts = np.zeros(slots)
    slot_counts[: members + 1] = [*totals, n_docs]
    slot_counts[members + 1 : members + 1 + len(own)] = [r["n"] for r in own]
    weights = fit_weights(spark, training, slot_of, slot_counts, hidden, members)
    group_logs = np.log10(totals + SMOOTHING * (kinds + 1))
    log_count = {r["word"].encode(): math.log10(r["n"] + SMOOTHING) for r in common}
    end_log = math.log10(n_docs + SMOOTHING)
    shared = spark.sparkContext.broadcast((weights, slot_of, log_count, end_log, group_logs))
    scored = stage(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_score(shared), SCORED).withColumn("row", F.monotonically_increasing_id()),
        scratch_path(spark, "model-scores"),
    )
    shared.destroy()
    seen = counts.select(F.xxhash64("word").alias("hash"), "n")
    n = F.coalesce("n", F.lit(0))
    others = (
        scored.select("row", F.explode("others").alias("hash"))
        .join(seen, "hash", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(n + SMOOTHING)).alias("log_others"), F.count_if(n > 0).alias("n_others"))
    )
    log_others = F.coalesce("log_others", F.lit(0.0))
    log_total = math.log10(train_tokens + SMOOTHING * (distinct + 1))
    end_known = int(n_docs > 0)
    return scored.drop("others").join(others, "row", "left").select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_others", F.lit(0)) + end_known).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_common") + log_others - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("log_model") + F.col("log_rare_common") + log_others).alias("score"),
    )
