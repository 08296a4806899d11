"""Write a corpus as token ids with compact document boundaries, and read it back.

The output is a Parquet folder of blocks, each a row:

* ``partition``, ``block``: the block's place in the corpus
* ``first_id``: ids of the same partition before this block
* ``doc_ids``: its documents in ascending order
* ``ids``: their token ids, one after another, as little-endian integers of two
  bytes, or of four if the vocabulary needs them
* ``ends``: where each document ends in ``ids``, Elias-Fano coded

Spark commits the blocks, so they can go to any store Spark writes to and a
lost or repeated task leaves no half-written file behind.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tagtally.llm.elias_fano import EliasFano, encode
from tagtally.llm.word_memory import Encoded, WordMemory, kept_in_worker
from tagtally.sources.tables import scratch_path, stage

BLOCKS = pa.schema(
    [
        ("partition", pa.int32()),
        ("block", pa.int32()),
        ("first_id", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("id_bytes", pa.int32()),
        ("n_ids", pa.int64()),
        ("ids", pa.binary()),
        ("ends", pa.binary()),
    ]
)
# A mark right after a Latin-1 letter, where word-level vocabularies always split; an apostrophe may belong to the word.
WORD_MARKS = rb"[!-&(-/:-@\[-`{-~](?:(?<=[A-Za-z].)|(?<=\xc3[^\x97\xb7].))"
# Stands between words that are encoded together; a word-level tokenizer gives it one id.
BETWEEN = "\x01"
# Texts encoded at once: the more there are, the more of their words are the same.
BATCH_ROWS = 512


class WordEncoder:
    """Encodes texts word by word, remembering each word's ids.

    Right for tokenizers that drop white space and never merge across it; such
    a tokenizer gives a text the ids of its words in turn. ``marks`` matches
    characters before which the tokenizer always splits, so that ``word`` and
    ``word,`` share their work, as do ``Word`` and ``word`` if the tokenizer
    lower-cases.
    """

    def __init__(self, tokenizer: Tokenizer, marks: bytes = WORD_MARKS, remembered: int = 400_000) -> None:
        self._tokenizer = tokenizer
        self._marks = re.compile(marks)
        self._memory = WordMemory(self._encoded, remembered)
        self._between = self._ids_of(BETWEEN)
        self._lower_cases = self._ids_of("A") == self._ids_of("a")
        self._special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]

    def _ids_of(self, text: str) -> list[int]:
        # Places in the text are not needed, and this form spares finding them.
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encoded(self, words: list[bytes]) -> Encoded:
        parts = [self._encoded_together([w.decode() for w in words[i : i + 500]]) for i in range(0, len(words), 500)]
        return tuple(map(np.concatenate, zip(*parts)))

    def _encoded_together(self, words: list[str]) -> Encoded:
        if len(self._between) == 1:
            ids = np.array(self._ids_of(f" {BETWEEN} ".join(words)), np.uint32)
            between = np.flatnonzero(ids == self._between[0])
            # There are more of them if a word holds the character itself.
            if len(between) == len(words) - 1:
                return np.delete(ids, between), np.diff(between, prepend=-1, append=len(ids)) - 1
        each = [self._ids_of(w) for w in words]
        return np.array([i for ids in each for i in ids], np.uint32), np.array([len(ids) for ids in each], np.int64)

    def _words(self, text: str) -> list[bytes]:
        data = text.encode()
        lowered = data.lower()
        # Special tokens must stay whole, also those that would only arise in lower case.
        if any(token in lowered for token in self._special):
            return data.split()
        # A small letter may compose with a mark (bytes CC and CD) where its capital does not.
        if self._lower_cases and b"\xcc" not in data and b"\xcd" not in data:
            data = lowered
        return self._marks.sub(rb" \g<0>", data).split()

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of ids of each text."""
        return self._memory.count(map(self._words, texts))

    def __call__(self, texts: list[str]) -> Encoded:
        """All ids of ``texts`` in one array, and the number of ids of each."""
        return self._memory.look_up(map(self._words, texts))


def single_threaded(tokenizer_json: str) -> Tokenizer:
    """A tokenizer for use in a task: Spark already runs one on every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(tokenizer_json)


class TextEncoder:
    """Encodes whole texts, for tokenizers whose tokens hold white space."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for x in ids for i in x], np.uint32), np.array([len(x) for x in ids], np.int64)


def kept_encoder(tokenizer_json: str, word_level: bool) -> tuple[int, WordEncoder | TextEncoder]:
    """The vocabulary's size and an encoder that goes on with the words of a worker's earlier tasks."""

    def make() -> tuple[int, WordEncoder | TextEncoder]:
        tokenizer = single_threaded(tokenizer_json)
        return tokenizer.get_vocab_size(), WordEncoder(tokenizer) if word_level else TextEncoder(tokenizer)

    return kept_in_worker(f"encoder {word_level} {hashlib.sha256(tokenizer_json.encode()).hexdigest()}", make)


def _write_blocks(tokenizer_json: str, end_id: int, word_level: bool, block_ids: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary_size, encoder = kept_encoder(tokenizer_json, word_level)
        width = 2 if max(vocabulary_size, end_id + 1) <= 1 << 16 else 4
        docs: list[int] = []
        ids: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        partition = block = held = written = 0

        def flush() -> pa.RecordBatch:
            ends = np.cumsum(np.concatenate(sizes))
            row = [partition, block, written, docs, width, held, np.concatenate(ids).tobytes(), encode(ends)]
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, BLOCKS)], schema=BLOCKS)

        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                partition = part.column(0)[0].as_py()
                flat, lengths = encoder([t or "" for t in part.column(2).to_pylist()])
                flat = np.insert(flat, np.cumsum(lengths), end_id).astype(f"<u{width}")
                docs += part.column(1).to_pylist()
                ids.append(flat)
                sizes.append(lengths + 1)
                held += len(flat)
                if held >= block_ids:
                    yield flush()
                    block, written = block + 1, written + held
                    docs, ids, sizes, held = [], [], [], 0
        if docs:
            yield flush()

    return run


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    word_level: bool = False,
    block_ids: int = 100_000,
    partition_bytes: int = 16_000_000,
) -> None:
    """Encode every row of ``docs`` and write the blocks to the new folder ``path``.

    Documents are in ascending ``doc_id`` order; rows with the same id are all
    written, ordered by text. A null text has the end id only. ``word_level``
    is for tokenizers that drop white space, which are encoded faster. A
    document is never split, and a block ends with the ``BATCH_ROWS`` documents
    that bring it to ``block_ids`` ids. Tasks sort about ``partition_bytes`` of
    text each; that and the length of a block decide how much memory they take.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(docs.sparkSession.sparkContext.defaultParallelism, 1 + text_bytes // partition_bytes)
    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(partitions, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select(F.spark_partition_id().alias("partition"), "doc_id", "text")
        .mapInArrow(_write_blocks(tokenizer_json, end_id, word_level, block_ids), from_arrow_schema(BLOCKS))
        .write.mode("errorifexists")
        .parquet(path)
    )


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ends = EliasFano(row["ends"]).all()
            starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
            ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
            checks = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
            columns = [row["doc_ids"], starts + row["first_id"] + row["before"], ends - starts, checks]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"]
            )


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files at ``path``, read from their blocks.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own
    with the end id, and ``ids_crc32`` is the CRC-32 of these as little-endian
    32-bit integers.
    """
    blocks = spark.read.parquet(path)
    # One row per partition written, so a window over all of them stays small.
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    partitions = stage(
        blocks.groupBy("partition")
        .agg(F.sum("n_ids").alias("n"))
        .select("partition", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")),
        scratch_path(spark, "token-partitions"),
    )
    return (
        blocks.join(partitions, "partition")
        .select("before", "first_id", "doc_ids", "id_bytes", "ids", "ends")
        .mapInArrow(_read_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def read_document(block: dict, number: int) -> np.ndarray:
    """Ids of document ``number`` of a block row, found without decoding the other boundaries."""
    ends = EliasFano(block["ends"])
    start = ends.select(number - 1) if number else 0
    return np.frombuffer(block["ids"], f"<u{block['id_bytes']}")[start : ends.select(number)]
