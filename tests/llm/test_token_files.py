from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagtally.llm import token_files
from tagtally.llm.elias_fano import EliasFano, encode


@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000)), max_size=900))
def test_elias_fano_round_trip(steps):
    values = np.cumsum(np.array(steps, np.int64))
    coded = EliasFano(encode(values))
    assert coded.all().tolist() == values.tolist()
    assert [coded.select(i) for i in range(len(coded))] == values.tolist()


def test_elias_fano_is_compact():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    assert len(encode(ends)) * 8 / len(ends) < 2.2 + np.log2(ends[-1] / len(ends)) + 0.2


def odd_texts():
    rng = random.Random(8)
    marks = ["", ".", ",", "!!", "...", "'s", "'", "'ll.", ".'", "<|endoftext|>", "12", "é", "́", "İ", "Σ", " ", " ", "，", "🙂."]
    cores = ["The", "naïve", "ÉTÉ", "a", "", "don", "ΟΔΟΣ", "ß", "x_y", "中文"]
    word = lambda: rng.choice(cores) + rng.choice(marks) + rng.choice(cores) + rng.choice(marks)
    texts = [None, "", " \n", "a" * 3000, "same text", "same text"]
    return texts + [rng.choice([" ", "\t", "\n\n"]).join(word() for _ in range(rng.randint(1, 400))) for _ in range(40)]


@pytest.mark.parametrize("name, word_level", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_files_hold_the_ids_of_whole_texts(spark, workdir, name, word_level):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(file)
    rows = [(i * 3, t, i) for i, t in enumerate(odd_texts())] + [(12, "repeated id", 0)]
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string, start long")
    path = f"{workdir}/tokens"
    token_files.write_token_files(docs, path, file, end_id=1, word_level=word_level, block_ids=2000)
    want, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.document_index(spark, path).collect())) == sorted(want)
    block = max(spark.read.parquet(path).collect(), key=lambda b: len(b.doc_ids)).asDict()
    for number, doc_id in enumerate(block["doc_ids"]):
        assert len(token_files.read_document(block, number)) in {w[2] for w in want if w[0] == doc_id}


def test_capitals_with_combining_marks_keep_their_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [f"A {letter} {letter}a" for letter in ["H\u0331", "J\u030c", "T\u0308", "W\u030a", "Y\u030a"]]
    ids, lengths = token_files.WordEncoder(tokenizer)(texts)
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert (ids.tolist(), lengths.tolist()) == ([i for w in want for i in w], [len(w) for w in want])


def test_no_documents(spark, workdir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, f"{workdir}/none", file, end_id=1, word_level=True)
    assert token_files.document_index(spark, f"{workdir}/none").count() == 0


def test_a_task_sorts_few_megabytes_of_text(spark, workdir):
    # Made-up texts of white space, which take no time to encode.
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit(" "), F.lit(70_000)).alias("text"))
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, f"{workdir}/sorted", file, end_id=1, word_level=True)
    written = spark.read.parquet(f"{workdir}/sorted").groupBy("partition").agg(F.sum(F.size("doc_ids")).alias("n"))
    assert max(r["n"] for r in written.collect()) * 70_000 < 24_000_000


def test_blocks_of_many_documents_stay_short(spark, workdir):
    # Made-up texts of one word, 250 times.
    docs = spark.range(10_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("the "), F.lit(250)).alias("text"))
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs.coalesce(1), f"{workdir}/short", file, end_id=1, word_level=True)
    blocks = spark.read.parquet(f"{workdir}/short")
    assert blocks.agg(F.sum("n_ids")).first()[0] == 10_000 * 251
    assert blocks.agg(F.max("n_ids")).first()[0] < 200_000
