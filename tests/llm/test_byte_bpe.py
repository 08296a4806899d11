from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from tagtally.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_the_tokenizer_librarys_and_decode_to_the_text(spark, ranks_file):
    with open(ranks_file, "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    pools = ["ab", "aA é\n\t'sr1", " 　\x85\x1c\x1d", ["the", " and", "ing", " ", "\n\n", "'ll", "42", "\U0001f600", "ß"]]
    texts = ["".join(rng.choices(rng.choice(pools), k=rng.choice([1, 7, 90]))) for _ in range(400)]
    texts += ["".join(map(chr, rng.choices(range(1, 0xD800), k=60))) for _ in range(100)]
    texts += ["", "a" * 50_000, "".join(rng.choices("abcdefghé", k=50_000)), "<|endoftext|>", "same", "same"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id"), (-1, None)], "doc_id long, text string")
    docs = docs.selectExpr("doc_id", "text", "1 as ids", "2 as decoded")
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks_file), ranks_file).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else "" if row.doc_id == -1 else texts[row.doc_id]
        assert row.ids == whole.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_the_queue_gives_the_positions_of_the_lowest_rank():
    rng = random.Random(6)
    queue, waiting = byte_bpe.RankQueue(), {}
    for _ in range(3000):
        if waiting and rng.random() < 0.4:
            rank, positions = queue.pop()
            assert rank == min(waiting)
            assert positions.tolist() == sorted(set(waiting.pop(rank)))
        else:
            rank, position = rng.choice([rng.randrange(1 << 17), rng.randrange(20)]), rng.randrange(1000)
            waiting.setdefault(rank, []).append(position)
            queue.push(np.array([rank]), np.array([position]))
    assert bool(queue) == bool(waiting)


def test_empty_table(spark, ranks_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks_file), ranks_file).count() == 0
