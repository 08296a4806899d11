from __future__ import annotations

import random
from collections import Counter

import numpy as np

from tagtally.llm.word_memory import WordMemory


def test_repeated_words_are_encoded_once_while_rare_ones_are_forgotten():
    encoded = Counter()

    def encode(words):
        encoded.update(words)
        return np.array([ord(c) for w in words for c in w], np.uint32), np.array([len(w) for w in words])

    memory, rng = WordMemory(encode, 100), random.Random(2)
    for turn in range(40):
        texts = [rng.sample(["the", "of", "and", ""], 4) + [f"rare{turn}-{text}-{i}" for i in range(5)] for text in range(3)]
        ids, lengths = memory.look_up(texts)
        assert "".join(map(chr, ids)) == "".join(w for t in texts for w in t)
        assert lengths.tolist() == [len("".join(t)) for t in texts]
    assert encoded["the"] == encoded[""] == 1


def test_everything_is_forgotten_if_too_many_words_are_repeated():
    memory = WordMemory(lambda words: (np.arange(len(words), dtype=np.uint32), np.ones(len(words), np.int64)), 10)
    for turn in range(20):
        assert memory.count([[f"{turn} {i}" for i in range(9)] * 2]).tolist() == [18]
        assert len(memory._number) <= 20
