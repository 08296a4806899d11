"""Token ids of words seen before, so that each word is tokenized once."""

from __future__ import annotations

import sys
import types
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import islice
from typing import Any

import numpy as np

# The ids of some words in one array, and the number of ids of each.
Encoded = tuple[np.ndarray, np.ndarray]


def kept_in_worker(name: str, make: Callable[[], Any]) -> Any:
    """``make()``, called once in a Python worker and kept for the later tasks it runs.

    Functions reach a worker by value, so what their module holds is new in
    every task; a module made here stays.
    """
    kept = sys.modules.setdefault("_kept_between_tasks", types.ModuleType("_kept_between_tasks"))
    if name not in vars(kept):
        setattr(kept, name, make())
    return getattr(kept, name)


def _extended(held: np.ndarray, size: int, more: np.ndarray) -> np.ndarray:
    """``held`` with ``more`` from place ``size`` on. It grows by doubling, so that adding little costs little."""
    end = size + len(more)
    if end > len(held):
        held = np.concatenate([held[:size], np.zeros(2 * end - size, held.dtype)])
    held[size:end] = more
    return held


class WordMemory:
    """Numbers words and looks up their ids; ``encode`` gives those of all new words of a call at once.

    When there are more than ``remembered`` words, those seen only once are
    forgotten before the next call, or all if too many would remain.
    """

    def __init__(self, encode: Callable[[list], Encoded], remembered: int) -> None:
        self._encode = encode
        self._remembered = remembered
        self._keep([], np.zeros(0, np.int64), np.zeros(0, np.uint32))

    def _keep(self, words: list, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Remember these words and no others."""
        self._number: defaultdict = defaultdict(None, zip(words, range(len(words))))
        self._number.default_factory = self._number.__len__
        self._start, self._length, self._ids = np.cumsum(lengths) - lengths, lengths, ids
        self._uses = np.zeros(len(words), np.int64)
        self._known, self._n_ids = len(words), len(ids)

    def _forget(self) -> None:
        often = np.flatnonzero(self._uses[: self._known] > 1)
        if len(often) > self._remembered * 3 // 4:
            often = often[:0]
        words = list(self._number)
        self._keep([words[i] for i in often.tolist()], self._length[often], self._ids_of(often))

    def _learn(self) -> None:
        new = list(islice(reversed(self._number), len(self._number) - self._known))[::-1]
        if new:
            flat, lengths = self._encode(new)
            self._start = _extended(self._start, self._known, self._n_ids + np.cumsum(lengths) - lengths)
            self._length = _extended(self._length, self._known, lengths)
            self._uses = _extended(self._uses, self._known, np.zeros(len(new), np.int64))
            self._ids = _extended(self._ids, self._n_ids, flat)
            self._known, self._n_ids = len(self._number), self._n_ids + len(flat)

    def _numbers(self, texts: Iterable[Sequence]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the words of all ``texts``, and where each text ends among them."""
        if len(self._number) > self._remembered:
            self._forget()
        each = [np.fromiter(map(self._number.__getitem__, words), np.int32, len(words)) for words in texts]
        self._learn()
        numbers = np.concatenate([*each, np.zeros(0, np.int32)])
        used = np.bincount(numbers)
        self._uses[: len(used)] += used
        return numbers, np.cumsum([len(n) for n in each], dtype=np.int64)

    def _ids_of(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of the words with these numbers, one word after another."""
        lengths = self._length[numbers]
        before = np.cumsum(lengths) - lengths
        return self._ids[np.repeat(self._start[numbers] - before, lengths) + np.arange(lengths.sum())]

    def _sizes(self, numbers: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        before = np.concatenate(([0], np.cumsum(self._length[numbers])))
        return np.diff(before[text_ends], prepend=0)

    def count(self, texts: Iterable[Sequence]) -> np.ndarray:
        """The number of ids of each text, given as its words."""
        return self._sizes(*self._numbers(texts))

    def look_up(self, texts: Iterable[Sequence]) -> Encoded:
        """All ids of the texts in one array, and the number of ids of each text."""
        numbers, text_ends = self._numbers(texts)
        return self._ids_of(numbers), self._sizes(numbers, text_ends)
