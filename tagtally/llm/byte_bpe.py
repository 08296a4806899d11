"""Byte-level byte-pair encoding of whole texts, and its decoding.

A text is split into pre-tokens by a pattern, and each is merged on its own.
Merging starts from single bytes and always joins the two neighbours whose
joined bytes have the lowest rank in the vocabulary, the leftmost on a tie.

All new pre-tokens of some texts lie end to end and share one queue. Neighbours
wait in a bucket per rank. A bitmap in two levels tells which buckets hold any,
so the next rank is found by two looks for the lowest set bit, however long a
pre-token is. The pairs of a bucket are merged together. A merge makes the pairs
on both sides of it stale; they are skipped when their bucket comes up.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tagtally.llm.word_memory import Encoded, WordMemory, kept_in_worker

# How the public byte-level vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 400_000
# Texts encoded together; the more new pre-tokens share a queue, the less each costs.
PART_BYTES = 6_000_000
GROUP_BITS = 8
NO_PAIR = INSIDE = -1
GAP = 1 << 31


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """The tokens and ranks of a vocabulary file: a base64 token and its rank on every line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class RankQueue:
    """Positions waiting in a bucket per rank; the bucket of the lowest rank comes first."""

    def __init__(self) -> None:
        self._groups = 0  # a bit for each group of ranks with a filled bucket
        self._filled: dict[int, int] = {}  # a bit for each of a group's ranks with a filled bucket
        self._buckets: dict[int, list[np.ndarray]] = {}

    def __bool__(self) -> bool:
        return self._groups != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            if rank in self._buckets:
                self._buckets[rank].append(positions[start:end])
            else:
                self._buckets[rank] = [positions[start:end]]
                group = rank >> GROUP_BITS
                self._groups |= 1 << group
                self._filled[group] = self._filled.get(group, 0) | 1 << (rank & (1 << GROUP_BITS) - 1)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and all positions in its bucket, in order."""
        group = (self._groups & -self._groups).bit_length() - 1
        filled = self._filled[group]
        lowest = filled & -filled
        self._filled[group] = filled ^ lowest
        if filled == lowest:
            self._groups ^= 1 << group
        rank = group << GROUP_BITS | lowest.bit_length() - 1
        positions = np.sort(np.concatenate(self._buckets.pop(rank)))
        return rank, positions[np.diff(positions, prepend=-1) > 0]


class Merger:
    """Merges pre-tokens by the ranks of a vocabulary that holds all single bytes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        halves = ((ranks.get(t[:i]), ranks.get(t[i:]), rank) for t, rank in ranks.items() for i in range(1, len(t)))
        pairs = np.array(sorted((a << 32 | b, rank) for a, b, rank in halves if a is not None and b is not None), np.int64).reshape(-1, 2)
        # The last entry matches no pair, so that every search ends at one.
        self._pairs, self._pair_ranks = np.append(pairs[:, 0], -1), np.append(pairs[:, 1], NO_PAIR)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of two neighbouring tokens' joined bytes."""
        pair = left << 32 | right
        at = self._pairs[:-1].searchsorted(pair)
        return np.where(self._pairs[at] == pair, self._pair_ranks[at], NO_PAIR)

    def __call__(self, words: list[bytes], one_by_one: bool = False) -> Encoded:
        """The token ids of all ``words`` in one array, and the number of ids of each.

        A merge may bring up a pair of a lower rank, which then comes before a
        word's other merges of the same rank. That is rare; such words are
        merged anew with ``one_by_one``, a single merge in a word at a time.
        """
        data = np.frombuffer(b"\0%b\0" % b"\0".join(words), np.uint8)
        size = len(data)
        # Word i lies between gaps i and i + 1.
        gaps = np.concatenate(([0], np.cumsum([len(w) + 1 for w in words])))
        word = np.repeat(np.arange(len(gaps)), np.diff(gaps, append=size))
        # What lies at a position: a token, a gap, or the inside of a token. Tokens are linked by position.
        token = self._bytes[data]
        token[gaps] = GAP
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        pair = np.append(self._rank(token[:-1], token[1:]), NO_PAIR)
        for number, known in enumerate(map(self._ranks.get, words)):
            if known is not None:
                start, end = gaps[number] + 1, gaps[number + 1]
                token[start:end], pair[start:end] = INSIDE, NO_PAIR
                token[start] = known
        again: set[int] = set()
        queue, first = RankQueue(), np.flatnonzero(pair != NO_PAIR)
        queue.push(pair[first], first)
        while queue:
            rank, waiting = queue.pop()
            left = waiting[pair[waiting] == rank]
            if one_by_one:
                later = np.flatnonzero(word[left[1:]] == word[left[:-1]]) + 1
                queue.push(pair[left[later]], left[later])
                left = np.delete(left, later)
            else:
                apart = np.append(True, after[left[:-1]] != left[1:])[: len(left)]
                if not apart.all():
                    # Of pairs that overlap, as in a run of one letter, every second is merged.
                    order = np.arange(len(left))
                    left = left[(order - np.maximum.accumulate(np.where(apart, order, 0))) % 2 == 0]
            right = after[left]
            stop = after[right]
            after[left], before[stop] = stop, left
            token[left], token[right], pair[right] = rank, INSIDE, NO_PAIR
            changed = np.concatenate((before[left], left))
            pair[changed] = self._rank(token[changed], token[after[changed]])
            changed = changed[pair[changed] != NO_PAIR]
            queue.push(pair[changed], changed)
            if not one_by_one and np.any(lower := pair[changed] < rank):
                several = word[left][1:][word[left[1:]] == word[left[:-1]]]
                again.update(np.intersect1d(word[changed[lower]], several).tolist())
        starts = np.flatnonzero((token != GAP) & (token != INSIDE))
        ids, sizes = token[starts].astype(np.uint32), np.bincount(word[starts], minlength=len(words))[: len(words)]
        if again:
            parts = np.split(ids, np.cumsum(sizes)[:-1])
            for number in again:
                parts[number], sizes[number : number + 1] = self([words[number]], one_by_one=True)
            ids = np.concatenate(parts)
        return ids, sizes


class ByteEncoder:
    """Encodes texts, remembering the ids of pre-tokens it has merged."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        merge, self._split = Merger(ranks), regex.compile(pattern).findall
        self._memory = WordMemory(lambda words: merge([w.encode() for w in words]), REMEMBERED)

    def __call__(self, texts: list[str]) -> Encoded:
        """All ids of ``texts`` in one array, and the number of ids of each."""
        return self._memory.look_up(map(self._split, texts))


def _parts(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts whose values in ``column`` take about ``size`` bytes together."""
    before = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(before // size)) + 1).tolist(), batch.num_rows]
    yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b)


def _read(ranks_file: str) -> tuple[bytes, str]:
    """A vocabulary file's content and a name for it."""
    with open(ranks_file, "rb") as f:
        content = f.read()
    return content, hashlib.sha256(content).hexdigest()


def encode_texts(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id, ids`` of every row of ``docs``, each text encoded whole.

    ``ranks_file`` lists the vocabulary, one base64 token and its rank a line,
    and must hold all single bytes. A null text counts as empty and has no ids.
    Special tokens in a text are ordinary text.
    """
    content, name = _read(ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(f"bytes {name} {pattern}", lambda: ByteEncoder(read_ranks(content), pattern))
        for batch in batches:
            for part in _parts(batch, 1, PART_BYTES):
                ids, sizes = encoder([t or "" for t in part.column(1).to_pylist()])
                ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["doc_id", "ids"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with the ``decoded`` bytes of each row; null ids give none."""
    content, name = _read(ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def by_id() -> np.ndarray:
            ranks = read_ranks(content)
            tokens = np.full(max(ranks.values()) + 1, None, object)
            tokens[list(ranks.values())] = list(ranks)
            return tokens

        tokens = kept_in_worker(f"tokens {name}", by_id)
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                decoded = [b"".join(tokens[ids.values.to_numpy()].tolist()) if ids.is_valid else b"" for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
