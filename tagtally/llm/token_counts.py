"""Token counts that follow edits without counting whole documents again.

Each document keeps a segment tree over stretches of whole words. A node holds
the characters and the tokens below it. An edit finds the stretches it touches
by descending the tree, counts only these again, and updates the sums above
them. Where an edit joins words across a stretch's border, the neighbouring
stretch is counted with it, so no word ever lies in two stretches.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.llm.text import WHITE_SPACE
from tagtally.llm.token_files import BATCH_ROWS, kept_encoder

STRETCH = 1000
_WORD_START = re.compile(r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
TREES = "doc_id long, text_sha256 string, n_tokens long, characters array<int>, tokens array<int>"
EDITED = "doc_id long, n_tokens long, n_tokens_edited long, n_characters_counted long, text string, characters array<int>, tokens array<int>"


def stretches(text: str) -> list[str]:
    """``text`` in parts of about ``STRETCH`` characters, each beginning with a word."""
    cuts = [0]
    while found := _WORD_START.search(text, cuts[-1] + STRETCH):
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class CountTree:
    """Sums of characters and tokens over a document's stretches.

    Node 1 is the root, node ``i`` has the children ``2 i`` and ``2 i + 1``,
    and the leaves fill the second half of the arrays.
    """

    def __init__(self, characters: list[int], tokens: list[int]) -> None:
        self.characters, self.tokens = characters, tokens
        self.leaves = len(characters) // 2

    @classmethod
    def over(cls, characters: list[int], tokens: list[int]) -> CountTree:
        leaves = 1 << (len(characters) - 1).bit_length()
        sums = []
        for values in (characters, tokens):
            nodes = [0] * leaves + list(values) + [0] * (leaves - len(values))
            for i in range(leaves - 1, 0, -1):
                nodes[i] = nodes[2 * i] + nodes[2 * i + 1]
            sums.append(nodes)
        return cls(*sums)

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds character ``position``, and where it starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if position >= start + self.characters[node]:
                start += self.characters[node]
                node += 1
        return node, start

    def put(self, leaf: int, characters: int, tokens: int) -> None:
        """Set a leaf and the sums of the nodes above it."""
        for nodes, value in ((self.characters, characters), (self.tokens, tokens)):
            change, node = value - nodes[leaf], leaf
            while node and change:
                nodes[node] += change
                node //= 2


    def replace(self, first: int, last: int, sums: list[tuple[int, int]]) -> None:
        """Put more leaves in the place of some, building the tree anew without its empty ones."""
        leaves = list(zip(self.characters, self.tokens))
        kept = [leaf for leaf in leaves[self.leaves : first] if leaf[0]] + sums + [leaf for leaf in leaves[last + 1 :] if leaf[0]]
        tree = CountTree.over(*map(list, zip(*kept)))
        self.characters, self.tokens, self.leaves = tree.characters, tree.tokens, tree.leaves


@dataclass(frozen=True)
class Region:
    """The ``parts`` of an ``edited`` text that take the place of the leaves ``first`` to ``last``."""

    edited: str
    first: int
    last: int
    parts: list[str]


def touched_region(tree: CountTree, text: str, start: int, end: int, new: str) -> Region:
    """What has to be counted again once ``text[start:end]`` is replaced by ``new``."""
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    edited = text[:start] + new + text[end:]
    first, low = tree.leaf_at(min(start, max(0, len(text) - 1)))
    last, high = tree.leaf_at(min(end, max(0, len(text) - 1)))
    high += tree.characters[last]
    shift = len(edited) - len(text)
    while 0 < low and edited[low - 1] not in WHITE_SPACE and edited[low : low + 1].strip(WHITE_SPACE):
        first, low = tree.leaf_at(low - 1)
    while high < len(text) and edited[high + shift] not in WHITE_SPACE and edited[: high + shift][-1:].strip(WHITE_SPACE):
        last, high = tree.leaf_at(high)
        high += tree.characters[last]
    region = edited[low : high + shift]
    # A long region is cut anew, so that later edits in it count only their surroundings.
    return Region(edited, first, last, stretches(region) if len(region) > 2 * STRETCH else [region])


def update(tree: CountTree, region: Region, counts: list[int]) -> int:
    """Bring ``tree`` up to date by the tokens of each part; returns the characters counted again."""
    sums = list(zip(map(len, region.parts), counts))
    if len(sums) <= region.last + 1 - region.first:
        for leaf in range(region.first, region.last + 1):
            tree.put(leaf, *(sums[leaf - region.first] if leaf - region.first < len(sums) else (0, 0)))
    else:
        tree.replace(region.first, region.last, sums)
    return sum(map(len, region.parts))


def edit(tree: CountTree, text: str, start: int, end: int, new: str, count: Callable[[str], int]) -> tuple[str, int]:
    """Replace ``text[start:end]`` by ``new`` and update ``tree``.

    Returns the edited text and how many characters were counted again.
    """
    region = touched_region(tree, text, start, end, new)
    return region.edited, update(tree, region, [count(part) for part in region.parts])


def edit_all(trees: list[CountTree], texts: list[str], edits: list[list], count: Callable[[list[str]], np.ndarray]) -> tuple[list[str], list[int]]:
    """Like :func:`edit` for each text's ``edits`` in turn, where one call counts for the next edit of every text."""
    texts, again = list(texts), [0] * len(texts)
    for turn in range(max(map(len, edits), default=0)):
        due = [i for i, own in enumerate(edits) if turn < len(own)]
        regions = [touched_region(trees[i], texts[i], *edits[i][turn]) for i in due]
        counts = iter(count([part for region in regions for part in region.parts]).tolist())
        for i, region in zip(due, regions):
            again[i] += update(trees[i], region, list(islice(counts, len(region.parts))))
            texts[i] = region.edited
    return texts, again


def _with_digest(docs: DataFrame, *others: str) -> DataFrame:
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return docs.select(F.col("doc_id").cast("long"), "text", digest.alias("text_sha256"), *others)


def count_trees(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, text_sha256, n_tokens`` and the tree (``characters, tokens``) of every row of ``docs``.

    The tokenizer must drop white space, so that words are counted
    independently. A null text counts as empty.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_encoder(tokenizer_json, word_level=True)[1]
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                texts = [stretches(t or "") for t in part.column(1).to_pylist()]
                counts = encoder.count([s for parts in texts for s in parts]).tolist()
                trees, used = [], 0
                for parts in texts:
                    trees.append(CountTree.over([len(s) for s in parts], counts[used : used + len(parts)]))
                    used += len(parts)
                columns = [
                    pa.array([t.tokens[1] for t in trees], pa.int64()),
                    pa.array([t.characters for t in trees], pa.list_(pa.int32())),
                    pa.array([t.tokens for t in trees], pa.list_(pa.int32())),
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), *columns], names=["doc_id", "text_sha256", "n_tokens", "characters", "tokens"]
                )

    return _with_digest(docs).mapInArrow(run, TREES)


def apply_edits(trees: DataFrame, docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply each document's edits and bring its count up to date.

    ``docs`` has ``doc_id, text, edits``; an edit is a struct of ``start``,
    ``end`` (exclusive, in code points) and the ``new`` text, and refers to the
    text as earlier edits left it. Positions beyond the text mean its end, and
    null edits change nothing. ``trees`` comes from :func:`count_trees` for the
    same documents; each row meets the tree of its own text, also where ids
    repeat or are null. Returns the counts before and after, the characters counted
    again, the edited text and its tree.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_encoder(tokenizer_json, word_level=True)[1]
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                given = batch.slice(start, BATCH_ROWS).to_pylist()
                trees = [CountTree(row["characters"], row["tokens"]) for row in given]
                edits = [[(e["start"], e["end"], e["new"] or "") for e in row["edits"] or [] if e is not None] for row in given]
                texts, again = edit_all(trees, [row["text"] or "" for row in given], edits, encoder.count)
                rows = [
                    [row["doc_id"], row["n_tokens"], tree.tokens[1], counted, text, tree.characters, tree.tokens]
                    for row, tree, counted, text in zip(given, trees, again, texts)
                ]
                ints = pa.list_(pa.int32())
                types = [pa.int64()] * 4 + [pa.string(), ints, ints]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[f.split()[0] for f in EDITED.split(", ")]
                )

    texts = _with_digest(docs, "edits").alias("texts")
    # Rows with the same id and text have equal trees.
    trees = trees.dropDuplicates(["doc_id", "text_sha256"]).alias("trees")
    same = F.col("texts.doc_id").eqNullSafe(F.col("trees.doc_id")) & (F.col("texts.text_sha256") == F.col("trees.text_sha256"))
    joined = texts.join(trees, same).select("texts.doc_id", "text", "edits", "n_tokens", "characters", "tokens")
    return joined.mapInArrow(run, EDITED)
