"""Repair conversations whose turns are missing, doubled, cut short or mislabelled.

A conversation should read as an optional system turn followed by pairs of a
user and an assistant turn. A repair keeps, relabels or deletes each turn and may
insert empty ones; the cheapest is wanted.

Each turn is reduced to a letter for its role and fault. Conversations written in
these letters repeat one another's passages, so Re-Pair compresses them: the most
frequent neighbours become a new symbol, over and over. For each symbol a matrix
holds the cheapest repair between any two states of the pattern above, with its
edits as a rope of its parts' ropes. Matrices of joined symbols multiply with
minimum and plus in place of plus and times. Each is worked out once, however
many conversations share it.

A conversation's turns are cut into pieces of bounded size. Only its letters, one
a turn, come together to plan its repair; its texts are repaired piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tagtally.llm.text import WHITE_SPACE
from tagtally.sources.tables import scratch_path, stage

# A turn's letter: first the initial of its role, any other being "x", then its fault.
INITIALS = "suax"
FAULTS = ["", "truncated", "blank", "duplicate"]
LETTERS = "ABCDEFGHIJKLMNOP"
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# States of the pattern: nothing yet, after the system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
PIECE_TURNS, PIECE_CHARACTERS = 1000, 4_000_000
# Symbols of the grammar are characters above all letters; a line feed stands between sequences.
FIRST_SYMBOL, MOST_SYMBOLS, BETWEEN = 0x10000, 1_000_000, "\n"

Rope = str | tuple["Rope", "Rope"]
Matrix = list[list[tuple[int, Rope] | None]]

PIECES = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("part", pa.int32()),
        ("number", pa.int32()),
        ("letters", pa.string()),
        ("first_turn", pa.int64()),
        ("last_turn", pa.int64()),
        ("n_turns", pa.int64()),
        ("roles", pa.list_(pa.string())),
        ("texts", pa.list_(pa.string())),
    ]
)
PLANS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "sections array<struct<part:int,number:int,state:int,edits:string>>"
)
REPAIRED = "conv_id long, part int, number int, place int, role string, text string"


def edits_of(rope: Rope) -> str:
    parts, open_ = [], [rope]
    while open_:
        part = open_.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            open_ += part[::-1]
    return "".join(parts)


def cheapest(options: list[tuple[int, Rope]]) -> tuple[int, Rope] | None:
    """The option of least cost; of several, the one whose edits come first in the alphabet."""
    if not options:
        return None
    least = min(cost for cost, _ in options)
    tied = [o for o in options if o[0] == least]
    return tied[0] if len(tied) == 1 else min(tied, key=lambda o: edits_of(o[1]))


def times(first: Matrix, second: Matrix) -> Matrix:
    """Repairs of one stretch followed by another.

    Equally dear edits of the same turns never begin with one another, so the
    first in the alphabet stays the first whatever follows.
    """

    def joined(start: int, end: int) -> tuple[int, Rope] | None:
        ways = [(first[start][middle], second[middle][end]) for middle in STATES]
        return cheapest([(a[0] + b[0], (a[1], b[1])) for a, b in ways if a and b])

    return [[joined(start, end) for end in STATES] for start in STATES]


def _insertions() -> Matrix:
    """Turns put in between two others; more than two would repeat a state."""
    matrix: Matrix = [[None] * 4 for _ in STATES]
    for start in STATES:
        state = start
        for number in range(3):
            matrix[start][state] = matrix[start][state] or (INSERT * number, "I" * number)
            state = NEXT[state]
    return matrix


def _letter_matrix(letter: str) -> Matrix:
    """Edits of one turn, with insertions before it."""
    fault, initial = divmod(LETTERS.index(letter), len(INITIALS))
    edits: Matrix = [[None] * 4 for _ in STATES]
    for state in STATES:
        options = {state: [(DELETE, "D")]}
        if FAULTS[fault] in ("", "truncated"):
            more = TRUNCATED if FAULTS[fault] else 0
            options.setdefault(NEXT[state], []).append((RELABEL + more, "R"))
            if (kept := KEPT.get((INITIALS[initial], state))) is not None:
                options.setdefault(kept, []).append((more, "K"))
        for end, ways in options.items():
            edits[state][end] = cheapest(ways)
    return times(_insertions(), edits)


def compress(sequences: list[str]) -> tuple[list[str], list[tuple[str, str]]]:
    """Re-Pair: the sequences in new symbols, and the two symbols that each new one stands for.

    A round replaces all frequent pairs that share no symbol, the most frequent first.
    """
    text, rules = BETWEEN.join(sequences), []
    while len(rules) < MOST_SYMBOLS:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        inside = (codes[:-1] != ord(BETWEEN)) & (codes[1:] != ord(BETWEEN))
        pairs, counts = np.unique((codes[:-1] << np.uint64(32) | codes[1:])[inside], return_counts=True)
        order = np.argsort(-counts, kind="stable")
        taken: set[str] = set()
        for pair in pairs[order[: np.count_nonzero(counts > 1)]].tolist()[: MOST_SYMBOLS - len(rules)]:
            left, right = chr(pair >> 32), chr(pair & 0xFFFFFFFF)
            if left not in taken and right not in taken:
                taken |= {left, right}
                text = text.replace(left + right, chr(FIRST_SYMBOL + len(rules)))
                rules.append((left, right))
        if not taken:
            break
    return text.split(BETWEEN), rules


def cheapest_repairs(sequences: list[str]) -> dict[str, tuple[int, str]]:
    """Cost and edits of the cheapest repair of each sequence of turns' letters."""
    distinct = sorted(set(sequences))
    compressed, rules = compress(distinct)
    matrices = {letter: _letter_matrix(letter) for letter in LETTERS}
    for number, (left, right) in enumerate(rules):
        matrices[chr(FIRST_SYMBOL + number)] = times(matrices[left], matrices[right])
    last, found = _insertions(), {}
    for sequence, symbols in zip(distinct, compressed):
        # Neighbours are joined in pairs, so that long sequences are not read again for every symbol.
        open_ = [*(matrices[s] for s in symbols), last]
        while len(open_) > 1:
            open_ = [times(*open_[i : i + 2]) if i + 1 < len(open_) else open_[i] for i in range(0, len(open_), 2)]
        cost, rope = cheapest([way for end in (START, ASSISTANT) if (way := open_[0][START][end])])
        found[sequence] = cost, edits_of(rope)
    return found


def _letter() -> Column:
    """The letter of a turn with ``role``, ``text`` and ``earlier``, the number of equal turns up to it."""
    place = F.position(F.left("role", F.lit(1)), F.lit(INITIALS))
    initial = F.when((F.col("role") == "") | (place == 0), 4).otherwise(place)
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", 2).when(F.col("earlier") > 1, 3).when(~end.isin(*".!?"), 1).otherwise(0)
    return F.substring(F.lit(LETTERS), 4 * fault + initial, F.lit(1))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, held, conversation, size = 0, [], None, 0

    def piece() -> pa.RecordBatch:
        real = [r for r in held if r["letter"]]
        turns = [r["turn"] for r in real if r["turn"] is not None]
        row = [held[0]["conv_id"], held[0]["part"], number, "".join(r["letter"] for r in real)]
        row += [*((turns[0], turns[-1]) if turns else (None, None)), len(set(turns)), [r["role"] for r in real], [r["text"] for r in real]]
        return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, PIECES)], schema=PIECES)

    for batch in batches:
        for start in range(0, batch.num_rows, PIECE_TURNS):
            for turn in batch.slice(start, PIECE_TURNS).to_pylist():
                if held and (turn["conv_id"] != conversation or len(held) == PIECE_TURNS or size > PIECE_CHARACTERS):
                    yield piece()
                    number, held, size = number + 1, [], 0
                conversation = turn["conv_id"]
                held.append(turn)
                size += len(turn["text"])
    if held:
        yield piece()


def cut_conversations(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The turns of every conversation in order, in pieces of bounded size, stored in a scratch folder.

    Turns follow one another by ``turn``, null first, then by role and text.
    ``conversations`` may name ids that have no turns.
    """
    filled = [F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled).withColumn("earlier", F.row_number().over(same))
    rows = rows.select("conv_id", "turn", "role", "text", "earlier", _letter().alias("letter"))
    if conversations is not None:
        none = conversations.select(F.col("conv_id").cast("long")).distinct()
        rows = rows.unionByName(none.selectExpr("conv_id", "cast(null as long) turn", "'' role", "'' text", "0 earlier", "'' letter"))
    order = ["conv_id", "turn", "role", "text", "earlier"]
    ordered = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions(*order)
    pieces = ordered.select(F.spark_partition_id().alias("part"), "conv_id", "turn", "role", "text", "letter")
    return stage(pieces.mapInArrow(_cut, from_arrow_schema(PIECES)), scratch_path(spark, "conversation-pieces"))


def _sections(pieces: list[dict], audit: str) -> list[dict]:
    """The edits of each piece and the state they start from; a turn takes the insertions before it along."""
    sections, at, state = [], 0, START
    for piece in pieces:
        start, first = at, state
        for letter in piece["letters"]:
            while audit[at] == "I":
                state, at = NEXT[state], at + 1
            if audit[at] == "R":
                state = NEXT[state]
            elif audit[at] == "K":
                state = KEPT[INITIALS[LETTERS.index(letter) % len(INITIALS)], state]
            at += 1
        end = len(audit) if piece is pieces[-1] else at
        sections.append({"part": piece["part"], "number": piece["number"], "state": first, "edits": audit[start:end]})
    return sections


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    initials = str.maketrans(LETTERS, INITIALS * len(FAULTS))
    names = [f.split()[0] for f in PLANS.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()]
    types.append(pa.list_(pa.struct([("part", pa.int32()), ("number", pa.int32()), ("state", pa.int32()), ("edits", pa.string())])))
    for batch in batches:
        rows, planned = batch.to_pylist(), []
        sequences = ["".join(p["letters"] for p in row["pieces"]) for row in rows]
        repairs = cheapest_repairs(sequences)
        for row, letters in zip(rows, sequences):
            cost, audit = repairs[letters]
            counts = {fault: sum(map(letters.count, LETTERS[4 * i : 4 * i + 4])) for i, fault in enumerate(FAULTS)}
            roles = letters.translate(initials)
            legal = sum(map(roles.count, ("su", "ua", "au")))
            dated = [p for p in row["pieces"] if p["n_turns"]]
            # A turn number may go on from one piece to the next.
            distinct = sum(p["n_turns"] for p in dated) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(dated, dated[1:]))
            gaps = dated[-1]["last_turn"] - dated[0]["first_turn"] + 1 - distinct if dated else 0
            planned.append(
                (row["conv_id"], gaps, counts["blank"], counts["duplicate"], counts["truncated"], max(0, len(roles) - 1) - legal, cost, audit)
                + (_sections(row["pieces"], audit),)
            )
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*planned), types)], names=names)


def plan_repairs(spark: SparkSession, pieces: DataFrame) -> DataFrame:
    """One row per conversation: its faults and its cheapest repair, stored in a scratch folder.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbours whose roles may not follow one another. Each turn
    has at most one of the faults ``blank``, ``duplicate`` (an earlier turn has
    its role and text) and ``truncated`` (no closing mark). ``audit`` has a
    letter for each edit: Keep, Relabel, Delete or Insert.
    """
    piece = F.struct("part", "number", "letters", "first_turn", "last_turn", "n_turns")
    whole = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    return stage(whole.mapInArrow(_plan, PLANS), scratch_path(spark, "repair-plans"))


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in batch.to_pylist():
            state, rows = piece["state"], []
            turns = zip(piece["letters"], piece["roles"], piece["texts"])
            for edit in piece["edits"]:
                letter, role, text = ("", "", "") if edit == "I" else next(turns)
                if edit == "D":
                    continue
                if edit == "K":
                    state = KEPT[INITIALS[LETTERS.index(letter) % len(INITIALS)], state]
                else:
                    state = NEXT[state]
                    role = ROLES[state]
                rows.append((len(rows), role, text))
            if rows:
                key = [pa.array([piece[c]] * len(rows), t) for c, t in (("conv_id", pa.int64()), ("part", pa.int32()), ("number", pa.int32()))]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.string(), pa.string()))]
                yield pa.RecordBatch.from_arrays([*key, *columns], names=[f.split()[0] for f in REPAIRED.split(", ")])


def repaired_turns(pieces: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after repair; ``part, number, place`` give their order within a conversation."""
    sections = plans.select(F.inline("sections"))
    return pieces.join(sections, ["part", "number"]).mapInArrow(_repair, REPAIRED)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lines = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for conv_id, own in groupby(lines, key=lambda row: row[0]):
        digest = hashlib.sha256(next(own)[1].encode())
        for _, line in own:
            digest.update(b"\n" + line.encode())
        yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])


def repair_report(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """:func:`plan_repairs` for every conversation, and a digest of what its repair leaves.

    ``turns`` has ``conv_id, turn, role, text``; a null role or text counts as one
    space, and turns without a ``conv_id`` are one conversation.
    ``repaired_sha256`` is the SHA-256 of the repaired turns as ``role:text``
    lines, read one after another and never held together. Ids that only
    ``conversations`` names have no faults, no edits and the digest of nothing.
    """
    pieces = cut_conversations(spark, turns, conversations)
    plans = plan_repairs(spark, pieces)
    lines = repaired_turns(pieces, plans).repartition("conv_id").sortWithinPartitions("conv_id", "part", "number", "place")
    digests = lines.select("conv_id", F.concat_ws(":", "role", "text").alias("line")).mapInArrow(_digest, "conv_id long, sha256 string")
    same = plans["conv_id"].eqNullSafe(digests["conv_id"])
    return plans.join(digests, same, "left").select(
        *[plans[c] for c in plans.columns if c != "sections"], F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
