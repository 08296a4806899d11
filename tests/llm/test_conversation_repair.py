from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from tagtally.llm import conversation_repair as repair

LEGAL = re.compile(r"(s?(ua)+)?")
NOTHING = hashlib.sha256(b"").hexdigest()


def faults_of(rows):
    """The first fault of each row, read row by row."""
    seen, faults = set(), []
    for role, text in rows:
        plain = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not plain else "duplicate" if (role, text) in seen else "" if plain[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def repairs_by_hand(rows):
    """Cost, audit and turns of the best repair, out of all with at most two turns put in at a place."""
    faults, best = faults_of(rows), None
    ways = []
    for fault, (role, text) in zip(faults, rows):
        own = [("D", 4, None)]
        if fault in ("", "truncated"):
            more = 3 if fault else 0
            own += [("K", more, (role, text)), ("R", 3 + more, ("user", text)), ("R", 3 + more, ("assistant", text))]
        ways.append(own)
    inserted = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    for edits in product(*ways):
        for between in product(inserted, repeat=len(rows) + 1):
            audit, cost, turns = "", 0, []
            for roles, edit in zip(between, [*edits, None]):
                audit += "I" * len(roles)
                cost += 3 * len(roles)
                turns += [(r, "") for r in roles]
                if edit:
                    audit, cost = audit + edit[0], cost + edit[1]
                    turns += [edit[2]] if edit[2] else []
            if best and cost > best[0]:
                continue
            if (best is None or (cost, audit) < best[:2]) and LEGAL.fullmatch("".join(r[:1] or "-" for r, _ in turns)):
                best = cost, audit, turns
    return best


def run(spark, rows, conversations=None):
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    return {r.conv_id: r for r in repair.repair_report(spark, turns, conversations).collect()}


@pytest.mark.parametrize("piece_turns", [1000, 2])
def test_repairs_equal_the_best_of_all(spark, monkeypatch, piece_turns):
    """The conversations are made up, with faults on purpose."""
    monkeypatch.setattr(repair, "PIECE_TURNS", piece_turns)
    rng = random.Random(8)
    texts = ["Yes.", "No!", "Well", " ", "", "Why? \n", "and so on,"]
    chats = {
        i: [(rng.choice(["system", "user", "user", "assistant", "tool", ""]), rng.choice(texts)) for _ in range(rng.randint(1, 3))]
        for i in range(70)
    }
    rows = [(i, t, *row) for i, chat in chats.items() for t, row in enumerate(chat)]
    rng.shuffle(rows)
    got = run(spark, rows)
    for i, chat in chats.items():
        cost, audit, turns = repairs_by_hand(chat)
        faults = faults_of(chat)
        initials = [r[:1] for r, _ in chat]
        r = got[i]
        assert (r.cost, r.audit) == (cost, audit), chat
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in turns).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r.gaps == 0


def test_odd_rows(spark):
    """Null and repeated turns, null texts and roles, ids without turns, and turns without an id."""
    rows = [(1, None, "user", "Hi."), (1, 3, "assistant", "Yes."), (1, 3, "assistant", "Yes."), (1, 9, "user", None)]
    rows += [(None, 1, "user", "A?"), (None, 2, "assistant", "B."), (2, None, None, "C.")]
    ids = spark.createDataFrame([(1,), (7,), (7,)], "conv_id long")
    got = run(spark, rows, ids)
    assert set(got) == {1, 2, 7, None}
    assert (got[1].gaps, got[1].duplicate, got[1].blank, got[1].audit, got[1].cost) == (5, 1, 1, "KKDD", 8)
    assert (got[None].audit, got[None].cost) == ("KK", 0)
    assert got[None].repaired_sha256 == hashlib.sha256(b"user:A?\nassistant:B.").hexdigest()
    assert (got[2].gaps, got[2].audit) == (0, "D")
    assert tuple(got[7])[1:] == (0, 0, 0, 0, 0, 0, "", NOTHING)


def test_a_long_conversation_shares_its_passages(spark, monkeypatch):
    """Made up: twenty thousand pairs of turns with every tenth answer missing."""
    monkeypatch.setattr(repair, "PIECE_TURNS", 500)
    rows = []
    for i in range(20_000):
        rows.append((5, 2 * i, "user", f"Question {i}?"))
        if i % 10:
            rows.append((5, 2 * i + 1, "assistant", f"Answer {i}."))
    got = run(spark, rows)[5]
    assert (got.gaps, got.illegal, got.cost) == (2000, 2000, 6000)
    assert got.audit == ("KI" + "KK" * 9) * 2000
    _, rules = repair.compress(["ABABABAB" * 1000])
    assert len(rules) < 40


def test_empty_table(spark):
    assert run(spark, []) == {}
