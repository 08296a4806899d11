from __future__ import annotations

import random

from tagtally.llm import line_dedup


def kept_by_hand(rows):
    seen, result = set(), {}
    for doc_id, text in sorted((r[0], r[1]) for r in rows if r[1] is not None):
        lines, gone = text.split("\n"), set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            if not "".join(window).strip(" \t\n\x0b\x0c\r"):
                continue
            if window in seen:
                gone.update(range(i, i + 3))
            seen.add(window)
        result[doc_id] = (len(lines), len(gone), "\n".join(x for i, x in enumerate(lines) if i not in gone))
    return result | {r[0]: (0, 0, None) for r in rows if r[1] is None}


def test_later_passages_go_and_first_ones_stay(spark):
    rng = random.Random(6)
    pool = [f"line {i}" for i in range(12)] + ["", " ", "é", "a"]
    texts = [None, "", "\n\n\n\n", "a\na\na\na\na\na", "one\ntwo", "one\ntwo", "x\r\ny\r\nz", "x\r\ny\r\nz"]
    texts += ["\n".join(rng.choices(pool, k=rng.randint(1, 40))) for _ in range(60)]
    texts += ["\n".join(f"{i % 7}" for i in range(4000))] * 2
    rows = [(i * 3 % 211, t, "own", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string, starts int")
    got = {r.doc_id: tuple(r)[1:] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == kept_by_hand(rows)


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
