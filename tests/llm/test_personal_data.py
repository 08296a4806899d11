from __future__ import annotations

import hashlib
import random
import re
import time

from tagtally.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(d) for d in value if d in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def spans_by_hand(text):
    found = []
    for place, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            if valid(kind, m[0]):
                found.append((m.start(), place, m.end(), kind))
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def run(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string")
    return {r.doc_id: r for r in personal_data.find_personal_data(spark, docs).collect()}


def test_format_spans_match_plain_patterns_on_odd_texts(spark):
    """The addresses and numbers are made up from random parts."""
    rng = random.Random(11)
    parts = ["a@b.c", "_d@e.f", "@", ".", "..", "-", " ", "  ", "\n", "+1", "+", "(407)", "555-0100", "10.0.0.1", "256.1.1.1"]
    parts += ["4111 1111 1111 1111", "4111111111111111", "00", "7", "é", "\U0001f600", "x", "001.2.3.4", "1.2.3.4.5.6.7.8", "a" * 50]
    texts = [None, "", "@" * 3000, "a" * 60_000, "1" * 20_000, "a.b" * 20_000, "x@y" + ".z" * 20_000, "+1" + " " * 9000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300)]
    got = run(spark, texts)
    for i, text in enumerate(texts):
        want = spans_by_hand(text)
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), text
        assert [got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone] == [
            sum(s.startswith(kind + ":") for s in want) for kind in PLAIN
        ]
        assert set(want) <= set(got[i].spans.split(",")) | {""}


def test_contexts_of_seeds_discover_new_identifiers(spark):
    """The contact lines and numbers are made up for the test."""
    texts = [f"Please contact me: user{i}@mail.example today" for i in range(6)]
    texts += [f"seen in version {i}.{i} of it" for i in range(9)] + ["our version 10.1.1.2 of it"]
    texts += ["Please contact me: handle_77 soon", "do not contact 12345 here", "CONTACT Me:\nroom9"]
    got = run(spark, texts)
    assert got[16].spans == "identifier:19:28"
    assert got[18].spans == "identifier:12:17"
    assert all(got[i].spans == "" for i in [*range(6, 15), 17])


def test_found_identifiers_support_new_patterns(spark):
    """The names, addresses and forms are made up for the test."""
    names = ["Zorvak", "quillem", "Brandix", "ostrel"]
    texts = [f"account holder {x}{i}@mail.example {i}{x}" for i, x in enumerate("abcdefgh")]
    texts += [f"account holder {name} {name}q" for name in names]
    texts += [f"shipped towards {name} {name}w" for name in names] + ["shipped towards Felmor"]
    got = run(spark, texts)
    assert [got[i].spans for i in range(8, 12)] == [f"identifier:15:{15 + len(name)}" for name in names]
    assert got[16].spans == "identifier:16:22"


def test_common_words_beside_new_identifiers_are_not_followed(spark, monkeypatch):
    """The names, addresses and texts are made up for the test."""
    sizes, write = {}, personal_data.stage

    def stage(rows, path):
        staged = write(rows, path)
        sizes[path.rsplit("/", 1)[1].rsplit("-", 1)[0]] = staged.count()
        return staged

    monkeypatch.setattr(personal_data, "stage", stage)
    texts = [f"account holder {x}{i}@mail.example w{i} the v{i} the u{i} the" for i, x in enumerate("abcdefgh")]
    texts += [f"account holder {name} the" for name in ["Zorvak", "quillem", "Brandix", "ostrel"]]
    texts += [f"t{i} the" for i in range(500)]
    got = run(spark, texts)
    assert got[8].spans == "identifier:15:21"
    assert max(n for name, n in sizes.items() if name.startswith("identifier-graph")) < 100


def test_context_reaches_past_earlier_matches(spark):
    """The contact lists are made up for the test."""
    texts = [f"contact a{i}@b.example or d{i}@e.example" for i in range(6)] + ["contact z@b.example or B42"]
    got = run(spark, texts)
    assert got[6].spans == "email:8:19,identifier:23:26"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.find_personal_data(spark, docs).count() == 0


def test_fifty_thousand_addresses_in_one_text(spark):
    """The addresses are made up from numbers."""
    text = "é ".join(f"u{i}@b{i % 9}.org" for i in range(50_000))
    started = time.monotonic()
    row = run(spark, [text])[0]
    assert time.monotonic() - started < 60
    assert row.n_email == 50_000
    assert row.base_sha256 == hashlib.sha256(",".join(spans_by_hand(text)).encode()).hexdigest()
