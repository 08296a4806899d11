"""Find personal data by format, then by the wording around it.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their format. They seed a bootstrapped search for identifiers whose format is
not known; any word can be one. The patterns of a word are the two words before
it, the one before it, the one after it, and its own shape. Patterns and words
form a graph that is scored in turns: a pattern scores by the share of its
different words that are trusted, a word by the patterns it is often seen in,
so that a common word is not taken for an identifier. Words trusted in one round
support new patterns in the next, until a round finds no more.

All spans count code points, and their end is exclusive.
"""

from __future__ import annotations

import string
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm.text import WHITE_SPACE, ascii_lower, bind, count_characters, running_sums
from tagtally.sources.tables import scratch_path, stage

KINDS = ["email", "ip", "card", "phone", "identifier"]
# Possessive repeats and the look-behinds keep each search linear in the text:
# a match can only begin where a run of its characters does, or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# At most 255, leading zeros aside.
BYTE_PART = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?"
# Stand for the kinds found by format. No text holds them once its white space is made plain.
MARKS = dict(zip(PATTERNS, "\n\x0b\x0c\r"))
PUNCTUATION = ".,;:!?()[]{}<>\"'"
# More rows than this are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def place(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    places = F.transform(F.sequence(F.lit(1), F.length(digits)), place)
    return F.aggregate(places, F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.regexp_like(value, F.lit(rf"^{BYTE_PART}(?:\.{BYTE_PART}){{3}}\z"))
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & _passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: ``start``, ``end`` and ``value``.

    Positions follow from the lengths of the matches and of the text between them.
    """
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.filter(
        F.arrays_zip(values.alias("value"), gaps.alias("gap")), lambda m: m["value"].isNotNull()
    )

    def placed(found: Column) -> Column:
        lengths = F.flatten(F.transform(found, lambda m: F.array(F.char_length(m["gap"]), F.char_length(m["value"]))))

        def spans(ends: Column) -> Column:
            return F.transform(
                found, lambda m, i: F.struct(F.get(ends, 2 * i).alias("start"), F.get(ends, 2 * i + 1).alias("end"), m["value"].alias("value"))
            )

        return bind(running_sums(lengths), spans)

    return bind(pairs, placed)


def _spans(text: Column, kind: str) -> Column:
    """Valid matches of one kind as ``start, kind, end``, where ``kind`` is its place in ``KINDS``."""
    pattern = PATTERNS[kind]
    # A cheap look for characters that every match holds spares most texts the search itself.
    needed = F.contains(text, F.lit({"email": "@", "phone": "+"}.get(kind, "")))
    needed = needed & F.regexp_like(text, F.lit("[0-9@]")) & F.regexp_like(text, F.lit(pattern))

    def span(m: Column) -> Column:
        return F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"))

    found = F.transform(F.filter(_matches(text, pattern), lambda m: _valid(kind, m["value"])), span)
    return F.when(needed, found).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def _marked(text: Column, base: Column) -> Column:
    """``text`` with plain spaces, where each span is a word of its own between two of its kind's marks.

    Every mark comes with one added space. A span that runs into the next one is
    not marked.
    """
    plain = F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE))
    marks = F.array(*map(F.lit, MARKS.values()))
    apart = F.filter(base, lambda s, i: F.coalesce(s["end"] <= F.get(base, i + 1)["start"], F.lit(True)))

    def rebuilt(given: Column) -> Column:
        # Characters in an array, since finding a place in a string takes longer the further on it is.
        characters, spans = given["characters"], given["spans"]

        def between(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def piece(s: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(0)
            sign, value = F.get(marks, s["kind"]), F.translate(between(s["start"], s["end"]), " ", "\t")
            return F.concat(between(before, s["start"]), F.lit(" "), sign, value, sign, F.lit(" "))

        rest = between(F.element_at(spans, -1)["end"], F.size(characters))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    return F.when(F.size(base) == 0, plain).otherwise(
        bind(F.struct(F.split(plain, "").alias("characters"), apart.alias("spans")), rebuilt)
    )


def format_spans(docs: DataFrame) -> DataFrame:
    """``row, doc_id, base, marked``: a key per row, spans found by format, and the text with these marked."""
    text = F.coalesce("text", F.lit(""))
    base = F.sort_array(F.concat(*[_spans(text, kind) for kind in PATTERNS]))
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"), base.alias("base")).select(
        "row", "doc_id", "base", _marked(F.col("text"), F.col("base")).alias("marked")
    )


def _value(word: Column) -> Column:
    return F.xxhash64(F.btrim(word, F.lit(PUNCTUATION)))


def _split(text: Column) -> Column:
    """The words of a text with plain spaces; splitting at a single space is faster."""
    return F.when(F.contains(text, F.lit("  ")), F.split(text, " +")).otherwise(F.split(text, " "))


def _words(spans: DataFrame) -> DataFrame:
    """Every word with its place ``at``, its ``value``, whether it is a ``seed``, and what :func:`_patterns` needs."""
    marks = "".join(MARKS.values())
    marked = F.trim("marked")
    # In a pattern, a value found by format counts as its kind.
    around = ascii_lower(marked)
    around = F.when(F.size("base") == 0, around).otherwise(F.regexp_replace(around, f"([{marks}])[^ ]+", "$1"))
    classes = "A" * 26 + "a" * 26 + "9" * 10
    shapes = F.translate(marked, string.ascii_uppercase + string.ascii_lowercase + string.digits, classes)
    shapes = F.regexp_replace(F.translate(shapes, marks, ""), r"([Aa9])\1+", "$1")
    arrays = spans.select(
        "row", _split(marked).alias("words"), _split(around).alias("around"), _split(shapes).alias("shapes")
    )
    none = F.lit(None).cast("string")
    # Each word takes its neighbours along, so that no row carries a whole text.
    # The outer form keeps Spark from building the array once more to filter on its size.
    zipped = F.arrays_zip(
        F.col("words").alias("word"),
        F.col("shapes").alias("shape"),
        F.concat(F.array(none), "around").alias("before"),
        F.concat(F.array(none, none), "around").alias("second"),
        F.slice("around", 2, F.size("around")).alias("after"),
    )
    placed = arrays.select("row", F.posexplode_outer(zipped).alias("at", "w")).select("row", "at", "w.*").where("word is not null")
    return placed.select(
        "*", _value(F.col("word")).alias("value"), F.left("word", F.lit(1)).isin(*marks).alias("seed")
    )


def _patterns() -> Column:
    """The patterns of a word as hashes whose last two bits tell their sort; null where the text ends."""
    sorts = [["second", "before"], ["before"], ["after"], ["shape"]]

    def key(number: int, parts: list[str]) -> Column:
        return F.when(F.col(parts[0]).isNotNull(), F.xxhash64(*parts).bitwiseAND(F.lit(-4)).bitwiseOR(F.lit(number)))

    return F.explode(F.array(*[key(i, parts) for i, parts in enumerate(sorts)])).alias("pattern")


def _small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def learn_patterns(
    spark: SparkSession, spans: DataFrame, min_seeds: int = 3, min_score: float = 0.5, min_share: float = 0.25
) -> tuple[DataFrame, DataFrame]:
    """``pattern, score`` of the patterns that identify personal data, and the words they find, wherever they stand.

    A pattern is trusted with at least ``min_seeds`` different trusted values
    and a score of at least ``min_score``, the mean trust of all its different
    values. A value found by format has trust 1, any other the best score among
    the trusted patterns of a sort that holds at least ``min_share`` of its uses.
    What is trusted stays so, and rounds go on until one finds no new value.

    Most patterns, such as the word after "the", have far too many values. The
    texts that hold any trusted value show that already, so only the patterns
    that may still reach the score are followed through all texts.
    """
    empty = "pattern long, score double"
    values, patterns = spark.createDataFrame([], "value long, trust double"), spark.createDataFrame([], empty)
    supports, graphs, located = [], [], []
    used = spans.select("row", F.explode(_split(F.trim("marked"))).alias("word")).select("row", _value(F.col("word")).alias("value"))
    holders = spans.where(F.size("base") > 0)
    fresh = _words(holders).where("seed")
    for number in count():
        support = fresh.select("value", _patterns()).where("pattern is not null").distinct()
        supports.append(stage(support, scratch_path(spark, f"trusted-patterns-{number}")))
        supported = (
            _union(supports)
            .join(supports[-1].select("pattern").distinct(), "pattern", "left_semi")
            .join(patterns, "pattern", "left_anti")
            .groupBy("pattern")
            .agg(F.count_distinct("value").alias("trusted"))
            .where(F.col("trusted") >= min_seeds)
        )
        supported = stage(supported, scratch_path(spark, f"supported-{number}"))
        near = _words(holders).select("value", _patterns()).join(_small(supported), "pattern")
        # No value has more trust than 1, so these bounds only fall as more texts are read.
        hopeful = (
            near.groupBy("pattern", "trusted").agg(F.count_distinct("value").alias("n")).where(F.col("trusted") >= min_score * F.col("n")).select("pattern")
        )
        hopeful = stage(hopeful, scratch_path(spark, f"hopeful-{number}"))
        if hopeful.isEmpty():
            break
        graph = stage(
            _words(spans)
            .select("value", "seed", "word", _patterns())
            .join(_small(hopeful), "pattern")
            .groupBy("pattern", "value")
            .agg(F.max("seed").alias("seed"), F.count("*").alias("n"), F.max(F.regexp_like("word", F.lit(r"[\p{L}\p{N}]"))).alias("named")),
            scratch_path(spark, f"identifier-graph-{number}"),
        )
        trust = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("trust", F.lit(0.0)))
        scored = graph.join(values, "value", "left").groupBy("pattern").agg(F.avg(trust).alias("score"))
        patterns = stage(patterns.unionByName(scored.where(F.col("score") >= min_score)), scratch_path(spark, f"patterns-{number}"))
        graphs.append(graph)
        candidates = (
            _union(graphs)
            .where(~F.col("seed") & F.col("named"))
            .join(patterns, "pattern")
            .groupBy("value", F.col("pattern").bitwiseAND(F.lit(3)).alias("sort"))
            .agg(F.sum("n").alias("n"), F.max("score").alias("score"))
            .join(values, "value", "left_anti")
        )
        candidates = stage(candidates, scratch_path(spark, f"candidates-{number}"))
        if candidates.isEmpty():
            break
        totals = used.join(_small(candidates.select("value").distinct()), "value").groupBy("value").agg(F.count("*").alias("total"))
        found = candidates.join(totals, "value").where(F.col("n") >= min_share * F.col("total")).groupBy("value").agg(F.max("score").alias("trust"))
        found = stage(found, scratch_path(spark, f"identifiers-{number}"))
        if found.isEmpty():
            break
        values = stage(values.unionByName(found), scratch_path(spark, f"trusted-{number}"))
        # The next round starts from the new values and looks at their texts besides the earlier ones.
        rows = stage(used.join(_small(found.select("value")), "value").select("row").distinct(), scratch_path(spark, f"holders-{number}"))
        new_holders = spans.join(_small(rows), "row", "left_semi")
        holders = holders.unionByName(new_holders)
        fresh = stage(_words(new_holders).join(_small(found.select("value")), "value"), scratch_path(spark, f"found-words-{number}"))
        located.append(fresh)
    return patterns, _union(located) if located else _words(spans.limit(0))


def _places(marked: Column, places: Column) -> Column:
    """The spans of the words at ``places``, without those that touch a value found by format."""
    marks = "".join(MARKS.values())

    def spans(given: Column) -> Column:
        pieces, ends, filled = given["pieces"], given["ends"], given["filled"]

        def span(at: Column) -> Column:
            i = F.get(filled, at)
            start = F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
            beside = [F.coalesce(F.left(F.get(pieces, i + step), F.lit(1)).isin(*marks), F.lit(False)) for step in (-1, 1)]
            end = start + F.char_length(F.get(pieces, i))
            found = F.struct(start.alias("start"), F.lit(KINDS.index("identifier")).alias("kind"), end.alias("end"))
            return F.when(~beside[0] & ~beside[1], found)

        return F.array_compact(F.transform(places, span))

    def placed(pieces: Column) -> Column:
        # A marked value has two marks and two spaces that the text does not.
        lengths = F.transform(pieces, lambda w: F.char_length(w) + 1 - 2 * count_characters(w, marks))
        filled = F.array_compact(F.transform(pieces, lambda w, i: F.when(w != "", i)))
        return bind(F.struct(pieces.alias("pieces"), running_sums(lengths).alias("ends"), filled.alias("filled")), spans)

    return bind(F.split(marked, " ", -1), placed)


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs``.

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the
    spans found by format; ``base_sha256``, the SHA-256 of these as
    ``kind:start:end`` joined by commas; and ``spans``, all spans written
    likewise, those learned from context included. Null texts count as empty.
    """
    spans = stage(format_spans(docs), scratch_path(spark, "format-spans"))
    patterns, identifiers = learn_patterns(spark, spans)
    found = (
        identifiers.where(~F.col("seed"))
        .select("row", "at", _patterns())
        .join(_small(patterns), "pattern")
        .groupBy("row")
        .agg(F.collect_set("at").alias("places"))
    )

    def written(found: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def found_by_format(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    learned = _places(F.col("marked"), F.col("places"))
    everything = F.when(F.col("places").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", learned)))
    return spans.join(found, "row", "left").select(
        "doc_id", *map(found_by_format, PATTERNS), F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(everything).alias("spans")
    )
