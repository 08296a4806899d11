"""Quality rules learned as a decision list from labelled documents.

Sequential covering learns one rule at a time. A rule is a conjunction of
thresholds on document statistics, such as ``symbols per word > 0.4``. It grows
on two thirds of the labelled documents by the condition that best separates
junk from good text, loses trailing conditions that do not hold up on the other
third, and is kept only if it is precise there. Documents it covers are set
aside before the next rule is learned.

Each step sums labels by statistic and histogram bin in one Spark job over all
labelled documents; only those sums, a few hundred numbers, reach the driver.
The learned list becomes one conditional expression, so judging a document
needs no Python on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm.text import bind, count_characters, words
from tagtally.sources.tables import scratch_path, stage

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8


def _repeated_window_words(tokens: Column, width: int) -> Column:
    """Words inside a ``width``-word window that occurs twice or more in ``tokens``."""

    def windows(hashes: Column) -> Column:
        positions = F.sequence(F.lit(0), F.size(hashes) - width)
        return F.transform(positions, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, i: F.least(F.get(starts, i + 1) - s, F.lit(width)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + F.coalesce(gap, F.lit(width)))

    def repeated(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def starts(ordered: Column) -> Column:
            def twin(x: Column, i: Column) -> Column:
                before = F.when(i > 0, F.get(ordered, i - 1)["h"])
                after = F.get(ordered, i + 1)["h"]
                return F.when(x["h"].eqNullSafe(before) | x["h"].eqNullSafe(after), x["at"])

            return F.sort_array(F.array_compact(F.transform(ordered, twin)))

        return bind(bind(placed, starts), covered)

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) < F.size(found), repeated(found)).otherwise(0)

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.when(F.size(tokens) > width, bind(bind(hashes, windows), count)).otherwise(0)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with one more column, ``statistics``: counts over each whole text.

    A null text counts as empty. ``n_repeat_words`` counts words in eight-word
    windows that the text holds twice or more, ``n_dup_lines`` the lines with a
    word that equal an earlier line.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def count(tokens: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit("[^\x20\x09-\x0d]")))
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.char_length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            count_characters(text, SYMBOLS).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_window_words(tokens, WINDOW_WORDS).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(tokens)).cast("long").alias("n_distinct_words"),
            count_characters(text, "!?").cast("long").alias("n_marks"),
            count_characters(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_capitals"),
        )

    return docs.withColumn("statistics", bind(words(text), count))


def base_failed(s: Column) -> Column:
    """True for fewer than 20 words, or over 30% of the words in repeated windows."""
    return (s["n_words"] < 20) | (100 * s["n_repeat_words"] > 30 * s["n_words"])


def features(s: Column) -> dict[str, Column]:
    """The rates that rules may test, by name."""
    per_word = {
        "symbols_per_word": "n_symbols",
        "marks_per_word": "n_marks",
        "capitals_per_word": "n_capitals",
        "characters_per_word": "word_chars",
        "distinct_share": "n_distinct_words",
        "repeated_share": "n_repeat_words",
        "duplicate_lines_per_word": "n_dup_lines",
    }
    rates = {name: s[column] / F.greatest(s["n_words"], F.lit(1)) for name, column in per_word.items()}
    return rates | {"n_words": s["n_words"].cast("double")}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, Column]) -> Column:
        value = values[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _all_hold(rule: Rule, values: dict[str, Column]) -> Column:
    result = F.lit(True)
    for condition in rule:
        result = result & condition.holds(values)
    return result


def rejects(rules: list[Rule], values: dict[str, Column]) -> Column:
    """The decision list as an ordered conditional expression: true for junk."""
    verdict = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        verdict = verdict.when(_all_hold(rule, values), F.lit(True))
    return verdict.otherwise(F.lit(False))


def _cuts(examples: DataFrame, names: list[str], bins: int) -> dict[str, list[float]]:
    """Candidate thresholds: quantiles of each statistic within good text and within junk.

    Empty unless there are documents of both kinds.
    """
    steps = F.array(*[F.lit(k / bins) for k in range(bins + 1)])
    rows = examples.groupBy("junk").agg(*[F.percentile_approx(n, steps, 10_000).alias(n) for n in names]).collect()
    return {n: sorted({value for row in rows for value in row[n]}) for n in names} if len(rows) == 2 else {}


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition | None, int]:
    """The condition with the highest information gain on junk, and the good rows it leaves."""

    def cuts_below(name: str) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, cuts[name])), lambda cut: F.col(name) > cut))

    places = [F.struct(F.lit(name).alias("feature"), cuts_below(name).alias("bin")) for name in cuts]
    sums = (
        rows.select("junk", F.explode(F.array(*places)).alias("place"))
        .groupBy("place.feature", "place.bin")
        .agg(F.sum(F.col("junk").cast("long")).alias("junk"), F.count("*").alias("n"))
        .collect()
    )
    by_feature: dict[str, dict[int, tuple[int, int]]] = {name: {} for name in cuts}
    for row in sums:
        by_feature[row["feature"]][row["bin"]] = (row["junk"], row["n"] - row["junk"])
    first = next(iter(by_feature.values()))
    all_junk, all_good = (sum(x[side] for x in first.values()) for side in (0, 1))
    if not all_junk or not all_good:
        return None, all_good
    prior = math.log(all_junk / (all_junk + all_good))
    best, best_gain, left = None, 1e-9, all_good
    for name, values in cuts.items():
        junk = good = 0
        for k, cut in enumerate(values):
            # Bin k holds the values above exactly k cuts, so bins 0 to k are those up to cut k.
            more = by_feature[name].get(k, (0, 0))
            junk, good = junk + more[0], good + more[1]
            for above, p, n in ((False, junk, good), (True, all_junk - junk, all_good - good)):
                gain = p * (math.log(p / (p + n)) - prior) if p else 0.0
                if gain > best_gain:
                    best, best_gain, left = Condition(name, above, cut), gain, n
    return best, left


def learn_rules(
    spark: SparkSession,
    labelled: DataFrame,
    max_conditions: int = 3,
    min_precision: float = 0.95,
    min_junk: int = 3,
    bins: int = 16,
) -> list[Rule]:
    """Rules for junk, most useful first, from ``doc_id, junk, <statistics>``.

    All labelled rows are used. A rule must cover at least ``min_junk`` junk
    documents of the third held back for pruning, at least ``min_precision`` of
    what it covers there being junk; learning stops at the first that does not.
    Rows with a null label are ignored. Without both kinds of label there is
    nothing to learn and the list is empty, which rejects no document.
    """
    names = [c for c in labelled.columns if c not in ("doc_id", "junk")]
    values = {n: F.col(n) for n in names}
    examples = stage(
        labelled.where(F.col("junk").isNotNull()).withColumn("prune", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0),
        scratch_path(spark, "labelled-statistics"),
    )
    rules: list[Rule] = []
    while True:
        open_rows = examples.where(~rejects(rules, values))
        cuts = _cuts(open_rows, names, bins)
        if not cuts:
            break
        rule: Rule = ()
        while len(rule) < max_conditions:
            condition, good_left = _best_condition(open_rows.where(~F.col("prune") & _all_hold(rule, values)), cuts)
            if condition is not None:
                rule += (condition,)
            if condition is None or not good_left:
                break
        if not rule:
            break
        sides = [
            F.struct(
                F.coalesce(F.sum((_all_hold(rule[:k], values) & F.col("junk")).cast("long")), F.lit(0)).alias("junk"),
                F.coalesce(F.sum(_all_hold(rule[:k], values).cast("long")), F.lit(0)).alias("n"),
            ).alias(str(k))
            for k in range(1, len(rule) + 1)
        ]
        covered = open_rows.where("prune").select(*sides).first()
        kept = max(range(len(rule)), key=lambda k: (2 * covered[k]["junk"] - covered[k]["n"]) / max(1, covered[k]["n"]))
        if covered[kept]["junk"] < min_junk or covered[kept]["junk"] < min_precision * covered[kept]["n"]:
            break
        rules.append(rule[: kept + 1])
    return rules


def _labelled(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that pass the base checks, with their statistics and label."""
    s = F.col("statistics")
    known = labels.select("doc_id", (F.col("quality") == 0).alias("junk"))
    return (
        statistics.where(~base_failed(s))
        .select("doc_id", *[value.alias(name) for name, value in features(s).items()])
        .join(known, "doc_id")
    )


def judge_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every row of ``docs``.

    ``labels`` gives ``doc_id`` and ``quality``, 0 for junk. Returns ``doc_id``,
    the counts of :func:`with_statistics`, ``base_failed`` and ``kept``, which
    is false for a document that fails the base checks or that a rule rejects.
    Null, empty and wordless texts have zero words and so fail the base checks.
    """
    counted = stage(
        with_statistics(docs.select("doc_id", "text")).select("doc_id", "statistics"),
        scratch_path(spark, "document-statistics"),
    )
    rules = learn_rules(spark, _labelled(counted, labels))
    s = F.col("statistics")
    failed = base_failed(s)
    return counted.select(
        "doc_id", "statistics.*", failed.alias("base_failed"), (~failed & ~rejects(rules, features(s))).alias("kept")
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, all columns unchanged.

    Each document is stored with its statistics first. Rules are learned from
    the statistics of labelled documents and then applied in place, so no text
    is shuffled. Rows without a ``doc_id`` are judged like any other; an empty
    table gives an empty one.
    """
    counted = stage(
        with_statistics(docs.select("text", F.struct("*").alias("document"))).select("document", "statistics"),
        scratch_path(spark, "counted-documents"),
    )
    rules = learn_rules(spark, _labelled(counted.select("document.doc_id", "statistics"), labels))
    s = F.col("statistics")
    return counted.where(~base_failed(s) & ~rejects(rules, features(s))).select("document.*")
