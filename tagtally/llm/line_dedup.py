"""Remove passages of three or more lines that repeat across a corpus.

Every window of three consecutive lines is hashed. Where a window occurs more
than once, the first occurrence by document id and line stays, and the lines of
all later ones go. Overlapping windows cover longer repeated passages, so a
passage goes as a whole. Each removed line leaves an equal line earlier in the
corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.llm.text import bind

WINDOW_LINES = 3


def _window_hashes(text: Column) -> Column:
    """A 128-bit hash of each window of lines, in order; null where all its lines are blank."""

    def windows(lines: Column) -> Column:
        def window(i: Column) -> Column:
            inside = [F.get(lines, i + k) for k in range(WINDOW_LINES)]
            hashes = F.struct(F.xxhash64(*inside).alias("a"), F.xxhash64(*inside[::-1], F.lit(1)).alias("b"))
            return F.when(F.regexp_like(F.concat(*inside), F.lit("[^\x20\x09-\x0d]")), hashes)

        return F.when(
            F.size(lines) >= WINDOW_LINES,
            F.transform(F.sequence(F.lit(0), F.size(lines) - WINDOW_LINES), window),
        )

    return bind(F.split(text, "\n"), windows)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, starts``: where each later occurrence of a repeated window begins.

    Only documents with such an occurrence are listed.
    """
    windows = docs.select("doc_id", F.posexplode(_window_hashes(F.col("text"))).alias("line", "window")).where(
        "window is not null"
    )
    place = F.struct("doc_id", "line")
    first = (
        windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    later = windows.join(first, "window").where(place > F.col("first"))
    return later.groupBy("doc_id").agg(F.collect_set("line").alias("starts"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, n_lines, n_removed, text`` for every row of ``docs``.

    ``text`` is what remains, lines joined as before. Texts of fewer than three
    lines and windows of blank lines never change; a null text stays null and
    has no lines. Rows that share a ``doc_id`` count as one document.
    """

    def keep(starts: Column) -> Column:
        def of(lines: Column) -> Column:
            covered = F.flatten(F.transform(starts, lambda s: F.sequence(s, s + (WINDOW_LINES - 1))))
            kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
            texts = F.transform(kept, lambda i: F.get(lines, i))
            return F.struct(F.size(kept).alias("n_kept"), F.array_join(texts, "\n").alias("text"))

        return bind(F.split("text", "\n"), of)

    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
    return (
        docs.select("doc_id", "text")
        .join(repeated_windows(docs), "doc_id", "left")
        .select("doc_id", "text", n_lines.alias("n_lines"), F.when(F.col("starts").isNotNull(), keep(F.col("starts"))).alias("cut"))
        .select(
            "doc_id",
            "n_lines",
            (F.col("n_lines") - F.coalesce("cut.n_kept", "n_lines")).alias("n_removed"),
            F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.col("cut.text")).alias("text"),
        )
    )
