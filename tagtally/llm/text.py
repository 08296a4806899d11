"""Text expressions shared by the corpus operators.

A word is a maximal run of characters other than ASCII white space, and only
the letters A to Z are lower-cased, so results do not depend on a locale or a
Unicode version.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for text without any."""
    return F.filter(F.split(text, "[\x20\x09-\x0d]+"), lambda w: w != "")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_characters(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it.

    A column used inside another array function's lambda would otherwise be
    computed anew for every element.
    """
    return F.transform(F.array(value), body)[0]


def running_sums(values: Column, part: int = 256) -> Column:
    """The sum of ``values`` up to and with each place.

    Adding to an array copies it, so sums are made within parts first and then
    over the parts, which keeps long arrays cheap.
    """

    def short(numbers: Column) -> Column:
        def add(done: Column, n: Column) -> Column:
            return F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + n))

        return F.aggregate(numbers, F.array().cast("array<int>"), add)

    def parts(numbers: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(numbers), F.lit(part)), lambda i: i < F.size(numbers))
        return F.transform(starts, lambda i: short(F.slice(numbers, i + 1, part)))

    def joined(sums: Column) -> Column:
        def whole(before: Column) -> Column:
            return F.flatten(
                F.transform(sums, lambda own, i: F.transform(own, lambda n: n + F.when(i > 0, F.get(before, i - 1)).otherwise(0)))
            )

        return bind(short(F.transform(sums, lambda own: F.element_at(own, -1))), whole)

    return bind(bind(values.cast("array<int>"), parts), joined)
