"""Partition-scoped merge of new partial aggregates into stored ones.

For a table with a partition column, key columns and a measure, a batch of
new rows *touches* the partitions (null included) its rows fall in. The merge
returns the full new content of exactly those partitions: one row per
partition and key, whose measure combines every stored and new value with that
key. Stored rows of untouched partitions never appear.

Columns match by name, keys and partitions compare null-safely, and the
combined measure is cast back to its declared type (``sum`` widens ints).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def touched_partitions(batch: DataFrame, partition: str) -> tuple[list, bool]:
    """Distinct partition values of ``batch`` and whether null is among them.

    Each is a folder of the table, whose names the driver lists anyway.
    """
    values = [r[0] for r in batch.select(partition).distinct().collect()]
    return [v for v in values if v is not None], None in values


def touched_rows(old: DataFrame, new: DataFrame, partition: str) -> DataFrame:
    """Stored rows whose partition equals, null-safely, a partition of ``new``.

    The distinct partition values are few compared with rows (hours per
    batch), and the adaptive planner broadcasts them when they are small.
    """
    touched = new.select(F.col(partition).alias("_touched")).distinct()
    return old.join(touched, old[partition].eqNullSafe(touched["_touched"]), "left_semi")


def merge_aggregates(
    old: DataFrame,
    new: DataFrame,
    partition: str,
    keys: Sequence[str],
    measure: str,
    combine: Callable[[str], Column] = F.sum,
    measure_type: T.DataType | None = None,
) -> DataFrame:
    """New content of the partitions ``new`` touches.

    ``old`` may be the whole stored table; only touched partitions are
    returned. Rows repeated in all
    columns each take part. Partial aggregation before the shuffle absorbs a
    hot key.
    """
    columns = [partition, *keys, measure]
    old_rows = touched_rows(old.select(*columns), new, partition)
    return combine_rows(old_rows, new, partition, keys, measure, combine, measure_type)


def combine_rows(
    old: DataFrame,
    new: DataFrame,
    partition: str,
    keys: Sequence[str],
    measure: str,
    combine: Callable[[str], Column] = F.sum,
    measure_type: T.DataType | None = None,
) -> DataFrame:
    """One row per partition and key of ``old`` and ``new`` together."""
    columns = [partition, *keys, measure]
    combined = combine(measure)
    if measure_type is not None:
        combined = combined.cast(measure_type)
    return (
        new.select(*columns)
        .unionByName(old.select(*columns))
        .groupBy(partition, *keys)
        .agg(combined.alias(measure))
        .select(*columns)
    )
