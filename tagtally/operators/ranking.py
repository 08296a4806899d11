"""Top-k rows per group.

``row_number() <= k`` over a window lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so each input partition sends at most
``k`` rows per group. A group holding a large share of all rows (one busy
hour) therefore never reaches a single task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``; give a total order for exact ties."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k)
