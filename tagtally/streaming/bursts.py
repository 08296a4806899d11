"""Live alerts for hashtags whose use suddenly exceeds its usual level.

Two scores per tag fade with time: every use counts 1 when it happens, half
after an hour in the recent score, and half after a day in the usual one,
which is scaled to the same unit. A tag bursts while its recent score is high
both in itself and next to the usual one; the alert is raised at the moment
whose uses make it so.

Both scores can be carried forward without the uses behind them, so a tag's
state is four numbers however often it is used. A timer removes it once the tag
has been idle for ``IDLE``, when what is left of its scores no longer matters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tagtally.operators import posts as P
from tagtally.sources.message_log import POSITION
from tagtally.sources.tables import scratch_path
from tagtally.streaming.jobs import log_stream, run_to_end

HOUR = 3_600_000_000  # microseconds, as all times here
IDLE = 60 * 24 * HOUR
RECENT_HALF_LIFE, USUAL_HALF_LIFE = HOUR, 24 * HOUR
MIN_RECENT = 2.5
MIN_RATIO = 3.0

ALERTS = "hashTag string, at bigint, recent double, usual double"
# Scores at `last` without the uses of that moment, and the number of these.
STATE = "last bigint, recent double, usual double, uses bigint"


def _bursts(recent: float, usual: float) -> bool:
    return recent >= MIN_RECENT and recent >= MIN_RATIO * usual


def _alerts(tag: tuple[str], parts: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Carry a tag's scores over its new uses and yield the alerts these raise."""
    if state.hasTimedOut:
        state.remove()
        return
    moments, counts = np.unique(np.concatenate([part["at"].to_numpy() for part in parts]), return_counts=True)
    last, recent, usual, uses = state.get if state.exists else (int(moments[0]), 0.0, 0.0, 0)
    scale = RECENT_HALF_LIFE / USUAL_HALF_LIFE
    found = []
    for at, n in zip(moments.tolist(), counts.tolist()):
        if at < last:
            # Late: too old for an alert of its own, but part of the scores from now on.
            recent += n * 0.5 ** ((last - at) / RECENT_HALF_LIFE)
            usual += n * scale * 0.5 ** ((last - at) / USUAL_HALF_LIFE)
            continue
        if at > last:
            recent = (recent + uses) * 0.5 ** ((at - last) / RECENT_HALF_LIFE)
            usual = (usual + uses * scale) * 0.5 ** ((at - last) / USUAL_HALF_LIFE)
            last, uses = at, 0
        uses += n
        if _bursts(recent + uses, usual + uses * scale) and not _bursts(recent, usual):
            found.append((tag[0], at, recent + uses, usual + uses * scale))
    state.update((last, recent, usual, uses))
    state.setTimeoutTimestamp((last + IDLE) // 1000)
    if found:
        yield pd.DataFrame(found, columns=["hashTag", "at", "recent", "usual"])


def tag_bursts(log: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Alerts of a message stream: ``hashTag, at`` (microseconds), ``recent, usual``.

    A use happens when the log received its message; messages without that time
    are left out. The stream should be about in time order: a message up to
    ``delay`` behind the newest counts towards later alerts but raises none for
    its own moment, and one further behind is dropped. Where a micro-batch ends
    between messages of one moment, the alert comes again with the higher scores
    of all of them; :func:`read_alerts` keeps the last.
    """
    posts = P.valid_posts(log, extra=["timestamp"], dedupe=False).where("timestamp is not null")
    uses = (
        posts.withWatermark("timestamp", delay)
        .dropDuplicatesWithinWatermark(POSITION)
        .select("timestamp", F.unix_micros("timestamp").alias("at"), F.explode("tags").alias("tag"))
        .select("timestamp", "at", F.lower("tag").alias("hashTag"))
    )
    return uses.groupBy("hashTag").applyInPandasWithState(
        _alerts, ALERTS, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """``hashTag, alert_at, recent, usual``: one row per alert written under ``path``."""
    return (
        spark.read.schema(ALERTS)
        .parquet(path)
        .groupBy("hashTag", F.timestamp_micros("at").alias("alert_at"))
        .agg(F.max("recent").alias("recent"), F.max("usual").alias("usual"))
    )


def streaming_tag_bursts(
    spark: SparkSession, root: str, path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Moments at which a tag's use rose suddenly above its usual level, from the stream.

    With the same ``path`` and ``checkpoint`` it goes on where a run stopped and
    repeats no alert.
    """
    out = path or scratch_path(spark, "tag_bursts")
    alerts = tag_bursts(log_stream(spark, root))
    run_to_end(alerts.writeStream.format("parquet").option("path", out), checkpoint or scratch_path(spark, "bursts_cp"))
    return read_alerts(spark, out)
