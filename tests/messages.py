"""Builders for small message logs used by the tests.

All posts, users and tags here are made up for the tests.
"""

from __future__ import annotations

import json

LOG_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

# 2024-01-01 11:00 UTC
BASE_MS = 1704106800000


def post_json(
    created_at=BASE_MS,
    country="US",
    tags=("a",),
    post_id=None,
    *,
    omit=(),
    pretty=False,
) -> str:
    """A post payload; ``omit`` drops top-level fields, ``None`` keeps them null."""
    body = {
        "createdAt": created_at,
        "id": post_id,
        "text": "made-up text with a #notcounted word",
        "user": {"id": 7, "screenName": "someone", "createdAt": 1262304000000},
        "place": None if country is None else {"countryCode": country, "name": "Town"},
        "hashtagEntities": None if tags is None else [{"start": 0, "end": 1, "text": t} for t in tags],
    }
    if post_id is None:
        body.pop("id")
    for name in omit:
        body.pop(name, None)
    return json.dumps(body, indent=2 if pretty else None, ensure_ascii=False)


def log_rows(payloads, topic="posts", partition=0, first_offset=0):
    """Rows in the message-log schema, one per payload (str, bytes or None)."""
    import datetime

    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        rows.append(
            (
                b"u7",
                bytearray(value) if value is not None else None,
                topic,
                partition,
                first_offset + i,
                datetime.datetime(2024, 1, 1, 12, 0, 0),
                0,
            )
        )
    return rows


def log_frame(spark, payloads, **kwargs):
    return spark.createDataFrame(log_rows(payloads, **kwargs), LOG_SCHEMA)
