"""A plain-Python reading of the post rules, used to cross-check the Spark jobs.

It shares no code with the library: JSON comes from :mod:`json`, times from
:mod:`datetime`, numbers from :mod:`decimal`.
"""

from __future__ import annotations

import datetime
import json
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

MIN_MS = -62135596800000
MAX_MS = 253402300799999


def _reject_constant(name):
    raise ValueError(name)


def classify(value):
    """``(reason, post)`` of a payload; ``post`` is a dict when the reason is None."""
    if value is None:
        return "null_value", None
    try:
        text = bytes(value).decode("utf-8")
        doc = json.loads(text, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_json", None
    created = doc.get("createdAt")
    millis = None
    if isinstance(created, bool) or created is None:
        millis = None
    elif isinstance(created, int):
        millis = created
    elif isinstance(created, float):
        millis = int(Decimal(repr(created)))
    elif isinstance(created, str):
        try:
            number = Decimal(created.strip())
            millis = int(number) if number.is_finite() else None
        except InvalidOperation:
            millis = None
    if millis is None or not MIN_MS <= millis <= MAX_MS:
        return "bad_created_at", None
    place = doc.get("place")
    country = place.get("countryCode") if isinstance(place, dict) else None
    if country is None:
        return "no_country", None
    entities = doc.get("hashtagEntities")
    tags = []
    if isinstance(entities, list):
        tags = [e["text"] for e in entities if isinstance(e, dict) and e.get("text") is not None]
    if not tags:
        return "no_tags", None
    when = datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=millis)
    post_id = doc.get("id")
    return None, {
        "millis": millis,
        "when": when,
        "hour": f"{when.year:04d}{when.month:02d}{when.day:02d}{when.hour:02d}",
        "hour_unpadded": f"{when.year}{when.month}{when.day}{when.hour}",
        "country": str(country) if not isinstance(country, str) else country,
        "tags": [t if isinstance(t, str) else json.dumps(t) for t in tags],
        "id": post_id if isinstance(post_id, int) and not isinstance(post_id, bool) else None,
    }


def messages(path, topic="posts"):
    """``{(topic, partition, offset): row}`` of one topic, archive copies merged."""
    rows = {}
    for r in pq.read_table(path).to_pylist():
        if r["topic"] == topic:
            rows[(r["topic"], r["partition"], r["offset"])] = r
    return rows


def posts(path):
    """``{position: (row, post)}`` of the valid posts."""
    out = {}
    for position, row in messages(path).items():
        reason, post = classify(row["value"])
        if reason is None:
            out[position] = (row, post)
    return out
