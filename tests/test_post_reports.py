"""Jobs that read posts, against the plain-Python reading in :mod:`tests.reading`."""

from __future__ import annotations

import collections
import datetime
import json
import os

import pytest

from tagtally.plans import log_jobs, posts_jobs, table_jobs, tag_graph_jobs
from tests import reading

SCALES = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, reading.posts(os.path.join(root, "post_messages.parquet"))


def _as_dict(df, key, value):
    return {tuple(r[k] for k in key): tuple(r[v] for v in value) for r in df.collect()}


def test_hourly_tag_counts(spark, scale):
    root, posts = scale
    expected = collections.Counter()
    for _, p in posts.values():
        for t in p["tags"]:
            expected[(p["hour"], t.lower(), p["country"])] += 1
    got = _as_dict(posts_jobs.hourly_tag_counts(spark, root), ["hour", "hashTag", "country"], ["count"])
    assert got == {k: (v,) for k, v in expected.items()}


def test_unpadded_counts(spark, scale):
    root, posts = scale
    expected = collections.Counter()
    for _, p in posts.values():
        for t in p["tags"]:
            expected[(p["hour_unpadded"], t.lower(), p["country"])] += 1
    got = _as_dict(posts_jobs.hourly_tag_counts_unpadded(spark, root), ["hour", "hashTag", "country"], ["count"])
    assert got == {k: (v,) for k, v in expected.items()}


def test_extract_posts_and_hour_keys(spark, scale):
    root, posts = scale
    got = _as_dict(posts_jobs.extract_posts(spark, root), ["topic", "partition", "offset"], ["hour", "country", "hashTag"])
    assert got == {k: (p["hour"], p["country"], p["tags"]) for k, (_, p) in posts.items()}
    keys = posts_jobs.message_hour_keys(spark, root).collect()
    assert {(r.topic, r.partition, r.offset): (r.hour, r.hour_unpadded) for r in keys} == {
        k: (p["hour"], p["hour_unpadded"]) for k, (_, p) in posts.items()
    }
    for r in keys:
        when = r.created_at.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        assert when == posts[(r.topic, r.partition, r.offset)][1]["when"]


def test_tag_occurrences(spark, scale):
    root, posts = scale
    expected = {
        (k[0], k[1], k[2], i): (p["hour"], p["country"], t.lower())
        for k, (_, p) in posts.items()
        for i, t in enumerate(p["tags"])
    }
    got = _as_dict(
        posts_jobs.tag_occurrences(spark, root), ["topic", "partition", "offset", "position"], ["hour", "country", "hashTag"]
    )
    assert got == expected


def test_distinct_posts(spark, scale):
    root, posts = scale
    seen = collections.defaultdict(set)
    for k, (_, p) in posts.items():
        identity = ("id", p["id"]) if p["id"] is not None else ("at", k)
        for t in p["tags"]:
            seen[(p["hour"], t.lower(), p["country"])].add(identity)
    got = _as_dict(posts_jobs.hourly_tag_counts_distinct_posts(spark, root), ["hour", "hashTag", "country"], ["posts"])
    assert got == {k: (len(v),) for k, v in seen.items()}


def test_malformed_report(spark, scale):
    root, _ = scale
    msgs = reading.messages(os.path.join(root, "post_messages.parquet"))
    expected = {}
    for k, row in msgs.items():
        reason, _ = reading.classify(row["value"])
        if reason is not None:
            expected[k] = (reason,)
    got = _as_dict(posts_jobs.malformed_message_report(spark, root), ["topic", "partition", "offset"], ["reason"])
    assert got == expected


def test_volume_histogram_and_lateness(spark, scale):
    root, posts = scale
    volume = collections.defaultdict(lambda: [0, 0])
    histogram = collections.Counter()
    late = collections.defaultdict(lambda: [0, 0, None])
    for _, (row, p) in posts.items():
        volume[(p["hour"], p["country"])][0] += 1
        volume[(p["hour"], p["country"])][1] += len(p["tags"])
        histogram[len(p["tags"])] += 1
        logged = row["timestamp"]
        if logged.tzinfo is not None:
            logged = logged.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        logged_ms = (logged - datetime.datetime(1970, 1, 1)) // datetime.timedelta(milliseconds=1)
        delay = logged_ms - p["millis"]
        hour_start = p["millis"] - p["millis"] % 3_600_000
        entry = late[p["hour"]]
        entry[0] += 1
        entry[1] += int(logged_ms > hour_start + 7_200_000)
        entry[2] = delay if entry[2] is None else max(entry[2], delay)
    assert _as_dict(posts_jobs.hourly_post_volume(spark, root), ["hour", "country"], ["posts", "tag_uses"]) == {
        k: tuple(v) for k, v in volume.items()
    }
    assert _as_dict(posts_jobs.tags_per_post_histogram(spark, root), ["tags"], ["posts"]) == {
        (k,): (v,) for k, v in histogram.items()
    }
    assert _as_dict(posts_jobs.late_arrival_profile(spark, root), ["hour"], ["posts", "late_posts", "max_delay_ms"]) == {
        (k,): tuple(v) for k, v in late.items()
    }


def test_empty_hours_and_collisions(spark, scale):
    root, posts = scale
    start = datetime.datetime(2025, 3, 1)
    span = {(start + datetime.timedelta(hours=h)).strftime("%Y%m%d%H") for h in range(720)}
    hours = {p["hour"]: p["hour_unpadded"] for _, p in posts.values()}
    assert {r.hour for r in posts_jobs.empty_hours(spark, root).collect()} == span - set(hours)
    by_key = collections.defaultdict(set)
    for h, u in hours.items():
        by_key[u].add(h)
    expected = {(h,): (u, len(by_key[u])) for h, u in hours.items() if len(by_key[u]) > 1}
    assert _as_dict(posts_jobs.unpadded_key_collisions(spark, root), ["hour"], ["unpadded_key", "hours"]) == expected


def test_country_and_case_variants(spark, scale):
    root, posts = scale
    per_country = collections.Counter(p["country"] for _, p in posts.values())

    def normal(c):
        stripped = c.strip()
        return "".join(ch.upper() if "a" <= ch <= "z" else ch for ch in stripped)

    variants = collections.Counter(normal(c) for c in per_country)
    assert _as_dict(posts_jobs.country_code_variants(spark, root), ["country"], ["normalized", "posts", "variants"]) == {
        (c,): (normal(c), n, variants[normal(c)]) for c, n in per_country.items()
    }
    spellings = collections.defaultdict(set)
    uses = collections.Counter()
    for _, p in posts.values():
        for t in p["tags"]:
            spellings[t.lower()].add(t)
            uses[t.lower()] += 1
    assert _as_dict(posts_jobs.tag_case_variants(spark, root), ["hashTag"], ["spellings", "uses"]) == {
        (t,): (len(s), uses[t]) for t, s in spellings.items()
    }


def test_cooccurrence(spark, scale):
    root, posts = scale
    pairs = collections.Counter()
    for _, p in posts.values():
        tags = sorted({t.lower() for t in p["tags"]})
        for i, a in enumerate(tags):
            for b in tags[i + 1:]:
                pairs[(a, b)] += 1
    got = _as_dict(tag_graph_jobs.tag_cooccurrence(spark, root), ["tag_a", "tag_b"], ["posts"])
    assert got == {k: (v,) for k, v in pairs.items()}


def test_resent_posts(spark, scale):
    root, _ = scale
    found = collections.defaultdict(list)
    for k, row in reading.messages(os.path.join(root, "post_messages.parquet")).items():
        value = row["value"]
        if value is None:
            continue
        try:
            doc = json.loads(bytes(value).decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if isinstance(doc, dict) and isinstance(doc.get("id"), int) and not isinstance(doc.get("id"), bool):
            found[doc["id"]].append(row["timestamp"])
    expected = {(i,): len(ts) for i, ts in found.items() if len(ts) >= 2}
    got = {(r.post_id,): r.copies for r in log_jobs.resent_posts(spark, root).collect()}
    assert got == expected


def test_reconcile(spark, scale):
    root, posts = scale
    import pyarrow.parquet as pq

    stored = collections.Counter()
    for r in pq.read_table(os.path.join(root, "stored_tag_counts.parquet")).to_pylist():
        if r["hour"] is not None:
            stored[(r["hour"], r["hashTag"], r["country"])] += r["count"]
    hours = {k[0] for k in stored}
    log = collections.Counter()
    for _, p in posts.values():
        if p["hour"] in hours:
            for t in p["tags"]:
                log[(p["hour"], t.lower(), p["country"])] += 1
    expected = {
        k: (stored.get(k), log.get(k)) for k in set(stored) | set(log) if stored.get(k) != log.get(k)
    }
    got = _as_dict(table_jobs.reconcile_stored_counts(spark, root), ["hour", "hashTag", "country"], ["stored_count", "log_count"])
    assert got == expected


def test_initial_load_and_backfill(spark, scale):
    root, posts = scale
    import pyarrow.parquet as pq

    counts = collections.Counter()
    for _, p in posts.values():
        for t in p["tags"]:
            counts[(p["hour"], t.lower(), p["country"])] += 1
    loaded = table_jobs.initial_table_load(spark, root).collect()
    assert {(r.hour, r.hashTag, r.country): r["count"] for r in loaded} == dict(counts)
    assert len(loaded) == len(counts)

    chosen = {"2025031000", "2025031001", "2025031023", "2025010100"}
    stored = [tuple(r.values()) for r in pq.read_table(os.path.join(root, "stored_tag_counts.parquet")).to_pylist()]
    expected = collections.Counter(r for r in stored if r[0] not in chosen)
    expected.update((h, t, c, n) for (h, t, c), n in counts.items() if h in chosen)
    got = collections.Counter(tuple(r) for r in table_jobs.backfill_hours(spark, root, sorted(chosen)).collect())
    assert got == expected
