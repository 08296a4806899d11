"""Jobs about authors, countries and tag groups against plain-Python readings."""

from __future__ import annotations

import datetime
import json
import random
from collections import defaultdict
from itertools import combinations
from statistics import median

import pytest

from tagtally.operators.asof import latest_update
from tagtally.plans import analytics, audience_jobs
from tests import reading


def integer(value):
    return value if isinstance(value, int) and not isinstance(value, bool) else None


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def posts(root):
    """Valid posts with their author, by log position."""
    found = []
    for (_, partition, offset), (row, post) in reading.posts(f"{root}/post_messages.parquet").items():
        user = json.loads(bytes(row["value"])).get("user")
        author = integer(user.get("id")) if isinstance(user, dict) else None
        found.append(post | {"author": author, "position": (partition, offset), "tags": [t.lower() for t in post["tags"]]})
    return found


def test_reach_uses_the_followers_at_posting_time(spark, root, posts):
    updates = defaultdict(list)
    for (_, partition, offset), row in reading.messages(f"{root}/post_messages.parquet", "profile_updates").items():
        try:
            body = json.loads(bytes(row["value"] or b"").decode())
        except ValueError:
            continue
        if isinstance(body, dict) and integer(body.get("userId")) is not None and integer(body.get("followersCount")) is not None:
            stamp = row["timestamp"].replace(tzinfo=datetime.timezone.utc) - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
            updates[body["userId"]].append((stamp // datetime.timedelta(microseconds=1), partition, offset, body["followersCount"]))
    want = defaultdict(lambda: [0, 0, 0])
    for post in posts:
        known = [u for u in updates[post["author"]] if u[0] <= post["millis"] * 1000]
        for tag in set(post["tags"]):
            cell = want[post["hour"], tag, post["country"]]
            cell[0] += 1
            if known:
                cell[1] += 1
                cell[2] += max(known)[3]
    got = {tuple(r)[:3]: list(r)[3:] for r in audience_jobs.hourly_tag_reach(spark, root).collect()}
    assert got == want
    assert any(cell[1] for cell in want.values())


def test_latest_update_over_buckets_and_ties(spark):
    rng = random.Random(2)
    events = [(rng.choice(["a", "b", None]), rng.randrange(100), i) for i in range(200)]
    updates = [(rng.choice(["a", "b", None]), rng.randrange(100), i, i * 10) for i in range(60)]
    joined = latest_update(
        spark.createDataFrame(events, "who string, at long, id long"),
        spark.createDataFrame(updates, "who string, at long, tie long, value long"), "who", "value", ["tie"], bucket=7,
    )
    for row in joined.collect():
        known = [u[1:] for u in updates if u[0] is not None and u[0] == row.who and u[1] <= row["at"]]
        assert row.value == (max(known)[2] if known else None)
    assert sorted(r.id for r in joined.collect()) == list(range(200))


def test_sessions_end_after_half_an_hour(spark, root, posts):
    by_author = defaultdict(list)
    for post in posts:
        if post["author"] is not None:
            by_author[post["author"]].append(post)
    want = set()
    for author, own in by_author.items():
        own.sort(key=lambda p: p["millis"])
        starts = [i for i, p in enumerate(own) if not i or p["millis"] - own[i - 1]["millis"] > 1_800_000]
        for a, b in zip(starts, [*starts[1:], len(own)]):
            want.add((author, own[a]["when"], own[b - 1]["when"], b - a, len({t for p in own[a:b] for t in p["tags"]})))
    assert {tuple(r) for r in audience_jobs.author_sessions(spark, root).collect()} == want


def test_sessions_join_posts_exactly_half_an_hour_apart(spark):
    half = 1_800_000
    rows = [(1, 5, ["a"]), (1, 5 + half, ["A", "b"]), (1, 6 + 2 * half, ["c"]), (None, 0, ["x"]), (2, -1, ["z"]), (2, half - 1, ["z"])]
    found = audience_jobs.sessions(spark.createDataFrame(rows, "author long, millis long, tags array<string>"), half).collect()
    assert sorted((r.author, r.posts, r.tags) for r in found) == [(1, 1, 1), (1, 2, 2), (2, 2, 1)]


def test_tags_flow_from_the_first_country(spark, root, posts):
    first = {}
    for post in posts:
        for tag in post["tags"]:
            first[tag, post["country"]] = min(post["millis"], first.get((tag, post["country"]), post["millis"]))
    by_tag = defaultdict(dict)
    for (tag, country), millis in first.items():
        by_tag[tag][country] = millis
    leads = defaultdict(list)
    for countries in by_tag.values():
        for a, at in countries.items():
            for b, later in countries.items():
                if at < later:
                    leads[a, b].append(later - at)
    got = {(r.from_country, r.to_country): (r.tags, pytest.approx(r.median_lead_hours)) for r in audience_jobs.country_tag_flow(spark, root).collect()}
    assert got == {pair: (len(own), median(own) / 3_600_000) for pair, own in leads.items()}


def test_frequent_sets_of_any_size(spark):
    rng = random.Random(9)
    sets = [sorted(set(rng.choices("abcdefg", weights=[9, 8, 7, 6, 2, 1, 1], k=rng.randint(1, 7)))) for _ in range(120)]
    found = audience_jobs.frequent_sets(spark, spark.createDataFrame([(s,) for s in sets], "items array<string>"), 5, 0.1)
    want = {}
    for size in range(1, 8):
        for group in combinations("abcdefg", size):
            n = sum(set(group) <= set(s) for s in sets)
            if n >= 12:
                want[group] = n
    assert {tuple(r.tags): r.posts for r in found.collect()} == want
    assert max(map(len, want)) > 3


def test_level_shifts_split_where_two_levels_fit_best(spark):
    rng = random.Random(1)
    days = [f"202503{d:02d}" for d in range(1, 21)]
    uses = {"planted": [3] * 8 + [50] * 12, "even": [4] * 20, "once": [0] * 19 + [7], "large": [2**40 + rng.randrange(9) for _ in days]}
    uses |= {f"t{i}": [rng.choice([0, 0, 3, 9]) for _ in days] for i in range(20)}
    rows = [(f"{d}{h:02d}", tag, "US", n) for tag, own in uses.items() for d, n in zip(days, own) if n for h in [rng.randrange(24)]]
    rows += [("2025022823", "planted", "US", 999), (None, "planted", "US", 999)]
    got = {r.hashTag: r for r in analytics.level_shifts(spark.createDataFrame(rows, "hour string, hashTag string, country string, count long"), days[0], days[-1]).collect()}
    error = lambda part: sum((n - sum(part) / len(part)) ** 2 for n in part)
    assert set(got) == {tag for tag, own in uses.items() if len(set(own)) > 1}
    for tag, row in got.items():
        own = uses[tag]
        errors = {k: error(own[:k]) + error(own[k:]) for k in range(5, 16)}
        best = min(k for k, e in errors.items() if e <= min(errors.values()) * (1 + 1e-9))
        assert (row.shift_day, row.level_before) == (days[best], pytest.approx(sum(own[:best]) / best)), tag
        assert row.clarity == pytest.approx(1 - errors[best] / error(own), abs=1e-9)
    assert got["planted"].shift_day == "20250309" and got["planted"].clarity == 1
