"""Taking surplus and unwanted uses out of a count table.

All posts, authors and offset ranges here are made up for the tests.
"""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest

from tagtally.operators import corrections as C
from tagtally.operators import posts as P
from tagtally.operators.update import CommitLog, apply_batch_once, update_table
from tagtally.plans.table_jobs import count_table
from tagtally.sources.tables import read_table, replace_partitions
from tests.messages import BASE_MS, log_rows, post_json, LOG_SCHEMA

RANGES = "batch_id long, topic string, partition int, start_offset long, end_offset long"


class Stop(Exception):
    pass


def stop(_):
    raise Stop


def payload(rng, hour, author):
    post = json.loads(post_json(created_at=BASE_MS + hour * 3_600_000, tags=rng.choices("ab", k=rng.randint(1, 3))))
    post["user"]["id"] = author
    return json.dumps(post)


@pytest.fixture(scope="module")
def case(spark):
    rng = random.Random(4)
    posts, rows = {}, []
    for partition in (0, 1):
        bodies = [payload(rng, i // 10, rng.choice([7, 8, 9])) for i in range(60)]
        rows += log_rows(bodies, partition=partition, first_offset=100)
        posts |= {(partition, 100 + i): json.loads(b) for i, b in enumerate(bodies)}
    rows.append(rows[3])  # an archive copy
    plans = [(1, 0, 100, 120), (1, 1, -2, 110), (2, 0, 110, 130), (2, 0, 115, 125), (3, 0, 118, 119), (3, 1, 150, 140), (3, 1, -1, 400)]
    plans += [(4, 1, 140, -1), (5, 1, 155, 400), (6, 0, 100, 160)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    ranges = spark.createDataFrame([(b, "posts", p, s, e) for b, p, s, e in plans], RANGES)
    applied = spark.createDataFrame([(b,) for b in (1, 2, 3, 4, 5, 5)], "batch_id long")
    times = Counter()
    for position in posts:
        partition, offset = position
        for batch in (1, 2, 3, 4, 5):
            spans = [(100 if s == -2 else s, 160 if e == -1 else e) for b, p, s, e in plans if (b, p) == (batch, partition)]
            times[position] += any(0 <= s <= offset < e for s, e in spans)
    return log, ranges, applied, posts, times


def counted(posts, times):
    """Uses per hour, tag and country, each post ``times[position]`` times."""
    result = Counter()
    for position, post in posts.items():
        hour = f"20240101{11 + (post['createdAt'] - BASE_MS) // 3_600_000:02d}"
        for entity in post["hashtagEntities"]:
            result[hour, entity["text"], "US"] += times[position]
    return {k: n for k, n in result.items() if n}


def stored(spark, workdir, posts, times):
    table = count_table(f"{workdir}/counts")
    rows = [(*k, n) for k, n in counted(posts, times).items()] + [("2023010100", "old", None, 5), ("2023010100", "old", None, 5), (None, "x", None, 1)]
    replace_partitions(spark.createDataFrame(rows, table.schema), table)
    return table


def contents(spark, table):
    rows = [tuple(r) for r in read_table(spark, table).collect()]
    assert sum(r == ("2023010100", "old", None, 5) for r in rows) == 2
    return {r[:3]: r[3] for r in rows if r[1] not in ("old", "x") and r[3]}


def test_stretches_count_the_batches_that_read_them(spark, case):
    log, ranges, applied, _, times = case
    found = Counter()
    for r in C.applied_stretches(log, ranges, applied).collect():
        found.update({(r.partition, o): r.times for o in range(r.start, r.end) if o < 160})
    assert found == +times


def test_surplus_is_taken_back_once_whatever_stops_the_job(spark, workdir, case):
    log, ranges, applied, posts, times = case
    table, ledger = stored(spark, workdir, posts, times), C.Ledger(f"{workdir}/ledger")
    once = counted(posts, Counter({k: min(n, 1) for k, n in times.items()}))
    with pytest.raises(Stop):
        C.take_back(spark, log, ranges, applied, table, ledger, after_publish=stop)
    for _ in range(2):
        C.take_back(spark, log, ranges, applied, table, ledger)
        assert contents(spark, table) == once
    # A further batch over offsets already counted adds a surplus of its own.
    more = applied.unionByName(spark.createDataFrame([(6,)], "batch_id long"))
    sixth = Counter({k: 1 for k in posts if k[0] == 0})
    update_table(spark, spark.createDataFrame([(*k, n) for k, n in counted(posts, sixth).items()], table.schema), table)
    C.take_back(spark, log, ranges, more, table, ledger)
    assert contents(spark, table) == counted(posts, Counter({k: min(times[k] + sixth[k], 1) for k in posts}))


def test_an_author_is_taken_out_after_a_repair(spark, workdir, case):
    log, ranges, applied, posts, times = case
    others = {k: p for k, p in posts.items() if p["user"]["id"] != 8}
    for repaired in (False, True):
        table, ledger = stored(spark, f"{workdir}/{repaired}", posts, times), C.Ledger(f"{workdir}/ledger-{repaired}")
        if repaired:
            C.take_back(spark, log, ranges, applied, table, ledger)
        with pytest.raises(Stop):
            C.take_back(spark, log, ranges, applied, table, ledger, allowed=0, author=8, after_publish=stop)
        C.take_back(spark, log, ranges, applied, table, ledger, allowed=0, author=8)
        left = Counter({k: min(n, 1) for k, n in times.items()}) if repaired else times
        assert contents(spark, table) == counted(others, left)


def test_a_backfill_between_stop_and_restart_is_kept(spark, workdir):
    table, commits = count_table(f"{workdir}/counts"), CommitLog(f"{workdir}/commits")
    make = lambda rows: spark.createDataFrame(rows, table.schema)
    replace_partitions(make([("h1", "a", "US", 1), ("h2", "a", "US", 1), ("h3", "a", "US", 1)]), table)
    batch = lambda: make([("h1", "a", "US", 10), ("h2", "a", "US", 10)])
    with pytest.raises(Stop):
        apply_batch_once(spark, 1, batch, table, commits, stop)
    replace_partitions(make([("h2", "a", "US", 500)]), table)
    assert apply_batch_once(spark, 1, batch, table, commits) == "republished"
    assert {r.hour: r["count"] for r in read_table(spark, table).collect()} == {"h1": 11, "h2": 510, "h3": 1}


def test_counts_of_the_log_agree_with_the_tests_own(spark, case):
    log, _, _, posts, _ = case
    assert {tuple(r)[:3]: r[3] for r in P.hourly_tag_counts(log).collect()} == counted(posts, Counter(dict.fromkeys(posts, 1)))
