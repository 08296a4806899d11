"""Archiving, derived tables and author counts, also after a stop. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagtally.operators.archive import archive_partitions
from tagtally.operators.update import update_table
from tagtally.plans import upkeep_jobs
from tagtally.plans.table_jobs import count_table
from tagtally.sources.tables import read_table, replace_partitions
from tests.messages import log_frame
from tests.test_corrections import payload


class Stop(Exception):
    pass


def stop_after(step):
    def tell(done):
        if done == step:
            raise Stop

    return tell


ROWS = [("2025030101", "a", "US", 1), ("2025030101", "a", "US", 1), ("2025030102", "a", "US", 5), ("2025030203", "b", None, 2)]
KEPT = [("2025031500", "a", "US", 7), ("2025031500", "a", "US", 7), (None, "n", None, 3)]


def totals(spark, *tables):
    rows = [r for t in tables for r in read_table(spark, t).collect()]
    found = Counter()
    for r in rows:
        found[r.hashTag, r.country] += r["count"]
    return found


@pytest.mark.parametrize("step", ["set aside", "added", "removed"])
def test_archiving_goes_on_after_a_stop(spark, workdir, step):
    hourly, daily = count_table(f"{workdir}/hours"), upkeep_jobs.daily_table(f"{workdir}/days")
    replace_partitions(spark.createDataFrame(ROWS + KEPT, hourly.schema), hourly)
    before = totals(spark, hourly)
    day = F.substring("hour", 1, 8)
    to_days = lambda rows: rows.groupBy(F.substring("hour", 1, 8).alias("day"), "hashTag", "country").agg(F.sum("count").alias("count"))
    run = lambda tell=None: archive_partitions(spark, hourly, daily, day < "20250315", to_days, f"{workdir}/journal", tell)
    with pytest.raises(Stop):
        run(stop_after(step))
    run()
    assert sorted(map(tuple, read_table(spark, hourly).collect()), key=str) == sorted(KEPT, key=str)
    assert {tuple(r) for r in read_table(spark, daily).collect()} == {("20250301", "a", "US", 7), ("20250302", "b", None, 2)}
    # Uses that reach an archived hour later move with the next run.
    update_table(spark, spark.createDataFrame([("2025030101", "a", "US", 10)], hourly.schema), hourly)
    run()
    assert totals(spark, hourly, daily) == before + Counter({("a", "US"): 10})
    assert read_table(spark, hourly).count() == len(KEPT)


def test_archiving_stops_before_it_would_lose_a_change(spark, workdir):
    hourly, daily = count_table(f"{workdir}/hours"), upkeep_jobs.daily_table(f"{workdir}/days")
    replace_partitions(spark.createDataFrame(ROWS, hourly.schema), hourly)
    to_days = lambda rows: rows.groupBy(F.substring("hour", 1, 8).alias("day"), "hashTag", "country").agg(F.sum("count").alias("count"))
    run = lambda tell=None: archive_partitions(spark, hourly, daily, F.col("hour") < "2", to_days, f"{workdir}/journal", tell)
    run()
    assert read_table(spark, hourly).count() == len(ROWS)
    run = lambda tell=None: archive_partitions(spark, hourly, daily, F.col("hour") < "3", to_days, f"{workdir}/journal", tell)
    with pytest.raises(Stop):
        run(stop_after("added"))
    update_table(spark, spark.createDataFrame([("2025030102", "a", "US", 10)], hourly.schema), hourly)
    with pytest.raises(RuntimeError, match="2025030102"):
        run()
    assert read_table(spark, hourly).where("hour = '2025030102'").first()["count"] == 15


def test_daily_table_equals_one_derived_anew(spark, data_dir, workdir):
    def stop(_):
        raise Stop

    root = f"{data_dir}/sf0.001"
    with pytest.raises(Stop):
        upkeep_jobs.refresh_daily_table(spark, root, f"{workdir}/hours", stop)
    got = upkeep_jobs.refresh_daily_table(spark, root, f"{workdir}/hours").collect()
    sums = defaultdict(list)
    for r in read_table(spark, count_table(f"{workdir}/hours")).collect():
        sums[r.hour and r.hour[:8], r.hashTag, r.country].append(r["count"])
    want = {k: sum(known) if (known := [n for n in own if n is not None]) else None for k, own in sums.items()}
    assert len(got) == len(want)
    assert {tuple(r)[:3]: r["count"] for r in got} == want


def test_author_sketches_do_not_depend_on_the_split(spark, workdir):
    rng = random.Random(7)
    bodies = [payload(rng, 0, rng.randrange(400)) for _ in range(1500)]
    log = log_frame(spark, bodies)
    table = upkeep_jobs.author_table(f"{workdir}/authors")
    for low, high in ((0, 300), (200, 1500), (0, 300)):
        update_table(spark, upkeep_jobs.author_sketches(log.where(F.col("offset").between(low, high))), table)
    exact = defaultdict(set)
    for r in upkeep_jobs.P.valid_posts(log, with_author=True).collect():
        for tag in r.tags:
            exact[r.hour, tag, r.country].add(r.author)
    got = {tuple(r)[:3]: r.n for r in read_table(spark, table).select("hour", "hashTag", "country", F.hll_sketch_estimate("authors").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(n - len(exact[k])) <= 0.08 * len(exact[k]) for k, n in got.items())
