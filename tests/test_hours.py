from __future__ import annotations

import collections
import datetime

from pyspark.sql import functions as F

from tagtally.functions import hours
from tagtally.plans.table_jobs import migrate_unpadded_counts


def test_unpadded_candidates_cover_every_hour_sharing_a_key(spark):
    start = datetime.datetime(2024, 1, 1)
    every = [start + datetime.timedelta(hours=h) for h in range(366 * 24)]
    by_key = collections.defaultdict(set)
    for t in every:
        by_key[f"{t.year}{t.month}{t.day}{t.hour}"].add(t.strftime("%Y%m%d%H"))
    df = spark.createDataFrame([(k,) for k in by_key], "k string")
    got = {r.k: set(r.c) for r in df.select("k", hours.unpadded_candidates(F.col("k")).alias("c")).collect()}
    assert got == by_key
    assert got["20241111"] == {"2024010111", "2024011101", "2024110101"}


def test_hour_numbers_round_trip_and_reject_unreal_hours(spark):
    keys = ["2025030100", "2024022923", "0001010100", "9999123123", "2025022910", "2025033124", "202503010", None, "20250301xx"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.select("k", hours.hour_key_from_number(hours.hour_number(F.col("k"))).alias("back")).collect()
    assert {r.k: r.back for r in rows} == {
        "2025030100": "2025030100",
        "2024022923": "2024022923",
        "0001010100": "0001010100",
        "9999123123": "9999123123",
        "2025022910": None,
        "2025033124": None,
        "202503010": None,
        None: None,
        "20250301xx": None,
    }


def test_migration_statuses(spark):
    legacy = spark.createDataFrame(
        [("2025347", "a", "US", 3), ("20241111", "b", "US", 5), ("2025xx", "c", None, 1)],
        "hour string, hashTag string, country string, count bigint",
    )
    got = {r.unpadded_hour: (r.hour, r.status) for r in migrate_unpadded_counts(legacy).collect()}
    assert got == {
        "2025347": ("2025030407", "migrated"),
        "20241111": (None, "ambiguous"),
        "2025xx": (None, "invalid"),
    }
