"""The forecast and the anomaly model against plain-Python versions of the same models."""

from __future__ import annotations

import collections
import datetime
import math
import os

import pyarrow.parquet as pq

from tagtally.plans import analytics


def _hour_number(key):
    when = datetime.datetime.strptime(key, "%Y%m%d%H")
    return int((when - datetime.datetime(1970, 1, 1)).total_seconds() // 3600)


def _key(number):
    return (datetime.datetime(1970, 1, 1) + datetime.timedelta(hours=number)).strftime("%Y%m%d%H")


def _stored(root):
    return [r for r in pq.read_table(os.path.join(root, "stored_tag_counts.parquet")).to_pylist() if r["hour"]]


def test_forecast_is_the_seasonal_average_of_the_busiest_tags(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    totals = collections.Counter()
    for r in _stored(root):
        totals[(_hour_number(r["hour"]), r["hashTag"])] += r["count"]
    last = max(h for h, _ in totals)
    recent = collections.Counter()
    for (h, tag), n in totals.items():
        if h > last - 24 * 7:
            recent[tag] += n
    leaders = sorted(recent, key=lambda t: (-recent[t], t))[:20]
    expected = {
        (tag, _key(last + step)): sum(totals.get((last + step - 24 * d, tag), 0) for d in range(1, 8)) / 7
        for tag in leaders
        for step in range(1, 25)
    }
    got = {(r.hashTag, r.hour): r.forecast for r in analytics.tag_volume_forecast(spark, root).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-12, abs_tol=1e-12)


def test_anomaly_scores_follow_the_pair_baseline(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    counts = collections.Counter()
    for r in _stored(root):
        counts[(r["hour"], r["hashTag"], r["country"])] += r["count"]
    series = collections.defaultdict(dict)
    for (hour, tag, country), n in counts.items():
        series[(tag, country)][_hour_number(hour)] = n
    got = {(r.hour, r.hashTag, r.country): r for r in analytics.hourly_volume_anomaly_model(spark, root).collect()}
    assert len(got) == len(counts)
    for (tag, country), hours in series.items():
        span = max(hours) - min(hours) + 1
        s = sum(hours.values())
        ss = sum(v * v for v in hours.values())
        mean = s / span
        std = math.sqrt((span * ss - s * s) / (span * span))
        for h, n in hours.items():
            row = got[(_key(h), tag, country)]
            assert row["count"] == n
            assert math.isclose(row.mean, mean, rel_tol=1e-12)
            assert math.isclose(row.std, std, rel_tol=1e-9, abs_tol=1e-12)
            if std > 0:
                assert math.isclose(row.z_score, (n - mean) / std, rel_tol=1e-9, abs_tol=1e-9)
            else:
                assert row.z_score is None
