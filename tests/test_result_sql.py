"""Jobs against DuckDB SQL stating their results, over the bundled table sets."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pytest

from tagtally.plans import analytics, log_jobs, table_jobs

TABLES = ["post_messages", "stored_tag_counts", "tag_count_batches", "offset_ranges", "batch_commits", "orders"]

CASES = {
    "daily_tag_counts": (analytics.daily_tag_counts, analytics.DAILY_TAG_COUNTS_SQL),
    "country_daily_totals": (analytics.country_daily_totals, analytics.COUNTRY_DAILY_TOTALS_SQL),
    "top_tags_per_hour": (analytics.top_tags_per_hour, analytics.TOP_TAGS_PER_HOUR_SQL),
    "top_tags_per_country_day": (analytics.top_tags_per_country_day, analytics.TOP_TAGS_PER_COUNTRY_DAY_SQL),
    "trending_tags": (analytics.trending_tags, analytics.TRENDING_TAGS_SQL),
    "tag_rolling_24h": (analytics.tag_rolling_24h, analytics.TAG_ROLLING_24H_SQL),
    "tag_spike_alerts": (analytics.tag_spike_alerts, analytics.TAG_SPIKE_ALERTS_SQL),
    "tag_first_seen": (analytics.tag_first_seen, analytics.TAG_FIRST_SEEN_SQL),
    "tag_country_spread": (analytics.tag_country_spread, analytics.TAG_COUNTRY_SPREAD_SQL),
    "country_tag_lift": (analytics.country_tag_lift, analytics.COUNTRY_TAG_LIFT_SQL),
    "country_day_rollup": (analytics.country_day_rollup, analytics.COUNTRY_DAY_ROLLUP_SQL),
    "partition_summary": (analytics.partition_summary, analytics.PARTITION_SUMMARY_SQL),
    "incremental_table_update": (table_jobs.incremental_table_update, table_jobs.INCREMENTAL_TABLE_UPDATE_SQL),
    "merge_max": (table_jobs.merge_max, table_jobs.MERGE_MAX_SQL),
    "merge_min": (table_jobs.merge_min, table_jobs.MERGE_MIN_SQL),
    "merge_counts": (table_jobs.merge_counts, table_jobs.MERGE_COUNTS_SQL),
    "touched_partition_rows": (table_jobs.touched_partition_rows, table_jobs.TOUCHED_PARTITION_ROWS_SQL),
    "replace_partitions": (table_jobs.replace_partitions_job, table_jobs.REPLACE_PARTITIONS_SQL),
    "table_round_trip": (table_jobs.table_round_trip, table_jobs.TABLE_ROUND_TRIP_SQL),
    "compact_stored_table": (table_jobs.compact_stored_table, table_jobs.COMPACT_STORED_TABLE_SQL),
    "merge_custom_aggregate": (table_jobs.merge_custom_aggregate, table_jobs.MERGE_CUSTOM_AGGREGATE_SQL),
    "quarantine_batch_rows": (table_jobs.quarantine_batch_rows, table_jobs.QUARANTINE_BATCH_ROWS_SQL),
    "batch_rewrite_cost": (table_jobs.batch_rewrite_cost, table_jobs.BATCH_REWRITE_COST_SQL),
    "resolve_offset_ranges": (log_jobs.resolve_offset_ranges, log_jobs.RESOLVE_OFFSET_RANGES_SQL),
    "offset_range_validation": (log_jobs.offset_range_validation, log_jobs.OFFSET_RANGE_VALIDATION_SQL),
    "offset_coverage_gaps": (log_jobs.offset_coverage_gaps, log_jobs.OFFSET_COVERAGE_GAPS_SQL),
    "pending_batches": (log_jobs.pending_batches, log_jobs.PENDING_BATCHES_SQL),
    "consumer_lag": (log_jobs.consumer_lag, log_jobs.CONSUMER_LAG_SQL),
    "log_partition_extent": (log_jobs.log_partition_extent, log_jobs.LOG_PARTITION_EXTENT_SQL),
    "dedupe_message_log": (log_jobs.dedupe_message_log, log_jobs.DEDUPE_MESSAGE_LOG_SQL),
}


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def _key(row):
    return tuple((v is None, "" if v is None else repr(v)) for v in row)


def _spark_rows(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def _duck_rows(root, sql, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    rows = result.fetchall()
    index = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in index) for r in rows), key=_key)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_result_sql(spark, data_dir, name, scale):
    job, sql = CASES[name]
    root = os.path.join(data_dir, scale)
    df = job(spark, root)
    got = _spark_rows(df, df.columns)
    expected = _duck_rows(root, sql, df.columns)
    assert len(got) == len(expected)
    assert got == expected


LOG_CHECKS = ["resolve_offset_ranges", "offset_range_validation", "offset_coverage_gaps", "pending_batches", "consumer_lag"]


@pytest.mark.parametrize("name", LOG_CHECKS)
def test_log_checks_with_pending_batches(spark, data_dir, name):
    job, sql = CASES[name]
    root = os.path.join(data_dir, "sf0.1")
    df = job(spark, root)
    got = _spark_rows(df, df.columns)
    assert got == _duck_rows(root, sql, df.columns)
    if name == "pending_batches":
        assert [r[0] for r in got] == [3]


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json"])
def test_round_trip_in_each_format(spark, data_dir, fmt):
    root = os.path.join(data_dir, "odd")
    df = table_jobs.table_round_trip(spark, root, fmt=fmt)
    assert df.dtypes == [("hour", "string"), ("hashTag", "string"), ("country", "string"), ("count", "bigint")]
    assert _spark_rows(df, df.columns) == _duck_rows(root, table_jobs.TABLE_ROUND_TRIP_SQL, df.columns)
