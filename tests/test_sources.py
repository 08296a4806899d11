from __future__ import annotations

import json

import pytest

from tagtally.plans import table_jobs
from tagtally.sources.kafka import OffsetRange, check_ranges, kafka_read_options
from tagtally.sources.message_log import read_batch, read_batches, resolve_markers, select_offsets
from tests.messages import log_frame, post_json


def test_reader_options_name_only_the_listed_partitions():
    options = kafka_read_options(["b1:9092", "b2:9093"], "posts", [OffsetRange(4, 0, 250), OffsetRange(2, 7, 7)])
    assert options["kafka.bootstrap.servers"] == "b1:9092,b2:9093"
    assert json.loads(options["assign"]) == {"posts": [4, 2]}
    assert json.loads(options["startingOffsets"]) == {"posts": {"4": 0, "2": 7}}
    assert json.loads(options["endingOffsets"]) == {"posts": {"4": 250, "2": 7}}


def test_markers_and_large_offsets_pass_through():
    options = kafka_read_options(["b"], "t", [OffsetRange(0, -2, -1), OffsetRange(1, 2**33, 2**33 + 5)])
    assert json.loads(options["startingOffsets"]) == {"t": {"0": -2, "1": 2**33}}
    assert json.loads(options["endingOffsets"]) == {"t": {"0": -1, "1": 2**33 + 5}}


@pytest.mark.parametrize(
    "ranges",
    [
        [OffsetRange(0, 1, 2), OffsetRange(0, 3, 4)],
        [OffsetRange(0, -1, 5)],
        [OffsetRange(0, 1, -2)],
        [OffsetRange(0, 9, 3)],
        [OffsetRange(0, -7, 3)],
    ],
)
def test_bad_range_lists_are_rejected(ranges):
    with pytest.raises(ValueError):
        check_ranges(ranges)


def test_empty_range_is_allowed():
    assert check_ranges([OffsetRange(0, 5, 5)]) == [OffsetRange(0, 5, 5)]


def test_kafka_update_validates_before_reading(spark, workdir):
    with pytest.raises(ValueError):
        table_jobs.update_counts_from_kafka(
            spark, ["b:9092"], "posts", [OffsetRange(0, 1, 2), OffsetRange(0, 2, 3)], f"{workdir}/t"
        )


def test_archived_log_ranges_resolve_and_select(spark):
    big = 2**31 + 10
    log = log_frame(spark, [post_json()] * 6, partition=0, first_offset=big).union(
        log_frame(spark, [post_json()] * 4, partition=1, first_offset=0)
    )
    resolved = resolve_markers(log, "posts", [OffsetRange(0, big + 2, -1), OffsetRange(1, -2, 2), OffsetRange(7, -2, -1)])
    assert resolved == [OffsetRange(0, big + 2, big + 6), OffsetRange(1, 0, 2), OffsetRange(7, 0, 0)]
    chosen = {(r.partition, r.offset) for r in select_offsets(log, "posts", resolved).collect()}
    assert chosen == {(0, big + 2), (0, big + 3), (0, big + 4), (0, big + 5), (1, 0), (1, 1)}


def test_batch_read_drops_archive_copies(spark):
    log = log_frame(spark, [post_json()] * 3).union(log_frame(spark, [post_json()] * 3))
    ranges = spark.createDataFrame(
        [(1, "posts", 0, -2, -1, None)],
        "batch_id bigint, topic string, partition int, start_offset bigint, end_offset bigint, planned_at timestamp",
    )
    assert read_batch(log, ranges, 1).count() == 3


def test_each_message_is_tagged_with_every_batch_that_reads_it(spark):
    base = (1 << 16) - 3
    log = log_frame(spark, [post_json()] * 10, partition=0, first_offset=base)
    ranges = {1: [OffsetRange(0, base, base + 5)], 2: [OffsetRange(0, base + 3, base + 10)], 3: [OffsetRange(0, 5, 5)]}
    got = sorted((r.batch_id, r.offset) for r in read_batches(log, ranges).collect())
    assert got == [(1, base + i) for i in range(5)] + [(2, base + 3 + i) for i in range(7)]
    assert read_batches(log, {}).count() == 0


def test_ten_thousand_ranges_are_read_in_one_scan(spark):
    log = log_frame(spark, [post_json()] * 40, partition=1, first_offset=20_000)
    ranges = {b: [OffsetRange(p, 4 * b, 4 * b + 4) for p in range(2)] for b in range(6000)}
    got = sorted((r.batch_id, r.offset) for r in read_batches(log, ranges).collect())
    assert got == [(o // 4, o) for o in range(20_000, 20_040) if o // 4 < 6000]


def test_a_start_above_the_latest_offset_fails(spark):
    log = log_frame(spark, [post_json()] * 4, partition=0, first_offset=100)
    with pytest.raises(ValueError):
        resolve_markers(log, "posts", [OffsetRange(0, 500, -1)])
