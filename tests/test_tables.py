from __future__ import annotations

import datetime
import os
import uuid

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagtally.operators.merge import merge_aggregates, touched_rows
from tagtally.operators.update import CommitLog, apply_batch_once, update_table
from tagtally.plans.table_jobs import count_table
from tagtally.sources.tables import Table, clear_partitions, read_table, replace_partitions, write_table

SALES = "shop string, item string, size int, sold bigint"


def _null_safe(row):
    return tuple((v is None, "" if v is None else v) for v in row)


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_null_safe)


def test_merge_returns_whole_touched_partitions_and_no_others(spark):
    stored = [("north", "tea", 1, 10), ("north", "tea", 2, 7), ("north", None, 1, 1), ("south", "tea", 1, 3), (None, "tea", 1, 2)]
    batch = [("north", "tea", 2, -7), ("north", None, 1, 4), ("west", "jam", None, 6), ("west", "jam", None, 5)]
    merged = merge_aggregates(
        spark.createDataFrame(stored, SALES), spark.createDataFrame(batch, SALES), "shop", ["item", "size"], "sold"
    )
    assert _rows(merged) == [("north", "tea", 1, 10), ("north", "tea", 2, 0), ("north", None, 1, 5), ("west", "jam", None, 11)]
    assert dict(merged.dtypes)["sold"] == "bigint"


@pytest.mark.parametrize(
    "kind, kept, touched, new",
    [
        ("boolean", False, True, None),
        ("double", 0.5, 1e10, -0.25),
        ("date", datetime.date(2025, 3, 1), datetime.date(2025, 3, 2), datetime.date(2025, 3, 3)),
        ("timestamp", datetime.datetime(2025, 3, 1, 5), datetime.datetime(2025, 3, 1, 6, 30), datetime.datetime(2025, 3, 2)),
        ("int", 7, -1, 8),
        ("string", "007", "a=b/c [x]*", "7"),
    ],
)
def test_update_keeps_stored_rows_for_any_partition_type(spark, workdir, kind, kept, touched, new):
    schema = f"part {kind}, item string, sold bigint"
    table = Table(f"{workdir}/sales [of] {{2025}}", schema, "part", ("item",), "sold")
    update_table(spark, spark.createDataFrame([(kept, "tea", 1), (touched, "tea", 2), (touched, "jam", 3)], schema), table)
    before = _files(table.path)
    update_table(spark, spark.createDataFrame([(touched, "tea", 40), (new, "tea", 5)], schema), table)
    got = {(r.part, r.item): r.sold for r in read_table(spark, table).collect()}
    assert got == {(kept, "tea"): 1, (touched, "tea"): 42, (touched, "jam"): 3, (new, "tea"): 5}
    assert len(set(before.items()) & set(_files(table.path).items())) >= 1


def test_merge_matches_columns_by_name_and_null_safely(spark):
    old = spark.createDataFrame([(None, "t", None, 2), (None, "t", None, 3), ("h", "t", "c", 1)], "hour string, hashTag string, country string, count bigint")
    new = spark.createDataFrame([(4, "t", None, None), (None, "u", "c", None)], "count bigint, hashTag string, hour string, country string")
    merged = merge_aggregates(old, new, "hour", ["hashTag", "country"], "count")
    assert _rows(merged, ["hour", "hashTag", "country", "count"]) == [("c", "u", None, None), (None, "t", None, 9)]


def test_touched_rows_compare_partitions_null_safely(spark):
    old = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3), ("a", 2)], "p string, v int")
    new = spark.createDataFrame([(None, 0), ("a", 0)], "p string, v int")
    assert _rows(touched_rows(old, new, "p")) == [("a", 2), ("a", 2), (None, 1)]


def test_table_rejects_a_column_without_role(spark):
    with pytest.raises(ValueError):
        Table("/nowhere", "hour string, tag string, extra int, count bigint", "hour", ("tag",), "count")


def _files(path):
    found = {}
    for d, _, files in os.walk(path):
        for f in files:
            if not f.startswith(".") and not d.split(os.sep)[-1].startswith("_"):
                full = os.path.join(d, f)
                found[full] = os.stat(full).st_mtime_ns
    return found


COUNTS = "hour string, hashTag string, country string, count bigint"


@pytest.mark.parametrize("fmt", ["parquet", "json", "orc"])
def test_update_rewrites_only_touched_partitions(spark, workdir, fmt):
    table = count_table(f"{workdir}/t", fmt)
    first = spark.createDataFrame(
        [("2024010100", "a", "US", 1), ("2024010101", "a", "US", 2), (None, "a", None, 3), ("0070000000", "z", "", 1)], COUNTS
    )
    update_table(spark, first, table)
    assert _rows(read_table(spark, table)) == _rows(first)
    before = _files(table.path)
    late = spark.createDataFrame([("2024010100", "a", "US", 10), ("2024010100", "b", "US", 1), (None, "a", None, 1)], COUNTS)
    update_table(spark, late, table)
    after = _files(table.path)
    got = {(r.hour, r.hashTag, r.country): r["count"] for r in read_table(spark, table).collect()}
    assert got == {
        ("2024010100", "a", "US"): 11,
        ("2024010100", "b", "US"): 1,
        ("2024010101", "a", "US"): 2,
        (None, "a", None): 4,
        ("0070000000", "z", ""): 1,
    }
    untouched = {f: m for f, m in before.items() if "hour=2024010101" in f or "hour=0070000000" in f}
    assert untouched and all(after.get(f) == m for f, m in untouched.items())
    update_table(spark, spark.createDataFrame([], COUNTS), table)
    assert _files(table.path) == after


def test_first_run_creates_the_table(spark, workdir):
    table = count_table(f"{workdir}/new")
    update_table(spark, spark.createDataFrame([("2024010100", "a", "US", 1)], COUNTS), table)
    assert _rows(read_table(spark, table)) == [("2024010100", "a", "US", 1)]


def test_missing_table_reads_empty(spark, workdir):
    assert read_table(spark, count_table(f"{workdir}/absent")).count() == 0


def test_replace_and_clear_partitions(spark, workdir):
    table = count_table(f"{workdir}/t")
    write_table(spark.createDataFrame([("h1", "a", "US", 1), ("h2", "a", "US", 2), ("h3", "a", "US", 3)], COUNTS), table)
    replace_partitions(spark.createDataFrame([("h2", "b", "US", 5), ("h4", "c", "US", 1)], COUNTS), table)
    clear_partitions(spark, table, ["h3"])
    assert _rows(read_table(spark, table)) == [("h1", "a", "US", 1), ("h2", "b", "US", 5), ("h4", "c", "US", 1)]
    replace_partitions(spark.createDataFrame([], COUNTS), table)
    assert read_table(spark, table).count() == 3


def _jobs(spark, action):
    """The numbers of tasks of the jobs that ``action`` starts."""
    context, group = spark.sparkContext, uuid.uuid4().hex
    context.setJobGroup(group, "counted")
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getJobInfo(j).stageIds for j in tracker.getJobIdsForGroup(group)]
    return [sum(tracker.getStageInfo(s).numTasks for s in ids) for ids in stages]


def test_partitions_are_cleared_together(spark, workdir):
    table = count_table(f"{workdir}/t")
    hours = [f"h{i:02}" for i in range(40)]
    write_table(spark.createDataFrame([(h, "a", "US", 1) for h in hours], COUNTS), table)
    assert len(_jobs(spark, lambda: clear_partitions(spark, table, hours[:30]))) < 10
    assert [r[0] for r in _rows(read_table(spark, table))] == hours[30:]
    assert len([f for f in os.listdir(table.path) if f.startswith("hour=")]) == 10


def test_folders_are_listed_by_few_tasks(spark, workdir):
    table = count_table(f"{workdir}/t")
    folders = 4 * spark.sparkContext.defaultParallelism + 20
    write_table(spark.createDataFrame([(f"h{i}", "a", "US", 1) for i in range(folders)], COUNTS), table)
    name = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    usual = spark.conf.get(name)
    spark.conf.set(name, "8")
    try:
        tasks = _jobs(spark, lambda: read_table(spark, table))
    finally:
        spark.conf.set(name, usual)
    assert tasks and max(tasks) < folders


def test_custom_combine_and_int_partition(spark, workdir):
    table = Table(f"{workdir}/t", "y int, s string, m double", "y", ("s",), "m", combine=F.max)
    write_table(spark.createDataFrame([(1, "a", 1.0), (2, "a", 5.0), (None, "b", 2.0)], "y int, s string, m double"), table)
    update_table(spark, spark.createDataFrame([(1, "a", 3.0), (None, "b", None)], "y int, s string, m double"), table)
    got = {(r.y, r.s): r.m for r in read_table(spark, table).collect()}
    assert got == {(1, "a"): 3.0, (2, "a"): 5.0, (None, "b"): 2.0}


ROWS = st.lists(
    st.tuples(st.sampled_from(["h1", "h2", "h3", None]), st.sampled_from(["a", "B"]), st.integers(-3, 9)),
    min_size=1,
    max_size=12,
)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, cut=st.integers(0, 12), reverse=st.booleans())
def test_any_split_and_order_gives_one_pass_result(spark, rows, cut, reverse):
    import tempfile

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    frame = [(h, t, "US", c) for h, t, c in rows]
    parts = [frame[:cut], frame[cut:]]
    if reverse:
        parts.reverse()
    split_table = count_table(f"{base}/split")
    for i, part in enumerate(parts):
        update_table(spark, spark.createDataFrame(part, COUNTS), split_table)
    one_table = count_table(f"{base}/one")
    update_table(spark, spark.createDataFrame(frame, COUNTS), one_table)
    assert _rows(read_table(spark, split_table)) == _rows(read_table(spark, one_table))


class Stop(Exception):
    pass


def test_rerun_after_stop_applies_each_batch_once(spark, workdir):
    table = count_table(f"{workdir}/t")
    write_table(spark.createDataFrame([("h1", "a", "US", 1)], COUNTS), table)
    commits = CommitLog(f"{workdir}/commits")

    def batch():
        return spark.createDataFrame([("h1", "a", "US", 10), ("h2", "b", "US", 1)], COUNTS)

    def stop(_):
        raise Stop()

    with pytest.raises(Stop):
        apply_batch_once(spark, 7, batch, table, commits, after_publish=stop)
    assert not commits.is_committed(spark, 7)
    assert apply_batch_once(spark, 7, batch, table, commits) == "republished"
    assert apply_batch_once(spark, 7, batch, table, commits) == "skipped"
    assert _rows(read_table(spark, table)) == [("h1", "a", "US", 11), ("h2", "b", "US", 1)]


def test_count_into_table_with_swapped_stages(spark, workdir):
    from tagtally.operators import posts as P
    from tagtally.plans.table_jobs import count_into_table
    from tests.messages import log_frame, post_json

    log = log_frame(spark, [post_json(tags=["A", "b"]), post_json(tags=["a"])])
    table = count_table(f"{workdir}/t")
    count_into_table(spark, log, table)

    def distinct_tags(posts):
        return P.count_tags(posts.withColumn("tags", F.array_distinct(F.transform("tags", F.lower))))

    count_into_table(spark, log, table, aggregate=distinct_tags)
    got = {r.hashTag: r["count"] for r in read_table(spark, table).collect()}
    assert got == {"a": 4, "b": 2}


def test_own_staging_is_removed_after_publishing(spark, workdir):
    import glob

    from tagtally.sources.tables import scratch_root

    before = set(glob.glob(f"{scratch_root(spark).replace('file:', '')}/tagtally/update-*"))
    table = count_table(f"{workdir}/t")
    write_table(spark.createDataFrame([("h1", "a", "US", 1)], COUNTS), table)
    update_table(spark, spark.createDataFrame([("h1", "a", "US", 2)], COUNTS), table)
    after = set(glob.glob(f"{scratch_root(spark).replace('file:', '')}/tagtally/update-*"))
    assert after == before
    assert _rows(read_table(spark, table)) == [("h1", "a", "US", 3)]


def test_update_beyond_the_literal_limit_prunes_with_a_join(spark, workdir):
    table = count_table(f"{workdir}/t")
    write_table(
        spark.createDataFrame([("h1", "a", "US", 1), ("h2", "a", "US", 2), ("h3", "a", "US", 3), (None, "a", None, 4)], COUNTS),
        table,
    )
    before = _files(table.path)
    batch = spark.createDataFrame([("h1", "a", "US", 10), ("h2", "b", "US", 1), (None, "a", None, 1)], COUNTS)
    update_table(spark, batch, table)
    assert _rows(read_table(spark, table)) == [
        ("h1", "a", "US", 11),
        ("h2", "a", "US", 2),
        ("h2", "b", "US", 1),
        ("h3", "a", "US", 3),
        (None, "a", None, 5),
    ]
    after = _files(table.path)
    untouched = {f: m for f, m in before.items() if "hour=h3" in f}
    assert untouched and all(after.get(f) == m for f, m in untouched.items())


def test_update_with_partition_values_that_need_escaping(spark, workdir):
    table = Table(f"{workdir}/t", "p string, k string, n bigint", "p", ("k",), "n")
    write_table(spark.createDataFrame([("a b", "x", 1), ("c/d", "x", 2), ("it's", "x", 3), ("plain", "x", 4)], "p string, k string, n bigint"), table)
    update_table(spark, spark.createDataFrame([("a b", "x", 10), ("c/d", "y", 1)], "p string, k string, n bigint"), table)
    got = {(r.p, r.k): r.n for r in read_table(spark, table).collect()}
    assert got == {("a b", "x"): 11, ("c/d", "x"): 2, ("c/d", "y"): 1, ("it's", "x"): 3, ("plain", "x"): 4}


def test_clear_partitions_quotes_values_and_keeps_others(spark, workdir):
    table = Table(f"{workdir}/t", "p string, k string, n bigint", "p", ("k",), "n", format="json")
    rows = [("it's", "x", 1), ("back\\slash", "x", 2), ("keep", "x", 3)]
    write_table(spark.createDataFrame(rows, "p string, k string, n bigint"), table)
    clear_partitions(spark, table, ["it's", "back\\slash"])
    assert [(r.p, r.n) for r in read_table(spark, table).collect()] == [("keep", 3)]


def test_upsert_replaces_null_keys_and_keeps_other_rows(spark, workdir):
    from tagtally.operators.update import upsert_table

    table = count_table(f"{workdir}/t")
    write_table(spark.createDataFrame([("h1", "a", None, 1), ("h1", "b", "US", 2), (None, "c", None, 3)], COUNTS), table)
    updates = spark.createDataFrame([("h1", "a", None, 7), (None, "c", None, 9), ("h2", "d", "US", 1)], COUNTS)
    upsert_table(spark, updates, table)
    upsert_table(spark, updates, table)
    assert _rows(read_table(spark, table)) == [
        ("h1", "a", None, 7),
        ("h1", "b", "US", 2),
        ("h2", "d", "US", 1),
        (None, "c", None, 9),
    ]


@pytest.mark.parametrize("write", [write_table, replace_partitions])
def test_many_small_partitions_are_written_by_several_tasks(spark, workdir, write):
    table = Table(f"{workdir}/sales", SALES, "shop", ("item", "size"), "sold")
    rows = spark.range(300).selectExpr("concat('shop', id) AS shop", "'tea' AS item", "1 AS size", "id AS sold")
    write(rows, table)
    files = [name for _, _, names in os.walk(table.path) for name in names if name.startswith("part-")]
    assert len(files) == 300
    assert len({name.split("-")[1] for name in files}) > 1
    assert read_table(spark, table).count() == 300
